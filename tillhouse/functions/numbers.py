"""Monetary arithmetic. Sums use decimals, so results do not depend on task completion order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    try_divide,
    try_mod,
)

from tillhouse.schemas import MONEY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `MONEY`, replacing null with 0."""
    return coalesce(_to_column(amount).cast(MONEY), lit(0).cast(MONEY))


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean(amount: Column | str) -> Column:
    """Return the mean as a double, since Spark's decimal average adds only four digits of scale."""
    return safe_divide(F.sum(amount), count(amount))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return 100 * part / whole, rounded half away from zero to two decimals, or null if `whole` is 0.

    Spark rounds high-precision decimal division to six places, so double rounding would turn 12.3449996 into 12.35.
    Subtracting the remainder first makes the division exact.
    """
    scaled_part = _to_column(part).cast("decimal(30,2)") * 100_000
    truncated = try_divide(scaled_part - try_mod(scaled_part, whole), whole)
    return F.round(truncated / 1000, 2).cast(MONEY)


def log_amount(amount: Column | str) -> Column:
    """Return ln(1 + amount), treating negative and null amounts as 0."""
    return log1p(greatest(_to_column(amount).cast("double"), lit(0.0)))

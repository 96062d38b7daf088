"""Transform raw positional delivery rows into processed customer records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    initcap,
    lit,
    months_between,
    when,
)

from tillhouse.functions.dates import date_from_parts, timestamp_literal
from tillhouse.functions.text import (
    empty_to_null,
    normalise_text,
    full_name,
    parse_integer,
)
from tillhouse.operators.merge import latest_per_key
from tillhouse.schemas import (
    DELIVERY_FIELDS,
    POSITIONAL_FIELDS,
    PROCESSED_CUSTOMERS,
    RAW_CUSTOMERS,
    YEAR_MONTH,
    require_columns,
)

# The default age calculation ignores leap days, so ages increment a few days before the birthday.
_DAYS_PER_YEAR = 365
_MAX_PLAUSIBLE_AGE = 119


def with_field_names(raw_customers: DataFrame) -> DataFrame:
    """Rename col0 through col17 to their field names, raising if a column is missing or has the wrong type."""
    return require_columns(raw_customers, RAW_CUSTOMERS).toDF(
        *DELIVERY_FIELDS.names, *YEAR_MONTH.names
    )


def conform(
    raw_customers: DataFrame, started_at: datetime, exact_age: bool = False
) -> DataFrame:
    """Rename columns, normalise email and country, derive full name, birth date and age, and drop the login.

    No rows are dropped; incomplete or invalid birth dates become null. Also supports streaming DataFrames.
    With `exact_age`, age increments on the customer's birthday rather than every 365 days.
    """
    compute_age = _age_in_calendar_years if exact_age else _age_in_fixed_years
    cleaned = with_field_names(raw_customers).withColumns(
        {
            "c_email_address": normalise_text("c_email_address"),
            "c_birth_country": initcap("c_birth_country"),
            "c_full_name": full_name("c_first_name", "c_last_name"),
            "c_birth_date": date_from_parts(
                col("c_birth_year"), col("c_birth_month"), col("c_birth_day")
            ),
            "processed_at": timestamp_literal(started_at),
        }
    )
    return cleaned.withColumns(
        {
            "c_age": compute_age(col("c_birth_date"), lit(started_at.date())),
            "has_missing_email": empty_to_null("c_email_address").isNull(),
        }
    ).select(PROCESSED_CUSTOMERS.names)


def has_plausible_age() -> Column:
    """Check that `c_age` is in a plausible range, which excludes future birth dates and very old placeholder dates."""
    return col("c_age").between(0, _MAX_PLAUSIBLE_AGE)


def delivery_month() -> Column:
    """Return the first day of the row's delivery month, or null if its year or month is invalid."""
    return date_from_parts(col("year"), col("month"), lit("1"))


def get_latest_profiles(raw_customers: DataFrame) -> DataFrame:
    """Return the latest delivered raw row per non-null customer key, breaking ties by the greatest field values."""
    delivery_order = [parse_integer(col(name)) for name in YEAR_MONTH.names]
    keyed_customers = raw_customers.filter(col("col0").isNotNull())
    return latest_per_key(
        keyed_customers, ["col0"], [*delivery_order, *POSITIONAL_FIELDS.names[1:]]
    )


def _age_in_fixed_years(born: Column, day: Column) -> Column:
    return floor(datediff(day, born) / _DAYS_PER_YEAR)


def _age_in_calendar_years(born: Column, day: Column) -> Column:
    return floor(months_between(day, born) / 12)


def age_band() -> Column:
    """Return the age rounded down to a multiple of ten, or null if the age is implausible."""
    age = col("c_age").cast("int")
    return when(has_plausible_age(), age - age % 10)

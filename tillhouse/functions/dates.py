"""Date keys, run identifiers and calendar partitions.

Timestamps are `timestamp_ntz` values interpreted as UTC. These helpers are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    explode,
    expr,
    lit,
    overlay,
    sequence,
    substring,
    when,
)

_JULIAN_DAY_BEFORE_YEAR_ONE = 1721425
FIRST_SALE_DAY = date(1900, 1, 1)
LAST_SALE_DAY = date(2999, 12, 31)

# A run ID is the run's start time, formatted like 2024-03-01-02:00:00.
_RUN_ID_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){3}(:[0-9]{2}){2}\z"


def to_date_key(day: date) -> int:
    """Convert `day` to the Julian day number used as the date key in order lines."""
    return day.toordinal() + _JULIAN_DAY_BEFORE_YEAR_ONE


def is_valid_sale_date_key(key: Column) -> Column:
    """Check whether a date key is a valid sale date, using a simple range to allow Parquet predicate pushdown."""
    return key.between(to_date_key(FIRST_SALE_DAY), to_date_key(LAST_SALE_DAY))


def date_of_key(key: Column) -> Column:
    """Convert a Julian day number to a date, or null if it is outside the valid sale date range."""
    return when(
        is_valid_sale_date_key(key),
        date_from_unix_date(key - to_date_key(date(1970, 1, 1))),
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from a four-digit year and a one- or two-digit month and day; return null if invalid."""
    date_string = concat(year, lit("-"), month, lit("-"), day)
    return when(
        date_string.rlike(r"\A(?!0000)[0-9]{4}(-[0-9]{1,2}){2}\z"),
        date_string.try_cast("date"),
    )


def explode_periods(start: date | None, end: date | None, unit: str) -> Column:
    """Generate one row per DAY or MONTH from `start` to `end` inclusive, or no rows if either bound is None."""
    return explode(
        sequence(
            lit(start).cast("date"), lit(end).cast("date"), expr(f"INTERVAL 1 {unit}")
        )
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def run_id_at(started_at: datetime) -> str:
    """Return the run ID for the given start time."""
    return started_at.isoformat(sep="-", timespec="seconds")


def format_run_id(started_at: Column) -> Column:
    """Format a column of start times as run IDs, truncated to the second."""
    return overlay(substring(started_at.cast("string"), 1, 19), lit("-"), 11)


def parse_run_id(text: Column) -> Column:
    """Parse a run ID into a timestamp; return null unless it matches the format exactly and is a valid time."""
    return when(
        text.rlike(_RUN_ID_PATTERN),
        overlay(text, lit(" "), 11).try_cast("timestamp_ntz"),
    )


def year_month(timestamp: Column | str) -> dict[str, Column]:
    """Return the `year` and `month` partition columns for a date or timestamp, as unpadded strings."""
    return {
        "year": F.year(timestamp).cast("string"),
        "month": F.month(timestamp).cast("string"),
    }

"""String cleaning and parsing for names, addresses and numbers."""

from collections.abc import Mapping

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space; return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces, preserving other whitespace."""
    return lower(trim(text))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def comparable(text: Column | str) -> Column:
    """Normalise text for comparison, converting empty results to null so that two blanks never match."""
    return empty_to_null(normalise_text(text))


def extract_digits(text: Column | str) -> Column:
    """Extract the ASCII digits from a string such as a phone number; return null if there are none."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", ""))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; return null on invalid input or 64-bit overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions a row satisfies, in order, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def json_literal(value: object, data_type: str) -> Column:
    """Build a typed literal for a large list via JSON, since `F.lit` sends elements to the JVM one at a time."""
    return from_json(lit(json.dumps(value, default=str)), data_type)

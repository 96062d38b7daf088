"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.tables import create_df
from tillhouse.functions import dates, numbers, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Return a helper that checks a column function against (*inputs, expected) test cases."""
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )

    def assert_cases(function, schema, cases):
        df = create_df(spark, schema, cases)
        results = df.select(function(*map(col, df.columns))).collect()
        assert [result for (result,) in results] == [case[-1] for case in cases]

    return assert_cases


def test_date_of_key_converts_julian_days_within_supported_range(check):
    cases = [
        (2460311, date(2024, 1, 1)),
        (2415021, date(1900, 1, 1)),
        (2816787, date(2999, 12, 31)),
    ]
    check(
        dates.date_of_key,
        "key int",
        cases + [(key, None) for key in (2415020, 2816788, -(2**31), None)],
    )


def test_date_from_parts_parses_only_valid_complete_dates(check):
    cases = [
        ("1980", "5", "7", date(1980, 5, 7)),
        ("1980", "05", "07", date(1980, 5, 7)),
        ("1900", "2", "29", None),
        ("1980", "5", None, None),
        ("1980", "5", "007", None),
        ("19800", "5", "7", None),
        ("1980", "5", "7 ", None),
    ]
    check(dates.date_from_parts, "year string, month string, day string", cases)


def test_run_ids_ignore_the_session_time_zone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    with_microseconds = dst_gap_time.replace(microsecond=9)
    check(
        dates.format_run_id,
        "at timestamp_ntz",
        [(with_microseconds, "2024-03-10-02:30:00")],
    )
    invalid_run_ids = [
        "2024-03-10 02:30:00",
        "2024-02-30-02:30:00",
        "2024-03-10-02:30:60",
        "2024-3-10-02:30:00",
        "",
    ]
    cases = [("2024-03-10-02:30:00", dst_gap_time)] + [
        (run_id, None) for run_id in invalid_run_ids
    ]
    check(dates.parse_run_id, "run_id string", cases)


def test_percentage_rounds_half_up_exactly(check):
    cases = [
        ("1", "800", "0.13"),
        ("-1", "800", "-0.13"),
        ("1234499999.99", "10000000000", "12.34"),
        ("2", "-3", "-66.67"),
    ]
    decimal_cases = [tuple(map(Decimal, case)) for case in cases]
    check(
        numbers.percentage,
        "part decimal(38,2), whole decimal(38,2)",
        decimal_cases + [(Decimal(5), Decimal(0), None)],
    )


def test_text_normalization_lowercases_and_trims_only_spaces(check):
    check(
        text.comparable,
        "text string",
        [("  A@B.C\t ", "a@b.c\t"), ("\u00a0É", "\u00a0é"), ("  ", None)],
    )


def test_parse_integer_accepts_only_ascii_64_bit_integers(check):
    valid = [("-007", -7), (str(2**63 - 1), 2**63 - 1)]
    invalid = [(value, None) for value in (str(2**63), "+1", " 1", "1.0", "٣", "-")]
    check(text.parse_integer, "text string", valid + invalid)

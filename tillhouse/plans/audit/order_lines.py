"""Data quality checks for order lines and join keys that would distort the curated tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import money_or_zero, money_sum_or_zero
from tillhouse.functions.text import matching_condition_names
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.gates import meets_retention_threshold
from tillhouse.operators.joins import semi_join, lookup_join
from tillhouse.plans.curate.sales import filter_dated_lines
from tillhouse.schemas import ORDER_LINES, STRING, build_schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

QUARANTINED_LINES = build_schema(ORDER_LINES, reasons=STRING)


@dataclass(frozen=True)
class ValidationResult:
    clean_rows: int
    quarantined_rows: int

    @property
    def passed(self) -> bool:
        return meets_retention_threshold(
            self.clean_rows + self.quarantined_rows, self.clean_rows
        )


def with_rejection_reasons(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed validation rules. Returns and anonymous lines are allowed.

    Lines are joined to the small set of unknown items rather than the full catalogue, which avoids shuffling
    them even when the catalogue is too large to broadcast.
    """
    unknown_items = materialize(
        _find_unmatched_items(lines.select("ss_item_sk").distinct(), products).toDF(
            "unlisted_item"
        )
    )
    rules = {
        "no_ticket": isnull("ss_ticket_number"),
        "no_date": isnull("ss_sold_date_sk"),
        "unknown_item": isnull("ss_item_sk") | isnotnull("unlisted_item"),
        "no_amount": isnull("ss_quantity")
        | isnull("ss_sales_price")
        | isnull("ss_net_paid"),
        "bad_discount": ~col("ss_discount_pct").between(0, 100),
        "wrong_customer_flag": col("has_missing_customer") != isnull("ss_customer_sk"),
    }
    joined = lookup_join(lines, unknown_items, "ss_item_sk", "unlisted_item")
    return joined.select(
        *lines.columns, matching_condition_names(rules).alias("reasons")
    )


def validate_and_publish_lines(
    lines: DataFrame,
    products: DataFrame,
    clean_table: VersionedTable,
    quarantine_table: VersionedTable,
) -> ValidationResult:
    """Write each line to either the clean table or the quarantine table, and return both row counts."""
    validated = with_rejection_reasons(lines, products)
    is_clean = col("reasons") == ""

    def overwrite_and_count(table: VersionedTable, df: DataFrame) -> int:
        table.overwrite(df)
        return table.read().count()

    clean_rows, quarantined_rows = run_concurrently(
        lines.sparkSession,
        lambda: overwrite_and_count(clean_table, validated.filter(is_clean)),
        lambda: overwrite_and_count(
            quarantine_table, validated.filter(~is_clean).hint("rebalance")
        ),
    )
    result = ValidationResult(clean_rows, quarantined_rows)
    log.info("%s; retention gate passed: %s", result, result.passed)
    return result


def audit_join_keys(
    lines: DataFrame, raw_customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Report unmatched and duplicate join keys, which would drop or fan out rows, with the affected revenue."""

    def aggregate_by(key: str) -> DataFrame:
        keyed_lines = lines.filter(col(key).isNotNull())
        return keyed_lines.groupBy(key).agg(
            count("*").alias("line_count"),
            money_sum_or_zero("ss_net_paid").alias("revenue"),
        )

    def format_findings(
        df: DataFrame, problem: Column, key: str, dimension_rows: Column
    ) -> DataFrame:
        return df.select(
            problem.alias("problem"),
            col(key).alias("key_value"),
            dimension_rows.alias("dimension_rows"),
            "line_count",
            money_or_zero("revenue").alias("revenue"),
        )

    profiles_per_customer = (
        raw_customers.select(col("col0").alias("ss_customer_sk"))
        .dropna()
        .groupBy("ss_customer_sk")
        .count()
    )
    customers = (
        aggregate_by("ss_customer_sk")
        .join(profiles_per_customer, "ss_customer_sk", "full")
        .fillna(0, ["count", "line_count"])
    )
    profile_count = col("count")
    problem = when(profile_count == 0, "unknown_customer").otherwise(
        "repeated_customer"
    )
    return format_findings(
        customers.filter(profile_count != 1), problem, "ss_customer_sk", profile_count
    ).union(
        format_findings(
            _find_unmatched_items(aggregate_by("ss_item_sk"), products),
            lit("unknown_item"),
            "ss_item_sk",
            lit(0),
        )
    )


def unmatched_returns(lines: DataFrame) -> DataFrame:
    """Find return dates on which a known customer's cumulative returns of an item exceed their cumulative purchases."""
    units = col("ss_quantity").cast("bigint")
    purchase_keys = ["ss_customer_sk", "ss_item_sk"]
    keyed_lines = (
        filter_dated_lines(lines)
        .dropna(subset=purchase_keys)
        .withColumn("purchase", xxhash64(*purchase_keys))
    )
    # Returns are rare, so prefilter to the customer-item pairs that have one to limit the window sort.
    return_hashes = materialize(
        keyed_lines.filter(units < 0).select("purchase").distinct()
    )
    daily_totals = (
        semi_join(keyed_lines, return_hashes, "purchase")
        .groupBy(*purchase_keys, "sale_date")
        .agg(
            F.sum(greatest(units, lit(0))).alias("bought_units"),
            F.sum(greatest(-units, lit(0))).alias("returned_units"),
            money_sum_or_zero(when(units < 0, -col("ss_net_paid"))).alias("refunded"),
        )
    )
    cumulative_window = Window.partitionBy(*purchase_keys).orderBy("sale_date")
    return (
        daily_totals.withColumn(
            "bought_to_date", F.sum("bought_units").over(cumulative_window)
        )
        .withColumn("returned_to_date", F.sum("returned_units").over(cumulative_window))
        .filter("returned_units > 0 AND returned_to_date > bought_to_date")
        .drop("bought_units")
    )


def _find_unmatched_items(items: DataFrame, products: DataFrame) -> DataFrame:
    return items.join(products, col("ss_item_sk") == col("i_item_sk"), "left_anti")

"""Publish conformed customer deliveries that pass the quality gates.

A delivery is one (year, month) of the raw table and maps to one partition of the processed table. Multiple
deliveries share a single Spark write, and publishing a delivery leaves the other partitions untouched.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.gates import (
    require_retention,
    require_non_empty,
    meets_retention_threshold,
)
from tillhouse.plans.conform.customers import conform
from tillhouse.schemas import PROCESSED_CUSTOMERS, RAW_CUSTOMERS, YEAR_MONTH
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import Partition, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryCounts:
    delivery: Partition
    raw_rows: int
    written_rows: int


def processed_customers(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, PROCESSED_CUSTOMERS, YEAR_MONTH.names)


def get_rejected_customers_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, RAW_CUSTOMERS, YEAR_MONTH.names)


def publish_deliveries(
    raw: DataFrame,
    target: VersionedTable,
    deliveries: Collection[Partition],
    started_at: datetime,
    **options: bool,
) -> list[DeliveryCounts]:
    """Conform the given deliveries and overwrite their partitions in the target table.

    Quality gates use row counts read back from the staged files. If any delivery fails, nothing is published.
    `options` are passed to `conform`.
    """
    selected = raw.filter(build_delivery_filter(deliveries))
    conformed = conform(selected, started_at, **options)
    staged, raw_counts = run_concurrently(
        target.spark,
        lambda: target.stage(conformed),
        lambda: target.rows_per_partition(selected),
    )
    written_counts = target.rows_per_partition(target.read_staged(staged))
    report = [
        DeliveryCounts(delivery, raw_counts[delivery], written_counts[delivery])
        for delivery in deliveries
    ]
    for counts in report:
        log.info(
            "delivery %s: %d raw rows, %d written",
            counts.delivery,
            counts.raw_rows,
            counts.written_rows,
        )
        require_retention(
            f"delivery {counts.delivery}", counts.raw_rows, counts.written_rows
        )
        require_non_empty(f"delivery {counts.delivery}", counts.written_rows)
    updated_counts = _get_published_row_counts(target) | {
        counts.delivery: counts.raw_rows for counts in report
    }
    target.publish(staged, replacing=deliveries, raw_rows=list(updated_counts.items()))
    return report


def run_conform(
    source_table: str,
    target: VersionedTable,
    year: str,
    month: str,
    started_at: datetime,
    **options: bool,
) -> DeliveryCounts:
    """Conform and publish one delivery from the catalog table `source_table`, such as `raw.customers`."""
    (counts,) = publish_deliveries(
        target.spark.table(source_table), target, [(year, month)], started_at, **options
    )
    return counts


def run_backfill(
    raw: DataFrame,
    target: VersionedTable,
    started_at: datetime,
    at_most: int | None = None,
    **options: bool,
) -> list[DeliveryCounts]:
    """Publish deliveries that are new or whose row count has changed since they were published, oldest first.

    Late-arriving data is therefore picked up by the next run. `at_most` limits the number of deliveries per call so
    that a long backfill can run in batches; each call resumes where the previous one stopped.
    """
    published_counts = _get_published_row_counts(target)
    new_or_changed = [
        key
        for key, count in target.rows_per_partition(raw).items()
        if published_counts.get(key) != count
    ]
    pending = sorted(
        new_or_changed,
        key=lambda delivery: [(value or "").zfill(4) for value in delivery],
    )[:at_most]
    return (
        publish_deliveries(raw, target, pending, started_at, **options)
        if pending
        else []
    )


def build_quality_gate_report(raw: DataFrame) -> DataFrame:
    """Count each delivery's rows with and without a customer key, and evaluate the quality gates."""
    counts = raw.groupBy(*YEAR_MONTH.names).agg(
        F.count("*").alias("raw_count"),
        F.count("col0").alias("processed_count"),
        count_if(col("col0").isNull()).alias("rejected_count"),
    )
    retention_ok = meets_retention_threshold(col("raw_count"), col("processed_count"))
    non_empty_ok = col("processed_count") > 0
    return counts.withColumns(
        {
            "retention_ok": retention_ok,
            "non_empty_ok": non_empty_ok,
            "published": retention_ok & non_empty_ok,
        }
    )


def publish_passing_deliveries(
    raw: DataFrame,
    target: VersionedTable,
    quarantine: VersionedTable,
    started_at: datetime,
) -> DataFrame:
    """Quarantine null-key rows, publish the valid rows of each passing delivery, and return the gate report."""
    report = materialize(build_quality_gate_report(raw))
    has_null_key = col("col0").isNull()
    passing = target.partitions_of(report.filter("published"))
    staged, _ = run_concurrently(
        target.spark,
        lambda: target.stage(
            conform(
                raw.filter(~has_null_key & build_delivery_filter(passing)), started_at
            )
        ),
        lambda: quarantine.overwrite(
            raw.filter(has_null_key), quarantine.partitions_of(report)
        ),
    )
    target.publish(staged, replacing=passing)
    return report


def build_delivery_filter(deliveries: Collection[Partition]) -> Column:
    """Build a delivery filter from simple comparisons to allow metastore partition pruning and row group skipping."""

    def null_safe_isin(col_name: str, values: set[str | None]) -> Column:
        in_values = col(col_name).isin(sorted(value or "" for value in values))
        return in_values | col(col_name).isNull() if None in values else in_values

    predicate = lit(False)
    for year in {year for year, _ in deliveries}:
        months = {month for delivery_year, month in deliveries if delivery_year == year}
        predicate |= null_safe_isin("year", {year}) & null_safe_isin("month", months)
    return predicate


def _get_published_row_counts(target: VersionedTable) -> dict[Partition, int]:
    """Return the raw row count recorded for each delivery when it was last published."""
    return {
        tuple(delivery): count
        for delivery, count in target.version().marks.get("raw_rows", [])
    }

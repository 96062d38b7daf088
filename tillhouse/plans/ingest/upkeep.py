"""Maintenance operations for the ingested customer table: deduplication, full sync and point-in-time restore."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillhouse.functions.dates import format_run_id, timestamp_literal
from tillhouse.operators.joins import semi_join
from tillhouse.operators.merge import latest_per_key
from tillhouse.plans.ingest.job import JOB_NAME, with_derived_columns
from tillhouse.schemas import (
    BOOLEAN,
    LAKE_CUSTOMERS,
    SOURCE_CUSTOMERS,
    STRING,
    build_schema,
)
from tillhouse.sources.control import SUCCESS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable

SYNCED_CUSTOMERS = build_schema(LAKE_CUSTOMERS, action=STRING, is_deleted=BOOLEAN)


def deduplicate_table(table: VersionedTable) -> DataFrame:
    """Overwrite the table with the latest row per customer and return those rows with a `rows_removed` count."""
    table = table.as_stored()
    deduplicated = materialize(
        latest_per_key(
            table.read(), ["customer_id"], ["processed_at"], rows_removed=count("*") - 1
        )
    )
    table.overwrite(deduplicated)
    return deduplicated


def compare_with_source(
    target: DataFrame, source: DataFrame, started_at: datetime
) -> DataFrame:
    """Return one row per customer in the source or target, with the `action` needed to sync the target.

    Customers missing from the source are soft-deleted and keep their last values. One that reappears is an insert.
    """
    attributes = struct(*SOURCE_CUSTOMERS.names[1:])
    was_deleted = col("is_deleted") if "is_deleted" in target.columns else lit(False)
    existing = latest_per_key(target, ["customer_id"], ["processed_at"]).select(
        "customer_id",
        attributes.alias("old"),
        "processed_at",
        was_deleted.alias("was_deleted"),
    )
    action = (
        when(col("new").isNull(), "delete")
        .when(col("old").isNull() | col("was_deleted"), "insert")
        .when(col("old") != col("new"), "update")
        .otherwise("unchanged")
    )
    joined = existing.join(
        source.select("customer_id", attributes.alias("new")), "customer_id", "full"
    )
    is_upsert = col("action").isin("insert", "update")
    return joined.withColumns(
        {"action": action, "kept": coalesce("new", "old")}
    ).select(
        "customer_id",
        "kept.*",
        when(is_upsert, timestamp_literal(started_at))
        .otherwise(col("processed_at"))
        .alias("processed_at"),
        "action",
        (col("action") == "delete").alias("is_deleted"),
    )


def sync_table(
    table: VersionedTable, source: DataFrame, started_at: datetime
) -> VersionedTable:
    """Merge a full source snapshot as one table version, capturing deletes and updates with no timestamp change."""
    synced_table = table.widened(SYNCED_CUSTOMERS)
    synced_table.overwrite(
        with_derived_columns(
            compare_with_source(synced_table.read(), source, started_at)
        )
    )
    return synced_table


def get_customers_as_of(
    extracts: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconstruct the ingested table at `as_of` from the batches of successful runs up to that time.

    Selecting each customer's latest extracted row is equivalent to replaying the upserts in order.
    """
    successful_runs = runs.filter(
        (col("job_name") == JOB_NAME) & (col("status") == SUCCESS)
    )
    extracted_at = col("extracted_at")
    batches = extracts.filter(extracted_at <= timestamp_literal(as_of)).withColumn(
        "run_id", format_run_id(extracted_at)
    )
    applied_batches = semi_join(batches, successful_runs, "run_id").drop("run_id")
    latest = latest_per_key(applied_batches, ["customer_id"], ["extracted_at"])
    return with_derived_columns(
        latest.withColumnRenamed("extracted_at", "processed_at")
    )

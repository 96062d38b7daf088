"""Streaming customer jobs that conform raw deliveries and apply out-of-order source changes."""

import logging
import math
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillhouse.operators.gates import require_retention
from tillhouse.operators.merge import latest_per_key, filter_by_batch_keys, upsert_into
from tillhouse.plans.conform.customers import conform
from tillhouse.plans.conform.job import processed_customers
from tillhouse.plans.ingest.history import segment_changes
from tillhouse.plans.ingest.job import with_derived_columns
from tillhouse.schemas import (
    BIGINT,
    CUSTOMER_EXTRACTS,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    YEAR_MONTH,
    build_schema,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.batches import apply_batches, append_batch_once
from tillhouse.streaming.corrections import CorrectedTable

log = logging.getLogger(__name__)

CURRENT_CUSTOMERS = build_schema(
    CUSTOMER_EXTRACTS, full_name=STRING, is_premium=BOOLEAN, year=STRING, month=STRING
)
SEGMENT_CHANGES = build_schema(
    customer_id=BIGINT,
    changed_at=TIMESTAMP_NTZ,
    old_segment=STRING,
    new_segment=STRING,
    premium_move=STRING,
)
_SEGMENT_VERSIONS = build_schema(
    customer_id=BIGINT,
    updated_at=TIMESTAMP_NTZ,
    extracted_at=TIMESTAMP_NTZ,
    customer_segment=STRING,
)


def conform_arrivals(raw: DataFrame, root: str, started_at: datetime) -> VersionedTable:
    """Conform incoming raw rows and append them to the processed customers. A delivery may span several batches."""
    table = processed_customers(raw.sparkSession, f"{root}/customers")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_metrics = Observation()
        staged = table.stage(
            conform(
                batch_df.observe(input_metrics, count("*").alias("rows")), started_at
            )
        )
        rows_read = input_metrics.get["rows"]
        rows_written = table.read_staged(staged).count()
        log.info(
            "batch %d: %d rows read, %d written", batch_id, rows_read, rows_written
        )
        require_retention(f"batch {batch_id}", rows_read, rows_written)
        table.publish(staged, replacing=(), batch_id=batch_id)

    return apply_batches(raw, table, root, append_batch)


def keep_customers_current(extracts: DataFrame, root: str) -> VersionedTable:
    """Upsert the latest record for each customer, ignoring stale records that arrive out of order."""
    spark = extracts.sparkSession
    table = VersionedTable(
        spark, f"{root}/customers", CURRENT_CUSTOMERS, YEAR_MONTH.names, scattered=True
    )
    order_by = ["updated_at", "extracted_at"]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(latest_per_key(batch_df, ["customer_id"], order_by))
        timestamps_df = table.read().select(
            "customer_id", struct(order_by).alias("stored_at")
        )
        stored_df = filter_by_batch_keys(
            timestamps_df, incoming_df, "customer_id"
        ).withColumnRenamed("customer_id", "stored_id")
        is_outdated = (col("customer_id") == col("stored_id")) & (
            struct(order_by) <= col("stored_at")
        )
        updates_df = incoming_df.join(materialize(stored_df), is_outdated, "left_anti")
        upsert_into(
            table, with_derived_columns(updates_df), "customer_id", batch_id=batch_id
        )

    return apply_batches(extracts, table, root, upsert_batch)


def track_segment_changes(extracts: DataFrame, root: str) -> VersionedTable:
    """Track source segment changes, partitioned by year. A late record can add, update or retract later changes.

    The full history is stored append-only. Each batch recomputes the changes for its customers and appends only the
    differences. Years before its earliest record cannot be affected and are left unchanged.
    """
    spark = extracts.sparkSession
    history_table = VersionedTable(
        spark,
        f"{root}/segment_versions",
        build_schema(_SEGMENT_VERSIONS, year=INT),
        ["year"],
    )
    table = CorrectedTable.at(
        spark, f"{root}/changes", build_schema(SEGMENT_CHANGES, year=INT), ["year"]
    )

    def update_segment_changes(batch_df: DataFrame, batch_id: int) -> None:
        staged = history_table.stage(batch_df.withColumn("year", F.year("updated_at")))
        append_batch_once(history_table, staged, batch_id)
        min_year = min((int(year) for (year,) in staged.partitions()), default=math.inf)
        affected_partitions = {
            (year,) for (year,) in table.version().partitions() if int(year) >= min_year
        }

        keys_df = history_table.read_staged(staged).select("customer_id").distinct()
        changes_df = segment_changes(
            materialize(
                filter_by_batch_keys(history_table.read(), keys_df, "customer_id")
            )
        )
        recomputed_df = changes_df.withColumn("year", F.year("changed_at")).filter(
            col("year") >= min_year
        )
        table.correct(
            table.read_for(keys_df, "customer_id", affected_partitions),
            recomputed_df,
            batch_id=batch_id,
        )

    return apply_batches(
        extracts.select(_SEGMENT_VERSIONS.names), table, root, update_segment_changes
    )

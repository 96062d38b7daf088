"""Deduplicate record versions and merge new batches into existing tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, every, lit, max_by, struct, xxhash64

from tillhouse.operators.bloom import bloom_semi_join, bloom_anti_join
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.schemas import require_columns
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import fits_broadcast
from tillhouse.sources.versioned import VersionedTable


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest `order_by` per key (nulls lowest), plus named aggregates over the key's rows.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    latest_df = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_latest"), *agg_exprs
    )
    return latest_df.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns),
        *aggregates,
    )


def upsert(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the batch plus the target rows whose key is not in it, filling missing columns with nulls."""
    return anti_join(target_df, batch_df, key).unionByName(
        batch_df, allowMissingColumns=True
    )


def filter_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the target rows whose key is in the batch. Few unmatched rows are shuffled, regardless of batch size."""
    if not fits_broadcast(batch_df.select(key)):
        target_df = materialize(
            bloom_semi_join(target_df, *_bloom_filter_inputs(target_df, batch_df, key))
        )
    return semi_join(target_df, batch_df, key)


def upsert_into(
    table: VersionedTable, batch_df: DataFrame, key: str, **commit_metadata
) -> VersionedTable:
    """Upsert the batch into the table, replacing all rows with a matching key. The batch is read more than once.

    A scan of the key column finds the partitions with rows to replace. Only those and the partitions receiving rows
    are rewritten, so a row that changes partition leaves no stale copy. Their remaining rows are copied without
    a shuffle. Returns the table with its schema evolved to include any new columns in the batch.
    """
    table = table.widened(batch_df.schema)
    target_df = table.read()
    affected_partitions = None
    if table.partition_by and table.version().writes:
        matched_df = filter_by_batch_keys(
            target_df.select(key, *table.partition_by), batch_df, key
        )
        affected_partitions = table.partitions_of(
            matched_df.unionByName(batch_df, allowMissingColumns=True)
        )
        target_df = target_df.filter(table.lies_in(affected_partitions))
    if fits_broadcast(batch_df.select(key)):
        unchanged_df = anti_join(target_df, batch_df, key)
        upserted_df = batch_df
    else:
        bloom_args = _bloom_filter_inputs(target_df, batch_df, key)
        unchanged_df = bloom_anti_join(target_df, *bloom_args)
        upserted_df = upsert(bloom_semi_join(target_df, *bloom_args), batch_df, key)
    merged_df = unchanged_df.unionByName(
        table.clustered(upserted_df), allowMissingColumns=True
    )
    replace(table, scattered=False).overwrite(
        merged_df, affected_partitions, **commit_metadata
    )
    return table


def find_new_rows(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct batch rows missing from the target, using null-safe equality on all batch columns.

    A Bloom filter built from the batch prefilters the target, so its rows are scanned but few are shuffled. A single
    aggregation then deduplicates the batch and compares it with the remaining target rows.
    """
    row_hash = xxhash64(*batch_df.columns)
    target_df = bloom_semi_join(
        require_columns(target_df, batch_df.schema), row_hash, batch_df.select(row_hash)
    )
    union_df = batch_df.withColumn("_is_new", lit(True)).union(
        target_df.withColumn("_is_new", lit(False))
    )
    return (
        union_df.groupBy(batch_df.columns)
        .agg(every("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _bloom_filter_inputs(
    target_df: DataFrame, batch_df: DataFrame, key: str
) -> tuple[Column, DataFrame]:
    """Return the key hash expression and the batch's hashed keys for building a Bloom filter."""
    key_hash = xxhash64(col(key).cast(target_df.schema[key].dataType))
    return key_hash, batch_df.select(key_hash)

"""Helpers for preserving input columns through joins and drawing bounded training samples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnotnull, struct, xxhash64

from tillhouse.operators.bloom import bloom_semi_join, bloom_anti_join
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.sizing import fits_broadcast


def pack_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct so that `temp_cols` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unpack_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by `pack_rows` and append `result_cols`, replacing columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols),
        *(value.alias(name) for name, value in result_cols.items())
    )


def join_findings(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `rows` to the materialized `findings` on `key` = `text_key`.

    Most documents have no match. When `findings` is too large to broadcast, a Bloom filter selects the candidate rows
    so that only those are shuffled.
    """
    if fits_broadcast(findings):
        return lookup_join(rows, findings, "key", "text_key")
    key_hash = xxhash64("key")
    finding_hashes = findings.select(xxhash64("text_key"))
    candidates = lookup_join(
        bloom_semi_join(rows, key_hash, finding_hashes), findings, "key", "text_key"
    )
    return candidates.unionByName(
        bloom_anti_join(rows, key_hash, finding_hashes), allowMissingColumns=True
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `label`) row per document, dropping nulls, non-binary labels and conflicting labels."""
    valid_labels = labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return mean_labels.filter(col("label").isin(0, 1))


def sample_by_id(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by `doc_id` hash, independent of partitioning and row order. Ids must be unique."""
    return rows.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)

"""Detect hot keys that have too many rows for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

_MAX_KEYS = 100
_SAMPLE_FRACTION = 0.01


def most_frequent_keys(df: DataFrame, key: Column | str, min_rows: int = 0) -> list:
    """Return up to 100 of the most frequent non-null keys with an estimated row count of at least `min_rows`.

    The keys come from a sample, so use them only to decide how to partition work, never to compute results.
    """
    sample_df = df.select(key).toDF("key").sample(_SAMPLE_FRACTION, seed=0).dropna()
    counts_df = (
        sample_df.groupBy("key")
        .count()
        .filter(col("count") >= min_rows * _SAMPLE_FRACTION)
    )
    return [row.key for row in counts_df.orderBy(desc("count")).take(_MAX_KEYS)]

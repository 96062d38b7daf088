"""Skew-aware joins that stay evenly distributed when a few keys account for most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.skew import most_frequent_keys
from tillhouse.sources.sizing import fits_broadcast, get_shuffle_partitions

_TILE_ROWS = 256


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    hot_keys: list | None = None,
) -> DataFrame:
    """Join materialized facts to a dimension with a left, inner, semi or anti join on differently named keys.

    A dimension within the session's broadcast threshold is broadcast, so the facts are not shuffled. Otherwise both
    sides are shuffled: fact rows with a hot or null join key are salted, and the dimension rows for the hot keys
    are replicated for every salt value. Hot keys are detected by sampling unless `hot_keys` is provided; the choice
    of keys does not affect the result.
    """
    condition = col(fact_key) == col(dim_key)
    if fits_broadcast(dim_df):
        return fact_df.join(dim_df, condition, how)
    keys_to_salt = (
        most_frequent_keys(fact_df, fact_key) if hot_keys is None else hot_keys
    )
    salted_df = _add_salt(fact_df, col(fact_key), keys_to_salt)
    replicated_df = _replicate_hot_keys(
        dim_df, col(dim_key), keys_to_salt
    ).withColumnRenamed("_salt", "_copy")
    return salted_df.join(
        replicated_df, condition & (col("_salt") == col("_copy")), how
    ).drop("_salt", "_copy")


def lookup_join_on_columns(
    fact_df: DataFrame, dim_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Perform an inner `lookup_join` on multiple columns that have the same names and types on both sides."""
    if fits_broadcast(dim_df):
        return fact_df.join(dim_df, list(columns))
    key = xxhash64(*columns)
    hot_keys = most_frequent_keys(fact_df, key)
    return (
        _add_salt(fact_df, key, hot_keys)
        .join(_replicate_hot_keys(dim_df, key, hot_keys), [*columns, "_salt"])
        .drop("_salt")
    )


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `keys_df`."""
    return lookup_join(
        df, keys_df.select(col(key).alias("_listed")), key, "_listed", "left_semi"
    )


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is null or does not occur in `keys_df`."""
    return lookup_join(
        df, keys_df.select(col(key).alias("_listed")), key, "_listed", "left_anti"
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, on: list[str], size_col: str
) -> DataFrame:
    """Perform a many-to-many inner join, splitting large key groups into tiles processed by different tasks.

    Both sides must contain `size_col`, the number of left rows with that key. Adaptive query execution cannot
    handle this skew on its own, because it sees a join's input size but not its output size.
    """
    num_tiles = ceil(col(size_col) / _TILE_ROWS)
    tiled_df = left_df.withColumn("_tile", pmod(xxhash64(*left_df.columns), num_tiles))
    replicated_df = right_df.withColumn(
        "_tile", explode(sequence(lit(0), num_tiles - 1))
    )
    keys = [*on, size_col, "_tile"]
    return (
        tiled_df.repartition(get_shuffle_partitions(left_df), *keys)
        .join(replicated_df, keys)
        .drop("_tile")
    )


def _add_salt(fact_df: DataFrame, key: Column, hot_keys: list) -> DataFrame:
    # Unlike a random salt, the partition ID is stable across task retries, so no rows are lost or duplicated.
    salt = spark_partition_id() % get_shuffle_partitions(fact_df)
    return fact_df.withColumn(
        "_salt", when(key.isNull() | key.isin(hot_keys), salt).otherwise(0)
    )


def _replicate_hot_keys(dim_df: DataFrame, key: Column, hot_keys: list) -> DataFrame:
    max_salt = when(key.isin(hot_keys), get_shuffle_partitions(dim_df) - 1).otherwise(0)
    return dim_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))

"""Compute subtotals and grand totals without an unpartitioned window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    posexplode,
    sequence,
    when,
)

from tillhouse.sources.scratch import materialize_with_totals


def with_grand_totals(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Add `all_<column>`, the sum over all rows, for each column in `amount_cols`."""
    materialized_df, totals = materialize_with_totals(
        df, **{name: F.sum(name) for name in amount_cols}
    )
    return materialized_df.withColumns(
        {
            f"all_{name}": lit(total).cast(df.schema[name].dataType)
            for name, total in totals.items()
        }
    )


def rollup(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Mapping[str, Column | str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Compute a SQL ROLLUP with named sums and exact distinct counts. `depth` is the number of grouping dimensions.

    Spark's built-in rollup would shuffle every row once per level and distinct count. Counting each value at its
    first occurrence in a group makes the counts additive, so only small aggregates are replicated per level.
    The counted columns must all have the same type.
    """
    totals_df = df.groupBy(*dimensions).agg(
        *(F.sum(amount).alias(name) for name, amount in sums.items())
    )
    first_occurrences_df = _count_first_occurrences(
        df, dimensions, list(distinct_counts.values())
    )
    levels_df = (
        totals_df.withColumn("_from_depth", lit(0))
        .unionByName(first_occurrences_df, allowMissingColumns=True)
        .withColumn("depth", explode(sequence("_from_depth", lit(len(dimensions)))))
    )
    group_keys = [
        when(col("depth") > index, col(name)).alias(name)
        for index, name in enumerate(dimensions)
    ]
    count_exprs = [
        F.sum(when(col("_column") == index, col("_values")).otherwise(0)).alias(name)
        for index, name in enumerate(distinct_counts)
    ]
    return levels_df.groupBy("depth", *group_keys).agg(
        *(F.sum(name).alias(name) for name in sums), *count_exprs
    )


def _count_first_occurrences(
    df: DataFrame, dimensions: Sequence[str], columns: list[str]
) -> DataFrame:
    """Count, per leaf group and `_column`, the `_values` that are first occurrences at `_from_depth` and deeper.

    Each value's window partition has at most one row per leaf group, regardless of how often the value occurs.
    """
    values_df = df.select(
        *dimensions, posexplode(array(columns)).alias("_column", "_value")
    )
    window = Window.partitionBy("_value", "_column").orderBy(*dimensions)
    changed_depths = [
        when(~lag(name).over(window).eqNullSafe(col(name)), depth)
        for depth, name in enumerate(["_value", *dimensions])
    ]
    return (
        values_df.filter(col("_value").isNotNull())
        .distinct()
        .withColumn("_from_depth", coalesce(*changed_depths))
        .groupBy(*dimensions, "_column", "_from_depth")
        .agg(count("*").alias("_values"))
    )

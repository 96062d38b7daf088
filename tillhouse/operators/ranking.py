"""Exact ranks, running totals and n-tiles over a whole table or groups of any size.

A plain window processes each group in a single task. These operators first partition the rows into ordered ranges of
similar size, using a unique key to split runs of ties. Each task processes its ranges locally, and a summary with one
row per range and group provides the global offsets.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.text import json_literal
from tillhouse.sources.scratch import materialize, materialize_with_totals
from tillhouse.sources.sizing import get_shuffle_partitions

# Ranges are hash-partitioned across tasks, which is balanced only with several ranges per task. The upper limit keeps
# each task's quantile sketch small.
_RANGES_PER_TASK = 8
_MAX_RANGES = 2048


@dataclass(frozen=True)
class Ranking:
    """Materialized `rows`, with the row count and quantiles of the numeric `value` collected during the write."""

    rows: DataFrame
    value: str
    size: int
    cuts: list

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> "Ranking":
        num_ranges = _range_count(df)
        probabilities = expr(
            f"array({', '.join(str(i / num_ranges) for i in range(1, num_ranges))})"
        )
        materialized_df, metrics = materialize_with_totals(
            df,
            size=count("*"),
            cuts=percentile_approx(value_col, probabilities, accuracy=2 * num_ranges),
        )
        return cls(
            materialized_df, value_col, metrics["size"], sorted(metrics["cuts"] or [])
        )

    def with_rank(
        self, output_col: str, key: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add SQL `rank()` ordered by value descending, nulls last, shuffling the rows once.

        A range holds either the values between two quantile boundaries or a single boundary value. In the latter case
        all rows tie, so they can be salted by `key` into one window partition per occurrence of that boundary.
        """
        value = col(self.value)
        bounds = json_literal(self.cuts, f"array<{dict(self.rows.dtypes)[self.value]}>")
        left_index = _bisect_array(bounds, len(self.cuts), lambda bound: bound < value)
        right_index = _bisect_array(
            bounds, len(self.cuts), lambda bound: bound <= value
        )
        num_salts = when(value.isNull(), _range_count(self.rows)).otherwise(
            right_index - left_index
        )
        bucketed_df = self.rows.withColumns(
            {
                "_range": when(value.isNull(), -1).otherwise(left_index + right_index),
                "_piece": pmod(xxhash64(key), greatest(num_salts, lit(1))),
            }
        )

        # Add one offset row per window partition, holding the number of rows its group has in higher ranges.
        window_keys = [*within, "_range", "_piece"]
        higher_ranges = (
            Window.partitionBy("_group")
            .orderBy(desc("_range"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        # The first field is always true. Unlike a constant, it keeps Spark from warning about this small window.
        counts_df = (
            bucketed_df.groupBy(window_keys)
            .count()
            .withColumn("_group", struct(col("count") > 0, *within))
        )
        offsets_df = counts_df.select(
            *window_keys,
            zeroifnull(F.sum("count").over(higher_ranges)).alias("_before"),
        )
        rank_window = Window.partitionBy(window_keys).orderBy(
            isnull("_before"), value.desc()
        )
        ranked_df = bucketed_df.unionByName(
            offsets_df, allowMissingColumns=True
        ).withColumn(
            output_col,
            F.max("_before").over(rank_window) + rank().over(rank_window) - 1,
        )
        return ranked_df.filter(isnull("_before")).select(
            *self.rows.columns, output_col
        )

    def percent_rank(self, rank_col: str) -> Column:
        """Compute SQL `percent_rank()` from a global rank column. The top rank maps to 0."""
        return (col(rank_col) - 1) / max(self.size - 1, 1)


def with_rank(
    df: DataFrame, output_col: str, value_col: str, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add SQL `rank()` by numeric `value_col` descending, nulls last. `key` must be unique within each group."""
    return Ranking.of(df, value_col).with_rank(output_col, key, within)


def with_running_total(
    df: DataFrame, amount_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's `position` in a total order, and the `running_total` and `grand_total` of a non-null amount.

    The ranges are materialized to a scratch table because Spark would sample different boundaries for every action.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumns(
        {"_range": spark_partition_id(), "_group": lit(0)}
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = materialize(
        partitioned_df.repartitionById(
            get_shuffle_partitions(df), "_range"
        ).withColumns(
            {
                "_position": row_number().over(running_window),
                "_total": F.sum(amount_col).over(running_window),
            }
        )
    )
    ranges_df = local_totals_df.groupBy("_group", "_range").agg(
        count("*").alias("size"), F.sum(amount_col).alias("amount")
    )
    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = ranges_df.select(
        "_range",
        zeroifnull(F.sum("size").over(preceding_ranges)).alias("_rows_before"),
        zeroifnull(F.sum("amount").over(preceding_ranges)).alias("_amount_before"),
        F.sum("amount").over(Window.partitionBy("_group")).alias("grand_total"),
    )
    return local_totals_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_rows_before") + col("_position")).alias("position"),
        (col("_amount_before") + col("_total")).alias("running_total"),
        "grand_total",
    )


def ntile_columns(
    df: DataFrame,
    measures: Mapping[str, Column],
    key: str,
    num_tiles: int,
    within: Sequence[str] = (),
) -> dict[str, Column]:
    """Return SQL `ntile(num_tiles)` per named numeric measure: ascending, nulls first, ties broken by unique `key`.

    A single sort over a few columns finds the tile boundaries for all measures. Each row is then compared with
    those boundaries, so the full rows are never shuffled. `df` is read twice and should be materialized;
    `within` must have low cardinality.
    """
    unpivoted_df = df.withColumns(dict(measures)).unpivot(
        [*within, key], list(measures), "_measure", "_value"
    )
    bounds = collect_order_statistics(
        unpivoted_df,
        ["_measure", *within],
        ["_value", key],
        lambda size: _tile_starts(size, num_tiles),
    )
    ntiles = dict.fromkeys(measures, lit(1))
    for bound in bounds:
        name = bound["_measure"]
        at_or_after_bound = is_at_or_after(
            measures[name], col(key), bound["_value"], bound[key]
        )
        ntiles[name] += (is_same_group(bound, within) & at_or_after_bound).cast("int")
    return ntiles


def collect_order_statistics(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    get_positions: Callable[[int], Iterable[int]],
) -> list[Row]:
    """Collect each group's rows at the exact zero-based `get_positions(group size)`. Use only with a few groups."""
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    ranges_df = indexed_df.groupBy("_range", *within).agg(
        F.min("_id").alias("first_id"), count("*").alias("size")
    )

    # IDs increase in sort order and are consecutive within each range.
    id_ranges = defaultdict(list)
    for row in sorted(ranges_df.collect(), key=lambda row: row.first_id):
        id_ranges[tuple(row[name] for name in within)].append(
            range(row.first_id, row.first_id + row.size)
        )
    target_ids = [
        _nth(ranges, index)
        for ranges in id_ranges.values()
        for index in get_positions(sum(map(len, ranges)))
    ]
    return indexed_df.filter(col("_id").isin(target_ids)).select(df.columns).collect()


def is_at_or_after(
    value: Column, key: Column, bound_value: object, bound_key: object
) -> Column:
    """Check whether (value, key) sorts at or after the bound (ascending, nulls first). The result is never null."""
    key_condition = (
        lit(True) if bound_key is None else key.isNotNull() & (key >= bound_key)
    )
    if bound_value is None:
        return value.isNotNull() | key_condition
    return value.isNotNull() & (
        (value > bound_value) | ((value == bound_value) & key_condition)
    )


def is_same_group(row: Row, within: Sequence[str]) -> Column:
    """Check whether the `within` columns match the values in `row`, using null-safe equality."""
    condition = lit(True)
    for name in within:
        condition &= col(name).eqNullSafe(row[name])
    return condition


def _tile_starts(size: int, num_tiles: int) -> list[int]:
    """Return the start index of each tile after the first. Sizes differ by at most one, with larger tiles first."""
    base_size, remainder = divmod(size, num_tiles)
    return [
        tile * base_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, size))
    ]


def _nth(id_ranges: list[range], index: int) -> int:
    for id_range in id_ranges:
        if index < len(id_range):
            return id_range[index]
        index -= len(id_range)
    raise IndexError("position beyond the end of the group")


def _range_count(df: DataFrame) -> int:
    return min(_RANGES_PER_TASK * get_shuffle_partitions(df), _MAX_RANGES)


def _bisect_array(
    sorted_array: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count how many of the first `size` elements satisfy `predicate` by binary search. Matches must form a prefix."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            predicate(get(sorted_array, index + step - 1)), index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in range(size.bit_length(), -1, -1)]), lit(0), advance
    )

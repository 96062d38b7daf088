"""Skew-aware window aggregates over each key's preceding or following rows in time order.

A regular key uses one window partition. A hot key is split into time slices, each its own window partition, and
every slice is seeded with one extra row that aggregates the preceding slices. The result matches a plain window.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_first, struct, when

from tillhouse.functions.dates import seconds_between, timestamp_literal
from tillhouse.operators.skew import most_frequent_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import get_shuffle_partitions

HOT_KEY_ROWS = 10_000

# An aggregate function that can merge its own partial results: F.min, F.max or F.sum.
Aggregate = Callable[[Column | str], Column]
SortDirection = Callable[[str], Column]


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by `key` and ordered by `time`, which must be non-null and unique within each key."""

    key: str
    time: str
    hot_keys: list

    @classmethod
    def of(cls, rows: DataFrame, key: str, time_col: str) -> "Timeline":
        """Build a timeline for `rows`, reusable for any derived DataFrame that retains at least one row per key."""
        return cls(key, time_col, most_frequent_keys(rows, key, HOT_KEY_ROWS))

    def with_earlier(
        self, rows: DataFrame, name: str, agg_func: Aggregate, value: Column
    ) -> DataFrame:
        """Add the aggregate of `value` over the key's earlier rows; null on its first row."""
        return self._with_preceding(rows, name, agg_func, value, asc_nulls_first)

    def with_later(
        self, rows: DataFrame, name: str, agg_func: Aggregate, value: Column
    ) -> DataFrame:
        """Add the aggregate of `value` over the key's later rows; null on its last row."""
        return self._with_preceding(rows, name, agg_func, value, desc_nulls_first)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, a struct of the time and the given columns from the key's previous row."""
        return self.with_earlier(rows, "previous", F.max, struct(self.time, *columns))

    def _with_preceding(
        self,
        rows: DataFrame,
        name: str,
        agg_func: Aggregate,
        value: Column,
        direction: SortDirection,
    ) -> DataFrame:
        def aggregate_preceding(order_by: str, *window_keys: str) -> Column:
            window = Window.partitionBy(*window_keys).orderBy(direction(order_by))
            return agg_func(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if not self.hot_keys:
            return rows.withColumn(name, value).withColumn(
                name, aggregate_preceding(self.time, self.key)
            )

        sliced_df = self._with_slices(materialize(rows)).withColumn(name, value)
        slice_aggs_df = (
            sliced_df.filter(self._is_hot())
            .groupBy(self.key, "_slice")
            .agg(agg_func(name).alias(name))
        )
        # Seed rows have a null time, so they sort first within their slices.
        seed_df = slice_aggs_df.withColumn(
            name, aggregate_preceding("_slice", self.key)
        )
        return (
            sliced_df.unionByName(seed_df, allowMissingColumns=True)
            .withColumn(name, aggregate_preceding(self.time, self.key, "_slice"))
            .filter(col(self.time).isNotNull())
            .drop("_slice")
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the time quantile bucket for rows with a hot key and 0 for all other rows."""
        epoch_df = rows.withColumn(
            "_seconds",
            seconds_between(timestamp_literal(datetime(1970, 1, 1)), col(self.time)),
        )
        num_slices = max(get_shuffle_partitions(rows), 2)
        discretizer = QuantileDiscretizer(
            numBuckets=num_slices,
            relativeError=0.1 / num_slices,
            inputCol="_seconds",
            outputCol="_cut",
        )
        bucketed_df = discretizer.fit(epoch_df.filter(self._is_hot())).transform(
            epoch_df
        )
        return bucketed_df.select(
            *rows.columns,
            when(self._is_hot(), col("_cut").cast("int")).otherwise(0).alias("_slice"),
        )

    def _is_hot(self) -> Column:
        return col(self.key).isin(self.hot_keys)

"""DataFrame size estimates for choosing execution strategies and task counts."""

import math

from pyspark.sql import DataFrame, SparkSession

# Sorting or grouping this many narrow rows takes roughly 100-200 MB of memory.
ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, based on file sizes for stored data. Does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, rows: int, loads: int = 1) -> int:
    """Return a task count that uses every core and gives each task at most `loads * ROWS_PER_TASK` rows.

    Spark sizes partitions by compressed bytes, which are a poor proxy for the memory footprint of narrow rows.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(rows / (loads * ROWS_PER_TASK))
    )

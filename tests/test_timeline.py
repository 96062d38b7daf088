"""Test that Timeline matches native window functions and distributes hot keys across tasks."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from tests.comparison import assert_same_rows, largest_task_share, run_sql
from tests.tables import create_df
from tillhouse.operators import timeline
from tillhouse.operators.timeline import Timeline
from tillhouse.registry import discover_queries
from tillhouse.sqlspec import load_statement


@pytest.mark.parametrize("hot_keys", [[], [7, 8]], ids=["plain", "sliced"])
def test_lag_and_running_aggregates_match_native_windows(spark, hot_keys):
    rng = Random(4)
    timestamps = [
        datetime(2024, 3, 10, 2) + timedelta(microseconds=step**5)
        for step in range(300)
    ] + [datetime.min]
    events = [
        (rng.choice([7, 7, 7, 8, 9, None]), ts, rng.choice([None, None, 1, 5, -2]))
        for ts in timestamps
    ]
    df = create_df(spark, "key int, at timestamp_ntz, value bigint", events)
    value = col("value")
    event_timeline = Timeline("key", "at", hot_keys)

    actual_df = event_timeline.with_previous(df, "value").withColumn(
        "previous", col("previous.value")
    )
    actual_df = event_timeline.with_later(
        event_timeline.with_earlier(actual_df, "before", F.sum, value),
        "after",
        F.min,
        value,
    )

    window = Window.partitionBy("key").orderBy("at")
    expected_columns = {
        "previous": lag(value).over(window),
        "before": F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    }
    assert_same_rows(actual_df, df.withColumns(expected_columns))


def test_hot_key_within_one_second_is_distributed_across_tasks(spark, as_if_large):
    df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 MICROSECOND AS at",
    )
    event_timeline = Timeline.of(df, "key", "at")
    assert event_timeline.hot_keys == [0]
    assert largest_task_share(event_timeline.with_previous(df)) < 0.3


@pytest.mark.parametrize(
    "name", ["customer_history", "customer_field_changes", "ingest_run_audit"]
)
def test_hot_key_splitting_preserves_history_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(timeline, "most_frequent_keys", lambda *_: list(range(20)))
    assert_same_rows(
        discover_queries()[name](spark, awkward_dir),
        run_sql(load_statement(name), awkward_dir),
    )

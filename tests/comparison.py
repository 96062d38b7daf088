"""Helpers for running SQL over a directory of input tables and comparing results regardless of row order."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillhouse.schemas import INPUT_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def get_executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's pushed filters and read schema."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


class JobMetrics(NamedTuple):
    jobs: int
    shuffled_rows: int
    written_rows: int
    most_rows_shuffled_to_a_task: int


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run `action` and return its job, shuffle and output metrics from a temporary Spark event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return JobMetrics(
        sum(event["Event"] == "SparkListenerJobStart" for event in events),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
        max(
            (
                task["Shuffle Read Metrics"]["Total Records Read"]
                for task in task_metrics
            ),
            default=0,
        ),
    )


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target, 1):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j] + 1,
                    prev_costs[j - 1] + (source_char != target_char),
                )
            )
    return costs[-1]

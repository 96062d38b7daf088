"""Test that distributed ranking matches Spark's native single-partition window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, ntile, percent_rank, rank

from tests.comparison import assert_same_rows, largest_task_share, collect_job_metrics
from tests.tables import create_df
from tillhouse.operators.ranking import (
    Ranking,
    ntile_columns,
    collect_order_statistics,
    with_rank,
    with_running_total,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

VALUES = {
    "distinct": list(range(-10_000, 10_000)),
    "long_ties": [None, None, 1, 2, 2, 2, 2, 2, 3],
    "all_equal": [5],
    "all_null": [None],
}


def scores(spark, size, values):
    rng = Random(size)
    keys = [None, *rng.sample(range(-5000, 5000), size - 1)]
    rows = [
        (key, rng.choice(["hot", "hot", "hot", None, "a", "b"]), rng.choice(values))
        for key in keys
    ]
    return create_df(spark, "key bigint, group string, value bigint", rows)


@pytest.mark.parametrize("within", [[], ["group"]], ids=["whole", "grouped"])
@pytest.mark.parametrize("values", VALUES)
def test_rank(spark, values, within):
    df = scores(spark, 403, VALUES[values])
    native_rank = (
        rank().over(Window.partitionBy(*within).orderBy(desc("value"))).cast("bigint")
    )
    assert_same_rows(
        with_rank(df, "place", "value", "key", within),
        df.withColumn("place", native_rank),
    )


@pytest.mark.parametrize("within", [[], ["group"]], ids=["whole", "grouped"])
@pytest.mark.parametrize(
    "size, values",
    [
        (1, "distinct"),
        (3, "long_ties"),
        (13, "all_null"),
        (403, "long_ties"),
        (500, "distinct"),
    ],
)
def test_ntiles(spark, size, values, within):
    df = scores(spark, size, VALUES[values])
    measures = {"rising": col("value"), "falling": -col("value")}
    window = Window.partitionBy(*within)
    native_cols = {
        name: ntile(5).over(window.orderBy(measure, "key"))
        for name, measure in measures.items()
    }
    assert_same_rows(
        df.withColumns(ntile_columns(df, measures, "key", 5, within)),
        df.withColumns(native_cols),
    )


@pytest.mark.parametrize("size", [1, 403])
def test_percent_rank(spark, size):
    df = scores(spark, size, VALUES["long_ties"])
    window = Window.orderBy(desc("value"))
    native_cols = {
        "place": rank().over(window).cast("bigint"),
        "share": percent_rank().over(window),
    }
    ranking = Ranking.of(df, "value")
    actual = ranking.with_rank("place", "key").withColumn(
        "share", ranking.percent_rank("place")
    )
    assert_same_rows(actual, df.withColumns(native_cols))


def test_running_total(spark):
    df = scores(spark, 403, [1, 2, 2, 2, 50])
    order_by = [desc("value"), "key"]
    native_cols = {
        "position": count("*").over(Window.orderBy(order_by)),
        "running_total": F.sum("value").over(Window.orderBy(order_by)),
        "grand_total": F.sum("value").over(Window.partitionBy()),
    }
    assert_same_rows(
        with_running_total(df, "value", order_by), df.withColumns(native_cols)
    )


def test_order_statistics(spark):
    df = spark.range(1000).select((col("id") * 37 % 1000).alias("value"))
    actual = collect_order_statistics(
        df, [], ["value"], lambda size: [0, size // 2, size - 1]
    )
    assert sorted(row.value for row in actual) == [0, 500, 999]


@pytest.mark.parametrize(
    "value", ["1", "int(null)", "id"], ids=["one_tie", "all_null", "distinct"]
)
def test_rank_distributes_rows_across_tasks(spark, value):
    ranked = with_rank(
        spark.range(8000).withColumn("value", expr(value)), "place", "value", "id"
    )
    assert largest_task_share(ranked) < 0.25


def test_rank_shuffles_rows_once(spark):
    ranking = Ranking.of(spark.range(50_000).withColumn("value", F.hash("id")), "value")
    assert (
        collect_job_metrics(
            spark, ranking.with_rank("place", "id").toArrow
        ).shuffled_rows
        < 51_000
    )

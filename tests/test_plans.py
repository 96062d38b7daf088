"""Tests for the physical plans of the queries that matter most at scale."""

import re

import pytest

from tests.comparison import get_executed_plan, collect_job_metrics
from tillhouse.registry import discover_queries
from tillhouse.sources.tables import read_table


def get_query_plan(spark, data_dir, name):
    return get_executed_plan(discover_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("enrich_order_lines", 0),
        ("discount_band_profit", 2),
        ("customer_order_stats", 2),
        ("customer_rolling_spend", 2),
        ("customer_field_changes", 2),
        ("source_lake_reconciliation", 2),
    ],
)
def test_number_of_shuffles(spark, small_dir, name, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_query_plan(spark, small_dir, name),
                re.MULTILINE,
            )
        )
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "rfm_scores",
        "customer_revenue_rank",
        "product_abc_classes",
        "segment_category_mix",
    ],
)
def test_global_rankings_avoid_single_partition_windows_and_cross_joins(
    spark, small_dir, name
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python",
        get_query_plan(spark, small_dir, name),
    )


def test_unused_columns_are_pruned(spark, small_dir):
    read_schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_query_plan(spark, small_dir, "preferred_category"),
        )
    )
    assert read_schemas == {
        "ss_customer_sk:bigint,ss_item_sk:bigint,ss_net_paid:decimal(12,2)",
        "i_item_sk:bigint,i_category:string",
    }


def test_date_filter_is_pushed_down(spark, small_dir):
    assert "GreaterThanOrEqual(ss_sold_date_sk,2415021)" in get_query_plan(
        spark, small_dir, "cohort_retention"
    )


def test_large_product_table_is_not_broadcast(spark, small_dir, as_if_large):
    assert "Broadcast" not in get_query_plan(spark, small_dir, "enrich_order_lines")


def test_lines_are_aggregated_before_joining_large_product_table(
    spark, medium_dir, as_if_large
):
    line_count = read_table(spark, medium_dir, "order_lines").count()
    assert (
        collect_job_metrics(
            spark, discover_queries()["discount_band_profit"](spark, medium_dir).collect
        ).shuffled_rows
        < line_count / 4
    )


@pytest.mark.parametrize(
    "name, most_jobs", [("curate_customer_360", 22), ("curate_product_metrics", 10)]
)
def test_number_of_jobs(spark, small_dir, name, most_jobs):
    assert (
        collect_job_metrics(
            spark, lambda: discover_queries()[name](spark, small_dir)
        ).jobs
        <= most_jobs
    )

"""Tests for curated table publishing, incremental totals and data quality audits."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    NOW,
    generate_edge_case_tables,
    create_df,
    make_order_line,
    write_tables,
)
from tillhouse.operators.gates import QualityGateError
from tillhouse.plans.audit.order_lines import (
    QUARANTINED_LINES,
    validate_and_publish_lines,
)
from tillhouse.plans.audit.revenue import reconcile_revenue
from tillhouse.plans.curate import job
from tillhouse.plans.curate.buyers import compute_category_totals
from tillhouse.plans.curate.changes import TRACKED_FIELDS, diff_snapshots
from tillhouse.plans.curate.incremental import BuyerTotals, ProductTotals
from tillhouse.plans.curate.queries import customer_360_changes
from tillhouse.plans.layers import Lake
from tillhouse.schemas import ORDER_LINES, PROCESSED_CUSTOMERS, PRODUCTS
from tillhouse.sources.tables import read_sales
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sqlspec import load_statement


@pytest.fixture
def shop(spark):
    """Customer 1 has equal spend in two categories, customer 2 has no orders, and the anonymous buyer spends most."""
    customers_df = create_df(
        spark, PROCESSED_CUSTOMERS, [{"c_customer_sk": key} for key in (1, 2)]
    )
    lines_df = create_df(
        spark,
        ORDER_LINES,
        [
            make_order_line(1, 1, "10"),
            make_order_line(1, 2, "10"),
            make_order_line(None, 9, "99"),
        ],
    )
    products_df = create_df(
        spark,
        PRODUCTS,
        [{"i_item_sk": 1, "i_category": "B"}, {"i_item_sk": 2, "i_category": "A"}],
    )
    return customers_df, lines_df, products_df


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def collect_preferences(table):
    df = table.read().select("c_customer_sk", "preferred_category", "revenue_rank")
    return sorted(map(tuple, df.collect()))


def test_tied_categories_duplicate_customer_unless_one_row_each_is_set(shop, lake):
    job.publish_customer_360(*shop, lake.customer_360, NOW)
    assert collect_preferences(lake.customer_360) == [
        (1, "A", 2),
        (1, "B", 2),
        (2, None, None),
    ]
    assert (None,) in lake.customer_360.version().partitions()
    job.publish_customer_360(*shop, lake.customer_360, NOW, one_row_each=True)
    assert collect_preferences(lake.customer_360) == [(1, "A", 2), (2, None, None)]


def test_duplicate_customer_key_blocks_publish(shop, lake):
    customers_df, lines_df, products_df = shop
    with pytest.raises(QualityGateError, match="c_customer_sk"):
        job.publish_customer_360(
            customers_df.union(customers_df),
            lines_df,
            products_df,
            lake.customer_360,
            NOW,
            one_row_each=True,
        )
    assert lake.customer_360.version().number == 0


def test_rerun_overwrites_all_product_metrics(shop, lake):
    _, lines_df, products_df = shop
    job.publish_product_metrics(lines_df, products_df, lake.product_metrics, NOW)
    assert lake.product_metrics.version().partitions() == {("A",), ("B",), (None,)}
    job.publish_product_metrics(
        lines_df.filter("ss_item_sk = 1"), products_df, lake.product_metrics, NOW
    )
    assert [row.i_category for row in lake.product_metrics.read().collect()] == ["B"]


@pytest.mark.parametrize("in_360, in_metrics", [("20.01", "119"), ("20", "118.99")])
def test_reconciliation_fails_on_one_cent_discrepancy(spark, shop, in_360, in_metrics):
    customers_df, lines_df, _ = shop
    customer_360_df = create_df(
        spark, "c_customer_sk bigint, total_spend decimal(38,2)", [(1, Decimal(in_360))]
    )
    product_metrics_df = create_df(
        spark, "total_revenue decimal(38,2)", [(Decimal(in_metrics),)]
    )
    with pytest.raises(QualityGateError, match="does not add up"):
        reconcile_revenue(lines_df, customers_df, customer_360_df, product_metrics_df)


def test_every_line_is_either_clean_or_quarantined(
    spark, awkward_dir, tmp_path, logged
):
    lines_df, products_df = read_sales(spark, awkward_dir)
    clean = VersionedTable(spark, str(tmp_path / "clean"), ORDER_LINES)
    quarantine = VersionedTable(spark, str(tmp_path / "quarantine"), QUARANTINED_LINES)
    result = validate_and_publish_lines(lines_df, products_df, clean, quarantine)
    assert_same_rows(clean.read().union(quarantine.read().drop("reasons")), lines_df)
    assert (
        result.clean_rows + result.quarantined_rows == lines_df.count()
        and not result.passed
    )
    assert f"{result}; retention gate passed: False" in logged.messages


def test_merge_load_is_idempotent_across_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    totals = ProductTotals(spark, str(tmp_path))
    second_load_df = create_df(
        spark,
        ORDER_LINES,
        [
            make_order_line(1, None, "4"),
            make_order_line(2, None, "6"),
            make_order_line(None, None, "8"),
        ],
    )
    assert totals.merge_load(
        "first", create_df(spark, ORDER_LINES, [make_order_line(1, None, "2")])
    )

    original_publish = VersionedTable.publish

    def fail_on_totals_publish(table, *args, **kwargs):
        if "loads" in kwargs:
            raise OSError("stopped")
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "publish", fail_on_totals_publish)
        totals.merge_load("second", second_load_df)
    assert totals.merge_load(
        "third", create_df(spark, ORDER_LINES, [make_order_line(2, None, "10")])
    )
    assert [totals.merge_load("second", second_load_df) for _ in range(2)] == [
        True,
        False,
    ]
    result_df = totals.read().select(
        "total_sales", "total_revenue", "avg_selling_price", "unique_customers"
    )
    assert list(map(tuple, result_df.collect())) == [(5, 30, 6.0, 2)]


def test_buyer_totals_match_full_recompute_after_append_and_compaction(
    spark, awkward_dir, tmp_path
):
    lines_df, products_df = read_sales(spark, awkward_dir)
    totals = BuyerTotals(spark, str(tmp_path), fold_every=2)
    merged = [
        totals.merge_load(
            f"load {n}", lines_df.filter(f"month(processed_at) % 3 = {n}"), products_df
        )
        for n in "0112"
    ]
    assert (
        merged == [True, True, False, True] and len(totals.table.version().writes) == 2
    )
    assert_same_rows(totals.read(), compute_category_totals(lines_df, products_df))


def test_buyer_totals_reflect_product_cost_and_category_changes(
    spark, awkward_dir, tmp_path, as_if_large
):
    lines_df, products_df = read_sales(spark, awkward_dir)
    old_category = when(col("i_item_sk") % 4 == 0, "Elsewhere").otherwise(
        col("i_category")
    )
    old_cost = when(col("i_item_sk") % 4 == 1, col("i_margin")).otherwise(
        col("i_wholesale_cost")
    )
    old_products_df = products_df.filter("i_item_sk % 7 != 2").withColumns(
        {"i_category": old_category, "i_wholesale_cost": old_cost}
    )
    totals = BuyerTotals(spark, str(tmp_path))
    totals.merge_load(
        "history", lines_df.filter("month(processed_at) > 1"), old_products_df
    )
    totals.merge_load(
        "tonight", lines_df.filter("month(processed_at) = 1"), products_df
    )
    assert_same_rows(totals.read(), compute_category_totals(lines_df, products_df))


def test_snapshot_diff_lists_changed_fields(spark):
    def create_snapshot(*rows):
        return create_df(
            spark, "c_customer_sk bigint, email string, segment string", list(rows)
        )

    before_df = create_snapshot(
        (1, None, "lost"),
        (2, "b", "lost"),
        (2, "b", "lost"),
        (3, None, None),
        (None, "x", None),
    )
    after_df = create_snapshot(
        (1, None, "lost"), (2, None, "at_risk"), (4, None, "lost"), (None, "y", None)
    )
    assert sorted(
        map(tuple, diff_snapshots(before_df, after_df, ["email", "segment"]).collect())
    ) == [
        (2, "changed", "email,segment", None, "at_risk"),
        (3, "removed", "", None, None),
        (4, "added", "segment", None, "lost"),
    ]


def test_customer_360_changes_match_diff_of_previous_and_current_snapshots(
    spark, awkward_dir, tmp_path
):
    since = datetime(2024, 10, 1)
    tables = generate_edge_case_tables(seed=1)
    previous_dir = write_tables(
        tmp_path,
        products=tables["products"],
        order_lines=[
            row for row in tables["order_lines"] if row["processed_at"] <= since
        ],
        raw_customers=[
            row
            for row in tables["raw_customers"]
            if row["month"] in ("12", "1", "01", "9")
        ],
    )

    def get_tracked_values(arrow_table):
        return {
            row["c_customer_sk"]: [row[name] for name in TRACKED_FIELDS]
            for row in arrow_table.to_pylist()
        }

    previous, current = (
        get_tracked_values(run_sql(load_statement("customer_360_current"), data_dir))
        for data_dir in (previous_dir, awkward_dir)
    )
    changes = get_tracked_values(
        customer_360_changes(spark, awkward_dir, since).toArrow()
    )
    assert changes and changes == {
        key: values for key, values in current.items() if previous.get(key) != values
    }

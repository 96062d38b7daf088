"""Tests for star schema keys, the masked customer release and order line compaction."""

import hmac
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import broadcast, col, lit

from tests.comparison import (
    assert_same_rows,
    get_executed_plan,
    largest_task_share,
    run_sql,
    collect_job_metrics,
)
from tests.tables import NOW, make_customer, create_df, make_order_line
from tillhouse.operators.gates import QualityGateError
from tillhouse.plans.marts import compaction, queries, release, star
from tillhouse.schemas import CUSTOMER_360, CUSTOMER_EXTRACTS, ORDER_LINES, PRODUCTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sqlspec import load_statement

# Dummy secret, used only in tests.
SECRET = b"not a real secret"


def test_star_schema_has_stable_keys_and_unknown_members_and_rejects_orphan_keys(
    spark, tmp_path, monkeypatch
):
    versions = [
        make_customer(1, day, country=day, extracted_at=NOW)
        for day in ("2024-01-03T09:00", "2024-01-03T23:00")
    ]
    inputs = (
        create_df(
            spark,
            ORDER_LINES,
            [
                make_order_line(1, 9),
                make_order_line(1, 0, day="2024-01-03"),
                make_order_line(None, 5, day="1899-01-01"),
            ],
        ),
        create_df(spark, PRODUCTS, [{"i_item_sk": 9}, {"i_item_sk": 0}]),
        create_df(spark, CUSTOMER_EXTRACTS, versions),
    )
    sales = star.SalesStarSchema(spark, str(tmp_path))
    sales.publish(*(df.repartition(3) for df in inputs))
    expected_keys = [(0, 0, 0), (2460311, 2, 0), (2460313, 1, 2)]
    assert sorted(row[:3] for row in sales.fact.read().collect()) == expected_keys
    assert [table.read().count() for table in sales.dimensions] == [4, 3, 3]
    assert sales.fact.version().partitions() == {("2024-01-01",), (None,)}

    monkeypatch.setattr(star, "_with_unknown", lambda dimension_df: dimension_df)
    with pytest.raises(QualityGateError, match="its dimension lacks"):
        sales.publish(*inputs)
    assert sales.read_joined().count() == 3


@pytest.mark.parametrize(
    "ticket", ["id div 4", "bigint(1)"], ids=["many_tickets", "one_giant_ticket"]
)
def test_star_schema_shuffles_order_lines_once_per_write_and_read(
    spark, tmp_path, as_if_large, ticket
):
    keys_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id % 200 AS ss_item_sk", f"{ticket} AS ss_ticket_number"
    )
    lines_df = materialize(
        keys_df.crossJoin(
            broadcast(
                create_df(spark, ORDER_LINES, [make_order_line(1)]).drop(
                    *keys_df.columns
                )
            )
        )
    )
    products_df = create_df(
        spark,
        PRODUCTS,
        [{"i_item_sk": key, "i_category": "Toys"} for key in range(150)],
    )
    versions = [
        make_customer(1, day, country=day, extracted_at=NOW)
        for day in ("2023-12-01", "2024-01-02")
    ]
    sales = star.SalesStarSchema(spark, str(tmp_path))
    actual = []
    write_metrics = collect_job_metrics(
        spark,
        lambda: sales.publish(
            lines_df, products_df, create_df(spark, CUSTOMER_EXTRACTS, versions)
        ),
    )
    totals_df = (
        sales.read_joined().groupBy("sale_date", "country", "i_category").count()
    )
    read_metrics = collect_job_metrics(
        spark, lambda: actual.extend(map(tuple, totals_df.collect()))
    )
    day = date(2024, 1, 1)
    assert set(actual) == {
        (day, "2023-12-01", "Toys", 30_000),
        (day, "2023-12-01", None, 10_000),
    }
    assert max(write_metrics.shuffled_rows, read_metrics.shuffled_rows) < 1.75 * 40_000
    assert (
        largest_task_share(sales.read_joined())
        < 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("secret", [b"", SECRET, SECRET * 9])
def test_pseudonym_matches_hmac_without_leaking_secret_in_query_plan(spark, secret):
    pseudonym_df = spark.range(-5, -4).select(
        release.pseudonym(spark, col("id"), secret)
    )
    assert pseudonym_df.first()[0] == hmac.digest(secret, b"-5", "sha256").hex()
    assert "3636" not in get_executed_plan(pseudonym_df).partition("sha2")[2].replace(
        "#3636", ""
    )


@pytest.mark.parametrize(("strays", "both", "withheld"), [(9, 0, 9), (10, 10, 0)])
def test_release_suppresses_country_then_age_then_rows_for_small_groups(
    spark, tmp_path, logged, strays, both, withheld
):
    quasi_identifiers = (
        [("A", 31)] * 10
        + [("B", 35)] * 9
        + [(None, 39)]
        + [("A", 40 + 10 * i) for i in range(strays)]
    )
    rows = [
        {"c_customer_sk": key, "c_birth_country": country, "c_age": age}
        for key, (country, age) in enumerate(quasi_identifiers)
    ]
    target = VersionedTable(spark, str(tmp_path), release.RELEASE)
    counts = release.publish_release(
        create_df(spark, CUSTOMER_360, rows), target, SECRET
    )
    assert counts == Counter(none=10, country=10, both=both, withheld=withheld)
    group_sizes = Counter(row[1:4] for row in target.read().collect())
    assert group_sizes == Counter(
        {("A", 30, "none"): 10, (None, 30, "country"): 10, (None, None, "both"): both}
    )
    assert f"{10 + both} customers masked and {withheld} withheld" in logged.messages


def test_release_violating_k_anonymity_is_not_published(spark, tmp_path, monkeypatch):
    original_masks = release._masks
    target = VersionedTable(spark, str(tmp_path), release.RELEASE)
    monkeypatch.setattr(
        release, "_masks", lambda customers_df, _: original_masks(customers_df, 1)
    )
    with pytest.raises(QualityGateError, match="fewer than 10"):
        release.publish_release(
            create_df(spark, CUSTOMER_360, [{"c_customer_sk": 1}]), target, SECRET
        )
    assert target.version().number == 0


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_release_matches_reference_sql(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    released = queries.masked_customer_release(spark, data_dir).toArrow()
    assert len(released["pseudonym"].drop_null().unique()) == len(released)
    assert_same_rows(
        released.drop_columns("pseudonym"),
        run_sql(load_statement("masked_customers"), data_dir),
    )


def test_compaction_writes_one_file_per_month_and_removes_small_files(
    spark, awkward_dir, logged
):
    monthly_stats_df = queries.compact_order_lines(spark, awkward_dir)
    expected = run_sql(load_statement("lines_per_sale_month"), awkward_dir)
    assert_same_rows(monthly_stats_df.select(expected.column_names), expected)
    assert monthly_stats_df.filter(
        "file_count != 1 OR largest_file_rows != row_count"
    ).isEmpty()
    root = Path(
        urlparse(monthly_stats_df.inputFiles()[0]).path.partition("/compacted/")[0]
    )
    assert len(list(root.rglob("*.parquet"))) == len(expected)
    assert f"files into {len(expected)}" in logged.text


def test_compaction_rewrites_only_changed_partitions_and_tolerates_failures(
    spark, tmp_path, monkeypatch
):
    store = compaction.OrderLineStore(spark, str(tmp_path))
    original_publish = VersionedTable.publish
    store.land(
        create_df(
            spark,
            ORDER_LINES,
            [make_order_line(1)] * 250 + [make_order_line(2, day="2024-02-01")],
        )
    )
    assert store.compact(rows_per_file=100).files_after == 4
    file_row_counts = (
        store.compacted.read().groupBy("_metadata.file_path").count().collect()
    )
    assert sorted(row_count for _, row_count in file_row_counts) == [1, 83, 83, 84]
    january_files = set(store.compacted.read([("2024-01-01",)]).inputFiles())
    assert store.compact().files_before == 4 and store.compacted.version().number == 1

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped")

    late_lines_df = create_df(
        spark, ORDER_LINES, [make_order_line(3, day="2024-02-09")]
    )
    store.land(late_lines_df)
    with monkeypatch.context() as patch, pytest.raises(QualityGateError):
        patch.setattr(
            compaction,
            "_in_files",
            lambda lines_df, *_: lines_df.withColumn("ss_quantity", lit(2)),
        )
        store.compact()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "publish", publish_then_fail)
        store.compact()
    store.land(late_lines_df)
    assert dict(store.read().groupBy("sale_month").count().collect()) == {
        date(2024, 1, 1): 250,
        date(2024, 2, 1): 3,
    }
    assert january_files < set(store.read().inputFiles())

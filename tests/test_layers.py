"""Tests for the nightly pipeline run."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.dataset as ds
import pytest

from tests.tables import NOW, make_customer, make_order_line, write_tables
from tillhouse.operators.gates import QualityGateError
from tillhouse.plans.conform import job as conform_job
from tillhouse.plans.conform.customers import conform
from tillhouse.plans.layers import Inputs, Lake


def test_missing_parameters_are_rejected(spark, small_dir, tmp_path):
    inputs = Inputs.in_folder(small_dir)
    with pytest.raises(ValueError, match="products"):
        replace(inputs, products="")
    with pytest.raises(ValueError, match="lake"):
        Lake(spark, "")
    with pytest.raises(ValueError, match="start time"):
        Lake(spark, str(tmp_path)).run(inputs, None)


def test_run_stops_on_quality_gate_failure_and_resumes_from_failed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    inputs = Inputs.in_folder(small_dir)
    lake = Lake(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(QualityGateError):
        patch.setattr(
            conform_job,
            "conform",
            lambda df, run_time: conform(df.filter("col0 > 100"), run_time),
        )
        lake.run(inputs, NOW)
    assert lake.customer_360.version().number == 0
    assert list(lake.run(inputs, NOW)) == ["conform", "curate"]
    assert lake.run(inputs, NOW) == {}
    assert list(lake.run(inputs, NOW + timedelta(days=1))) == ["ingest", "curate"]


def test_plain_parquet_readers_see_current_snapshot_after_each_run(
    spark, tmp_path, logged
):
    def make_raw_customers(*keys):
        return [{"col0": key, "year": "2024", "month": "1"} for key in keys]

    def read_as_plain_parquet(table_dir, *columns):
        path = tmp_path / "lake" / table_dir
        rows = sorted(
            map(tuple, spark.read.parquet(str(path)).select(*columns).collect())
        )
        assert ds.dataset(path).count_rows() == len(rows)
        return rows

    lake = Lake(spark, str(tmp_path / "lake"))
    tomorrow = NOW + timedelta(days=1)
    first_input_dir = write_tables(
        tmp_path / "first",
        source_customers=[
            make_customer(1, "2024-01-05"),
            make_customer(2, "2024-06-01"),
        ],
        raw_customers=make_raw_customers(1),
        order_lines=[make_order_line(1, paid="3")],
        products=[{"i_item_sk": 1, "i_category": "Toys"}],
    )
    lake.run(Inputs.in_folder(first_input_dir), NOW)
    assert read_as_plain_parquet("cdc/customers", "customer_id", "year") == [
        (1, 2024),
        (2, 2024),
    ]
    assert read_as_plain_parquet(
        "curated/product_metrics", "i_category", "total_revenue"
    ) == [("Toys", 3)]

    second_input_dir = write_tables(
        tmp_path / "second",
        source_customers=[
            make_customer(1, "2025-01-01T12:00"),
            make_customer(2, "2024-06-01"),
        ],
        raw_customers=make_raw_customers(1, 2),
        order_lines=[make_order_line(1, paid="3"), make_order_line(2, paid="4")],
        products=[{"i_item_sk": 1, "i_category": "A/B"}],
    )
    assert sorted(
        map(
            tuple,
            lake.run_and_count(Inputs.in_folder(second_input_dir), tomorrow).collect(),
        )
    ) == [
        ("customer_360", 1, None, 2, 2, 7),
        ("ingested_customers", 2, 1, 2, 2, 0),
        ("processed_customers", 1, None, 2, 2, 0),
        ("product_metrics", 1, None, 1, 1, 7),
    ]
    assert read_as_plain_parquet("cdc/customers", "customer_id", "year") == [
        (1, 2025),
        (2, 2024),
    ]
    assert read_as_plain_parquet("processed/customers", "c_customer_sk", "month") == [
        (1, 1),
        (2, 1),
    ]
    assert read_as_plain_parquet(
        "curated/customer_360", "c_customer_sk", "total_spend"
    ) == [(1, 3), (2, 4)]
    assert read_as_plain_parquet(
        "curated/product_metrics", "i_category", "total_revenue"
    ) == [("A/B", 7)]
    assert "curated 2 customer rows with 1 products" in logged.messages
    assert "delivery ('2024', '1'): 2 raw rows, 2 written" in logged.messages

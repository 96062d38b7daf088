"""Tests for ingestion across multiple runs: watermarks, failures, restarts and table maintenance."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, isnull, lit

from tests.comparison import assert_same_rows
from tillhouse.operators.gates import QualityGateError
from tillhouse.plans.ingest import purge, upkeep
from tillhouse.plans.layers import Lake
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import VersionedTable, is_published

HOUR = timedelta(hours=1)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def stored(table, *columns):
    return sorted(map(tuple, table.read().select("customer_id", *columns).collect()))


def get_run_outcomes(lake):
    return [
        (row.status, row.records_processed)
        for row in lake.control.records().orderBy("run_id").collect()
    ]


def raise_storage_error(*_args, **_kwargs):
    raise OSError("storage went away")


@pytest.fixture
def customer_data(spark, awkward_dir):
    tables = {
        name: read_table(spark, awkward_dir, name)
        for name in purge.CustomerTables.__dataclass_fields__
    }
    return read_table(spark, awkward_dir, "source_customers"), purge.CustomerTables(
        **tables
    )


def test_purge_removes_profiles_and_anonymizes_order_lines(
    spark, customer_data, tmp_path
):
    source_df, tables = customer_data
    deleted_ids = [
        row.customer_id
        for row in purge.purge_customers(source_df, tables, str(tmp_path)).collect()
    ]
    assert deleted_ids
    key_cols = {
        "lake_customers": "customer_id",
        "customer_extracts": "customer_id",
        "raw_customers": "col0",
    }
    for name, key_col in key_cols.items():
        retained_df = getattr(tables, name).filter(
            isnull(key_col) | ~col(key_col).isin(deleted_ids)
        )
        assert_same_rows(
            VersionedTable.open(spark, f"{tmp_path}/{name}").read(), retained_df
        )
    affected_df = tables.order_lines.filter(col("ss_customer_sk").isin(deleted_ids))
    anonymized_df = affected_df.withColumns(
        {"ss_customer_sk": lit(None), "has_missing_customer": lit(True)}
    )
    expected_df = tables.order_lines.exceptAll(affected_df).union(anonymized_df)
    assert_same_rows(
        VersionedTable.open(spark, f"{tmp_path}/order_lines").read(), expected_df
    )


def test_incomplete_purge_is_not_published(spark, customer_data, tmp_path, monkeypatch):
    monkeypatch.setattr(purge, "_without", lambda tables, deleted: tables)
    with pytest.raises(QualityGateError):
        purge.purge_customers(*customer_data, str(tmp_path))
    assert not is_published(spark, f"{tmp_path}/lake_customers")

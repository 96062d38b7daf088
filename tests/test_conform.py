"""Tests for conforming deliveries: values, quality gates, backfills and text file loading. All data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, get_executed_plan
from tests.tables import NOW, create_df
from tillhouse.operators.gates import QualityGateError
from tillhouse.plans.conform import files, job
from tillhouse.plans.conform.customers import conform
from tillhouse.schemas import CUSTOMER_FILE_LINES, RAW_CUSTOMERS, SchemaError
from tillhouse.sources.catalog import generate_unique_name
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import VersionedTable


@pytest.fixture
def target(spark, tmp_path):
    return job.processed_customers(spark, str(tmp_path / "processed"))


def create_raw_customers_df(spark, keys_by_month):
    rows = [
        {"col0": key, "year": "2024", "month": month}
        for month, keys in keys_by_month.items()
        for key in keys
    ]
    return create_df(spark, RAW_CUSTOMERS, rows)


def count_rows_by_month(table):
    return dict(table.read().groupBy("month").count().collect())


def test_conform_renames_cleans_and_derives_columns(spark):
    fields = {
        "col8": "Ann",
        "col9": "Lee ",
        "col11": "1",
        "col12": "03",
        "col13": "2000",
        "col15": "ann_lee",
    }
    raw_df = create_df(
        spark,
        RAW_CUSTOMERS,
        [fields | {"col14": "CÔTE D'OR-EST", "col16": "  Ann@Mail.Example "}],
    )
    row = conform(raw_df, datetime(2024, 2, 24)).first().asDict()
    assert "c_login" not in row
    assert (row["c_full_name"], row["c_birth_country"]) == ("Ann Lee ", "Côte D'or-est")
    assert (row["c_email_address"], row["has_missing_email"]) == (
        "ann@mail.example",
        False,
    )
    assert (row["c_birth_date"], row["c_age"]) == (date(2000, 3, 1), 24)


@pytest.mark.parametrize(
    "day, age", [("2024-02-29", 23), ("2024-03-01", 24), ("2000-02-29", -1)]
)
def test_exact_age_increments_on_birthday(spark, day, age):
    raw_df = create_df(
        spark, RAW_CUSTOMERS, [{"col11": "1", "col12": "3", "col13": "2000"}]
    )
    assert (
        conform(raw_df, datetime.fromisoformat(day), exact_age=True).first().c_age
        == age
    )


def test_missing_or_mistyped_column_raises_schema_error(spark):
    raw_df = create_raw_customers_df(spark, {"1": [1]})
    with pytest.raises(SchemaError, match="col15 should be string but is missing"):
        conform(raw_df.drop("col15"), NOW)
    with pytest.raises(SchemaError, match="col0 should be bigint but is string"):
        conform(raw_df.withColumn("col0", col("col0").cast("string")), NOW)


def test_conform_reads_and_overwrites_only_the_delivery_partition(
    spark, target, tmp_path
):
    table_name = generate_unique_name("raw")
    create_raw_customers_df(spark, {"1": [1, 2], "2": [3]}).write.saveAsTable(
        table_name, partitionBy=["year", "month"]
    )
    for month in ("1", "2", "1"):
        counts = job.run_conform(table_name, target, "2024", month, NOW)
    assert (counts.raw_rows, counts.written_rows) == (2, 2)
    assert count_rows_by_month(target) == {"1": 2, "2": 1}
    plan = get_executed_plan(
        spark.table(table_name).filter(job.build_delivery_filter([("2024", "2")]))
    )
    assert "month" in next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )


def test_failed_quality_gate_leaves_published_rows_unchanged(
    spark, target, monkeypatch
):
    raw_df = create_raw_customers_df(spark, {"1": range(100)})
    job.publish_deliveries(raw_df, target, [("2024", "1")], NOW)
    with pytest.raises(QualityGateError, match="no rows"):
        job.publish_deliveries(
            create_raw_customers_df(spark, {}), target, [("2024", "1")], NOW
        )
    monkeypatch.setattr(
        job, "conform", lambda df, run_time: conform(df.filter("col0 < 94"), run_time)
    )
    with pytest.raises(QualityGateError, match="94 of 100"):
        job.publish_deliveries(raw_df, target, [("2024", "1")], NOW)
    assert count_rows_by_month(target) == {"1": 100}


def test_backfill_resumes_from_unpublished_deliveries(spark, target):
    raw_df = create_raw_customers_df(spark, {"10": [1], "9": [2, 2], "11": [None]})
    runs = [job.run_backfill(raw_df, target, NOW, at_most=2) for _ in range(3)]
    assert [[counts.delivery[1] for counts in run] for run in runs] == [
        ["9", "10"],
        ["11"],
        [],
    ]
    assert count_rows_by_month(target) == {"9": 2, "10": 1, "11": 1}


def test_backfill_reprocesses_month_with_late_arriving_rows(spark, target):
    job.run_backfill(create_raw_customers_df(spark, {"1": [1], "2": [2]}), target, NOW)
    (reprocessed,) = job.run_backfill(
        create_raw_customers_df(spark, {"1": [1, 3], "2": [2]}), target, NOW
    )
    assert reprocessed.delivery == ("2024", "1") and count_rows_by_month(target) == {
        "1": 2,
        "2": 1,
    }


def test_only_passing_deliveries_are_published(spark, target, tmp_path):
    raw_df = create_raw_customers_df(
        spark, {"1": [None, *range(19)], "2": [None, *range(18)], "3": [None]}
    )
    quarantine = job.get_rejected_customers_table(spark, str(tmp_path / "rejected"))
    for _ in range(2):
        report_df = job.publish_passing_deliveries(raw_df, target, quarantine, NOW)
    assert dict(report_df.select("month", "published").collect()) == {
        "1": True,
        "2": False,
        "3": False,
    }
    assert count_rows_by_month(target) == {"1": 19}
    assert count_rows_by_month(quarantine) == {"1": 1, "2": 1, "3": 1}


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    reasons = {
        None: "empty_line",
        "": "empty_line",
        "1|2": "wrong_field_count",
        "||x" + "|" * 15: "bad_integer_in_col2",
    }
    lines_df = create_df(
        spark, CUSTOMER_FILE_LINES, [{"line": text} for text in [*reasons, "|" * 17]]
    )
    assert dict(
        files.parse_lines(lines_df).select("line", "reason").collect()
    ) == reasons | {"|" * 17: None}


def test_overlapping_batches_load_or_quarantine_each_line_exactly_once(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "customer_file_lines")
    table_name = generate_unique_name("raw")
    quarantine = VersionedTable(
        spark, str(tmp_path / "quarantine"), files.QUARANTINED_LINES
    )
    for batch_df in (lines_df.filter("line_id < 50"), lines_df):
        files.load_lines(batch_df, table_name, str(tmp_path / "raw"), quarantine)
    assert (
        spark.table(table_name).count() + quarantine.read().count() == lines_df.count()
    )
    assert_same_rows(
        quarantine.read().drop("reason"),
        lines_df.join(spark.table(table_name), "line_id", "left_anti"),
    )
    assert [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ] == ["year", "month"]

"""End-to-end CLI tests, from argument parsing to published tables. All rows are synthetic."""

from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.tables import NOW, make_customer, create_df, make_order_line, write_tables
from tillhouse import cli
from tillhouse.plans.layers import Lake
from tillhouse.registry import discover_queries
from tillhouse.schemas import (
    CUSTOMER_360,
    CUSTOMER_PROFILE,
    ORDER_LINES,
    PROCESSED_CUSTOMERS,
)
from tillhouse.sources.catalog import registered, generate_unique_name
from tillhouse.sources.tables import table_path
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sqlspec import load_statement


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def command(spark):
    def run_command(*argv):
        args = cli.build_parser().parse_args(list(map(str, argv)))
        args.action(spark, args)

    return run_command


@pytest.fixture
def job(command, tmp_path):
    def run_job(*argv, at="2025-01-01T03:00:00+01:00"):
        command(*argv, "--lake", tmp_path / "lake", "--started-at", at)

    return run_job


def build_path_args(data_dir, *table_names):
    return [
        f"--{name.replace('_', '-')}={table_path(data_dir, name)}"
        for name in table_names
    ]


def read_published_rows(spark, table_root, *columns):
    return sorted(
        map(
            tuple,
            VersionedTable.open(spark, str(table_root))
            .read()
            .select(*columns)
            .collect(),
        )
    )


def test_individual_commands_build_full_lake(spark, small_dir, job, lake):
    job("adopt", *build_path_args(small_dir, "lake_customers", "ingest_runs"))
    job("ingest", "--source", table_path(small_dir, "source_customers"))
    with registered(spark, table_path(small_dir, "raw_customers")) as raw_table:
        job("conform", "--table", raw_table, "--delivery", "2024", "1")
        job("conform", "--table", raw_table)
    job("curate", *build_path_args(small_dir, "order_lines", "products"))
    assert lake.control.watermark() == NOW
    assert_same_rows(
        lake.inventory(), run_sql(load_statement("published_partitions"), small_dir)
    )


def test_sync_repair_restore_and_purge_after_ingest(spark, job, lake, tmp_path):
    previous_dir = write_tables(
        tmp_path / "earlier",
        source_customers=[make_customer(key, "2024-01-01") for key in (1, 2)],
    )
    current_dir = write_tables(
        tmp_path / "now",
        source_customers=[make_customer(1, "2024-02-01")],
        order_lines=[make_order_line(2)],
    )
    source_args = ["--source", table_path(current_dir, "source_customers")]
    job(
        "ingest",
        "--source",
        table_path(previous_dir, "source_customers"),
        at="2024-01-02",
    )
    job("ingest", *source_args, at="2024-02-02")
    job("sync", *source_args)
    job("repair")
    assert read_published_rows(
        spark, lake.ingested_customers.root, "customer_id", "is_deleted"
    ) == [(1, False), (2, True)]

    job("restore", "--as-of", "2024-01-15", "--output", tmp_path / "restored")
    assert read_published_rows(
        spark, tmp_path / "restored", "customer_id", "month"
    ) == [(1, "1"), (2, "1")]

    job(
        "purge",
        *source_args,
        *build_path_args(current_dir, "raw_customers", "order_lines"),
        "--output",
        tmp_path / "purged",
    )
    assert read_published_rows(
        spark, tmp_path / "purged/customer_extracts", "customer_id"
    ) == [(1,), (1,)]
    assert read_published_rows(
        spark, tmp_path / "purged/order_lines", "ss_customer_sk"
    ) == [(None,)]


def test_loaded_lines_can_be_conformed_and_read_through_a_view(
    spark, command, job, lake, tmp_path, capsys
):
    born_on_january_2 = "5" + "|" * 11 + "2|1|2000" + "|" * 4
    rows = [{"line_id": 1, "line": born_on_january_2, "year": "2024", "month": "1"}]
    data_dir = write_tables(tmp_path / "input", customer_file_lines=rows)
    raw_table = generate_unique_name("raw")
    view = generate_unique_name("customers")
    job("load", *build_path_args(data_dir, "customer_file_lines"), "--table", raw_table)
    job("conform", "--table", raw_table)
    job("conform", "--table", raw_table, "--delivery", "2024", "1", "--exact-age")
    command("expose", "--root", lake.processed_customers.root, "--view", view)
    assert spark.sql(f"SELECT c_customer_sk, c_age FROM {view}").collect() == [(5, 24)]
    command("unused", "--root", lake.processed_customers.root)
    superseded_df = spark.read.parquet(
        *capsys.readouterr().out.splitlines(), recursiveFileLookup=True
    )
    # The superseded row appears twice: once for the versioned table and once for its plain Parquet copy.
    assert [row.c_age for row in superseded_df.collect()] == [25, 25]


def test_curate_applies_options(spark, job, lake, tmp_path):
    order_lines = [
        make_order_line(1, day="2024-01-01"),
        make_order_line(2, day="2024-06-01"),
        make_order_line(None, paid="99", day="2023-01-01"),
    ]
    data_dir = write_tables(tmp_path / "input", order_lines=order_lines)
    profiles_path = str(tmp_path / "profiles")
    create_df(
        spark, CUSTOMER_PROFILE, [{"c_customer_sk": key} for key in (1, 2)]
    ).write.parquet(profiles_path)
    options = [
        "--customers",
        profiles_path,
        "--recent-is-best",
        "--without-anonymous",
        "--one-row-each",
    ]
    job("curate", *build_path_args(data_dir, "order_lines", "products"), *options)
    scores = read_published_rows(
        spark, lake.customer_360.root, "c_customer_sk", "r_score", "revenue_rank"
    )
    assert scores == [(1, 1, 1), (2, 2, 1)]
    assert read_published_rows(spark, lake.product_metrics.root, "total_revenue") == [
        (101,)
    ]


def test_nightly_loads_refresh_curated_tables_and_report_changes(
    spark, command, job, lake, tmp_path
):
    lake.processed_customers.append(
        create_df(
            spark, PROCESSED_CUSTOMERS, [{"c_customer_sk": key} for key in (1, 2)]
        )
    )
    nightly_loads = {
        "monday": [make_order_line(1, paid="3")],
        "tuesday": [make_order_line(2, paid="4", day="2023-01-01")],
    }
    for load_id in ("monday", "monday", "tuesday"):
        data_dir = write_tables(tmp_path / load_id, order_lines=nightly_loads[load_id])
        job(
            "refresh",
            "--load-id",
            load_id,
            *build_path_args(data_dir, "order_lines", "products"),
        )
    assert read_published_rows(
        spark, lake.customer_360.root, "c_customer_sk", "revenue_rank"
    ) == [(1, 2), (2, 1)]

    command("changes", "--lake", tmp_path / "lake", "--output", tmp_path / "changes")
    assert [row[:3] for row in spark.read.parquet(f"{tmp_path}/changes").collect()] == [
        (2, "changed", "rfm_segment")
    ]

    command(
        "export", "--root", lake.product_metrics.root, "--output", tmp_path / "plain"
    )
    assert spark.read.parquet(f"{tmp_path}/plain").select(
        "total_revenue", "unique_customers"
    ).collect() == [(7, 2)]


def test_builds_data_marts_from_lake(spark, command, lake, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "input", order_lines=[make_order_line(1)])
    lake_args = ["--lake", tmp_path / "lake"]
    command("star", *lake_args, *build_path_args(data_dir, "order_lines", "products"))
    assert read_published_rows(
        spark, tmp_path / "lake/star/fact_sales", "date_key", "product_key"
    ) == [(2460311, 0)]
    command("compact", *lake_args, *build_path_args(data_dir, "order_lines"))
    assert read_published_rows(
        spark, tmp_path / "lake/order_lines/compacted", "ss_customer_sk"
    ) == [(1,)]

    lake.customer_360.append(
        create_df(spark, CUSTOMER_360, [{"c_customer_sk": key} for key in range(10)])
    )
    monkeypatch.setenv("TILLHOUSE_RELEASE_SECRET", "made up for the test")
    command("release", *lake_args, "--output", tmp_path / "release")
    assert (
        read_published_rows(spark, tmp_path / "release", "masked") == [("none",)] * 10
    )


def test_stream_resumes_from_checkpoint(spark, job, empty_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    for paid in ("1", "2"):
        create_df(spark, ORDER_LINES, [make_order_line(1, paid=paid)]).write.parquet(
            str(landing_dir), mode="append"
        )
        job(
            "stream",
            "daily-revenue",
            "--order-lines",
            landing_dir,
            *build_path_args(empty_dir, "products"),
        )
    assert read_published_rows(
        spark, tmp_path / "lake/streams/daily-revenue/daily_revenue", "revenue"
    ) == [(3,)]
    with pytest.raises(ValueError, match="customer_extracts"):
        job("stream", "segment-changes")


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"**`{name}`**" not in query_docs
    ] == []


def test_named_query_can_be_listed_and_exported(
    spark, command, small_dir, tmp_path, capsys
):
    cli.main(["list"])
    assert "dormant_products" in capsys.readouterr().out
    command(
        "query",
        "dormant_products",
        "--data-dir",
        small_dir,
        "--output",
        tmp_path / "result",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(load_statement("dormant_products"), small_dir),
    )

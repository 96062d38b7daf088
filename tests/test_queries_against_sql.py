"""Test that every query expressible in SQL returns the same rows as its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.conftest import LARGE_DATA_CONF
from tillhouse.operators.gates import QualityGateError
from tillhouse.registry import discover_queries
from tillhouse.sqlspec import load_statement, list_statement_names

QUERIES = discover_queries()

# Each query is compared with the SQL statement of the same name unless overridden here.
STATEMENTS = {name: name for name in QUERIES if name in list_statement_names()} | {
    "run_all_layers": "published_partitions",
    "customer_360_incremental": "curate_customer_360",
    "product_metrics_incremental": "curate_product_metrics",
    "stream_conform_customers": "conform_backfill",
    "stream_customer_upsert": "current_customers",
    "stream_segment_changes": "segment_changes",
    "stream_customer_stats": "running_customer_stats",
    "stream_daily_category_revenue": "daily_category_revenue",
    "stream_order_dedup": "distinct_order_lines",
    "stream_purchase_spells": "purchase_spells",
    "stream_orders_after_update": "orders_after_update",
}

# Spark session config for each input directory fixture.
SETTINGS = {
    "small_dir": {},
    "awkward_dir": LARGE_DATA_CONF | {"spark.sql.session.timeZone": "America/New_York"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run the selected queries concurrently, since query planning dominates runtime on small tables."""
    # PySpark initialises foreachBatch support on first use, and that initialisation is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)

    def run_query(name, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        (name, folder): pool.submit(
            run_query, name, request.getfixturevalue(folder), SETTINGS[folder]
        )
        for name, folder in ((case["name"], case["folder"]) for case in cases)
    }
    yield lambda name, folder: futures[name, folder].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_query_matches_reference_sql(request, result_of, name, folder):
    assert_same_rows(
        result_of(name, folder),
        run_sql(load_statement(STATEMENTS[name]), request.getfixturevalue(folder)),
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_on_empty_tables(result_of, empty_dir, name, folder):
    if name == "conform_customers":
        with pytest.raises(QualityGateError, match="has no rows"):
            result_of(name, folder)
    elif name in STATEMENTS:
        assert_same_rows(
            result_of(name, folder),
            run_sql(load_statement(STATEMENTS[name]), empty_dir),
        )
    else:
        assert result_of(name, folder).num_rows == 0

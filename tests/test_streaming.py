"""Test streaming job output after each micro-batch, with late-arriving rows, and on batch retries."""

from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql, collect_job_metrics
from tests.tables import NOW, make_customer, create_df, make_order_line
from tillhouse.schemas import CUSTOMER_EXTRACTS, ORDER_LINES, RAW_CUSTOMERS
from tillhouse.sources.tables import read_table
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sqlspec import load_statement
from tillhouse.streaming import customers, orders, takeovers, totals
from tillhouse.streaming.batches import read_parquet_stream, run_available_now
from tillhouse.streaming.corrections import CorrectedTable
from tillhouse.streaming.replay import Feed, replay


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows, runs a job on all available data, and returns its output table."""

    def run_job(job, df):
        landing_path = str(tmp_path / "landing")
        df.write.parquet(landing_path, mode="append")
        result = job(read_parquet_stream(spark, landing_path, df.schema), str(tmp_path))
        return result.read() if isinstance(result, VersionedTable) else result

    return run_job


@contextmanager
def crash_after_publishing():
    """Make the enclosed job fail right after it publishes a table, before its checkpoint is written."""
    original_publish = VersionedTable.publish

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("lost before the checkpoint")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="lost before the checkpoint"
    ):
        patch.setattr(VersionedTable, "publish", publish_and_crash)
        yield


def create_customer_extracts_df(spark, segments, extracted_at=NOW):
    rows = [
        make_customer(1, day, customer_segment=segment, extracted_at=extracted_at)
        for day, segment in segments.items()
    ]
    return create_df(spark, CUSTOMER_EXTRACTS, rows)


def test_late_older_version_does_not_overwrite_newer_version(spark, deliver):
    batches = [
        {"2024-02-01": "basic"},
        {"2024-03-01": "premium"},
        {"2024-01-01": "trade"},
    ]
    snapshots = [
        deliver(
            customers.keep_customers_current, create_customer_extracts_df(spark, batch)
        )
        for batch in batches
    ]
    actual = [
        [(row.month, row.is_premium) for row in snapshot_df.collect()]
        for snapshot_df in snapshots
    ]
    assert actual == [[("2", False)], [("3", True)], [("3", True)]]


def test_late_version_updates_and_retracts_segment_changes(spark, deliver):
    def process_batch(batch_df):
        changes_df = deliver(customers.track_segment_changes, batch_df)
        return sorted(
            (row.changed_at.year, row.premium_move) for row in changes_df.collect()
        )

    assert process_batch(
        create_customer_extracts_df(
            spark, {"2021-01-01": "basic", "2024-01-01": "premium"}
        )
    ) == [(2024, "gained")]
    assert process_batch(
        create_customer_extracts_df(spark, {"2022-01-01": "premium"})
    ) == [(2022, "gained")]
    assert (
        process_batch(
            create_customer_extracts_df(
                spark, {"2021-01-01": "premium"}, extracted_at=datetime(2026, 1, 1)
            )
        )
        == []
    )


def test_late_order_line_merges_two_purchase_sessions(spark, deliver):
    def process_batch(*days):
        sessions_df = deliver(
            orders.track_spells,
            create_df(
                spark, ORDER_LINES, [make_order_line(1, day=day) for day in days]
            ),
        )
        return sorted(
            (row.first_day, row.last_day, row.line_count)
            for row in sessions_df.collect()
        )

    assert len(process_batch("2021-06-01", "2023-12-20", "2024-02-18")) == 3
    assert process_batch("2024-01-19") == [
        (date(2021, 6, 1), date(2021, 6, 1), 1),
        (date(2023, 12, 20), date(2024, 2, 18), 3),
    ]


@pytest.mark.parametrize(
    "job",
    [
        orders.track_spells,
        customers.track_segment_changes,
        customers.keep_customers_current,
    ],
)
def test_single_row_batch_avoids_full_shuffle_and_cleans_up_scratch_tables(
    spark, deliver, as_if_large, job
):
    def create_batch_df(keys, *days):
        if job is orders.track_spells:
            return create_df(
                spark,
                ORDER_LINES,
                [make_order_line(key, day=day) for key in keys for day in days],
            )
        changes = [
            make_customer(key, day, customer_segment=day, extracted_at=NOW)
            for key in keys
            for day in days
        ]
        return create_df(spark, CUSTOMER_EXTRACTS, changes)

    def list_scratch_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows-*"))

    rewrites_partitions = job is customers.keep_customers_current
    initial_tables = list_scratch_tables()
    deliver(job, create_batch_df(range(2000), "2024-01-01", "2024-03-01"))
    metrics = collect_job_metrics(
        spark, lambda: deliver(job, create_batch_df([7], "2024-03-09"))
    )
    assert metrics.shuffled_rows < 50 and (
        rewrites_partitions or metrics.written_rows < 50
    )
    assert list_scratch_tables() == initial_tables


def test_compaction_merges_corrections(spark, tmp_path):
    table = CorrectedTable.at(spark, str(tmp_path), spark.range(0).schema, [])
    table.correct(spark.range(0), spark.range(3))
    table.correct(spark.range(1, 3), spark.range(2, 4))
    assert (
        sorted(table.read().collect()) == [(0, 1), (2, 1), (3, 1)]
        and table.read_version(2).count() == 5
    )
    table.compact(max_writes=1)
    assert sorted(table.read_version(3).collect()) == [(0, 1), (2, 1), (3, 1)]


def test_compaction_preserves_current_stats(spark, deliver):
    job = partial(totals.keep_customer_stats, compact_every=2)
    for customer_keys in ([1, 2], [1, None], [1]):
        stats_df = deliver(
            job,
            create_df(
                spark, ORDER_LINES, [make_order_line(key) for key in customer_keys]
            ),
        )
    assert dict(stats_df.select("ss_customer_sk", "total_orders").collect()) == {
        1: 3,
        2: 1,
        None: 1,
    }


@pytest.mark.parametrize(
    "job, table, result",
    [
        (
            partial(customers.conform_arrivals, started_at=NOW),
            "raw_customers",
            "conform_backfill",
        ),
        (customers.track_segment_changes, "customer_extracts", "segment_changes"),
        (totals.keep_customer_stats, "order_lines", "running_customer_stats"),
        (orders.track_spells, "order_lines", "purchase_spells"),
    ],
)
def test_retry_after_post_publish_crash_is_idempotent(
    spark, small_dir, deliver, job, table, result
):
    first_df, second_df = read_table(spark, small_dir, table).randomSplit(
        [1.0, 1.0], seed=1
    )
    with crash_after_publishing():
        deliver(job, first_df)
    expected = run_sql(load_statement(result), small_dir)
    assert_same_rows(deliver(job, second_df).select(expected.column_names), expected)


@pytest.mark.parametrize("files", [1, 7])
def test_replay_processes_each_row_once_across_batches_and_restart(
    spark, tmp_path, files
):
    df = spark.range(100, numPartitions=files)
    path = str(tmp_path / "table")
    batch_sizes_by_run = []
    df.write.parquet(path)

    def record_batch_sizes(stream_df, root):
        batch_sizes_by_run.append([])
        run_available_now(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: batch_sizes_by_run[-1].append(batch_df.count())
            ),
            root,
        )

    feed = Feed.of(spark, path, df.schema)
    replay(record_batch_sizes, feed)
    assert (
        list(map(len, batch_sizes_by_run)) == [1, 2]
        and sum(map(sum, batch_sizes_by_run)) == 100
    )
    assert (feed.folder == path) == (files > 1)


def test_purchase_joins_account_change_despite_arrival_order_or_crash(spark, tmp_path):
    def process_batch(changes, purchases):
        streams = []
        for name, schema, rows in (
            ("changes", CUSTOMER_EXTRACTS, changes),
            ("lines", ORDER_LINES, purchases),
        ):
            create_df(spark, schema, rows).write.parquet(
                str(tmp_path / name), mode="append"
            )
            streams.append(read_parquet_stream(spark, str(tmp_path / name), schema))
        flagged_df = takeovers.flag_orders_after_updates(*streams, str(tmp_path)).read()
        return sorted((row.customer_id, row.days_after) for row in flagged_df.collect())

    changes = [
        make_customer(key, "2024-01-01T23:00", extracted_at=NOW) for key in (1, 2)
    ]
    purchases = [
        make_order_line(1, paid="100", day="2024-01-04"),
        make_order_line(2, paid="100"),
        make_order_line(2, paid="100", day="2024-01-05"),
    ]
    assert process_batch(changes[:1], purchases[1:]) == []
    with crash_after_publishing():
        process_batch(changes, purchases)
    assert process_batch(changes, purchases) == [(1, 3), (2, 0)]


def test_conform_logs_row_counts_per_batch(spark, deliver, logged):
    raw_df = create_df(
        spark,
        RAW_CUSTOMERS,
        [{"col0": key, "year": "2024", "month": "1"} for key in (1, None)],
    )
    deliver(partial(customers.conform_arrivals, started_at=NOW), raw_df)
    assert "batch 0: 2 rows read, 2 written" in logged.messages

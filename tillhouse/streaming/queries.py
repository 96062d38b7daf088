"""Entry points that run the streaming jobs by replaying a directory of input tables.

Each processes its full input in several micro-batches, restarts once from its checkpoint, and reads back the
final table. Results are independent of arrival order.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_START
from tillhouse.schemas import INPUT_TABLES, TILL_FIELDS
from tillhouse.sources.tables import read_table, table_path
from tillhouse.streaming import customers, orders, takeovers, totals
from tillhouse.streaming.replay import Feed, replay


def stream_conform_customers(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Conform raw customer files as they land, without waiting for the nightly job.

    One processed customer row per raw row. Later parts of a delivery are appended to its partition.
    """
    job = partial(customers.conform_arrivals, started_at=started_at)
    return replay(job, _create_feed(spark, data_dir, "raw_customers")).read()


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each customer from changes that may arrive out of order.

    One row per customer: the latest by `updated_at`, with ties broken by the latest `extracted_at`. The table is
    partitioned by the month of that update.
    """
    return replay(
        customers.keep_customers_current,
        _create_feed(spark, data_dir, "customer_extracts"),
    ).read()


def stream_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each customer's source segment, including any gain or loss of premium status.

    One row per segment change. Late-arriving records correct previously reported changes.
    """
    table = replay(
        customers.track_segment_changes,
        _create_feed(spark, data_dir, "customer_extracts"),
    )
    return table.read().select(customers.SEGMENT_CHANGES.names)


def stream_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running order metrics per customer between nightly curation runs.

    One row per customer, including the anonymous one, with line count, spend, units, and first and last sale date.
    """
    return replay(
        totals.keep_customer_stats, _create_feed(spark, data_dir, "order_lines")
    )


def stream_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales metrics for each category.

    One row per sale date and category, with line count, units, revenue and gross profit. Late-arriving lines are
    attributed to their sale date.
    """
    job = partial(
        totals.keep_daily_revenue, products=read_table(spark, data_dir, "products")
    )
    return replay(job, _create_feed(spark, data_dir, "order_lines")).read()


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines so that repeated loads are not double-counted.

    One row per distinct line. Lines are duplicates if they differ only in their load timestamp.
    """
    table = replay(orders.drop_copies, _create_feed(spark, data_dir, "order_lines"))
    return table.read().select(TILL_FIELDS.names)


def stream_purchase_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each known customer's purchases into activity periods with gaps of at most 30 days.

    One row per period, open or closed, with its first and last day, line count and spend.
    """
    table = replay(orders.track_spells, _create_feed(spark, data_dir, "order_lines"))
    return table.read().select(orders.ACTIVITY_PERIODS.names)


def stream_orders_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible account takeovers: an order line worth 100 or more within three days after an account change.

    One row per change, ticket and sale date, regardless of which stream delivers its event first.
    """
    feeds = (
        _create_feed(spark, data_dir, name)
        for name in ("customer_extracts", "order_lines")
    )
    return replay(takeovers.flag_orders_after_updates, *feeds).read()


def _create_feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    return Feed.of(spark, table_path(data_dir, name), INPUT_TABLES[name])

"""Entry points that build the curated tables and their intermediate results from a directory of input tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day

from tillhouse.defaults import RUN_START
from tillhouse.functions.dates import run_id_at, timestamp_literal
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.ranking import Ranking
from tillhouse.plans.conform.customers import (
    conform,
    delivery_month,
    get_latest_profiles,
)
from tillhouse.plans.conform.job import processed_customers
from tillhouse.plans.curate import buyers, job, rfm, sales
from tillhouse.plans.curate.changes import diff_snapshots
from tillhouse.plans.curate.customer_360 import build_customer_360
from tillhouse.plans.curate.incremental import BuyerTotals, ProductTotals
from tillhouse.schemas import CUSTOMER_PROFILE
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import read_sales, read_table, read_tables

PREVIOUS_MONTH_RUN_START = RUN_START - timedelta(days=31)


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with product attributes and gross profit for analysis.

    All lines are kept. Profit is the amount paid minus the wholesale cost of the units. Profit and the product
    columns are null for items missing from the catalogue.
    """
    return sales.enrich(*read_sales(spark, data_dir))


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's order count, spend, profit, distinct categories and first and last purchase dates.

    Returns one row per customer key, with anonymous lines grouped as one buyer. An order is a line, not a ticket.
    """
    return buyers.compute_order_stats(
        buyers.compute_category_totals(*read_sales(spark, data_dir))
    )


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each buyer's spend by category.

    Returns one row per buyer and purchased category, with its rank for that buyer and its share of their total spend.
    """
    return buyers.compute_category_shares(
        buyers.compute_category_totals(*read_sales(spark, data_dir))
    )


def preferred_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each buyer's top category by spend.

    Returns one row per buyer, or several if categories tie. Items missing from the catalogue fall into the null
    category, which can also rank first.
    """
    return buyers.get_preferred_categories(
        buyers.compute_category_totals(*read_sales(spark, data_dir))
    )


def customer_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by total spend.

    Returns one row per buyer. Ties share a rank, and the percentile ranges from 0 for the top spender to 1.
    """
    spend = rfm.compute_rfm_measures(read_table(spark, data_dir, "order_lines")).select(
        "ss_customer_sk", "total_spend"
    )
    return buyers.with_revenue_rank(Ranking.of(spend, "total_spend"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by recency, frequency and spend, using the same scoring as the customer 360.

    Returns one row per buyer with three quintile scores, their sum and the segment. The most recent buyers get
    r_score 1, and anonymous lines are grouped as one buyer.
    """
    return rfm.score_buyers(read_table(spark, data_dir, "order_lines"))


def rfm_scores_recent_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers using standard RFM scoring, for campaigns that should favour recent buyers.

    Same as `rfm_scores`, except that the most recent buyers get r_score 5 and anonymous lines are excluded.
    """
    return rfm.score_buyers(
        sales.exclude_anonymous(read_table(spark, data_dir, "order_lines")),
        recent_is_best=True,
    )


def curate_customer_360(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Publish the customer 360: profile, order statistics, segment, revenue rank and preferred category.

    All deliveries are first written to the processed customers table. The output has one row per profile and preferred
    category, so duplicate profiles and tied categories produce multiple rows per customer. Partitioned by segment.
    """
    root = new_scratch_path(spark, "lake")
    processed = processed_customers(spark, f"{root}/processed_customers")
    processed.overwrite(
        conform(read_table(spark, data_dir, "raw_customers"), started_at)
    )
    target = job.customer_360_table(spark, f"{root}/customer_360")
    job.publish_customer_360(
        processed.read(), *read_sales(spark, data_dir), target, started_at
    )
    return target.read()


def customer_360_current(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Publish a deduplicated customer 360 that can be joined on the customer key without fan-out.

    Returns one row per customer from their latest delivery, with category ties broken by name. Key uniqueness is
    validated before the table is published.
    """
    latest_profiles = conform(
        get_latest_profiles(read_table(spark, data_dir, "raw_customers")), started_at
    )
    profiles = materialize(latest_profiles.select(CUSTOMER_PROFILE.names))
    target = job.customer_360_table(spark, new_scratch_path(spark, "customer_360"))
    job.publish_customer_360(
        profiles, *read_sales(spark, data_dir), target, started_at, one_row_each=True
    )
    return target.read()


def curate_product_metrics(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Publish each product's sales metrics and rank within its category.

    Returns one row per item with order lines, including items missing from the catalogue: sales, units, revenue,
    profit, margin, average price and discount, distinct buyers and revenue rank. Partitioned by category.
    """
    target = job.product_metrics_table(
        spark, new_scratch_path(spark, "product_metrics")
    )
    job.publish_product_metrics(*read_sales(spark, data_dir), target, started_at)
    return target.read()


def customer_360_incremental(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Publish the customer 360 from incremental totals, avoiding a nightly scan of the full order history.

    Totals per buyer and category are initialized from the history, then the latest nightly load is merged in. The
    output matches `curate_customer_360`.
    """
    lines, products = read_sales(spark, data_dir)
    totals = BuyerTotals(spark, new_scratch_path(spark, "buyer_totals"))
    for load_id, load_lines in _split_history_and_latest_load(
        lines, started_at
    ).items():
        totals.merge_load(load_id, load_lines, products)
    customers = conform(read_table(spark, data_dir, "raw_customers"), started_at)
    target = job.customer_360_table(spark, new_scratch_path(spark, "customer_360"))
    job.publish_customer_360_from_totals(customers, totals.read(), target, started_at)
    return target.read()


def product_metrics_incremental(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Publish the product metrics from incremental totals, avoiding a nightly scan of the full order history.

    Totals per item are initialized from the history, then the latest nightly load is merged in. The output matches
    `curate_product_metrics`.
    """
    lines, products = read_sales(spark, data_dir)
    totals = ProductTotals(spark, new_scratch_path(spark, "product_totals"))
    for load_id, load_lines in _split_history_and_latest_load(
        lines, started_at
    ).items():
        totals.merge_load(load_id, load_lines)
    target = job.product_metrics_table(
        spark, new_scratch_path(spark, "product_metrics")
    )
    job.publish_product_metrics_from_totals(
        totals.table.read(), products, target, started_at
    )
    return target.read()


def customer_360_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PREVIOUS_MONTH_RUN_START,
    started_at: datetime = RUN_START,
) -> DataFrame:
    """Build a customer 360 change feed so that a campaign tool can sync without a full export.

    Compares the current snapshot with one built from the deliveries and order lines available as of `since`. Returns
    one row per customer who is new or whose name, email, preferred flag, segment or preferred category has changed.
    """
    raw, lines, products = read_tables(
        spark, data_dir, "raw_customers", "order_lines", "products"
    )

    def build_snapshot(
        raw_customers: DataFrame, order_lines: DataFrame, as_of: datetime
    ) -> DataFrame:
        profiles = conform(get_latest_profiles(raw_customers), as_of)
        return build_customer_360(
            profiles, order_lines, products, as_of, keep_ties=False
        )

    prior_raw = raw.filter(last_day(delivery_month()) < since.date())
    prior_lines = lines.filter(col("processed_at") <= timestamp_literal(since))
    prior_snapshot, current_snapshot = run_concurrently(
        spark,
        lambda: build_snapshot(prior_raw, prior_lines, since),
        lambda: build_snapshot(raw, lines, started_at),
    )
    return diff_snapshots(prior_snapshot, current_snapshot)


def _split_history_and_latest_load(
    lines: DataFrame, started_at: datetime
) -> dict[str, DataFrame]:
    is_recent = col("processed_at") > timestamp_literal(started_at - timedelta(days=1))
    return {
        "history": lines.filter(~is_recent),
        run_id_at(started_at): lines.filter(is_recent),
    }

"""Report queries that run against a directory of input tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF, RUN_START
from tillhouse.plans.conform.customers import conform, get_latest_profiles
from tillhouse.plans.curate.rfm import score_buyers
from tillhouse.plans.reports import (
    assortment,
    audiences,
    behaviour,
    categories,
    growth,
    segments,
)
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import read_sales, read_table, write_delimited

QUARTER_ENDS = (
    date(2023, 12, 31),
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count and share of spend by RFM segment.

    Returns one row per segment, covering customers that have a profile. Customers with no purchases fall into the
    null segment.
    """
    customers = conform(read_table(spark, data_dir, "raw_customers"), RUN_START)
    return segments.summarize_segments(
        customers, score_buyers(read_table(spark, data_dir, "order_lines"))
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, quarter_ends: Sequence[date] = QUARTER_ENDS
) -> DataFrame:
    """Count buyer transitions between RFM segments from quarter to quarter.

    Buyers are scored on their order lines up to each date in `quarter_ends`. Returns one row per segment pair and
    quarter end after the first. New buyers have a null `from_segment`.
    """
    return segments.compute_segment_migration(
        read_table(spark, data_dir, "order_lines"), quarter_ends
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each RFM segment's category mix for targeting promotions.

    Returns one row per segment and category. A `mix_index` above 1 means the category accounts for a larger share
    of spend in that segment than across all known buyers.
    """
    return segments.compute_category_mix(*read_sales(spark, data_dir))


def customer_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ticket-level statistics for each known buyer (the customer 360 counts order lines instead).

    Returns one row per buyer with the ticket count, mean ticket size and value, highest ticket value, and the median
    and maximum gap between purchase days.
    """
    return behaviour.compute_ticket_stats(read_table(spark, data_dir, "order_lines"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by monthly acquisition cohort.

    Returns one row per first-purchase month and subsequent month in which the cohort had active buyers.
    """
    return behaviour.cohort_retention(read_table(spark, data_dir, "order_lines"))


def repeat_purchase_curves(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate time to repeat purchase for each category's first-time buyers, to help time follow-up offers.

    Returns one row per category and number of elapsed days, with the cumulative repeat purchase probability. The
    estimate accounts for right-censored buyers, who have not yet been observed for that long.
    """
    return behaviour.compute_repeat_purchase_curves(*read_sales(spark, data_dir), as_of)


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time spend features for each buyer without leaking future data.

    Returns one row per known buyer and sale date with daily, rolling 90-day and cumulative spend, active days in
    the 90-day window, and days since the previous sale.
    """
    return behaviour.compute_rolling_spend(read_table(spark, data_dir, "order_lines"))


def revenue_by_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the buyer's source segment at the time of sale rather than their current segment.

    Returns one row per month and segment. Anonymous order lines and those that predate the buyer's first known
    version are reported as having no segment.
    """
    order_lines = read_table(spark, data_dir, "order_lines")
    return behaviour.revenue_by_segment_at_sale(
        order_lines, read_table(spark, data_dir, "customer_extracts")
    )


def country_age_spend(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Aggregate customers, buyers and spend by birth country and ten-year age band.

    Includes subtotals for each dimension and a grand total. Each customer is counted once, using their latest
    profile.
    """
    profiles = conform(
        get_latest_profiles(read_table(spark, data_dir, "raw_customers")), started_at
    )
    return audiences.aggregate_spend_by_country_and_age(
        profiles, read_table(spark, data_dir, "order_lines")
    )


def winback_audience(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = RUN_START,
    export_to: str | None = None,
) -> DataFrame:
    """Export a win-back campaign mailing list of lapsed high-value customers.

    Selects customers in the top two spend quintiles and the bottom two recency quintiles, deduplicated by email
    address to keep the highest spender. The list is returned and also written to `export_to` as CSV.
    """
    profiles = conform(
        get_latest_profiles(read_table(spark, data_dir, "raw_customers")), started_at
    )
    audience = materialize(
        audiences.winback_audience(profiles, *read_sales(spark, data_dir))
    )
    write_delimited(audience, export_to or new_scratch_path(spark, "winback"))
    return audience


def replenishment_reminders(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List buyers who are due to repurchase a product they buy regularly.

    Returns one row per known buyer and active item purchased on at least three distinct days. A reminder applies
    from a week before the next purchase is due until it is overdue by a full purchase interval.
    """
    return audiences.replenishment_reminders(*read_sales(spark, data_dir), as_of)


def campaign_holdout_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Assign a stratified holdout group for measuring campaign lift in each segment.

    Returns one row per known buyer, with a random 10% of each RFM segment flagged as the control group. The
    assignment is deterministic for a given `seed`.
    """
    return audiences.assign_holdout_group(
        score_buyers(read_table(spark, data_dir, "order_lines")), seed
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue rollup for drilling down from the grand total to category, year and month.

    Returns one row per group at each of the four levels, with line count, revenue, gross profit, and exact distinct
    counts of tickets and buyers.
    """
    return categories.build_revenue_rollup(*read_sales(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue trend for each category.

    Returns one row per category and month, including months without sales, with the three-month moving average and
    year-over-year growth.
    """
    return categories.compute_monthly_trend(*read_sales(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profitability across discount bands within each category.

    Returns one row per category and discount band, with total and unprofitable line counts, mean quantity,
    revenue and gross profit.
    """
    return categories.aggregate_profit_by_discount_band(*read_sales(spark, data_dir))


def monthly_category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's top products by monthly revenue.

    Returns one row per month and item ranked in the top ten, including ties, with the item's rank in the previous
    month.
    """
    return assortment.rank_monthly_top_products(*read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of revenue.

    Returns one row per item with positive revenue, in descending order of revenue. Class A covers the first 80% of
    total revenue, B the next 15%, and C the rest.
    """
    return assortment.assign_abc_classes(read_table(spark, data_dir, "order_lines"))


def dormant_products(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find delisting candidates, which the product metrics miss because they only cover products with sales.

    Returns one row per active product with no sales in the 90 days before `as_of`, with its last sale, if any.
    """
    return assortment.dormant_products(*read_sales(spark, data_dir), as_of)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose return rate is significantly higher than expected.

    Returns one row per item, with its return rate by order line, its category's return rate, and an outlier flag.
    """
    return assortment.compute_return_rates(*read_sales(spark, data_dir))


def customer_revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down the quarter-over-quarter revenue change by buyer movement.

    Returns one row per completed quarter and movement type: new, returned, grew, shrank, steady or lapsed.
    """
    return growth.build_revenue_bridge(
        read_table(spark, data_dir, "order_lines"), as_of
    )


def category_price_volume_mix(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year - 1
) -> DataFrame:
    """Decompose each category's year-over-year revenue change.

    Returns one row per category, with volume, mix, price and product range effects that sum to the total change.
    """
    return growth.compute_price_volume_mix(*read_sales(spark, data_dir), year)

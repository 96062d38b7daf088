"""Entry points that run the approximate queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.estimates import buyers, quantiles
from tillhouse.plans.estimates.hot_keys import hot_keys
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_sales, read_table
from tillhouse.sources.versioned import VersionedTable


def approx_product_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product without the shuffle that an exact distinct count needs.

    Returns one row per item with its exact sales count and estimated buyers (standard error of at most 1.6%).
    """
    return buyers.estimate_buyers_per_product(
        read_table(spark, data_dir, "order_lines")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active buyers per category without rescanning completed months.

    Stores a small sketch of buyers per category and month. Returns one row for each, with the estimated distinct
    buyers for that month and for the trailing 12 months that end with it.
    """
    sketch_table = VersionedTable(
        spark, new_scratch_path(spark, "buyer_summaries"), buyers.MONTHLY_SKETCHES
    )
    sketch_table.overwrite(buyers.build_monthly_sketches(*read_sales(spark, data_dir)))
    return buyers.estimate_active_buyers(sketch_table.read())


def approx_category_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of order line amounts in each category without sorting.

    Returns one row per category with five percentiles of the amount paid, each with a rank error of at most 0.1%.
    """
    return quantiles.estimate_spend_percentiles(*read_sales(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by RFM score when a global sort would be too expensive.

    Like `rfm_scores`, but uses approximate quintile boundaries. Buyers with equal measures always get equal scores.
    """
    return quantiles.estimate_rfm_scores(read_table(spark, data_dir, "order_lines"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys, such as house accounts and best sellers, that distort averages and skew joins.

    Returns one row per customer or item found in about 1% or more of the order lines, with its estimated line count.
    """
    return hot_keys(
        read_table(spark, data_dir, "order_lines"), ["ss_customer_sk", "ss_item_sk"]
    )

"""Distinct buyer counts from HyperLogLog sketches: near-exact at low cardinality, with bounded error at scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType

from tillhouse.plans.curate.sales import (
    filter_dated_lines,
    exclude_anonymous,
    with_category,
)
from tillhouse.schemas import BIGINT, DATE, STRING, build_schema

# A sketch has 2**bits registers; its standard error is about 1.04 / sqrt(2**bits).
_PRODUCT_SKETCH_BITS = 12
_CATEGORY_SKETCH_BITS = 14
_TRAILING_MONTHS = 12

MONTHLY_SKETCHES = build_schema(
    i_category=STRING, sale_month=DATE, line_count=BIGINT, buyers=BinaryType()
)


def estimate_buyers_per_product(order_lines: DataFrame) -> DataFrame:
    """Return each item's exact sales count and estimated distinct buyers (standard error of at most 1.6%)."""
    estimated_buyers = hll_sketch_estimate(
        hll_sketch_agg("ss_customer_sk", _PRODUCT_SKETCH_BITS)
    )
    return order_lines.groupBy("ss_item_sk").agg(
        count("ss_ticket_number").alias("total_sales"),
        estimated_buyers.alias("unique_customers_est"),
    )


def build_monthly_sketches(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of buyers (at most 16 kB) per category and month."""
    return (
        with_category(exclude_anonymous(filter_dated_lines(order_lines)), products)
        .groupBy("i_category", "sale_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("ss_customer_sk", _CATEGORY_SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_active_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each category's monthly and trailing 12-month distinct buyers using only the monthly sketches."""
    exploded = monthly_sketches.withColumn(
        "months_on", explode(sequence(lit(0), lit(_TRAILING_MONTHS - 1)))
    )
    is_reporting_month = col("months_on") == 0
    return (
        exploded.groupBy(
            "i_category", add_months("sale_month", "months_on").alias("sale_month")
        )
        .agg(
            F.max(when(is_reporting_month, col("line_count"))).alias("line_count"),
            F.max(when(is_reporting_month, hll_sketch_estimate("buyers"))).alias(
                "month_buyers_est"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("year_buyers_est"),
        )
        .filter(col("line_count").isNotNull())
    )

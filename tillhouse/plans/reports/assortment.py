"""Assortment reports: top sellers, ABC classification, dormant products and return rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.functions.numbers import money_sum, money_sum_or_zero, safe_divide
from tillhouse.operators.ranking import with_rank, with_running_total
from tillhouse.plans.curate.products import TOP_PRODUCTS
from tillhouse.plans.curate.sales import filter_dated_lines
from tillhouse.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}

# An item is an outlier if its return count both reaches the minimum and exceeds the z-score threshold.
_MIN_OUTLIER_RETURNS = 5
_Z_SCORE_THRESHOLD = 3


def rank_monthly_top_products(
    lines: DataFrame, products: DataFrame, top_k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by revenue per category and month, including ties, with their previous month's rank."""
    revenue = (
        filter_dated_lines(lines)
        .filter(col("ss_item_sk").isNotNull())
        .groupBy("sale_month", "ss_item_sk")
        .agg(money_sum_or_zero("ss_net_paid").alias("revenue"))
        .join(products, col("ss_item_sk") == col("i_item_sk"), "left")
        .select("sale_month", "ss_item_sk", "i_category", "revenue")
    )
    ranked = with_rank(
        revenue,
        "category_rank",
        "revenue",
        "ss_item_sk",
        within=["sale_month", "i_category"],
    )
    ranked = ranked.withColumn("category_rank", col("category_rank").cast("int"))
    previous_ranks = ranked.select(
        add_months("sale_month", 1).alias("sale_month"),
        "ss_item_sk",
        col("category_rank").alias("previous_rank"),
    )
    return ranked.filter(col("category_rank") <= top_k).join(
        previous_ranks, ["sale_month", "ss_item_sk"], "left"
    )


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Assign an ABC class to each item with positive revenue, based on cumulative revenue share."""
    item_revenue = (
        lines.filter(col("ss_item_sk").isNotNull())
        .groupBy("ss_item_sk")
        .agg(money_sum("ss_net_paid").alias("total_revenue"))
        .filter(col("total_revenue") > 0)
    )
    preceding_revenue = col("running_total") - col("total_revenue")
    class_cases = [
        when(preceding_revenue * 100 < col("grand_total") * limit, name)
        for name, limit in ABC_THRESHOLDS.items()
    ]
    return with_running_total(
        item_revenue, "total_revenue", [desc("total_revenue"), "ss_item_sk"]
    ).select(
        "ss_item_sk",
        "total_revenue",
        col("position").alias("revenue_position"),
        col("running_total").alias("cumulative_revenue"),
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
        coalesce(*class_cases).alias("abc_class"),
    )


def dormant_products(
    lines: DataFrame, products: DataFrame, as_of: date, idle_days: int = 90
) -> DataFrame:
    """Find active products with no sales in the `idle_days` before `as_of`. Returns do not count as sales."""
    item_sales = (
        filter_dated_lines(lines)
        .filter(
            (col("ss_quantity") > 0) & (col("ss_sold_date_sk") < to_date_key(as_of))
        )
        .groupBy(col("ss_item_sk").alias("i_item_sk"))
        .agg(
            F.max("sale_date").alias("last_sale_date"),
            F.sum("ss_quantity").alias("units"),
        )
    )
    days_since_sale = datediff(lit(as_of), "last_sale_date")
    return (
        products.filter("is_active")
        .join(item_sales, "i_item_sk", "left")
        .filter(days_since_sale.isNull() | (days_since_sale > idle_days))
        .select(
            "i_item_sk",
            "i_product_name",
            "i_category",
            "last_sale_date",
            days_since_sale.alias("idle_days"),
            zeroifnull("units").alias("units_sold"),
        )
    )


def compute_return_rates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each item's return rate by line count and flag rates significantly above that of its category."""
    is_return = col("ss_quantity") < 0
    item_stats = materialize(
        lines.filter(col("ss_item_sk").isNotNull() & (col("ss_quantity") != 0))
        .groupBy("ss_item_sk")
        .agg(
            count("*").alias("line_count"),
            count_if(is_return).alias("return_lines"),
            money_sum_or_zero(when(is_return, -col("ss_net_paid"))).alias("refunded"),
        )
        .join(products, col("ss_item_sk") == col("i_item_sk"), "left")
        .select("ss_item_sk", "i_category", "line_count", "return_lines", "refunded")
    )
    category_stats = item_stats.groupBy(col("i_category").alias("category")).agg(
        safe_divide(F.sum("return_lines"), F.sum("line_count")).alias("category_rate")
    )
    returns = col("return_lines")
    category_rate = col("category_rate")
    expected_returns = col("line_count") * category_rate
    is_outlier = (returns >= _MIN_OUTLIER_RETURNS) & (
        returns
        > expected_returns
        + _Z_SCORE_THRESHOLD * sqrt(expected_returns * (1 - category_rate))
    )
    return item_stats.join(
        category_stats, col("i_category").eqNullSafe(col("category"))
    ).select(
        *item_stats.columns,
        safe_divide(returns, "line_count").alias("return_rate"),
        category_rate,
        is_outlier.alias("stands_out")
    )

"""Product metrics: volume, revenue, profit, distinct buyers and rank within the category.

Each item has a single cost and category, so order lines are aggregated by item before the join to the catalogue.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import money_sum, percentage, safe_divide
from tillhouse.operators.ranking import with_rank
from tillhouse.plans.curate.sales import (
    profit_input_aggregates,
    total_profit,
    with_catalogue,
)
from tillhouse.schemas import BIGINT, INT, MONEY, PRODUCT_METRICS, build_schema

TOP_PRODUCTS = 10

_ADDITIVE_MEASURES = build_schema(
    total_sales=BIGINT,
    total_units_sold=BIGINT,
    total_revenue=MONEY,
    costed_revenue=MONEY,
    costed_units=BIGINT,
    price_sum=MONEY,
    priced_lines=BIGINT,
    discount_sum=MONEY,
    discount_lines=BIGINT,
    unique_customers=BIGINT,
)
ITEM_TOTALS = build_schema(
    build_schema(ss_item_sk=BIGINT, last_sold_date_sk=INT), _ADDITIVE_MEASURES
)


def aggregate_sales_by_item(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by item into the `ITEM_TOTALS` columns, except `unique_customers`."""
    return lines.groupBy("ss_item_sk").agg(
        F.max("ss_sold_date_sk").alias("last_sold_date_sk"),
        count("ss_ticket_number").alias("total_sales"),
        F.sum("ss_quantity").alias("total_units_sold"),
        money_sum("ss_net_paid").alias("total_revenue"),
        *profit_input_aggregates(),
        money_sum("ss_sales_price").alias("price_sum"),
        count("ss_sales_price").alias("priced_lines"),
        money_sum("ss_discount_pct").alias("discount_sum"),
        count("ss_discount_pct").alias("discount_lines"),
    )


def compute_item_totals(
    partial_totals: DataFrame, first_purchases: DataFrame
) -> DataFrame:
    """Merge partial totals into one `ITEM_TOTALS` row per item, counting each first purchase as a new buyer."""
    buyer_increments = first_purchases.select(
        "ss_item_sk", lit(1).alias("unique_customers")
    )
    return (
        partial_totals.unionByName(buyer_increments, allowMissingColumns=True)
        .groupBy("ss_item_sk")
        .agg(
            F.max("last_sold_date_sk").alias("last_sold_date_sk"),
            *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES.names),
        )
        .fillna({"unique_customers": 0})
    )


def build_product_metrics(
    lines: DataFrame, products: DataFrame, curated_at: datetime
) -> DataFrame:
    """Build one row of metrics per item with order lines, including items missing from the catalogue."""
    # Count distinct buyers separately to shuffle only two keys per purchase instead of all the partial sums too.
    purchases = (
        lines.select("ss_item_sk", "ss_customer_sk")
        .dropna(subset="ss_customer_sk")
        .distinct()
    )
    return build_product_metrics_from_totals(
        compute_item_totals(aggregate_sales_by_item(lines), purchases),
        products,
        curated_at,
    )


def build_product_metrics_from_totals(
    totals: DataFrame, products: DataFrame, curated_at: datetime
) -> DataFrame:
    """Build the product metrics from one `ITEM_TOTALS` row per item and the current catalogue."""
    metrics = with_catalogue(totals, products).withColumns(
        {
            "total_profit": total_profit(),
            "avg_selling_price": safe_divide("price_sum", "priced_lines"),
            "avg_discount_pct": safe_divide("discount_sum", "discount_lines"),
            "profit_margin_pct": percentage(total_profit(), "total_revenue"),
        }
    )
    output_cols = [name for name in PRODUCT_METRICS.names if name in metrics.columns]
    ranked = with_rank(
        metrics.select(output_cols),
        "place",
        "total_revenue",
        "ss_item_sk",
        within=["i_category"],
    )
    return ranked.withColumns(
        {
            "curated_at": timestamp_literal(curated_at),
            "category_rank": col("place").cast("int"),
            "is_top_10_in_category": col("place") <= TOP_PRODUCTS,
        }
    ).select(PRODUCT_METRICS.names)

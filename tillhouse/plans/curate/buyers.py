"""Order statistics, category preferences and revenue rank per buyer.

Order lines are aggregated once by buyer and category, and all other metrics are derived from those totals. A hot
key such as a house account therefore causes no skew after the first partial aggregation. Anonymous lines are
grouped as one buyer with a null key, and an "order" means an order line, not a ticket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, rank, when

from tillhouse.functions.numbers import money_sum, safe_divide
from tillhouse.operators.ranking import Ranking
from tillhouse.plans.curate.sales import (
    profit_input_aggregates,
    total_profit,
    with_category_and_profit,
    with_products,
)
from tillhouse.schemas import BIGINT, INT, MONEY, STRING, build_schema

_LINE_MEASURES = build_schema(
    category_spend=MONEY,
    paid_lines=BIGINT,
    ticketed_lines=BIGINT,
    unprofitable_lines=BIGINT,
    anonymous_lines=BIGINT,
    units=BIGINT,
)
_ADDITIVE_MEASURES = build_schema(_LINE_MEASURES, profit=MONEY)
_DATE_RANGE_FIELDS = build_schema(first_day=INT, last_day=INT)
CATEGORY_TOTALS = build_schema(
    build_schema(ss_customer_sk=BIGINT, i_category=STRING),
    _ADDITIVE_MEASURES,
    _DATE_RANGE_FIELDS,
)
PURCHASE_TOTALS = build_schema(
    build_schema(ss_customer_sk=BIGINT, ss_item_sk=BIGINT),
    _LINE_MEASURES,
    _DATE_RANGE_FIELDS,
    costed_revenue=MONEY,
    costed_units=BIGINT,
)


def _line_aggregates(*profit_aggs: Column) -> list[Column]:
    return [
        money_sum("ss_net_paid").alias("category_spend"),
        count("ss_net_paid").alias("paid_lines"),
        count("ss_ticket_number").alias("ticketed_lines"),
        count_if(~col("is_profitable")).alias("unprofitable_lines"),
        count_if("has_missing_customer").alias("anonymous_lines"),
        F.sum("ss_quantity").alias("units"),
        *profit_aggs,
        F.min("ss_sold_date_sk").alias("first_day"),
        F.max("ss_sold_date_sk").alias("last_day"),
    ]


def compute_category_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute totals per buyer and category that can be rolled up further. Spark prunes unused aggregates."""
    grouped = with_category_and_profit(lines, products).groupBy(
        "ss_customer_sk", "i_category"
    )
    return grouped.agg(*_line_aggregates(money_sum("ss_gross_profit").alias("profit")))


def compute_purchase_totals(lines: DataFrame) -> DataFrame:
    """Compute totals per buyer and item that are independent of the product catalogue."""
    return lines.groupBy("ss_customer_sk", "ss_item_sk").agg(
        *_line_aggregates(*profit_input_aggregates())
    )


def apply_catalogue_costs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Join category and cost onto `PURCHASE_TOTALS` rows and derive profit, giving partial `CATEGORY_TOTALS` rows."""
    enriched = with_products(purchases, products, "i_category", "i_wholesale_cost")
    return enriched.withColumn("profit", total_profit()).select(CATEGORY_TOTALS.names)


def combine_category_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial category totals into one row per buyer and category."""
    return partial_totals.groupBy("ss_customer_sk", "i_category").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES.names),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def compute_order_stats(category_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up category totals into the ten order statistics per buyer, plus any `extra_aggs`."""
    return category_totals.groupBy("ss_customer_sk").agg(
        F.sum("ticketed_lines").alias("total_orders"),
        money_sum("category_spend").alias("total_spend"),
        safe_divide(F.sum("category_spend"), F.sum("paid_lines")).alias(
            "avg_order_value"
        ),
        F.sum("units").alias("total_items_bought"),
        money_sum("profit").alias("total_gross_profit"),
        count("i_category").alias("unique_categories"),
        F.max("last_day").alias("last_purchase_date_sk"),
        F.min("first_day").alias("first_purchase_date_sk"),
        F.sum("unprofitable_lines").alias("unprofitable_orders"),
        F.sum("anonymous_lines").alias("anonymous_orders"),
        *extra_aggs,
    )


def with_category_rank(category_totals: DataFrame) -> DataFrame:
    """Add `cat_rank`, ranking each buyer's categories by descending spend. Ties share a rank."""
    buyer_window = Window.partitionBy("ss_customer_sk").orderBy(desc("category_spend"))
    return category_totals.withColumn("cat_rank", rank().over(buyer_window))


def compute_category_shares(category_totals: DataFrame) -> DataFrame:
    """Return spend, rank and share per buyer and category. Shares are null unless the buyer's total is positive."""
    total_spend = F.sum("category_spend").over(Window.partitionBy("ss_customer_sk"))
    return with_category_rank(category_totals).select(
        "ss_customer_sk",
        "i_category",
        "category_spend",
        "cat_rank",
        when(total_spend > 0, safe_divide("category_spend", total_spend)).alias(
            "spend_share"
        ),
    )


def get_preferred_categories(category_totals: DataFrame) -> DataFrame:
    """Return each buyer's top category by spend, with one row per category in case of a tie."""
    spend = category_totals.select("ss_customer_sk", "i_category", "category_spend")
    top_categories = with_category_rank(spend).filter("cat_rank = 1").drop("cat_rank")
    return top_categories.toDF(
        "ss_customer_sk", "preferred_category", "preferred_category_spend"
    )


def with_revenue_rank(spend_ranking: Ranking) -> DataFrame:
    """Add each buyer's exact rank and percent rank by spend. The top spender has a percent rank of 0."""
    return spend_ranking.with_rank("revenue_rank", "ss_customer_sk").withColumns(
        {
            "revenue_rank": col("revenue_rank").cast("int"),
            "revenue_percentile": spend_ranking.percent_rank("revenue_rank"),
        }
    )

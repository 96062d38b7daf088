"""Order line enrichment with product attributes, gross profit and sale dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from tillhouse.functions.dates import date_of_key, is_valid_sale_date_key
from tillhouse.functions.numbers import money_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import MONEY, PRODUCTS


def with_products(
    order_lines: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Left join the given product attributes onto the order lines. Unmatched items get nulls.

    Only the selected columns count towards the broadcast threshold, so a narrow lookup is more likely to be broadcast.
    """
    return lookup_join(
        order_lines,
        products.select("i_item_sk", *attributes),
        "ss_item_sk",
        "i_item_sk",
    )


def with_category(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    return with_products(order_lines, products, "i_category")


def with_category_and_profit(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    return with_gross_profit(
        with_products(order_lines, products, "i_category", "i_wholesale_cost")
    )


def enrich(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add all product attributes and the gross profit to each order line."""
    enriched = with_gross_profit(
        with_products(order_lines, products, *PRODUCTS.names[1:])
    )
    return enriched.withColumn("ss_gross_profit", col("ss_gross_profit").cast(MONEY))


def with_catalogue(item_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Left join the product catalogue onto per-item totals, where aggregation has already removed join key skew."""
    return item_totals.join(products, col("ss_item_sk") == col("i_item_sk"), "left")


def profit_input_aggregates() -> list[Column]:
    """Return the per-item sums that `total_profit` needs, excluding lines with a null amount or quantity."""
    net_paid = col("ss_net_paid")
    quantity = col("ss_quantity")
    return [
        money_sum(when(quantity.isNotNull(), net_paid)).alias("costed_revenue"),
        F.sum(when(net_paid.isNotNull(), quantity)).alias("costed_units"),
    ]


def total_profit() -> Column:
    """Compute an item's profit from `profit_input_aggregates` and its wholesale cost."""
    cost_of_goods = col("costed_units") * col("i_wholesale_cost")
    return (col("costed_revenue") - cost_of_goods).cast(MONEY)


def filter_dated_lines(order_lines: DataFrame) -> DataFrame:
    """Keep order lines with a valid date key, adding `sale_date` and `sale_month` (the first day of the month)."""
    date_key = col("ss_sold_date_sk")
    sale_date = date_of_key(date_key)
    return order_lines.filter(is_valid_sale_date_key(date_key)).withColumns(
        {"sale_date": sale_date, "sale_month": trunc(sale_date, "month")}
    )


def exclude_anonymous(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer key."""
    return df.filter(col("ss_customer_sk").isNotNull())


def with_gross_profit(order_lines: DataFrame) -> DataFrame:
    cost_of_goods = col("ss_quantity") * col("i_wholesale_cost")
    return order_lines.withColumn("ss_gross_profit", col("ss_net_paid") - cost_of_goods)

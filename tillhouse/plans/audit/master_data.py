"""Consistency checks for customer and product master data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tillhouse.functions.text import comparable, empty_to_null, matching_condition_names
from tillhouse.plans.curate.products import aggregate_sales_by_item
from tillhouse.plans.curate.sales import total_profit
from tillhouse.schemas import YEAR_MONTH

# Maps source system column names to delivery column names for the fields present in both.
SHARED_FIELDS = {
    "first_name": "c_first_name",
    "last_name": "c_last_name",
    "email": "c_email_address",
}


def find_profile_mismatches(source_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return one row per customer and field where the delivered profile differs from the source system.

    Case and leading or trailing spaces are ignored, and blanks never mismatch. `profiles_df` must have one row per key.
    """
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(name).alias("source_value"),
            col(profile_col).alias("profile_value"),
        )
        for name, profile_col in SHARED_FIELDS.items()
    ]
    delivery_cols = [empty_to_null(name).alias(name) for name in YEAR_MONTH.names]
    return (
        source_df.join(profiles_df, col("customer_id") == col("c_customer_sk"))
        .select("customer_id", inline(array(comparisons)), "updated_at", *delivery_cols)
        .filter(comparable("source_value") != comparable("profile_value"))
    )


def audit_margins(lines_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return products that fail catalogue pricing or sales profit checks, listing the failed checks in `findings`."""
    item_sales_df = aggregate_sales_by_item(lines_df).withColumnRenamed(
        "ss_item_sk", "i_item_sk"
    )
    price = col("i_current_price")
    cost = col("i_wholesale_cost")
    rules = {
        "no_price": price.isNull() | (price <= 0),
        "no_cost": cost.isNull(),
        "cost_above_price": (price > 0) & (cost > price),
        "stale_margin": col("i_margin") != price - cost,
        "sold_at_a_loss": total_profit() < 0,
    }
    return (
        products.join(item_sales_df, "i_item_sk", "left")
        .select(
            "i_item_sk",
            "i_category",
            price,
            cost,
            "i_margin",
            total_profit().alias("total_profit"),
            matching_condition_names(rules).alias("findings"),
        )
        .filter(col("findings") != "")
    )

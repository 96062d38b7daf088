"""Audit each monthly customer delivery against previous deliveries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, rank, when

from tillhouse.plans.conform.customers import delivery_month, with_field_names
from tillhouse.schemas import DELIVERY_FIELDS


def audit_deliveries(raw_df: DataFrame) -> DataFrame:
    """Count new, changed and resent customers per month, as well as customers with conflicting rows.

    A customer counts as changed if any of their rows differs from all their previously delivered rows. Rows with a
    null key are not attributed to a customer. Deliveries with an invalid year or month are grouped under a null month,
    which sorts first. Every input row is therefore included in exactly one `row_count`.
    """
    month = col("delivery_month")

    def is_first_month_of(*columns: str) -> Column:
        return rank().over(Window.partitionBy(*columns).orderBy(month)) == 1

    # Collapse exact duplicates, then each customer's variants, so no window partition has more than one row per month.
    variants_df = (
        with_field_names(raw_df)
        .withColumn("delivery_month", delivery_month())
        .groupBy(month, *DELIVERY_FIELDS.names)
        .agg(count("*").alias("copies"))
        .withColumn("is_unseen", is_first_month_of(*DELIVERY_FIELDS.names))
    )
    customers_df = (
        variants_df.groupBy(month, "c_customer_sk")
        .agg(
            F.sum("copies").alias("rows"),
            count("*").alias("variants"),
            bool_or("is_unseen").alias("has_news"),
        )
        .withColumn("is_new", is_first_month_of("c_customer_sk"))
    )
    has_key = isnotnull("c_customer_sk")
    return customers_df.groupBy(month).agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(has_key, 0).otherwise(col("rows"))).alias("keyless_rows"),
        count_if(has_key).alias("customers"),
        count_if(has_key & col("is_new")).alias("new_customers"),
        count_if(has_key & col("has_news") & ~col("is_new")).alias("changed_customers"),
        count_if(has_key & ~col("has_news")).alias("resent_customers"),
        count_if(has_key & (col("variants") > 1)).alias("conflicting_customers"),
    )

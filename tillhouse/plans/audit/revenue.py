"""Exact revenue reconciliation between order lines and curated tables, and restatements from late-arriving data."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnull, when

from tillhouse.functions.numbers import money_sum_or_zero
from tillhouse.operators.gates import QualityGateError
from tillhouse.plans.curate.sales import filter_dated_lines
from tillhouse.sources.scratch import materialize

_REVENUE_COLUMNS = (
    "line_revenue",
    "product_revenue",
    "customer_360_revenue",
    "anonymous_revenue",
    "unknown_customer_revenue",
    "repeated_revenue",
)
_RECONCILED_CONDITION = """
    product_revenue = line_revenue
    AND customer_360_revenue = line_revenue - anonymous_revenue - unknown_customer_revenue + repeated_revenue
"""


def reconcile_revenue(
    lines: DataFrame,
    customers: DataFrame,
    customer_360: DataFrame,
    product_metrics: DataFrame,
) -> DataFrame:
    """Return a one-row reconciliation of the curated totals, or raise `QualityGateError` if they do not reconcile.

    The product metrics must include all revenue. The customer 360 excludes anonymous customers and those without
    a profile, and duplicates a customer's revenue for each additional profile or tied category.
    """
    customer_key = col("ss_customer_sk")
    revenue = col("revenue")
    revenue_by_customer = lines.groupBy(customer_key).agg(
        F.sum("ss_net_paid").alias("revenue")
    )
    profile_keys = customers.select("c_customer_sk").distinct()
    line_revenue = revenue_by_customer.join(
        profile_keys, customer_key == col("c_customer_sk"), "left"
    ).select(
        revenue.alias("line_revenue"),
        when(customer_key.isNull(), revenue).alias("anonymous_revenue"),
        when(customer_key.isNotNull() & isnull("c_customer_sk"), revenue).alias(
            "unknown_customer_revenue"
        ),
    )
    customer_360_revenue = customer_360.groupBy("c_customer_sk").agg(
        F.sum("total_spend").alias("customer_360_revenue"),
        (F.sum("total_spend") - F.max("total_spend")).alias("repeated_revenue"),
    )
    product_revenue = product_metrics.select(
        col("total_revenue").alias("product_revenue")
    )

    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (line_revenue, customer_360_revenue, product_revenue),
    )
    report = materialize(
        combined.agg(
            *(money_sum_or_zero(name).alias(name) for name in _REVENUE_COLUMNS)
        )
    )
    if report.filter(_RECONCILED_CONDITION).isEmpty():
        raise QualityGateError(
            f"the curated revenue does not add up: {report.first().asDict()}"
        )
    return report


def find_late_restatements(lines: DataFrame) -> DataFrame:
    """Return each sale date's revenue before and after every late load. Lines are expected the day after the sale."""
    load_totals = (
        filter_dated_lines(lines)
        .groupBy("sale_date", col("processed_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("late_lines"),
            money_sum_or_zero("ss_net_paid").alias("late_revenue"),
        )
    )
    cumulative_revenue = F.sum("late_revenue").over(
        Window.partitionBy("sale_date").orderBy("load_date")
    )
    return load_totals.select(
        "sale_date",
        "load_date",
        (datediff("load_date", "sale_date") - 1).alias("days_late"),
        "late_lines",
        "late_revenue",
        (cumulative_revenue - col("late_revenue")).alias("revenue_before"),
        cumulative_revenue.alias("revenue_after"),
    ).filter("days_late > 0")

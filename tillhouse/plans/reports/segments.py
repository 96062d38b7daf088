"""RFM segment reports: size and value, category mix, and migration between segments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.functions.numbers import money_sum_or_zero, safe_divide
from tillhouse.operators.totals import with_grand_totals
from tillhouse.plans.curate import rfm
from tillhouse.plans.curate.sales import (
    filter_dated_lines,
    exclude_anonymous,
    with_category,
)
from tillhouse.sources.scratch import materialize


def summarize_segments(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarize each segment's size and value. Customers with no purchases fall into the null segment."""
    customer_keys = (
        customers.select(col("c_customer_sk").alias("ss_customer_sk"))
        .dropna()
        .distinct()
    )
    segment_totals = (
        customer_keys.join(scores, "ss_customer_sk", "left")
        .groupBy("rfm_segment")
        .agg(
            count("*").alias("customers"),
            zeroifnull(F.sum("total_orders")).alias("segment_orders"),
            money_sum_or_zero("total_spend").alias("segment_spend"),
            avg("rfm_score").alias("avg_rfm_score"),
        )
    )
    return with_grand_totals(segment_totals, "customers", "segment_spend").select(
        "rfm_segment",
        "customers",
        safe_divide("customers", "all_customers").alias("customer_share"),
        "segment_orders",
        "segment_spend",
        safe_divide("segment_spend", "all_segment_spend").alias("spend_share"),
        "avg_rfm_score",
    )


def compute_segment_migration(
    order_lines: DataFrame, period_ends: Sequence[date]
) -> DataFrame:
    """Count buyer transitions between segments across consecutive `period_ends`, which must be ascending.

    The order lines are scanned once. Each buyer's per-period aggregates are carried forward to every later period
    end, and all periods are then scored together.
    """
    date_key = col("ss_sold_date_sk")
    first_period = coalesce(
        *(
            when(date_key <= to_date_key(end), index)
            for index, end in enumerate(period_ends)
        )
    )
    period_totals = (
        filter_dated_lines(order_lines)
        .filter(date_key <= to_date_key(period_ends[-1]))
        .groupBy("ss_customer_sk", first_period.alias("first_period"))
        .agg(*rfm.rfm_aggregates())
    )
    exploded = period_totals.withColumn(
        "period", explode(sequence("first_period", lit(len(period_ends) - 1)))
    )
    cumulative = materialize(
        exploded.groupBy("ss_customer_sk", "period").agg(*rfm.rfm_merge_aggregates())
    )

    prev_segment = lag("rfm_segment").over(
        Window.partitionBy("ss_customer_sk").orderBy("period")
    )
    transitions = exclude_anonymous(
        rfm.with_scores(cumulative, within=["period"])
    ).withColumn("from_segment", prev_segment)
    quarter_end = get(lit(list(period_ends)), "period").alias("quarter_end")
    return (
        transitions.filter(col("period") > 0)
        .groupBy(quarter_end, "from_segment", col("rfm_segment").alias("to_segment"))
        .agg(count("*").alias("customers"))
    )


def compute_category_mix(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's share of segment revenue and `mix_index`, the ratio of that to its overall share."""
    by_category = materialize(
        with_category(order_lines, products)
        .groupBy("ss_customer_sk", "i_category")
        .agg(*rfm.rfm_aggregates())
    )
    scores = rfm.with_scores(
        materialize(
            by_category.groupBy("ss_customer_sk").agg(*rfm.rfm_merge_aggregates())
        )
    )
    totals = (
        by_category.join(
            scores.select("ss_customer_sk", "rfm_segment"), "ss_customer_sk"
        )
        .groupBy("rfm_segment", "i_category")
        .agg(
            count("*").alias("buyers"),
            money_sum_or_zero("total_spend").alias("revenue"),
        )
    )
    segment_share = safe_divide(
        "revenue", F.sum("revenue").over(Window.partitionBy("rfm_segment"))
    )
    overall_share = safe_divide(
        F.sum("revenue").over(Window.partitionBy("i_category")), "all_revenue"
    )
    return with_grand_totals(totals, "revenue").select(
        *totals.columns,
        segment_share.alias("segment_share"),
        safe_divide(segment_share, overall_share).alias("mix_index")
    )

"""Recency, frequency and monetary (RFM) scoring and segmentation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from tillhouse.functions.numbers import money_sum
from tillhouse.operators.ranking import ntile_columns
from tillhouse.sources.scratch import materialize

MEASURES = ("total_orders", "total_spend", "last_purchase_date_sk")
QUINTILES = 5

# Minimum total score for each segment, ordered from highest to lowest.
SEGMENTS = {
    "champions": 13,
    "loyal_customers": 10,
    "potential_loyalists": 7,
    "at_risk": 5,
    "lost": 0,
}

_DATE_KEY_UPPER_BOUND = 2**32


def rfm_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the three RFM measures from a buyer's order lines."""
    return [
        count("ss_ticket_number").alias("total_orders"),
        money_sum("ss_net_paid").alias("total_spend"),
        F.max("ss_sold_date_sk").alias("last_purchase_date_sk"),
    ]


def compute_rfm_measures(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ss_customer_sk").agg(*rfm_aggregates())


def rfm_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial RFM measures."""
    return [
        F.sum("total_orders").alias("total_orders"),
        money_sum("total_spend").alias("total_spend"),
        F.max("last_purchase_date_sk").alias("last_purchase_date_sk"),
    ]


def score_sort_keys(recent_is_best: bool = False) -> dict[str, Column]:
    """Return the sort key for each score, to be ordered ascending with nulls first.

    In the published customer 360, the most recent buyers get r_score 1 and those with no purchase date get 5.
    `recent_is_best` reverses this order to match the standard RFM convention.
    """
    last_date_key = col("last_purchase_date_sk").cast("bigint")
    return {
        "r_score": (
            last_date_key
            if recent_is_best
            else coalesce(-last_date_key, lit(_DATE_KEY_UPPER_BOUND))
        ),
        "f_score": col("total_orders"),
        "m_score": col("total_spend"),
    }


def with_segment(scored: DataFrame) -> DataFrame:
    """Add `rfm_score`, the sum of the three scores, and the highest `rfm_segment` whose threshold it meets."""
    with_total = scored.withColumn("rfm_score", expr("r_score + f_score + m_score"))
    segment_cases = [
        when(col("rfm_score") >= min_score, segment)
        for segment, min_score in SEGMENTS.items()
    ]
    return with_total.withColumn("rfm_segment", coalesce(*segment_cases))


def quintile_scores(
    buyers: DataFrame, recent_is_best: bool = False, within: Sequence[str] = ()
) -> dict[str, Column]:
    """Return the three scores as exact quintiles of materialized RFM measures. Ties are broken by customer key."""
    return ntile_columns(
        buyers, score_sort_keys(recent_is_best), "ss_customer_sk", QUINTILES, within
    )


def with_scores(
    buyers: DataFrame, recent_is_best: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Add the quintile scores and segment to materialized RFM measures."""
    return with_segment(
        buyers.withColumns(quintile_scores(buyers, recent_is_best, within))
    )


def score_buyers(lines: DataFrame, recent_is_best: bool = False) -> DataFrame:
    """Compute each buyer's RFM measures, scores and segment. Any anonymous lines are grouped as one buyer."""
    return with_scores(materialize(compute_rfm_measures(lines)), recent_is_best)

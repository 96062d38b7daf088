"""The customer 360: profiles enriched with order statistics, RFM segment, revenue rank and preferred category."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode_outer,
    get,
    struct,
    when,
)

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import Ranking
from tillhouse.plans.curate import buyers, rfm
from tillhouse.schemas import CUSTOMER_360, CUSTOMER_PROFILE


def summarize_buyers(category_totals: DataFrame) -> DataFrame:
    """Return one row per buyer with order statistics and the top-ranked categories, sorted by name with nulls last."""
    # Wrap the category in a struct because collect_list would otherwise drop a null category.
    top_categories = collect_list(when(col("cat_rank") == 1, struct("i_category")))
    return buyers.compute_order_stats(
        buyers.with_category_rank(category_totals),
        array_sort(top_categories.getField("i_category")).alias("preferred_categories"),
        F.max("category_spend").alias("preferred_category_spend"),
    )


def build_customer_360(
    customers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    curated_at: datetime,
    **options: bool
) -> DataFrame:
    """Build the customer 360 in one scan of the order lines, passing `options` to `build_customer_360_from_totals`."""
    return build_customer_360_from_totals(
        customers,
        buyers.compute_category_totals(lines, products),
        curated_at,
        **options
    )


def build_customer_360_from_totals(
    customers: DataFrame,
    category_totals: DataFrame,
    curated_at: datetime,
    keep_ties: bool = True,
    recent_is_best: bool = False,
) -> DataFrame:
    """Build the customer 360 from totals per buyer and category, keeping every processed customer row.

    Scores and ranks are computed over all buyers, including the anonymous buyer and those without a profile.
    Profiles with no order lines get null metrics and a null segment. Tied preferred categories each produce a row;
    if `keep_ties` is false, only the first by name is kept. `recent_is_best` gives recent buyers the highest r_score.
    """
    summaries = summarize_buyers(category_totals).drop(
        "first_purchase_date_sk", "anonymous_orders"
    )
    spend_ranking = Ranking.of(summaries, "total_spend")
    scores = rfm.quintile_scores(spend_ranking.rows, recent_is_best)
    scored = rfm.with_segment(
        buyers.with_revenue_rank(spend_ranking).withColumns(scores)
    )
    profiles = lookup_join(
        customers.select(CUSTOMER_PROFILE.names),
        scored,
        "c_customer_sk",
        "ss_customer_sk",
    )
    preferred = (
        explode_outer("preferred_categories")
        if keep_ties
        else get("preferred_categories", 0)
    )
    return (
        profiles.withColumn("preferred_category", preferred)
        .withColumn("curated_at", timestamp_literal(curated_at))
        .select(CUSTOMER_360.names)
    )

"""Entry points that run the models on a directory of input tables and log evaluation metrics on held-out data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF, MODEL_CUTOFF
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.plans.models import category_fill, churn, demand, spend
from tillhouse.plans.models.clusters import cluster_buyers
from tillhouse.plans.models.recommendations import Recommender, count_hits
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_sales, read_table

log = logging.getLogger(__name__)


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group buyers into five clusters as an alternative to the fixed RFM thresholds.

    Returns one row per known buyer, with recency, orders, spend and k-means cluster. Cluster 0 has the lowest spend.
    """
    return cluster_buyers(read_table(spark, data_dir, "order_lines"), as_of)


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Score churn risk to prioritise buyers for retention campaigns.

    Returns one row per buyer known at `cutoff`, with the predicted probability of no purchase in the 90 days from
    that date and the actual outcome.
    """
    scores = materialize(
        churn.score_churn(read_table(spark, data_dir, "order_lines"), cutoff)
    )
    log.info(
        "churn from %s: area under the ROC curve %.3f",
        cutoff,
        churn.area_under_roc(scores),
    )
    return scores


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Forecast spend as a forward-looking measure of customer value.

    Returns one row per buyer known at `cutoff`, with spend in the preceding 90 days and the predicted and actual
    spend in the 90 days from that date.
    """
    forecast = spend.forecast_spend(read_table(spark, data_dir, "order_lines"), cutoff)
    log.info(
        "spend from %s: mean absolute errors %s",
        cutoff,
        spend.compute_mean_absolute_errors(forecast),
    )
    return forecast


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend products that each buyer has not yet purchased.

    Returns up to ten ranked rows per buyer known at `cutoff`. Candidates are active products that only other buyers
    have purchased.
    """
    lines, products = read_sales(spark, data_dir)
    recommender = Recommender.learn(lines, products, cutoff)
    offers, baseline_hits = run_concurrently(
        spark,
        lambda: materialize(recommender.offers()),
        lambda: count_hits(recommender.best_sellers(), lines, cutoff),
    )
    hits = count_hits(offers, lines, cutoff)
    log.info(
        "offers from %s: taken up by %d buyers, best sellers by %d",
        cutoff,
        hits,
        baseline_hits,
    )
    return offers


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict product categories to impute missing values and cross-check existing ones.

    Returns one row per product, with the category predicted from the names and prices of the other products and a
    confidence score.
    """
    predictions = materialize(
        category_fill.predict_categories(read_table(spark, data_dir, "products"))
    )
    log.info(
        "categories: leave-one-out accuracy %s",
        category_fill.compute_accuracy(predictions),
    )
    return predictions


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Forecast unit sales per category for inventory planning.

    Returns one row per category and day for the four weeks from `cutoff`, with predicted and actual units.
    """
    forecast = demand.forecast_demand(*read_sales(spark, data_dir), cutoff)
    log.info(
        "demand from %s: absolute errors %s",
        cutoff,
        demand.compute_absolute_errors(forecast),
    )
    return forecast.drop("baseline_units")

"""Churn prediction: the probability that a buyer makes no purchase in the 90 days from a cutoff date."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.plans.models.activity import purchase_days, with_prediction


def score_churn(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return a logistic regression `churn_probability` and the actual `churned` label for each pre-cutoff buyer."""
    churned = col("next_days") == 0
    scored = with_prediction(
        purchase_days(lines), cutoff, churned, "binomial", untrained=lit(0.5)
    )
    return scored.select(
        "ss_customer_sk",
        "recency_days",
        churned.alias("churned"),
        col("prediction").alias("churn_probability"),
    )


def area_under_roc(scores: DataFrame) -> float:
    """Return the ROC AUC: the probability that a churned buyer scores higher than a retained one."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scores.withColumn("label", col("churned").cast("double")))

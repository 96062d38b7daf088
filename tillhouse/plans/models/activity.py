"""Point-in-time purchase activity features per buyer, and regression models that predict future activity from them."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tillhouse.defaults import HORIZON_DAYS
from tillhouse.functions.numbers import money_sum_or_zero
from tillhouse.plans.curate.sales import filter_dated_lines, exclude_anonymous
from tillhouse.sources.scratch import materialize, materialize_with_totals


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return daily spend per known buyer, materialised for reuse."""
    by_buyer_and_date = exclude_anonymous(filter_dated_lines(lines)).groupBy(
        "ss_customer_sk", "sale_date"
    )
    return materialize(by_buyer_and_date.agg(F.sum("ss_net_paid").alias("spend")))


def build_activity_snapshot(daily_spend: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate past activity and future `next_` outcomes for each buyer with a purchase before the cutoff."""
    days_ago = col("age")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, HORIZON_DAYS)
    is_in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)
    return (
        daily_spend.withColumn("age", datediff(lit(cutoff), "sale_date"))
        .groupBy("ss_customer_sk")
        .agg(
            F.min(when(is_past, days_ago)).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            count_if(is_past).alias("past_days"),
            count_if(is_recent).alias("recent_days"),
            count_if(is_in_horizon).alias("next_days"),
            money_sum_or_zero(when(is_past, col("spend"))).alias("past_spend"),
            money_sum_or_zero(when(is_recent, col("spend"))).alias("recent_spend"),
            money_sum_or_zero(when(is_in_horizon, col("spend"))).alias("next_spend"),
        )
        .filter("past_days > 0")
    )


def with_prediction(
    daily_spend: DataFrame, cutoff: date, label: Column, family: str, untrained: Column
) -> DataFrame:
    """Return the snapshot at the cutoff with a `prediction` of `label`, an expression over the `next_` columns.

    A generalised linear model is trained on the snapshot one horizon earlier, so all labels are known by the
    cutoff. If that training set is empty, the prediction falls back to `untrained`.
    """
    training_snapshot = build_activity_snapshot(
        daily_spend, cutoff - timedelta(days=HORIZON_DAYS)
    )
    training_df, label_range = materialize_with_totals(
        training_snapshot.select(
            _activity_features().alias("rhythm"), label.cast("double").alias("label")
        ),
        least=F.min("label"),
        greatest=F.max("label"),
    )
    scoring_df = build_activity_snapshot(daily_spend, cutoff)
    if label_range["least"] == label_range["greatest"]:
        return scoring_df.withColumn(
            "prediction", coalesce(lit(label_range["least"]), untrained.cast("double"))
        )
    regression = GeneralizedLinearRegression(family=family, regParam=1e-4)
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(col("rhythm")))
    )
    return model.transform(
        scoring_df.withColumn("features", array_to_vector(_activity_features()))
    ).drop("features")


def _activity_features() -> Column:
    recency = col("recency_days")
    tenure = col("tenure_days")
    frequency = col("past_days")
    missed_visits = recency * frequency / (tenure + HORIZON_DAYS)
    log_features = [
        log1p(feature)
        for feature in (recency, tenure, frequency, "recent_days", missed_visits)
    ]
    return array(*log_features, recency / tenure)

"""Forecast of each buyer's spend in the 90 days from a cutoff, as a forward-looking measure of customer value."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, zeroifnull

from tillhouse.defaults import HORIZON_DAYS
from tillhouse.functions.numbers import safe_divide
from tillhouse.plans.models.activity import purchase_days, with_prediction
from tillhouse.sources.scratch import materialize_with_totals

# Smoothing strength: a buyer's spend per visit is shrunk towards the mean across buyers, weighted as this many visits.
_TYPICAL_VISITS = 2


def forecast_spend(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict spend as the number of purchase days (Poisson regression) times the buyer's spend per purchase day.

    Modelling the two separately stops house accounts, which buy daily and in bulk, from distorting the fit.
    """
    daily_purchases = purchase_days(lines)
    visit_forecast = with_prediction(
        daily_purchases,
        cutoff,
        col("next_days"),
        "poisson",
        untrained=col("recent_days"),
    )
    past_spend = greatest(col("past_spend").cast("double"), lit(0.0))
    buyers, global_stats = materialize_with_totals(
        visit_forecast, typical=zeroifnull(avg(safe_divide(past_spend, "past_days")))
    )
    spend_per_visit = (past_spend + _TYPICAL_VISITS * global_stats["typical"]) / (
        col("past_days") + _TYPICAL_VISITS
    )
    return buyers.select(
        "ss_customer_sk",
        col("recent_spend").alias("previous_spend"),
        col("next_spend").alias("actual_spend"),
        (least("prediction", lit(HORIZON_DAYS)) * spend_per_visit).alias(
            "predicted_spend"
        ),
    )


def compute_mean_absolute_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the `model` and of a naive `baseline` that repeats the last 90 days."""
    actual = col("actual_spend").cast("double")
    prediction_columns = {"model": "predicted_spend", "baseline": "previous_spend"}
    errors = [
        avg(F.abs(actual - col(column))).alias(name)
        for name, column in prediction_columns.items()
    ]
    return forecast.agg(*errors).first().asDict()

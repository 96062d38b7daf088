"""Four-week forecast of daily units per category: the recent level times a weekday factor and a seasonal factor.

The factors are pooled across categories, as most categories have too little data for their own estimates.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.plans.curate.sales import filter_dated_lines, with_catalogue
from tillhouse.sources.scratch import materialize

FORECAST_DAYS = 28
_LEVEL_DAYS = 56
# Exactly 52 weeks, so the lagged date falls on the same weekday.
_SEASONAL_LAG_DAYS = 364


def forecast_demand(lines: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Return actual, predicted and baseline units per forecast day for each category with sales before the cutoff.

    The baseline is the category's daily mean over the four weeks before the cutoff.
    """
    day_offset, units = col("ahead"), col("units")
    item_units = (
        filter_dated_lines(lines)
        .filter(col("ss_sold_date_sk") < to_date_key(cutoff) + FORECAST_DAYS)
        .groupBy("ss_item_sk", datediff("sale_date", lit(cutoff)).alias("ahead"))
        .agg(zeroifnull(F.sum("ss_quantity")).alias("units"))
    )
    daily_units = materialize(
        with_catalogue(item_units, products)
        .groupBy("i_category", "ahead")
        .agg(F.sum(units).alias("units"))
    )
    history = _compute_daily_total_units(daily_units)
    level_days = min(_LEVEL_DAYS, len(history))
    levels = (
        daily_units.filter(day_offset < 0)
        .groupBy(col("i_category").alias("category"))
        .agg(
            F.sum(when(day_offset >= -level_days, units).otherwise(0)).alias(
                "level_units"
            ),
            F.sum(when(day_offset >= -FORECAST_DAYS, units).otherwise(0)).alias(
                "last_units"
            ),
        )
        .withColumn("day", explode(sequence(lit(0), lit(FORECAST_DAYS - 1))))
    )
    factor = get(
        lit(
            (
                _compute_weekday_factors(daily_units)
                * _compute_seasonal_factors(history)
            ).tolist()
        ),
        "day",
    )
    join_condition = col("category").eqNullSafe(col("i_category")) & (
        col("day") == day_offset
    )
    return levels.join(daily_units, join_condition, "left").select(
        col("category").alias("i_category"),
        date_add(lit(cutoff), "day").alias("sale_date"),
        zeroifnull(units).alias("actual_units"),
        (greatest("level_units", lit(0)) / level_days * factor).alias(
            "predicted_units"
        ),
        (col("last_units") / FORECAST_DAYS).alias("baseline_units"),
    )


def compute_absolute_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the `model` and the `baseline`."""
    prediction_columns = {"model": "predicted_units", "baseline": "baseline_units"}
    errors = [
        F.sum(F.abs(col("actual_units") - col(column))).alias(name)
        for name, column in prediction_columns.items()
    ]
    return forecast.agg(*errors).first().asDict()


def _compute_daily_total_units(daily_units: DataFrame) -> np.ndarray:
    """Return total units per day, from the start of last year's level window to the day before the cutoff."""
    totals = dict(
        daily_units.filter(col("ahead").between(-_SEASONAL_LAG_DAYS - _LEVEL_DAYS, -1))
        .groupBy("ahead")
        .sum("units")
        .collect()
    )
    return np.array(
        [max(totals.get(offset, 0), 0) for offset in range(min(totals, default=-1), 0)],
        dtype=float,
    )


def _compute_weekday_factors(daily_units: DataFrame) -> np.ndarray:
    """Return each weekday's historical mean units relative to the mean of all weekdays, or 1 without a full week."""
    daily_totals = (
        daily_units.filter("ahead < 0")
        .groupBy("ahead")
        .agg(greatest(F.sum("units"), lit(0)).alias("units"))
    )
    weekday_stats = (
        daily_totals.groupBy(pmod("ahead", lit(7)))
        .agg(F.sum("units"), F.min("ahead"))
        .collect()
    )
    totals = {weekday: units for weekday, units, _ in weekday_stats}
    history_days = -min((min_offset for _, _, min_offset in weekday_stats), default=0)
    if history_days < 7 or not any(totals.values()):
        return np.ones(FORECAST_DAYS)
    means = np.array(
        [
            totals.get(weekday, 0) / ((history_days + weekday) // 7)
            for weekday in range(7)
        ]
    )
    return np.resize(means / means.mean(), FORECAST_DAYS)


def _compute_seasonal_factors(history: np.ndarray) -> np.ndarray:
    """Return each day's prior-year centred 7-day mean relative to the prior-year level, or 1 if history is too short."""
    prior_level_window = history[:-_SEASONAL_LAG_DAYS]
    if len(prior_level_window) < FORECAST_DAYS or not prior_level_window.any():
        return np.ones(FORECAST_DAYS)
    prior_rolling_means = [
        history[day - _SEASONAL_LAG_DAYS - 3 : day - _SEASONAL_LAG_DAYS + 4].mean()
        for day in range(FORECAST_DAYS)
    ]
    return np.array(prior_rolling_means) / prior_level_window.mean()

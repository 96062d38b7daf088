"""Detect missing, incomplete or duplicated nightly loads of order lines."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    percentile,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import explode_periods
from tillhouse.functions.numbers import money_sum_or_zero, safe_divide
from tillhouse.sources.scratch import materialize_with_totals

# Each load is compared with the same weekday over this many previous weeks and may deviate by up to this factor.
BASELINE_WEEKS = 8
MAX_DEVIATION_FACTOR = 2


def detect_load_anomalies(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Return the daily row count, baseline and `verdict` from the first load through `as_of` or the last load, if later.

    The baseline is a median, so a single bad load does not trigger false positives in the following weeks.
    """
    loads_df, date_range = materialize_with_totals(
        lines_df.groupBy(col("processed_at").cast("date").alias("load_date")).agg(
            count("*").alias("lines"),
            count_if(isnull("ss_customer_sk")).alias("anonymous_lines"),
            F.sum("ss_net_paid").alias("paid"),
        ),
        first=F.min("load_date"),
        last=F.max("load_date"),
    )
    end_date = max(date_range["last"] or as_of, as_of)
    calendar_df = lines_df.sparkSession.range(1).select(
        explode_periods(date_range["first"], end_date, "DAY").alias("load_date")
    )
    daily_df = (
        loads_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("load_date")
        .agg(
            zeroifnull(F.sum("lines")).alias("line_count"),
            money_sum_or_zero("paid").alias("revenue"),
            safe_divide(F.sum("anonymous_lines"), F.sum("lines")).alias(
                "anonymous_share"
            ),
        )
    )
    baseline_window = (
        Window.partitionBy(weekday("load_date"))
        .orderBy("load_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    line_count = col("line_count")
    baseline = col("usual_lines")
    verdict = (
        when(baseline.isNull() | (baseline == 0), "unknown")
        .when(line_count == 0, "missing")
        .when(line_count * MAX_DEVIATION_FACTOR < baseline, "low")
        .when(line_count > baseline * MAX_DEVIATION_FACTOR, "high")
        .otherwise("normal")
    )
    return daily_df.withColumn(
        "usual_lines", percentile(line_count, 0.5).over(baseline_window)
    ).withColumn("verdict", verdict)

"""Streaming jobs that deduplicate order lines and sessionise purchases into activity periods."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff

from tillhouse.functions.dates import date_of_key, year_month
from tillhouse.functions.numbers import money_sum_or_zero
from tillhouse.operators.merge import find_new_rows
from tillhouse.plans.curate.sales import filter_dated_lines, exclude_anonymous
from tillhouse.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    TILL_FIELDS,
    YEAR_MONTH,
    build_schema,
)
from tillhouse.sources.scratch import materialize, materialize_with_totals
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.batches import apply_batches
from tillhouse.streaming.corrections import CorrectedTable

ACTIVITY_PERIODS = build_schema(
    ss_customer_sk=BIGINT, first_day=DATE, last_day=DATE, line_count=BIGINT, spend=MONEY
)

MAX_GAP_DAYS = 30


def drop_copies(lines: DataFrame, root: str) -> VersionedTable:
    """Deduplicate order lines across loads, appending only the first occurrence of each.

    Duplicates can arrive arbitrarily late, so a state store would need a full copy of the table. Instead, each
    batch is checked against the table itself, reading only the partitions for the batch's sale months.
    """
    table = VersionedTable(
        lines.sparkSession,
        f"{root}/lines",
        build_schema(TILL_FIELDS, YEAR_MONTH),
        YEAR_MONTH.names,
    )
    partition_columns = year_month(date_of_key(col("ss_sold_date_sk")))

    def append_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        date_keys_df = batch_df.select("ss_sold_date_sk").distinct()
        stored_df = table.read(
            table.partitions_of(date_keys_df.withColumns(partition_columns))
        )
        table.append(
            find_new_rows(batch_df, stored_df).withColumns(partition_columns),
            batch_id=batch_id,
        )

    return apply_batches(lines.select(TILL_FIELDS.names), table, root, append_new_lines)


def merge_activity_periods(
    periods_df: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Merge each customer's activity periods that overlap or are at most `max_gap_days` apart."""
    customer_window = Window.partitionBy("ss_customer_sk").orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_df.withColumn(
            "after_break", datediff("first_day", max_previous_end) > max_gap_days
        )
        .withColumn("spell", count_if("after_break").over(customer_window))
        .groupBy("ss_customer_sk", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("line_count").alias("line_count"),
            money_sum_or_zero("spend").alias("spend"),
        )
        .drop("spell")
    )


def track_spells(
    lines: DataFrame, root: str, max_gap_days: int = MAX_GAP_DAYS
) -> VersionedTable:
    """Maintain each customer's activity periods, including open ones. A late order line can merge two periods.

    Each new sale date becomes a one-day period that is merged with the customer's stored periods, and only changed
    periods are written. The table is partitioned by end year, and partitions too old for the batch to affect are
    pruned.
    """
    table = CorrectedTable.at(
        lines.sparkSession,
        f"{root}/spells",
        build_schema(ACTIVITY_PERIODS, end_year=INT),
        ["end_year"],
    )

    def update_periods(batch_df: DataFrame, batch_id: int) -> None:
        daily_df, metrics = materialize_with_totals(
            batch_df.groupBy("ss_customer_sk", col("sale_date").alias("first_day")).agg(
                count("*").alias("line_count"),
                money_sum_or_zero("ss_net_paid").alias("spend"),
            ),
            reach=F.year(date_sub(F.min("first_day"), max_gap_days)),
        )
        min_year = metrics["reach"] or math.inf
        affected_partitions = {
            (year,) for (year,) in table.version().partitions() if int(year) >= min_year
        }
        stored_df = materialize(
            table.read_for(daily_df, "ss_customer_sk", affected_partitions)
        )
        periods_df = stored_df.drop("end_year").unionByName(
            daily_df.withColumn("last_day", col("first_day"))
        )
        merged_df = merge_activity_periods(periods_df, max_gap_days).withColumn(
            "end_year", F.year("last_day")
        )
        table.correct(stored_df, merged_df, batch_id=batch_id)

    purchases_df = exclude_anonymous(filter_dated_lines(lines)).select(
        "ss_customer_sk", "sale_date", "ss_net_paid"
    )
    return apply_batches(purchases_df, table, root, update_periods)

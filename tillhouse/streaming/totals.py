"""Running totals over a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tillhouse.functions.numbers import mean, money_sum, money_sum_or_zero
from tillhouse.operators.merge import latest_per_key
from tillhouse.plans.curate.sales import (
    profit_input_aggregates,
    filter_dated_lines,
    total_profit,
    with_catalogue,
)
from tillhouse.schemas import BIGINT, DATE, MONEY, STRING, build_schema
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.batches import apply_batches

DAILY_REVENUE = build_schema(
    sale_date=DATE,
    i_category=STRING,
    line_count=BIGINT,
    units=BIGINT,
    revenue=MONEY,
    gross_profit=MONEY,
)


def keep_customer_stats(
    lines: DataFrame, root: str, compact_every: int = 16
) -> DataFrame:
    """Maintain each customer's recency, frequency and spend, and return the current metrics.

    Spark's state store holds the totals. Each batch appends only the updated customers, so its cost does not
    grow with the table. Superseded rows are dropped every `compact_every` batches.
    """
    stats_df = lines.groupBy("ss_customer_sk").agg(
        count("ss_ticket_number").alias("total_orders"),
        count_if(~col("is_profitable")).alias("unprofitable_orders"),
        money_sum("ss_net_paid").alias("total_spend"),
        mean("ss_net_paid").alias("avg_order_value"),
        F.sum("ss_quantity").alias("total_items_bought"),
        F.min("ss_sold_date_sk").alias("first_purchase_date_sk"),
        F.max("ss_sold_date_sk").alias("last_purchase_date_sk"),
    )
    table = VersionedTable(
        lines.sparkSession,
        f"{root}/stats",
        build_schema(stats_df.schema, batch_id=BIGINT),
    )

    def get_latest_stats(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["ss_customer_sk"], ["batch_id"])

    def update_stats(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.withColumn("batch_id", lit(batch_id).cast(BIGINT))
        if (batch_id + 1) % compact_every:
            table.append(updates_df, batch_id=batch_id)
        else:
            table.overwrite(
                get_latest_stats(
                    table.read().union(table.read_staged(table.stage(updates_df)))
                ),
                batch_id=batch_id,
            )

    return get_latest_stats(
        apply_batches(stats_df, table, root, update_stats, output_mode="update").read()
    ).drop("batch_id")


def keep_daily_revenue(
    lines: DataFrame, root: str, products: DataFrame
) -> VersionedTable:
    """Maintain revenue and profit per sale date and category. Late lines update the totals for their sale date.

    The output table is small and also serves as the state. Each batch is pre-aggregated by item and date before
    the catalogue join, so best-selling items do not skew the join.
    """
    table = VersionedTable(lines.sparkSession, f"{root}/daily_revenue", DAILY_REVENUE)

    def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = (
            count("*").alias("lines"),
            F.sum("ss_quantity").alias("units"),
            money_sum("ss_net_paid").alias("paid"),
        )
        item_totals_df = with_catalogue(
            filter_dated_lines(batch_df)
            .groupBy("sale_date", "ss_item_sk")
            .agg(*aggregates, *profit_input_aggregates()),
            products,
        )
        incoming_df = item_totals_df.select(
            "sale_date", "i_category", "lines", "units", "paid", total_profit()
        )
        daily_totals_df = (
            table.read()
            .union(incoming_df)
            .groupBy("sale_date", "i_category")
            .agg(
                F.sum("line_count").alias("line_count"),
                zeroifnull(F.sum("units")).alias("units"),
                money_sum_or_zero("revenue").alias("revenue"),
                money_sum_or_zero("gross_profit").alias("gross_profit"),
            )
        )
        table.overwrite(daily_totals_df, batch_id=batch_id)

    return apply_batches(lines, table, root, update_daily_totals)

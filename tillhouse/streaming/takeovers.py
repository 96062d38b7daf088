"""Flag possible account takeovers by joining a stream of account changes to a stream of large purchases.

Either side of a match can arrive arbitrarily late, so a stream-stream join would need unbounded executor state
for both streams. Instead, they are unioned into a single event stream that is persisted in a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode, lit, sequence, year

from tillhouse.operators.joins import lookup_join_on_columns
from tillhouse.operators.merge import find_new_rows
from tillhouse.plans.curate.sales import filter_dated_lines
from tillhouse.schemas import BIGINT, DATE, INT, TIMESTAMP_NTZ, build_schema
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.batches import apply_batches, append_batch_once

LARGE_AMOUNT = 100
DAYS_AFTER_UPDATE = 3

FLAGGED_ORDERS = build_schema(
    customer_id=BIGINT,
    updated_at=TIMESTAMP_NTZ,
    ss_ticket_number=BIGINT,
    sale_date=DATE,
    days_after=INT,
)

# ss_ticket_number is null for account changes, and updated_at is null for purchases.
_EVENTS = build_schema(
    customer_id=BIGINT,
    day=DATE,
    updated_at=TIMESTAMP_NTZ,
    ss_ticket_number=BIGINT,
    batch_id=BIGINT,
    year=INT,
)


def flag_orders_after_updates(
    extracts: DataFrame, lines: DataFrame, root: str
) -> VersionedTable:
    """Flag tickets with a high-value line on the day of an account change or in the following three days.

    Each match is appended once, as soon as both events have arrived. Only year partitions within the batch's
    join window are read.
    """
    spark = lines.sparkSession
    events_table = VersionedTable(spark, f"{root}/events", _EVENTS, ["year"])
    table = VersionedTable(spark, f"{root}/matches", FLAGGED_ORDERS)
    window_years = array(
        [
            year(date_add("day", offset))
            for offset in (-DAYS_AFTER_UPDATE, DAYS_AFTER_UPDATE)
        ]
    )

    def append_matches(batch_df: DataFrame, batch_id: int) -> None:
        partitions = events_table.partitions_of(
            batch_df.select(explode(window_years).alias("year"))
        )
        prior_df = events_table.read(partitions).filter(col("batch_id") < batch_id)
        metadata_columns = {"batch_id": lit(batch_id).cast(BIGINT), "year": year("day")}
        staged = events_table.stage(
            find_new_rows(batch_df, prior_df).withColumns(metadata_columns)
        )
        append_batch_once(events_table, staged, batch_id)
        new_df = events_table.read_staged(staged)
        table.append(
            _join_changes_to_purchases(new_df, new_df.union(prior_df)).union(
                _join_changes_to_purchases(prior_df, new_df)
            ),
            batch_id=batch_id,
        )

    return apply_batches(_build_events(extracts, lines), table, root, append_matches)


def _build_events(extracts: DataFrame, lines: DataFrame) -> DataFrame:
    changes_df = extracts.select(
        "customer_id", col("updated_at").cast("date").alias("day"), "updated_at"
    )
    purchases_df = filter_dated_lines(
        lines.filter(col("ss_net_paid") >= LARGE_AMOUNT)
    ).select(
        col("ss_customer_sk").alias("customer_id"),
        col("sale_date").alias("day"),
        "ss_ticket_number",
    )
    return changes_df.unionByName(purchases_df.dropna(), allowMissingColumns=True)


def _join_changes_to_purchases(
    change_events_df: DataFrame, purchase_events_df: DataFrame
) -> DataFrame:
    """Join the account changes in `change_events_df` to the purchases in `purchase_events_df`.

    Each change is exploded into the four dates of its window, which turns the range join into an equi-join.
    """
    window_dates_df = (
        change_events_df.dropna(subset="updated_at")
        .withColumn("days_after", explode(sequence(lit(0), lit(DAYS_AFTER_UPDATE))))
        .select(
            "customer_id",
            "updated_at",
            "days_after",
            date_add("day", "days_after").alias("sale_date"),
        )
    )
    purchases_df = purchase_events_df.select(
        "customer_id", "ss_ticket_number", col("day").alias("sale_date")
    ).dropna()
    return lookup_join_on_columns(
        purchases_df, window_dates_df, ["customer_id", "sale_date"]
    ).select(FLAGGED_ORDERS.names)

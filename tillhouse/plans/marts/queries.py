"""The marts, built from a folder of input tables. Each publishes to a new scratch folder."""

from datetime import datetime
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, collect_set, count, flatten, size

from tillhouse.defaults import RUN_START
from tillhouse.functions.numbers import money_sum_or_zero
from tillhouse.plans.conform.customers import conform, get_latest_profiles
from tillhouse.plans.curate.customer_360 import build_customer_360
from tillhouse.plans.marts.compaction import OrderLineStore
from tillhouse.plans.marts.release import RELEASE, publish_release
from tillhouse.plans.marts.star import SalesStarSchema
from tillhouse.sources.scratch import delete_scratch_path, new_scratch_path
from tillhouse.sources.tables import read_sales, read_table
from tillhouse.sources.versioned import VersionedTable

_PROCESS_SECRET = token_bytes(32)


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sales fact table and dimensions that reporting tools can join without dropping or duplicating rows.

    Returns the fact table joined to the dimensions: every order line with its date, product and customer attributes
    as of the sale date. Unknown attributes are null.
    """
    star = SalesStarSchema(spark, new_scratch_path(spark, "star"))
    star.publish(
        *read_sales(spark, data_dir), read_table(spark, data_dir, "customer_extracts")
    )
    fact_cols = [
        "ss_ticket_number",
        "ss_customer_sk",
        "ss_item_sk",
        "ss_quantity",
        "ss_net_paid",
        "ss_gross_profit",
    ]
    return star.read_joined().select(
        *fact_cols,
        "sale_date",
        "i_product_name",
        "i_category",
        "valid_from",
        "country",
        "customer_segment"
    )


def masked_customer_release(
    spark: SparkSession,
    data_dir: str,
    secret: bytes | None = None,
    started_at: datetime = RUN_START,
) -> DataFrame:
    """Publish de-identified customer segment and spend data for analysts.

    Returns one pseudonymised row per customer. Where fewer than ten share a birth country and ten-year age band, the
    country is masked, then the age band if needed, and any remaining group under ten is suppressed. `secret` defaults
    to a random per-process value, so pseudonyms cannot be linked across processes.
    """
    profiles = conform(
        get_latest_profiles(read_table(spark, data_dir, "raw_customers")), started_at
    )
    customers = build_customer_360(
        profiles, *read_sales(spark, data_dir), started_at, keep_ties=False
    )
    target = VersionedTable(spark, new_scratch_path(spark, "release"), RELEASE)
    publish_release(customers, target, _PROCESS_SECRET if secret is None else secret)
    return target.read()


def compact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order lines by load date, then compact the small files into a few large files per sale month.

    The rows are verified before publishing, and this run's small files are deleted afterwards. Returns one row per
    month with its row count, number of load dates, revenue, file count and the row count of its largest file.
    """
    store = OrderLineStore(spark, new_scratch_path(spark, "order_lines"))
    store.land(read_table(spark, data_dir, "order_lines"))
    for folder in store.compact().replaced_folders:
        delete_scratch_path(spark, folder)
    file_stats = (
        store.compacted.read()
        .groupBy("sale_month", col("_metadata.file_path"))
        .agg(
            count("*").alias("rows"),
            collect_set(col("processed_at").cast("date")).alias("load_dates"),
            F.sum("ss_net_paid").alias("paid"),
        )
    )
    return file_stats.groupBy("sale_month").agg(
        F.sum("rows").alias("row_count"),
        size(array_distinct(flatten(collect_set("load_dates"))))
        .cast("bigint")
        .alias("load_days"),
        money_sum_or_zero("paid").alias("revenue"),
        count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
    )

"""The conform jobs, run on a folder of input tables. Each publishes to a new scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_START
from tillhouse.plans.conform import files, job
from tillhouse.sources.catalog import registered, generate_unique_name
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, table_path
from tillhouse.sources.versioned import Partition, VersionedTable


def conform_customers(
    spark: SparkSession,
    data_dir: str,
    year: str = "2024",
    month: str = "1",
    started_at: datetime = RUN_START,
) -> DataFrame:
    """Conform one monthly delivery from a raw catalog table into processed customers.

    Each raw row produces one row with named columns, a normalized email and country, and a derived full name, birth
    date and age. The login is dropped. Nothing is published unless the delivery passes the quality gates.
    """
    target = job.processed_customers(spark, new_scratch_path(spark, "processed"))
    with registered(spark, table_path(data_dir, "raw_customers")) as source_table:
        job.run_conform(source_table, target, year, month, started_at)
    return target.read([(year, month)])


def conform_backfill(
    spark: SparkSession,
    data_dir: str,
    redelivered: Partition = ("2024", "1"),
    started_at: datetime = RUN_START,
) -> DataFrame:
    """Backfill the processed customers table from all available deliveries.

    The backfill runs in two batches, and the second detects which deliveries are still missing. The `redelivered`
    month is then reprocessed, overwriting only its own partition. Returns the full table.
    """
    raw = read_table(spark, data_dir, "raw_customers")
    target = job.processed_customers(spark, new_scratch_path(spark, "processed"))
    job.run_backfill(raw, target, started_at, at_most=2)
    job.run_backfill(raw, target, started_at)
    if redelivered in target.version().partitions():
        job.publish_deliveries(raw, target, [redelivered], started_at)
    return target.read()


def conform_quality_gates(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Apply the quality gates, rejecting deliveries with too many null customer keys.

    Rows with a null key are quarantined, and the remaining rows are published if they make up at least 95% of the
    delivery. Returns one row per delivery with its row counts and the result of each gate.
    """
    root = new_scratch_path(spark, "gated")
    return job.publish_passing_deliveries(
        read_table(spark, data_dir, "raw_customers"),
        job.processed_customers(spark, f"{root}/processed"),
        job.get_rejected_customers_table(spark, f"{root}/rejected"),
        started_at,
    )


def load_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pipe-delimited customer deliveries into a new raw catalog table.

    Returns one row per line that has 18 fields and valid values in its integer fields. Malformed lines are
    quarantined unchanged, along with the rejection reason.
    """
    root = new_scratch_path(spark, "deliveries")
    quarantine = VersionedTable(spark, f"{root}/quarantine", files.QUARANTINED_LINES)
    table_name = generate_unique_name("raw_customers")
    files.load_lines(
        read_table(spark, data_dir, "customer_file_lines"),
        table_name,
        f"{root}/raw",
        quarantine,
    )
    return spark.table(table_name)

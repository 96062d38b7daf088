"""The ingest jobs, run on a folder of input tables. Each publishes to a new scratch folder."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_START
from tillhouse.functions.dates import year_month
from tillhouse.plans.ingest import history, purge, upkeep
from tillhouse.schemas import LAKE_CUSTOMERS, YEAR_MONTH, build_schema
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.versioned import VersionedTable


def lake_repair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a customer table in which earlier overwrites left several rows per customer.

    Returns the most recently stored row for each customer, with the number of duplicates removed. Empty partitions
    are dropped, and readers see the previous table version until the repair is complete.
    """
    schema = build_schema(LAKE_CUSTOMERS, YEAR_MONTH)
    table = VersionedTable(
        spark,
        new_scratch_path(spark, "customers"),
        schema,
        YEAR_MONTH.names,
        scattered=True,
    )
    table.append(
        read_table(spark, data_dir, "lake_customers").withColumns(
            year_month("updated_at")
        )
    )
    return upkeep.deduplicate_table(table)


def lake_sync_with_deletes(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Sync the changes that a watermark misses: deleted customers and updates that left `updated_at` unchanged.

    Returns one row per customer in the source or the lake, with the action taken. Customers missing from the source
    are soft-deleted and keep their last values.
    """
    table = VersionedTable(spark, new_scratch_path(spark, "customers"), LAKE_CUSTOMERS)
    table.append(read_table(spark, data_dir, "lake_customers"))
    return upkeep.sync_table(
        table, read_table(spark, data_dir, "source_customers"), started_at
    ).read()


def purge_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes throughout the lake while preserving revenue totals.

    Publishes copies of the customer tables without the deleted customers, and a copy of the order lines with their
    lines anonymised. Returns one row per deleted customer, with the affected row count for each table.
    """
    tables = purge.CustomerTables(
        lake_customers=read_table(spark, data_dir, "lake_customers"),
        customer_extracts=read_table(spark, data_dir, "customer_extracts"),
        raw_customers=read_table(spark, data_dir, "raw_customers"),
        order_lines=read_table(spark, data_dir, "order_lines"),
    )
    source = read_table(spark, data_dir, "source_customers")
    return purge.purge_customers(source, tables, new_scratch_path(spark, "purged"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 customer dimension for point-in-time joins.

    Returns one row per customer and period of unchanged email, phone, country and segment. Each period ends where
    the next begins, and the current one has a null `valid_to`.
    """
    table = VersionedTable(
        spark, new_scratch_path(spark, "history"), history.CUSTOMER_PERIODS
    )
    table.overwrite(
        history.build_validity_periods(read_table(spark, data_dir, "customer_extracts"))
    )
    return table.read()


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit log of changes to customer names, contact details and segments, with old and new values.

    Returns one row for each field that changed between consecutive versions. Versions are ordered by event time
    (`updated_at`), not by arrival time.
    """
    return history.detect_field_changes(
        read_table(spark, data_dir, "customer_extracts")
    )

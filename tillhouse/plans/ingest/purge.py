"""Propagation of source deletes through the lake, preserving revenue totals."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.gates import QualityGateError
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable


@dataclass(frozen=True)
class CustomerTables:
    """The tables that contain customer-level data."""

    lake_customers: DataFrame
    customer_extracts: DataFrame
    raw_customers: DataFrame
    order_lines: DataFrame


# Table name -> (customer key column, report column for the purged row count).
_TABLES = {
    "lake_customers": ("customer_id", "lake_rows"),
    "customer_extracts": ("customer_id", "extract_rows"),
    "raw_customers": ("col0", "raw_rows"),
    "order_lines": ("ss_customer_sk", "lines_anonymised"),
}


def purge_customers(source: DataFrame, tables: CustomerTables, root: str) -> DataFrame:
    """Publish copies of the tables under `root`, purging previously ingested customers missing from the source.

    Their profiles are deleted and their order lines anonymised. The copies are validated after staging, and
    none is published if a deleted key remains. Returns affected row counts per deleted customer and table.
    """
    ingested_ids = tables.lake_customers.select("customer_id").union(
        tables.customer_extracts.select("customer_id")
    )
    deleted_ids = materialize(
        ingested_ids.distinct()
        .join(source, "customer_id", "left_anti")
        .toDF("deleted_id")
    )

    spark, purged = source.sparkSession, vars(_without(tables, deleted_ids))
    targets = {
        name: VersionedTable(spark, f"{root}/{name}", df.schema)
        for name, df in purged.items()
    }
    writes = run_concurrently(
        spark, *(partial(targets[name].stage, df) for name, df in purged.items())
    )
    staged_writes = dict(zip(purged, writes))
    staged_tables = CustomerTables(
        **{
            name: targets[name].read_staged(write)
            for name, write in staged_writes.items()
        }
    )
    if _find_deleted_key_references(staged_tables, deleted_ids).count():
        raise QualityGateError("a deleted customer remains in the purged copies")
    for name, write in staged_writes.items():
        targets[name].publish(write)

    counts = [
        count_if(col("table") == name).alias(report_column)
        for name, (_, report_column) in _TABLES.items()
    ]
    return (
        _find_deleted_key_references(tables, deleted_ids)
        .groupBy("customer_id")
        .agg(*counts)
    )


def _without(tables: CustomerTables, deleted_ids: DataFrame) -> CustomerTables:
    def drop_profiles(table_name: str) -> DataFrame:
        return lookup_join(
            getattr(tables, table_name),
            deleted_ids,
            _TABLES[table_name][0],
            "deleted_id",
            "left_anti",
        )

    is_deleted = col("deleted_id").isNotNull()
    anonymised_lines = lookup_join(
        tables.order_lines, deleted_ids, "ss_customer_sk", "deleted_id"
    ).withColumns(
        {
            "ss_customer_sk": when(~is_deleted, col("ss_customer_sk")),
            "has_missing_customer": is_deleted | col("has_missing_customer"),
        }
    )
    return CustomerTables(
        drop_profiles("lake_customers"),
        drop_profiles("customer_extracts"),
        drop_profiles("raw_customers"),
        anonymised_lines.drop("deleted_id"),
    )


def _find_deleted_key_references(
    tables: CustomerTables, deleted_ids: DataFrame
) -> DataFrame:
    """Return the customer ID and table name of every row that references a deleted customer."""
    key_references = [
        getattr(tables, name).select(
            col(key_column).alias("customer_id"), lit(name).alias("table")
        )
        for name, (key_column, _) in _TABLES.items()
    ]
    return lookup_join(
        reduce(DataFrame.union, key_references),
        deleted_ids,
        "customer_id",
        "deleted_id",
        "left_semi",
    )

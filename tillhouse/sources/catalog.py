"""Helpers for registering tables and views in the session catalog."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.sources import filesystem
from tillhouse.sources.versioned import VersionedTable, Write


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid4().hex}"


@contextmanager
def registered(spark: SparkSession, path: str) -> Iterator[str]:
    """Temporarily register a Parquet dataset as an external table and yield its name. Its files are not modified."""
    table_name = generate_unique_name("dataset")
    # Qualify the path because the catalog resolves relative paths against the warehouse directory.
    spark.catalog.createTable(
        table_name, filesystem.qualify_path(spark, path), "parquet"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def register_view(table: VersionedTable, view_name: str) -> None:
    """Create or replace a catalog view that exposes the table's current version to SQL queries.

    The view applies a partition filter to an external table covering all written directories, so switching versions
    is atomic. Schema evolution only adds columns, so the column count uniquely identifies each schema.
    """
    spark = table.spark
    external_table = f"{view_name}_files_{len(table.schema)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema.toDDL()}, write_id STRING) USING parquet "
        f"PARTITIONED BY ({', '.join(['write_id', *table.partition_by])}) "
        f"LOCATION {_to_sql_literal(filesystem.qualify_path(spark, table.data_folder))}"
    )
    spark.catalog.recoverPartitions(external_table)
    predicate = (
        " OR ".join(
            _build_write_predicate(table, write) for write in table.version().writes
        )
        or "false"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(table.schema.names)} FROM {external_table} WHERE {predicate}"
    )


def _build_write_predicate(table: VersionedTable, write: Write) -> str:
    """Build a SQL predicate that matches rows in the write's active partitions."""
    predicates = [
        " AND ".join(
            f"{name} <=> {_to_sql_literal(value)}"
            for name, value in zip(table.partition_by, partition)
        )
        for partition in write.partitions()
    ]
    return f"write_id = {_to_sql_literal(write.write_id)}" + (
        "" if write.whole else f" AND ({' OR '.join(predicates)})"
    )


def _to_sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )

"""Parse delivered text lines into the positional raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, size, split, when

from tillhouse.functions.text import empty_to_null, parse_integer
from tillhouse.schemas import (
    BIGINT,
    CUSTOMER_FILE_LINES,
    POSITIONAL_FIELDS,
    RAW_CUSTOMERS,
    STRING,
    YEAR_MONTH,
    build_schema,
)
from tillhouse.sources.filesystem import qualify_path
from tillhouse.sources.versioned import VersionedTable

QUARANTINED_LINES = build_schema(CUSTOMER_FILE_LINES, reason=STRING)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse pipe-delimited lines into col0 through col17 and add a rejection `reason`, which is null for valid lines.

    Spark's CSV parser is not used because the format has no quoting or escaping and values are not trimmed.
    """
    parsed_columns = {}
    reason = when(empty_to_null("line").isNull(), "empty_line").when(
        size("fields") != len(POSITIONAL_FIELDS), "wrong_field_count"
    )
    for index, field in enumerate(POSITIONAL_FIELDS):
        raw_value = get("fields", index)
        if field.dataType == BIGINT:
            parsed_columns[field.name] = parse_integer(raw_value)
            reason = reason.when(
                (raw_value != "") & col(field.name).isNull(),
                f"bad_integer_in_{field.name}",
            )
        else:
            parsed_columns[field.name] = empty_to_null(raw_value)
    # Wrap the split in a generator (explode) so it is evaluated once, rather than for each field that a filter tests.
    split_lines = lines.withColumn("fields", explode(array(split("line", r"\|"))))
    return (
        split_lines.withColumns(parsed_columns)
        .withColumn("reason", reason)
        .drop("fields")
    )


def load_lines(
    lines: DataFrame, table_name: str, table_path: str, quarantine_table: VersionedTable
) -> None:
    """Append valid lines to a catalog table, creating it if needed, and invalid lines to the quarantine table.

    The load is idempotent: existing `line_id` values are skipped, so an interrupted load can be retried.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines)
    is_valid = col("reason").isNull()
    quarantine_table.append(
        parsed.filter(~is_valid).join(quarantine_table.read(), "line_id", "left_anti")
    )
    valid_rows = parsed.filter(is_valid).select("line_id", *RAW_CUSTOMERS.names)
    if spark.catalog.tableExists(table_name):
        # IDs are assigned in arrival order, so this lower bound lets the scan skip files from earlier loads.
        (min_line_id,) = lines.agg(F.min("line_id")).first()
        valid_rows = valid_rows.join(
            spark.table(table_name).filter(col("line_id") >= min_line_id),
            "line_id",
            "left_anti",
        )
    valid_rows.write.saveAsTable(
        table_name,
        "parquet",
        "append",
        YEAR_MONTH.names,
        path=qualify_path(spark, table_path),
    )

"""Read Parquet inputs with their declared schemas and write exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import INPUT_TABLES, SchemaError, require_columns
from tillhouse.sources.filesystem import read_stored_columns
from tillhouse.sources.versioned import VersionedTable, is_published


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `<data_dir>/<name>.parquet`."""
    return _read_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the `order_lines` and `products` tables."""
    return read_table(spark, data_dir, "order_lines"), read_table(
        spark, data_dir, "products"
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from a versioned table or a plain Parquet dataset."""
    if is_published(spark, path):
        return require_columns(VersionedTable.open(spark, path).read(), schema)
    return _read_parquet(spark, path, schema)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema so that partition values such as month=1 remain strings.

    Spark would silently fill missing columns with nulls, so column names are validated against the stored columns.
    """
    df = spark.read.schema(schema).parquet(path)
    if missing := set(schema.names) - set(read_stored_columns(df) or schema.names):
        raise SchemaError(f"{path} lacks the columns {sorted(missing)}")
    return require_columns(df, schema)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as CSV with a header, preserving leading and trailing whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

"""Data quality gates that rows must pass before they are published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Minimum percentage of input rows that a step must retain (inclusive).
MIN_RETENTION_PCT = 95


class QualityGateError(ValueError):
    """Raised when rows fail a quality gate and are not published."""


def meets_retention_threshold(
    input_count: Column | int, output_count: Column | int
) -> Column | bool:
    """Check the retention threshold, using integer arithmetic so that the boundary is exact."""
    return output_count * 100 >= input_count * MIN_RETENTION_PCT


def require_retention(dataset_name: str, input_count: int, output_count: int) -> None:
    if not meets_retention_threshold(input_count, output_count):
        raise QualityGateError(
            f"{dataset_name} keeps {output_count} of {input_count} rows, under {MIN_RETENTION_PCT}%"
        )


def require_non_empty(dataset_name: str, row_count: int) -> None:
    if row_count == 0:
        raise QualityGateError(f"{dataset_name} has no rows")


def require_unique(dataset_name: str, df: DataFrame, key: str) -> None:
    duplicate = df.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate is not None:
        raise QualityGateError(
            f"{dataset_name} has {duplicate['count']} rows with {key} = {duplicate[key]}"
        )

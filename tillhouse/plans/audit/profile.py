"""Column profiling to detect malformed or shifted fields before a delivery is conformed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, trim, when


def profile_columns(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute null, blank and exact distinct counts, length range and mode for each group and column.

    Values are cast to strings. All metrics are derived from one scan and one shared value frequency aggregation.
    """
    string_df = df.select(*group_keys, *(col(name).cast("string") for name in columns))
    unpivoted = string_df.unpivot(
        list(group_keys), list(columns), "column_name", "value"
    )
    value_counts = unpivoted.groupBy(*group_keys, "column_name", "value").agg(
        count("*").alias("times")
    )

    value, frequency = col("value"), col("times")
    mode_struct = F.min(when(value.isNotNull(), struct(-frequency, value)))
    return value_counts.groupBy(*group_keys, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(when(trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        mode_struct.getField("value").alias("top_value"),
        F.max(when(value.isNotNull(), frequency)).alias("top_count"),
    )

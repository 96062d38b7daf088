"""Single-pass detection of hot keys, such as house accounts, without grouping by the key columns."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

# A frequent-items sketch that tracks n values overcounts by at most 3.5 / n of the rows.
_MAX_TRACKED_VALUES = 4000
_MERGE_TASKS = 256


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find every value that appears in at least `min_fraction` of the rows.

    The result may include false positives with a frequency as low as 60% of `min_fraction`.
    Sketches are merged in two stages so that no single task has to read one from every input split.
    """
    threshold = 0.75 * min_fraction
    max_tracked = lit(_MAX_TRACKED_VALUES)
    sketches = df.groupBy(spark_partition_id() % _MERGE_TASKS).agg(
        count("*").alias("rows"),
        *(
            call_function("approx_top_k_accumulate", column, max_tracked).alias(column)
            for column in columns
        ),
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(ceil(1 / threshold))
    )
    return (
        sketches.unpivot("rows", list(columns), "key_column", "sketch")
        .groupBy("key_column")
        .agg(top_k.alias("commonest"), F.sum("rows").alias("total_lines"))
        .select(
            "key_column",
            inline("commonest").alias("key_value", "line_count_est"),
            "total_lines",
        )
        .filter(
            isnotnull("key_value")
            & (col("line_count_est") >= col("total_lines") * threshold)
        )
    )

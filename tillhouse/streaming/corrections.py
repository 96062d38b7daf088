"""A merge-on-read table that appends streaming corrections to avoid rewriting unchanged rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.operators.merge import filter_by_batch_keys
from tillhouse.schemas import BIGINT, build_schema
from tillhouse.sources.versioned import Partition, VersionedTable


class CorrectedTable(VersionedTable):
    """A versioned table that stores inserts with `weight` 1 and retractions with `weight` -1.

    Reads sum the weights of identical rows. So does `compact`, which periodically merges in the corrections.
    """

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> "CorrectedTable":
        return cls(spark, root, build_schema(schema, weight=BIGINT), partition_by)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return _sum_weights(super().read(partitions))

    def read_for(
        self, batch_df: DataFrame, key: str, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read the current rows for the batch's keys, without weights. Other keys are scanned but not shuffled."""
        return _sum_weights(
            filter_by_batch_keys(super().read(partitions), batch_df, key)
        ).drop("weight")

    def correct(self, old_df: DataFrame, new_df: DataFrame, **marks) -> None:
        """Retract the current rows `old_df` and insert `new_df`. Rows present in both are not written."""
        weighted_df = new_df.withColumn("weight", lit(1)).unionByName(
            old_df.withColumn("weight", lit(-1))
        )
        self.append(_sum_weights(weighted_df), **marks)


def _sum_weights(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(df.drop("weight").columns)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )

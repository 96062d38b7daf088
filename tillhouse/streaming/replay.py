"""Replay stored tables through a streaming job for backfills or test runs."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_dataset
from tillhouse.streaming.batches import FILES_PER_BATCH, read_parquet_stream

Result = TypeVar("Result")

_BATCHES_AFTER_TRIAL = 2


@dataclass(frozen=True)
class Feed:
    """A directory of Parquet files used as a streaming source."""

    spark: SparkSession
    folder: str
    schema: StructType
    file_names: list[str]

    @classmethod
    def of(cls, spark: SparkSession, path: str, schema: StructType) -> "Feed":
        """Create a feed that reads `path` in place, or a split copy if it has too few files for several batches."""
        df = read_dataset(spark, path, schema)
        min_files = 1 + _BATCHES_AFTER_TRIAL
        files = df.inputFiles()
        if len(files) < min_files:
            path = new_scratch_path(spark, "landing")
            df.write.option("maxRecordsPerFile", ceil(df.count() / min_files)).parquet(
                path
            )
            files = spark.read.schema(schema).parquet(path).inputFiles()
        return cls(
            spark, path, schema, [unquote(file.rpartition("/")[2]) for file in files]
        )

    def first_file(self) -> DataFrame:
        return read_parquet_stream(
            self.spark,
            self.folder,
            self.schema,
            named=escape_glob(min(self.file_names)),
        )

    def all_files(self) -> DataFrame:
        files_per_batch = ceil(max(len(self.file_names) - 1, 1) / _BATCHES_AFTER_TRIAL)
        return read_parquet_stream(
            self.spark, self.folder, self.schema, min(files_per_batch, FILES_PER_BATCH)
        )


def replay(job: Callable[..., Result], *feeds: Feed) -> Result:
    """Process every row once with `job(*streams, root)`, in several micro-batches, and return the final result.

    The job first runs on one file from each feed in order to fail fast. It then stops and resumes
    from its checkpoint with the remaining files.
    """
    root = new_scratch_path(feeds[0].spark, "stream")
    job(*(feed.first_file() for feed in feeds), root)
    return job(*(feed.all_files() for feed in feeds), root)

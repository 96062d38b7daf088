"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the planner
accurate size statistics, which determine whether the table is broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources import filesystem

_PROCESS_FOLDER = f"tillhouse-{uuid4().hex}"

# Scratch rows are narrow and compress well, so a default-size row group would be too large for one task.
_ROW_GROUP_BYTES = 4 * 1024 * 1024

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("made_in_block")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under this process's scratch directory."""
    return f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(
        filesystem.escape_glob(path)
    )
    _scratch_paths[materialized_df] = path
    _scoped_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_with_totals(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the named global aggregates, observed during the write."""
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def drop_materialized(df: DataFrame) -> None:
    """Delete the scratch table backing a `materialize` result. The DataFrame must not be read afterwards."""
    if path := _scratch_paths.pop(df, None):
        delete_scratch_path(df.sparkSession, path)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Drop the scratch tables this thread creates inside the block when the block exits successfully."""
    created_tables = []
    token = _scoped_tables.set(created_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
    for df in created_tables:
        drop_materialized(df)


def delete_scratch_path(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`, raising `ValueError` if it is outside this process's scratch directory."""
    if (
        not path.startswith(f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER}/")
        or "/.." in path.partition(_PROCESS_FOLDER)[2]
    ):
        raise ValueError(f"{path} is not in this process's scratch folder")
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call only when no result still depends on its tables."""
    delete_scratch_path(spark, f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER}/")

"""Helpers for streaming from a landing directory and applying each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.sources.scratch import released_afterwards
from tillhouse.sources.versioned import VersionedTable, Write

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    named: str = "*",
) -> DataFrame:
    """Stream the Parquet files in `path` that match the glob `named`, using the given schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, pathGlobFilter=named)


def run_available_now(writer: DataStreamWriter, root: str) -> None:
    """Process all data that has arrived since the checkpoint under `root`, then stop."""
    writer.option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    return table.version().marks.get("batch_id", -1) >= batch_id


def append_batch_once(
    state_table: VersionedTable, staged: Write, batch_id: int
) -> None:
    """Append a staged batch to a state table, unless an earlier attempt already committed it."""
    if not has_batch(state_table, batch_id):
        state_table.publish(staged, replacing=(), batch_id=batch_id)
        state_table.compact()


def apply_batches(
    stream_df: DataFrame,
    table: VersionedTable,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> VersionedTable:
    """Call `process_batch` for each new micro-batch; it must end by publishing `table` with the `batch_id` marker.

    Spark replays a batch if the query stopped before checkpointing it. The marker identifies batches that are
    already committed. After each batch is published, its scratch tables are released and any fragmented
    partitions are compacted.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with released_afterwards():
                process_batch(batch_df, batch_id)
            table.compact()

    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch_once),
        root,
    )
    return table

"""Partitioned Parquet tables with atomic commits.

Spark writes every change to a new directory, and a small version manifest then lists the current partition
directories::

    root/data/write_id=<id>/year=2024/month=1/part-*.parquet
    root/versions/0000000007.json

This lets a job read the table it is updating, validate staged data before publishing, and fail safely at any
point. Unchanged partitions are carried over by reference. Nothing is ever deleted: `unused_folders` lists
the directories that can be cleaned up. A table supports one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col
from pyspark.sql.types import StructType

from tillhouse.functions.text import empty_to_null, json_literal
from tillhouse.schemas import STRING, SchemaError, build_schema, require_columns
from tillhouse.sources import filesystem
from tillhouse.sources.sizing import estimate_size_bytes

# Partition column values as strings; nulls and empty strings both map to None.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_WRITE_BYTES = 16 * 1024 * 1024
_COMPACT_AFTER_WRITES = 30


class UnreadableTableError(RuntimeError):
    """The contents of a table directory cannot be read as a versioned table."""


class ConcurrentWriteError(RuntimeError):
    """Another job published a version during this write, so committing could cause a lost update."""


@dataclass(frozen=True)
class Write:
    """Metadata for one Spark write: its ID, active partition directories and base table version."""

    write_id: str
    folders: list[str]
    whole: bool = True
    began_at: int = 0

    def partitions(self) -> list[Partition]:
        return [partition_of(folder) for folder in self.folders]

    def keeping(self, partitions: Collection[Partition]) -> "Write":
        retained_folders = [
            folder for folder in self.folders if partition_of(folder) in partitions
        ]
        return (
            self
            if retained_folders == self.folders
            else replace(self, folders=retained_folders, whole=False)
        )


@dataclass(frozen=True)
class Version:
    """A version manifest. `marks` holds job progress markers, committed atomically with the data."""

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    writes: list[Write] = field(default_factory=list)
    marks: dict = field(default_factory=dict)

    def partitions(self) -> set[Partition]:
        return {partition for write in self.writes for partition in write.partitions()}


def partition_of(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/") if segment)
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def is_published(spark: SparkSession, root: str) -> bool:
    """Return whether `root` contains a versioned table with at least one version."""
    return filesystem.last_name(spark, f"{root}/versions", "*.json") is not None


def _load_latest_version(spark: SparkSession, root: str) -> Version:
    manifest_name = filesystem.last_name(spark, f"{root}/versions", "*.json")
    if manifest_name is None:
        if set(filesystem.list_relative_paths(spark, root)) - {"data", "versions"}:
            raise UnreadableTableError(f"{root} holds files but no published version")
        return Version()
    return _load_version(spark, f"{root}/versions/{manifest_name}")


def _load_version(spark: SparkSession, path: str) -> Version:
    try:
        manifest = json.loads(filesystem.read_text(spark, path))
        return Version(
            **manifest | {"writes": [Write(**write) for write in manifest["writes"]]}
        )
    except (ValueError, KeyError, TypeError) as error:
        raise UnreadableTableError(f"{path} is damaged") from error


@dataclass(frozen=True)
class VersionedTable:
    """A table at `root` with a declared schema. It reads as empty until its first version is published.

    Rows are written without a shuffle by default. Set `scattered` to repartition before writing when every task
    has rows for many partitions. `compression` overrides the session's Parquet codec.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str] = ()
    scattered: bool = False
    compression: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "VersionedTable":
        """Open the published table at `root` with the schema of its latest version."""
        version = _load_latest_version(spark, root)
        if version.schema is None:
            raise FileNotFoundError(f"no table is published at {root}")
        return cls(
            spark, root, StructType.fromJson(version.schema), version.partition_by
        )

    @property
    def data_folder(self) -> str:
        return f"{self.root}/data"

    def widened(self, schema: StructType) -> "VersionedTable":
        """Return this table extended with the new columns in `schema`, which are null for existing rows."""
        new_columns = StructType(
            [column for column in schema if column.name not in self.schema.names]
        )
        return replace(self, schema=build_schema(self.schema, new_columns))

    def as_stored(self) -> "VersionedTable":
        """Return this table extended with any columns that other jobs have added."""
        stored_schema = _load_latest_version(self.spark, self.root).schema
        return (
            self
            if stored_schema is None
            else self.widened(StructType.fromJson(stored_schema))
        )

    def version(self) -> Version:
        """Return the current version. Raise `SchemaError` on undeclared columns or a partitioning mismatch."""
        version = _load_latest_version(self.spark, self.root)
        if version.schema is not None:
            stored_columns = {
                column.simpleString() for column in StructType.fromJson(version.schema)
            }
            if undeclared := stored_columns - {
                column.simpleString() for column in self.schema
            }:
                raise SchemaError(
                    f"{self.root} holds undeclared columns {sorted(undeclared)}"
                )
            if version.partition_by != list(self.partition_by):
                raise SchemaError(
                    f"{self.root} is partitioned by {version.partition_by}"
                )
        return version

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later versions do not affect the result."""
        writes = self.version().writes
        return self._scan(
            writes
            if partitions is None
            else [write.keeping(partitions) for write in writes]
        )

    def read_version(self, version_number: int) -> DataFrame:
        """Read an earlier version, provided its data directories still exist. Version 0 is the empty table."""
        return self._scan(self.earlier_version(version_number).writes)

    def earlier_version(self, version_number: int) -> Version:
        return (
            _load_version(self.spark, self._version_path(version_number))
            if version_number
            else Version()
        )

    def lies_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching rows in `partitions`. Filtering on it prunes the other partitions."""
        partitions_literal = json_literal(list(partitions), "array<array<string>>")
        return array_contains(partitions_literal, array(self._partition_values()))

    def rows_per_partition(self, rows: DataFrame) -> Counter[Partition]:
        """Count the given rows by table partition."""
        counts_df = rows.groupBy(self._partition_values()).count()
        return Counter(
            {tuple(partition): count for *partition, count in counts_df.collect()}
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        return set(self.rows_per_partition(rows))

    def stage(self, rows: DataFrame) -> Write:
        """Write rows to a new directory that is not visible to readers until it is published."""
        write_id = uuid4().hex
        base_version = self.version().number
        validated_df = require_columns(rows, self.schema)
        self.clustered(validated_df).write.parquet(
            self._path(write_id),
            partitionBy=list(self.partition_by),
            compression=self.compression,
        )
        return Write(write_id, self._folders_of(write_id), began_at=base_version)

    def read_staged(self, staged: Write) -> DataFrame:
        return self._scan([staged])

    def publish(
        self, staged: Write, replacing: Collection[Partition] | None = None, **marks
    ) -> None:
        """Commit a staged write and its progress markers, replacing the given partitions (all by default)."""
        current = self.version()
        if current.number != staged.began_at:
            raise ConcurrentWriteError(
                f"{self.root} went from version {staged.began_at} to {current.number} meanwhile"
            )
        retained_partitions = (
            set() if replacing is None else current.partitions() - set(replacing)
        )
        writes = [write.keeping(retained_partitions) for write in current.writes] + [
            staged
        ]
        version = Version(
            number=current.number + 1,
            schema=self.schema.jsonValue(),
            partition_by=list(self.partition_by),
            writes=[write for write in writes if write.folders],
            marks=current.marks | marks,
        )
        filesystem.create_text_file(
            self.spark, self._version_path(version.number), json.dumps(asdict(version))
        )

    def overwrite(
        self, rows: DataFrame, partitions: Collection[Partition] | None = None, **marks
    ) -> None:
        """Overwrite the given partitions, or the whole table by default."""
        self.publish(self.stage(rows), partitions, **marks)

    def append(self, rows: DataFrame, **marks) -> None:
        self.publish(self.stage(rows), (), **marks)

    def compact(self, max_writes: int = _COMPACT_AFTER_WRITES) -> set[Partition]:
        """Compact the partitions that are fragmented across more than `max_writes` writes, and return them."""
        write_counts = Counter(
            partition
            for write in self.version().writes
            for partition in write.partitions()
        )
        fragmented = {
            partition for partition, count in write_counts.items() if count > max_writes
        }
        if fragmented:
            self.overwrite(
                self.read(fragmented).hint("rebalance", *self.partition_by), fragmented
            )
        return fragmented

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced or failed writes. Delete them only while no job is using the table."""
        in_use = {write.write_id: write.folders for write in self.version().writes}
        unused = [
            f"{self.root}/{name}"
            for name in filesystem.list_relative_paths(
                self.spark, self.root, "exchanged/*"
            )
        ]
        for name in filesystem.list_relative_paths(
            self.spark, self.data_folder, "write_id=*"
        ):
            write_id = name.partition("=")[2]
            folders = (
                set(self._folders_of(write_id)) - set(in_use[write_id])
                if write_id in in_use
                else {""}
            )
            unused += [self._path(write_id, folder) for folder in sorted(folders)]
        return unused

    def partition_folders(self, path: str) -> list[str]:
        """List the partition directories under `path`, or return `[""]` for an unpartitioned table."""
        partition_glob = "/".join(f"{name}=*" for name in self.partition_by)
        return (
            filesystem.list_relative_paths(self.spark, path, partition_glob)
            if partition_glob
            else [""]
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """If `scattered` is set, shuffle by the partition columns to avoid one small file per task and partition.

        Rebalancing splits a skewed partition across many tasks. Small writes are dominated by file creation
        time instead, so their partitions are distributed across all cores.
        """
        if not self.scattered:
            return rows
        if estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        return rows.hint("rebalance", *self.partition_by)

    def _partition_values(self) -> list[Column]:
        return [empty_to_null(col(name).cast("string")) for name in self.partition_by]

    def _version_path(self, version_number: int) -> str:
        return f"{self.root}/versions/{version_number:010d}.json"

    def _path(self, write_id: str, folder: str = "") -> str:
        return f"{self.data_folder}/write_id={write_id}/{folder}".rstrip("/")

    def _folders_of(self, write_id: str) -> list[str]:
        return self.partition_folders(self._path(write_id))

    def _scan(self, writes: list[Write]) -> DataFrame:
        paths = [
            filesystem.escape_glob(self._path(write.write_id, folder))
            for write in writes
            for folder in ([""] if write.whole else write.folders)
        ]
        reader = self.spark.read.schema(build_schema(self.schema, write_id=STRING))
        # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins against it.
        df = (
            reader.option("basePath", self.data_folder).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )
        return df.select(self.schema.names)

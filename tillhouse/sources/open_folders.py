"""Versioned tables that mirror their current rows to a fixed directory of partitioned Parquet for external tools.

A versioned table's data directories also contain superseded rows, so only this library can read them correctly. After
each publish, changed partitions are copied to a staging directory and then renamed into the mirror. The partitions
they replace are archived under the table root. If a job stops midway, the mirror is stale until the next `catch_up`.
"""

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.sources import filesystem
from tillhouse.sources.versioned import Version, VersionedTable, Write, partition_of


@dataclass(frozen=True)
class OpenTable(VersionedTable):
    """A partitioned table mirrored as plain Parquet in `folder`, which must have no other writers."""

    folder: str = field(kw_only=True)

    @classmethod
    def of(cls, table: VersionedTable, folder: str) -> "OpenTable":
        return cls(**vars(table), folder=folder)

    def publish(self, staged: Write, *replacing, **marks) -> None:
        super().publish(staged, *replacing, **marks)
        self.catch_up()

    def read_folder(self) -> DataFrame:
        """Read the mirror as plain Parquet. Returns an empty DataFrame before the first publish."""
        paths = (
            [filesystem.escape_glob(self.folder)]
            if self.partition_folders(self.folder)
            else []
        )
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )

    def catch_up(self) -> None:
        """Sync the mirror to the table's current version. No-op if it is already up to date."""
        current = self.version()
        synced = self._shown_version()
        if current.number == synced.number:
            return
        before = _get_write_folders(synced)
        after = _get_write_folders(current)
        changed = {
            folder
            for _, folder in (
                before ^ after if synced.schema == current.schema else after
            )
        }
        expected = {folder for _, folder in after}
        existing = set(self.partition_folders(self.folder))
        to_copy = (changed | (expected - existing)) & expected

        swap_dir = f"{self.root}/exchanged/{uuid4().hex}"
        if to_copy:
            df = self.read(set(map(partition_of, to_copy)))
            df.write.parquet(f"{swap_dir}/new", partitionBy=list(self.partition_by))
        for partition_dir in sorted(to_copy | (existing - expected)):
            if partition_dir in existing:
                filesystem.move(
                    self.spark,
                    f"{self.folder}/{partition_dir}",
                    f"{swap_dir}/replaced/{partition_dir}",
                )
            if partition_dir in to_copy:
                filesystem.move(
                    self.spark,
                    f"{swap_dir}/new/{partition_dir}",
                    f"{self.folder}/{partition_dir}",
                )
        filesystem.create_text_file(
            self.spark, f"{self.root}/versions/{current.number:010d}.shown", self.folder
        )

    def _shown_version(self) -> Version:
        marker_name = filesystem.last_name(
            self.spark, f"{self.root}/versions", "*.shown"
        )
        return self.earlier_version(
            int(marker_name.partition(".")[0]) if marker_name else 0
        )


def _get_write_folders(version: Version) -> set[tuple[str, str]]:
    return {
        (write.write_id, folder) for write in version.writes for folder in write.folders
    }

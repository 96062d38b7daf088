"""Small-file compaction: order lines land partitioned by load date and are rewritten as large files per sale month."""

import logging
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    trunc,
    xxhash64,
)

from tillhouse.functions.dates import date_of_key
from tillhouse.functions.text import json_literal
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.gates import QualityGateError
from tillhouse.schemas import DATE, ORDER_LINES, build_schema
from tillhouse.sources.versioned import Partition, VersionedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts before and after compaction, and the folders that are no longer referenced."""

    files_before: int
    files_after: int
    replaced_folders: list[str]


@dataclass(frozen=True)
class OrderLineStore:
    """A landing table and a compacted table under `root`. Supports only one writer at a time.

    Landed data is tagged with the version of `compacted` at load time. Publishing the next version therefore switches
    all of it over atomically, so `read` returns every line exactly once even if a job is interrupted.
    """

    spark: SparkSession
    root: str

    @property
    def landed(self) -> VersionedTable:
        schema = build_schema(ORDER_LINES, load_date=DATE)
        return VersionedTable(
            self.spark, f"{self.root}/landed", schema, ["load_date"], scattered=True
        )

    @property
    def compacted(self) -> VersionedTable:
        schema = build_schema(ORDER_LINES, sale_month=DATE)
        return VersionedTable(
            self.spark, f"{self.root}/compacted", schema, ["sale_month"]
        )

    def land(self, lines: DataFrame) -> None:
        batch = lines.withColumn("load_date", col("processed_at").cast("date"))
        self.landed.overwrite(
            batch,
            () if self._has_pending() else None,
            after=self.compacted.version().number,
        )

    def read(self) -> DataFrame:
        """Return all compacted and pending lines with their `sale_month`, which is null for undated lines."""
        return self.compacted.read().union(self._pending())

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> CompactionResult:
        """Rewrite the month partitions that have pending lines and publish them if the checksums match.

        Other partitions are untouched, so nothing is rewritten when no lines are pending. No files are deleted.
        """
        pending = self._pending()
        files_before = _count_input_files(self.compacted.read().union(pending))
        if pending_partitions := self.compacted.rows_per_partition(pending):
            existing = self.compacted.read(pending_partitions)
            lines = existing.union(pending)
            sizes = pending_partitions + self.compacted.rows_per_partition(existing)
            staged, expected_checksum = run_concurrently(
                self.spark,
                lambda: self.compacted.stage(_in_files(lines, sizes, rows_per_file)),
                lambda: _compute_checksum(lines),
            )
            if (
                _compute_checksum(self.compacted.read_staged(staged))
                != expected_checksum
            ):
                raise QualityGateError(
                    "the compacted lines differ from the stored ones"
                )
            self.compacted.publish(staged, replacing=pending_partitions)
        if self.landed.version().writes:
            self.landed.overwrite(self.landed.read(()))
        files_after = _count_input_files(self.compacted.read())
        log.info("compacted %d files into %d", files_before, files_after)
        return CompactionResult(
            files_before,
            files_after,
            self.landed.unused_folders() + self.compacted.unused_folders(),
        )

    def _has_pending(self) -> bool:
        return (
            self.landed.version().marks.get("after") == self.compacted.version().number
        )

    def _pending(self) -> DataFrame:
        lines = self.landed.read(None if self._has_pending() else ()).drop("load_date")
        return lines.withColumn(
            "sale_month", trunc(date_of_key(col("ss_sold_date_sk")), "month")
        )


def _count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def _in_files(
    lines: DataFrame, sizes: Counter[Partition], rows_per_file: int
) -> DataFrame:
    """Repartition to one task per output file, round-robin within each month so even duplicate rows spread evenly."""
    file_counts = [ceil(row_count / rows_per_file) for row_count in sizes.values()]
    task_ranges = {
        month or "": [offset, count]
        for (month,), offset, count in zip(
            sizes, accumulate(file_counts, initial=0), file_counts
        )
    }
    task_range = json_literal(task_ranges, "map<string, array<int>>")[
        coalesce(col("sale_month").cast("string"), lit(""))
    ]
    assigned = lines.withColumn(
        "task",
        (task_range[0] + monotonically_increasing_id() % task_range[1]).cast("int"),
    )
    return assigned.repartitionById(sum(file_counts), "task").drop("task")


def _compute_checksum(lines: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes. Rows are cast to strings so null positions affect the hash."""
    return tuple(
        lines.agg(
            F.count("*"),
            F.sum(xxhash64(struct("*").cast("string")).cast("decimal(20)")),
        ).first()
    )

"""Tests for plain Parquet table mirrors, input column validation and scratch table cleanup."""

import pytest

from tests.tables import create_df
from tillhouse.schemas import BIGINT, STRING, SchemaError, build_schema
from tillhouse.sources import filesystem
from tillhouse.sources.open_folders import OpenTable
from tillhouse.sources.scratch import (
    delete_scratch_path,
    materialize,
    drop_materialized,
    new_scratch_path,
)
from tillhouse.sources.tables import read_table, table_path

SCHEMA = build_schema(id=BIGINT, part=STRING)


@pytest.fixture
def table(spark, tmp_path):
    return OpenTable(
        spark, str(tmp_path / "table"), SCHEMA, ["part"], folder=str(tmp_path / "plain")
    )


def read_as_plain_parquet(table):
    return sorted(map(tuple, table.spark.read.parquet(table.folder).collect()))


def test_sync_copies_only_changed_partitions_and_archives_replaced_files(spark, table):
    assert table.read_folder().isEmpty()
    table.overwrite(create_df(spark, SCHEMA, [(1, "kept"), (2, "50%/[x]"), (3, None)]))
    original_files = set(table.read_folder().inputFiles())
    table.stage(create_df(spark, SCHEMA, [(9, "kept")]))
    table.overwrite(create_df(spark, SCHEMA, [(4, None)]), [("50%/[x]",), (None,)])
    assert read_as_plain_parquet(table) == [(1, "kept"), (4, None)]
    assert len(original_files & set(table.read_folder().inputFiles())) == 1
    replaced = spark.read.option("recursiveFileLookup", True).parquet(
        f"{table.root}/exchanged"
    )
    assert sorted(row.id for row in replaced.collect()) == [2, 3]


def test_mirror_recovers_from_interrupted_sync(spark, table, monkeypatch):
    table.overwrite(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    original_move = filesystem.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move", move_then_fail)
        table.overwrite(create_df(spark, SCHEMA, [(3, "a"), (4, "c")]))
    table.catch_up()
    assert read_as_plain_parquet(table) == [(3, "a"), (4, "c")]


def test_schema_evolution_adds_column_to_all_mirror_files(spark, table):
    table.overwrite(create_df(spark, SCHEMA, [(1, "a")]))
    evolved_schema = build_schema(SCHEMA, note=STRING)
    table.widened(evolved_schema).append(
        create_df(spark, evolved_schema, [(2, "b", "new")])
    )
    assert read_as_plain_parquet(table) == [(1, None, "a"), (2, "new", "b")]


def test_read_table_rejects_input_with_missing_column(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_customers")
    data_dir = str(tmp_path / "with space")
    raw.drop("col16").write.parquet(
        table_path(data_dir, "raw_customers"), partitionBy=["year", "month"]
    )
    with pytest.raises(SchemaError, match=r"lacks the columns \['col16'\]"):
        read_table(spark, data_dir, "raw_customers")


def test_deletion_is_restricted_to_own_scratch_tables(spark, tmp_path):
    materialized = materialize(spark.range(3))
    drop_materialized(materialized)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        materialized.collect()
    for path in (str(tmp_path), f"{new_scratch_path(spark, 'rows')}/../.."):
        with pytest.raises(ValueError, match="scratch folder"):
            delete_scratch_path(spark, path)

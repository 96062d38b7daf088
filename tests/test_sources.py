"""Versioned tables, declared schemas, the database reader and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.comparison import assert_same_rows, get_executed_plan
from tests.tables import create_df
from tillhouse.schemas import BIGINT, STRING, SchemaError, build_schema
from tillhouse.sources import filesystem
from tillhouse.sources.catalog import register_view, generate_unique_name
from tillhouse.sources.scratch import cleanup_scratch, materialize, new_scratch_path
from tillhouse.sources.tables import read_dataset, write_delimited
from tillhouse.sources.versioned import (
    ConcurrentWriteError,
    UnreadableTableError,
    VersionedTable,
)

SCHEMA = build_schema(key=BIGINT, part=STRING)
EDGE_CASE_VALUES = [
    "01",
    "1",
    "a/b",
    "A/B",
    " padded ",
    "50%",
    "x=y",
    "{a,b}",
    *"}*[\\'",
    "c:d",
    "a+b",
    "Küche",
    None,
]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])


def content(df):
    return sorted(map(tuple, df.collect()))


def test_missing_table_reads_as_empty_but_cannot_be_opened(spark, table):
    assert table.read().schema == SCHEMA and content(table.read()) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, table.root)


def test_partition_values_round_trip_as_strings(spark, table):
    rows = list(enumerate(EDGE_CASE_VALUES))
    table.overwrite(create_df(spark, SCHEMA, rows))
    assert table.version().partitions() == {(value,) for value in EDGE_CASE_VALUES}
    table.overwrite(create_df(spark, SCHEMA, []), [("01",)])
    assert content(table.read()) == rows[1:]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    table.overwrite(
        create_df(spark, SCHEMA, [(1, "kept"), (2, "changed"), (3, "emptied")])
    )
    snapshot = table.read()
    unchanged_files = table.read([("kept",)]).inputFiles()
    table.overwrite(
        create_df(spark, SCHEMA, [(4, "changed")]), [("changed",), ("emptied",)]
    )
    assert content(table.read()) == [(1, "kept"), (4, "changed")]
    assert table.read([("kept",)]).inputFiles() == unchanged_files
    assert snapshot.count() == 3


def test_publish_fails_after_concurrent_write(spark, table):
    staged = table.stage(create_df(spark, SCHEMA, [(1, "a")]))
    table.append(create_df(spark, SCHEMA, [(2, "a")]))
    with pytest.raises(ConcurrentWriteError):
        table.publish(staged)
    assert content(table.read()) == [(2, "a")]


def test_time_travel_reads_every_version(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    table.overwrite(create_df(spark, SCHEMA, [(2, "b")]))
    assert [content(table.read_version(version)) for version in range(3)] == [
        [],
        [(1, "a")],
        [(2, "b")],
    ]


def test_partition_filter_handles_edge_case_values_and_prunes_scan(spark, table):
    rows = list(enumerate(EDGE_CASE_VALUES))
    table.append(create_df(spark, SCHEMA, rows))
    filtered = table.read().filter(
        table.lies_in({(value,) for value in EDGE_CASE_VALUES[1:]})
    )
    assert content(filtered) == rows[
        1:
    ] and "PartitionFilters: [array_contains" in get_executed_plan(filtered)


def test_staged_and_failed_writes_are_not_visible_to_readers(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]), load=1)
    staged = table.stage(create_df(spark, SCHEMA, [(2, "a")]))
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(
            table.read().withColumn("key", raise_error("disk full").cast(BIGINT)),
            load=2,
        )
    assert content(table.read()) == [(1, "a")] and table.version().marks == {"load": 1}
    table.publish(staged)
    assert content(table.read()) == [(2, "a")]


@pytest.mark.parametrize(
    "name, text",
    [("part-0.parquet", "foreign"), ("versions/0000000001.json", '{"numb')],
)
def test_unreadable_table_raises_instead_of_reading_as_empty(table, name, text):
    # The file contents are intentionally corrupt.
    path = Path(table.root, name)
    path.parent.mkdir(parents=True)
    path.write_text(text)
    with pytest.raises(UnreadableTableError):
        table.read()


def test_schema_evolution_allows_adding_but_not_dropping_columns(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    evolved_table = table.widened(build_schema(note=STRING))
    evolved_table.append(create_df(spark, evolved_table.schema, [(2, "a", "new")]))
    assert content(VersionedTable.open(spark, table.root).read()) == [
        (1, "a", None),
        (2, "a", "new"),
    ]
    with pytest.raises(SchemaError, match="note"):
        table.read()


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    rows = [(1, "busy"), (2, "quiet"), (3, "busy"), (4, "busy")]
    for row in rows:
        table.append(create_df(spark, SCHEMA, [row]), load=row[0])
    unchanged_files = table.read([("quiet",)]).inputFiles()
    assert (
        table.compact(max_writes=2) == {("busy",)}
        and table.compact(max_writes=2) == set()
    )
    assert content(table.read()) == rows and table.version().marks == {"load": 4}
    assert (
        len(table.read([("busy",)]).inputFiles()) == 1
        and table.read([("quiet",)]).inputFiles() == unchanged_files
    )


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "kept"), (2, "changed")]))
    table.overwrite(create_df(spark, SCHEMA, [(3, "changed")]), [("changed",)])
    table.stage(create_df(spark, SCHEMA, [(4, "abandoned")]))
    unused = {
        file.as_uri()
        for folder in table.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    written = {file.as_uri() for file in Path(table.root).rglob("*.parquet")}
    assert len(unused) == 2 and {unquote(uri) for uri in written - unused} == set(
        table.read().inputFiles()
    )


def test_view_is_pinned_to_registered_version(spark, table):
    view = generate_unique_name("view")
    rows = list(enumerate(EDGE_CASE_VALUES))
    table.append(create_df(spark, SCHEMA, rows))
    register_view(table, view)
    table.overwrite(create_df(spark, SCHEMA, [(99, "01")]), [("01",)])
    assert content(spark.table(view)) == rows
    evolved_table = table.widened(build_schema(note=STRING))
    register_view(evolved_table, view)
    assert_same_rows(spark.table(view), evolved_table.read())


def test_version_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "1.json")
    filesystem.create_text_file(spark, path, "first")
    with pytest.raises(FileExistsError):
        filesystem.create_text_file(spark, path, "second")
    assert filesystem.read_text(spark, path) == "first"


def test_plain_and_versioned_datasets_are_read_with_the_declared_schema(
    spark, table, tmp_path
):
    df = create_df(spark, SCHEMA, [(1, "01")])
    plain_path = str(tmp_path / "plain")
    df.write.parquet(plain_path, partitionBy="part")
    table.append(df)
    for path in (plain_path, table.root):
        assert content(read_dataset(spark, path, SCHEMA)) == [(1, "01")]
        with pytest.raises(SchemaError, match="absent"):
            read_dataset(spark, path, build_schema(SCHEMA, absent=STRING))


def test_delimited_export_preserves_quotes_commas_and_whitespace(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(1, ' O"Lee, jr\t'), (2, "two\nlines"), (3, None)])
    path = str(tmp_path / "list")
    write_delimited(df, path)
    assert_same_rows(
        spark.read.csv(path, SCHEMA, header=True, escape='"', multiLine=True), df
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    part_file, *_ = materialize(spark.range(3)).inputFiles()
    assert part_file.startswith(checkpoint_dir.as_uri())
    (checkpoint_dir / "of_another_job").touch()
    cleanup_scratch(spark)
    assert (checkpoint_dir / "of_another_job").exists() and not list(
        checkpoint_dir.rglob("*.parquet")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")

"""Test that the external shuffle matches Fisher-Yates, preserves all rows and is independent of input partitioning."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    lit,
    sequence,
    transform,
)

from tests.comparison import get_executed_plan, largest_task_share
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    create_documents_df,
    create_edge_case_documents,
)
from tests.tables import create_df
from tillhouse.llm.sharding import (
    shuffle_into_shards,
    swap_index,
    with_fisher_yates,
    write_shards,
)


def collect_ordered_ids(shuffled_df) -> list:
    return [
        row.id
        for row in sorted(shuffled_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_permutation_matches_sequential_fisher_yates(spark):
    buckets_df = create_df(
        spark, "bucket int, size long", list(enumerate([1, 2, 3, 4, 17, 64, 1000]))
    )
    swap_indices = transform(
        sequence(lit(0), col("size").cast("int") - 1),
        lambda step: swap_index(7, col("bucket"), step),
    )
    for row in (
        with_fisher_yates(buckets_df, seed=7)
        .withColumn("partners", swap_indices)
        .collect()
    ):
        records = list(range(row.size))
        for i, j in enumerate(row.partners):
            records[i], records[j] = records[j], records[i]
        assert [records[pos] for pos in row.places] == list(range(row.size))


def test_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(4800).select(
        col("id").alias("bucket"), lit(4).alias("size")
    )
    permutation_counts = Counter(
        tuple(row.places) for row in with_fisher_yates(buckets_df, seed=1).collect()
    )
    assert len(permutation_counts) == 24
    assert (
        150 < min(permutation_counts.values()) <= max(permutation_counts.values()) < 250
    )


def test_order_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    shuffled_ids = collect_ordered_ids(
        shuffle_into_shards(df, 4, seed=1, bucket_bytes=20_000)
    )
    assert sorted(shuffled_ids) == list(range(500)) != shuffled_ids
    assert (
        collect_ordered_ids(
            shuffle_into_shards(df.sort(desc("id")).repartition(3), 4, 1, 20_000)
        )
        == shuffled_ids
    )
    assert (
        collect_ordered_ids(shuffle_into_shards(df, 4, seed=2, bucket_bytes=20_000))
        != shuffled_ids
    )


def test_writes_balanced_shards_in_slot_order(spark, tmp_path):
    sharded_df = write_shards(
        spark.range(1003), str(tmp_path / "shards"), 16, bucket_bytes=10_000
    )
    assert sorted(collect_ordered_ids(sharded_df)) == list(range(1003))
    for shard in range(16):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots in (list(range(62)), list(range(63)))


def test_preserves_duplicate_rows_without_skew(spark):
    df = spark.range(9000).select(greatest("id", lit(4000)).alias("id"))
    shuffled_df = shuffle_into_shards(df, 3, seed=0, bucket_bytes=300_000)
    assert Counter(collect_ordered_ids(shuffled_df)) == Counter(
        max(i, 4000) for i in range(9000)
    )
    assert (
        shuffled_df.select("shard", "slot").distinct().filter("slot < 3000").count()
        == 9000
    )
    assert largest_task_share(shuffled_df) < 0.2
    assert "Python" not in get_executed_plan(shuffled_df)


def test_edge_case_rows_and_fewer_rows_than_shards(spark, tmp_path):
    docs = create_edge_case_documents(spark).withColumns(
        {"Shard": lit("own"), "tags": create_map(lit("a"), "doc_id")}
    )
    sharded_df = write_shards(docs, str(tmp_path / "shards"), 16)
    assert_preserves_edge_case_rows(sharded_df)
    assert {row.slot for row in sharded_df.collect()} == {0}


def test_empty_table(spark, tmp_path):
    sharded_df = write_shards(
        create_documents_df(spark, []), str(tmp_path / "shards"), 16
    )
    assert sharded_df.isEmpty() and sharded_df.columns[-2:] == ["slot", "shard"]

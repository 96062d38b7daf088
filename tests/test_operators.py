"""Test joins, merges, quality gates, connected components and the similarity join against reference results."""

from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    expr,
    grouping_id,
    lit,
    xxhash64,
)

from tests.comparison import (
    assert_same_rows,
    edit_distance,
    get_executed_plan,
    largest_task_share,
    collect_job_metrics,
)
from tests.tables import create_df
from tillhouse.operators import gates
from tillhouse.operators.bloom import bloom_semi_join, bloom_anti_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join_on_columns, lookup_join, tiled_join
from tillhouse.operators.merge import latest_per_key, find_new_rows, upsert
from tillhouse.operators.similarity import generate_candidate_pairs, find_similar_pairs
from tillhouse.operators.totals import rollup
from tillhouse.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (one third key 7, one third null keys) and a dimension missing some keys."""
    facts = spark.range(60_000, numPartitions=16).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS fact_key",
    )
    return facts, spark.range(900).selectExpr("id AS key", "id * 2 AS attribute")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(skewed, as_if_large, how):
    facts, dimension = skewed
    expected = facts.join(dimension, col("fact_key") == col("key"), how)
    assert_same_rows(lookup_join(facts, dimension, "fact_key", "key", how), expected)


def test_salted_lookup_avoids_skew_on_hot_and_null_keys(skewed, as_if_large):
    assert largest_task_share(lookup_join(*skewed, "fact_key", "key")) < 0.3


def test_composite_key_lookup_matches_native_join_and_avoids_skew(skewed, as_if_large):
    facts, dimension = (df.withColumn("shop", lit("north")) for df in skewed)
    facts = facts.withColumnRenamed("fact_key", "key")
    actual = lookup_join_on_columns(facts, dimension, ["shop", "key"])
    assert_same_rows(actual, facts.join(dimension, ["shop", "key"]))
    assert largest_task_share(actual) < 0.3


def test_lookup_broadcasts_a_small_dimension(skewed):
    plan = get_executed_plan(lookup_join(*skewed, "fact_key", "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_tiled_join_avoids_skew_on_hot_key(spark, as_if_large):
    left = spark.range(8000).selectExpr("0 AS key", "8000 AS size", "id AS one")
    right = spark.range(3).selectExpr("0 AS key", "8000 AS size", "id AS other")
    joined = tiled_join(left, right, ["key"], "size")
    assert joined.count() == joined.distinct().count() == 24_000
    assert largest_task_share(joined) < 0.3


def test_latest_per_key_preserves_full_row_including_nulls(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, None, "x"), (None, None, "y")]
    latest = latest_per_key(
        create_df(spark, "key int, at int, note string", rows),
        ["key"],
        ["at"],
        copies=F.count("*"),
    )
    assert set(map(tuple, latest.collect())) == {(1, 2, None, 3), (None, None, "y", 1)}


def test_upsert_matches_columns_by_name_and_is_idempotent(spark):
    target = create_df(
        spark, "key int, old string", [(1, "a"), (1, "b"), (2, "c"), (2, "c")]
    )
    batch = create_df(spark, "new string, key int", [("x", 1), ("y", 3)])
    merged = upsert(target, batch, "key")
    assert sorted(map(tuple, merged.collect())) == [
        (1, None, "x"),
        (2, "c", None),
        (2, "c", None),
        (3, None, "y"),
    ]
    assert_same_rows(upsert(merged, batch, "key"), merged)


def test_upsert_avoids_skew_on_hot_target_key(skewed, as_if_large):
    target, batch = skewed
    assert (
        largest_task_share(
            upsert(target.toDF("id", "key"), batch.filter("key != 7"), "key")
        )
        < 0.3
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_find_new_rows_uses_null_safe_equality(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    batch = create_df(
        spark, "a int, b int", [(1, None), (None, 1), (None, None), (2, 2), (2, 2)]
    )
    target = create_df(
        spark,
        "a int, b int",
        [(1, None), (None, None), *((2, b) for b in range(3, 50))],
    )
    new_rows = find_new_rows(batch, target)
    assert list(map(tuple, new_rows.orderBy("b").collect())) == [(None, 1), (2, 2)]
    assert "BroadcastHashJoin LeftSemi" in get_executed_plan(new_rows)


def test_rollup_matches_native_rollup(spark):
    rng = Random(6)
    rows = [
        tuple(
            rng.choice([None, *range(cardinality)]) for cardinality in (2, 3, 4, 40, 9)
        )
        for _ in range(400)
    ]
    df = create_df(
        spark,
        "a int, b int, few int, many int, amount int",
        rows + [(5, 5, None, None, None)],
    )
    expected = df.rollup("a", "b").agg(
        (2 - bit_count(grouping_id())).alias("depth"),
        F.sum("amount").alias("amount"),
        *(count_distinct(name).alias(name) for name in ("few", "many")),
    )
    actual = rollup(
        df, ["a", "b"], {"amount": "amount"}, {"few": "few", "many": "many"}
    )
    assert_same_rows(actual.select(expected.columns), expected)


def test_run_concurrently_preserves_order_and_waits_for_all_steps_before_raising(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(2).count())
        )
    assert counts == [2]


def test_quality_gates(spark):
    gates.require_retention("step", 100, 95)
    gates.require_non_empty("step", 1)
    gates.require_unique("table", spark.range(3), "id")
    with pytest.raises(gates.QualityGateError, match="94 of 100"):
        gates.require_retention("step", 100, 94)
    with pytest.raises(gates.QualityGateError, match="no rows"):
        gates.require_non_empty("step", 0)
    with pytest.raises(gates.QualityGateError, match="2 rows with id = 2"):
        gates.require_unique("table", spark.range(3).union(spark.range(2, 4)), "id")


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = Random(3)
    nodes = rng.sample(range(-5000, 5000), 1500)
    chain = nodes[:1000]
    star = nodes[1000:1490]
    ring = nodes[1490:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    actual = dict(
        connected_components(
            create_df(spark, "a bigint, b bigint", edges * 2)
        ).collect()
    )
    assert actual == {
        node: min(group)
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    }


def generate_misspellings(rng, count):
    """Generate random words of varying length from a small alphabet, each with variants up to three edits away."""
    words = set()
    while len(words) < count:
        letters = rng.choices("ab é𝒜", k=rng.choice([0, 1, 3, 5, 6, 7, 12, 13, 30]))
        for _ in range(4):
            words.add("".join(letters))
            position = rng.randrange(len(letters) + 1)
            letters[position : position + rng.randrange(2)] = rng.choices(
                "abc", k=rng.randrange(2)
            )
    return sorted(words)


@pytest.mark.parametrize(
    ("small_group", "edits"),
    [(0, 2), (1000, 2), (4, 3)],
    ids=["signed", "listed", "three_edits"],
)
def test_similar_pairs_match_brute_force(spark, small_group, edits):
    words = generate_misspellings(Random(5), 400)
    texts = create_df(
        spark, "block int, text string", [(1, word) for word in words] + [(2, words[3])]
    )
    actual = [
        row[1:]
        for row in find_similar_pairs(texts, ["block"], small_group, edits).collect()
    ]
    distances = (
        (left, right, edit_distance(left, right))
        for left, right in combinations(words, 2)
    )
    assert sorted(actual) == [pair for pair in distances if pair[2] <= edits]


def test_shared_long_surname_avoids_all_pairs_comparison(spark, as_if_large):
    """An all-pairs comparison of these synthetic names would produce 50 million pairs."""
    rng = Random(6)
    names = {
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 8)))
        for _ in range(10_000)
    }
    texts = create_df(
        spark,
        "block int, text string",
        [(1, f"{name} featherstonehaugh-cholmondeley") for name in names],
    )
    candidates = generate_candidate_pairs(texts, ["block"])
    assert candidates.count() < 2 * (
        len(names) + candidates.filter("levenshtein(text_a, text_b) <= 2").count()
    )
    assert largest_task_share(candidates) < 0.25


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_hashes = spark.range(0, 1_000_000, 10).select(xxhash64("id"))
    matched = bloom_semi_join(spark.range(1_000_000), xxhash64("id"), key_hashes)
    assert matched.filter("id % 10 = 0").count() == 100_000 <= matched.count() < 100_100
    assert (
        bloom_anti_join(spark.range(1_000_000), xxhash64("id"), key_hashes).count()
        == 1_000_000 - matched.count()
    )


def test_find_new_rows_shuffles_batch_but_not_target_table(spark, as_if_large):
    target = materialize(spark.range(500_000))
    batch = materialize(spark.range(499_900, 500_100))
    assert find_new_rows(batch, target).count() == 100
    assert (
        collect_job_metrics(spark, find_new_rows(batch, target).collect).shuffled_rows
        < 3 * 200
    )


def test_large_block_of_dissimilar_texts_yields_few_candidates(spark):
    texts = spark.range(3000).selectExpr(
        "1 AS block", "concat('ann ', md5(string(id))) AS text"
    )
    assert generate_candidate_pairs(texts, ["block"]).count() < 3000


@pytest.mark.parametrize("edits", [2, 3])
def test_small_blocks_are_compared_without_row_explosion(spark, edits):
    dissimilar = spark.range(1000).selectExpr(
        "id % 10 AS block", "left(md5(string(id)), 16) AS text"
    )
    texts = dissimilar.union(
        dissimilar.filter("block = 0").withColumn("text", expr("concat(text, 'zz')"))
    )
    actual = []
    metrics = collect_job_metrics(
        spark,
        lambda: actual.extend(
            find_similar_pairs(texts, ["block"], max_edits=edits).collect()
        ),
    )
    assert [
        (row.block, row.text_b.removeprefix(row.text_a), row.distance) for row in actual
    ] == [(0, "zz", 2)] * 100
    assert metrics.shuffled_rows + metrics.written_rows < 10 * 1100

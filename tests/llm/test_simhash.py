"""Test SimHash fingerprints and near-duplicate groups against a Python reference implementation."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_column,
    create_documents_df,
    create_edge_case_documents,
    prose,
)
from tests.tables import create_df
from tillhouse.llm.byte_index import find_near_duplicate_edges
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_components(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_python_reference(spark, size):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        "One",
        "one\x0bTWO",
        "a b c d",
        "a b a b a b",
        "a" + " " * 600_000 + "É b",
    ]
    actual = collect_column(
        create_documents_df(spark, texts).withColumn("print", fingerprint(size)),
        "print",
    )
    assert [value % 2**64 for value in actual] == [
        plain_fingerprint(text, size) for text in texts
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = create_documents_df(spark, ["Ab  cé"])
    assert docs.select(fingerprint() == xxhash64(lit("ab cé"))).first()[0]


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(0, 2048), (1, 2048), (3, 2048), (3, 8), (6, 64)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, configure, max_distance, tile_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, values = Random(5), {0, 2**64 - 1}
    for base in (rng.getrandbits(64) for _ in range(12)):
        values |= {
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
            for _ in range(50)
        }
    values = [value - 2**63 for value in values]
    edges_df = find_near_duplicate_edges(
        create_df(spark, "value long", [(value,) for value in values]),
        max_distance,
        tile_rows,
    )
    near_pairs = [
        pair for pair in combinations(values, 2) if distance(*pair) <= max_distance
    ]
    assert brute_force_components(values, edges_df.collect()) == brute_force_components(
        values, near_pairs
    )


def test_finds_pairs_differing_in_any_three_bytes(spark):
    rng, pairs = Random(6), set()
    for positions in combinations(range(8), 3):
        base = rng.getrandbits(63)
        pairs.add(
            frozenset({base, base ^ sum(1 << 8 * position for position in positions)})
        )
    edges_df = find_near_duplicate_edges(
        create_df(spark, "value long", [(value,) for pair in pairs for value in pair]),
        3,
    )
    assert set(map(frozenset, edges_df.collect())) == pairs


def test_dense_component_produces_few_edges(spark):
    """These 4,096 fingerprints form 610,304 near-duplicate pairs."""
    edges = find_near_duplicate_edges(spark.range(4096), 3).collect()
    assert len(edges) < 10 * 4096
    assert set(
        brute_force_components(
            list(range(4096)), [(low, high) for high, low in edges]
        ).values()
    ) == {0}


def test_near_duplicate_groups_match_brute_force(spark, as_if_large):
    texts = [
        f"{prose(seed % 5, 600)} {prose(seed, seed % 12)}" for seed in range(40)
    ] + [None, "", prose(9), prose(9)]
    fingerprints = list(map(plain_fingerprint, texts))
    near_pairs = [
        (i, j)
        for i, j in combinations(range(44), 2)
        if distance(fingerprints[i], fingerprints[j]) <= 3
    ]
    expected = list(brute_force_components(list(range(44)), near_pairs).values())
    assert 7 <= len(set(expected)) < len(set(fingerprints))
    assert (
        collect_column(
            near_duplicate_groups(create_documents_df(spark, texts)), "component_id"
        )
        == expected
    )
    assert collect_column(
        drop_near_duplicates(create_documents_df(spark, texts)), "doc_id"
    ) == sorted(set(expected))


def test_edge_case_rows(spark):
    groups = near_duplicate_groups(create_edge_case_documents(spark)).collect()
    assert Counter((row.doc_id, row.component_id) for row in groups) == Counter(
        (doc_id, doc_id if (text or "").strip() else 9001)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    deduplicated_df = drop_near_duplicates(create_edge_case_documents(spark))
    assert deduplicated_df.columns == create_edge_case_documents(spark).columns
    assert Counter(tuple(row[:5]) for row in deduplicated_df.collect()) == Counter(
        {EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[3], *EDGE_CASE_ROWS[5:]}
    )


def test_removes_near_duplicate_with_same_id(spark):
    rows = [(1, prose(1), "en", "a", 1), (1, prose(1) + "\n", "en", "a", 1)]
    assert drop_near_duplicates(create_df(spark, DOCUMENTS_SCHEMA, rows)).count() == 1


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()

"""Compare market basket analyses with brute-force results, with and without wide baskets."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparison import collect_job_metrics
from tests.tables import create_df
from tillhouse.plans.baskets.affinity import (
    find_frequent_itemsets,
    compute_pair_affinity,
)
from tillhouse.plans.baskets.centrality import DAMPING, compute_product_centrality
from tillhouse.plans.baskets.contents import Baskets, select_ticket_items

_random = Random(2)
BASKETS = [
    *(_random.sample(range(25), _random.randint(1, 4)) for _ in range(150)),
    *(_random.sample(range(15, 45), _random.randint(12, 25)) for _ in range(9)),
    [100, 101],
    [101, 102],
    [-5],
]
PAIR_COUNTS = Counter(
    pair for basket in BASKETS for pair in combinations(sorted(basket), 2)
)


def create_order_lines_df(spark, baskets):
    rows = [(ticket, item) for ticket, basket in enumerate(baskets) for item in basket]
    edge_case_rows = [(None, 1), (None, 2), (0, None)] + rows[:40] + rows[-1:] * 20
    return create_df(
        spark, "ss_ticket_number bigint, ss_item_sk bigint", rows + edge_case_rows
    )


@pytest.fixture(params=[1000, 10, 0], ids=["all_narrow", "some_wide", "all_wide"])
def baskets(spark, request):
    return Baskets.gather(
        select_ticket_items(create_order_lines_df(spark, BASKETS)),
        wide_lines=request.param,
    )


@pytest.mark.parametrize("min_tickets", [1, 5])
def test_pair_counts_and_lift_match_brute_force(baskets, min_tickets):
    pairs = compute_pair_affinity(baskets, min_tickets).collect()
    assert sorted(
        (row.item_a, row.item_b, row.pair_tickets) for row in pairs
    ) == sorted(
        (*pair, ticket_count)
        for pair, ticket_count in PAIR_COUNTS.items()
        if ticket_count >= min_tickets
    )
    item_counts = Counter(item for basket in BASKETS for item in basket)
    for row in pairs:
        assert row.lift == pytest.approx(
            row.pair_tickets
            * len(BASKETS)
            / item_counts[row.item_a]
            / item_counts[row.item_b]
        )


def test_centrality_matches_exact_pagerank(baskets):
    items = sorted({item for pair in PAIR_COUNTS for item in pair})
    weights = np.array(
        [[PAIR_COUNTS[min(a, b), max(a, b)] for b in items] for a in items]
    )
    strength = weights.sum(axis=0)
    exact_pagerank = np.linalg.solve(
        np.eye(len(items)) - DAMPING * weights / strength,
        np.full(len(items), 1 - DAMPING),
    )
    actual = compute_product_centrality(baskets).toPandas().sort_values("ss_item_sk")
    assert actual.ss_item_sk.tolist() == items
    assert actual.strength.tolist() == strength.tolist()
    assert actual.neighbours.tolist() == (weights > 0).sum(axis=0).tolist()
    assert np.abs(actual.centrality - exact_pagerank / len(items)).sum() < 1e-9


def test_items_in_single_pair_have_equal_centrality(spark):
    baskets = Baskets.gather(
        select_ticket_items(create_order_lines_df(spark, [[1, 2]]))
    )
    assert [
        row.centrality for row in compute_product_centrality(baskets).collect()
    ] == pytest.approx([0.5, 0.5])


def test_finds_frequent_itemsets_of_any_size(spark):
    transactions = (
        [[-1, 2, 3, 10, 11, 12]] * 3 + [[2, 3, 4]] * 2 + [[4, 10]] * 2 + [[7]] * 13
    )
    itemset_counts = Counter(
        itemset
        for basket in transactions
        for size in range(2, 7)
        for itemset in combinations(basket, size)
    )
    actual = find_frequent_itemsets(
        create_order_lines_df(spark, transactions), min_tickets=2, one_basket_in=7
    ).collect()
    assert {
        row.item_set: (row.set_size, row.tickets, row.support) for row in actual
    } == {
        ",".join(map(str, itemset)): (len(itemset), count, count / 20)
        for itemset, count in itemset_counts.items()
        if count >= 3
    }


def test_itemset_counts_include_wide_baskets(spark):
    triples = [list(range(start, start + 3)) for start in range(0, 300, 3)]
    actual = find_frequent_itemsets(
        create_order_lines_df(spark, [*triples, list(range(300))]), min_tickets=2
    ).collect()
    assert Counter((row.set_size, row.tickets) for row in actual) == {
        (2, 2): 300,
        (3, 2): 100,
    }


def test_wide_basket_avoids_pair_explosion(spark):
    """Enumerating this basket's five billion pairs would take too long for the test to finish."""
    wide_basket_df = spark.range(100_000).select(lit(-1).cast("bigint"), "id")
    baskets = Baskets.gather(
        select_ticket_items(
            create_order_lines_df(spark, [[1, 2]] * 4 + [[2, -7]]).union(wide_basket_df)
        )
    )
    assert list(map(tuple, baskets.frequent_pairs(5).collect())) == [(1, 2, 5)]
    degree_histogram = dict(
        baskets.neighbour_counts().groupBy("neighbours").count().collect()
    )
    assert degree_histogram == {99_999: 99_999, 100_000: 1, 1: 1}


def test_overlapping_wide_baskets_avoid_pair_explosion(spark, as_if_large):
    wide_baskets_df = spark.range(200_000).selectExpr(
        "-1 - id div 100000", "id - id div 100000 * 50000"
    )
    baskets = Baskets.gather(
        select_ticket_items(
            create_order_lines_df(spark, [[0, 149_999]]).union(wide_baskets_df)
        )
    )
    degree_stats_df = (
        compute_product_centrality(baskets, tolerance=1e-6)
        .groupBy("neighbours")
        .agg(F.count("*"), F.sum("centrality"))
    )
    assert {row[0]: row[1] for row in degree_stats_df.collect()} == {
        99_999: 99_998,
        100_000: 2,
        149_999: 50_000,
    }
    assert sum(row[2] for row in degree_stats_df.collect()) == pytest.approx(1)
    assert (
        collect_job_metrics(
            spark, lambda: baskets.neighbour_counts().count()
        ).shuffled_rows
        < 20 * 200_000
    )


def test_neighbour_counts_when_wide_baskets_per_item_exceed_set_aside_limit(spark):
    baskets = Baskets.gather(
        select_ticket_items(create_order_lines_df(spark, BASKETS)), wide_lines=2
    )
    expected = Counter(item for pair in PAIR_COUNTS for item in pair)
    assert dict(baskets.neighbour_counts(set_aside_each=2).collect()) == expected


def test_duplicate_baskets_share_intermediate_rows(spark):
    order_lines_df = create_order_lines_df(spark, [list(range(7))] * 2000)
    actual = []
    metrics = collect_job_metrics(
        spark, lambda: actual.extend(find_frequent_itemsets(order_lines_df).collect())
    )
    assert [row.tickets for row in actual] == [2000] * (2**7 - 7 - 1)
    assert metrics.written_rows < 2000 + 3 * len(actual)


def test_centrality_iterations_do_not_reshuffle_baskets(spark, as_if_large):
    ticket_items_df = spark.range(60_000).selectExpr(
        "id div 3 AS ticket", "bigint(sqrt(pmod(xxhash64(id), 900))) AS item"
    )
    baskets = Baskets.gather(ticket_items_df)
    actual = []
    metrics = collect_job_metrics(
        spark, lambda: actual.extend(compute_product_centrality(baskets).collect())
    )
    assert len(actual) == 30 and sum(row.centrality for row in actual) == pytest.approx(
        1
    )
    assert metrics.shuffled_rows < 5 * 20_000

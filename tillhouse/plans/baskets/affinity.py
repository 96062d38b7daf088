"""Pair affinity and frequent itemset mining for products bought on the same ticket."""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
)

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import semi_join, lookup_join_on_columns, lookup_join
from tillhouse.operators.skew import most_frequent_keys
from tillhouse.plans.baskets.contents import Baskets, select_ticket_items
from tillhouse.sources.scratch import (
    materialize,
    materialize_with_totals,
    drop_materialized,
)

MIN_TICKETS = 5
MIN_SUPPORT_DENOMINATOR = 2000


def compute_pair_affinity(
    baskets: Baskets, min_tickets: int = MIN_TICKETS
) -> DataFrame:
    """Compute support, confidence in both directions and lift for each pair on at least `min_tickets` tickets."""
    pairs, item_counts = run_concurrently(
        baskets.narrow.sparkSession,
        lambda: materialize(baskets.frequent_pairs(min_tickets)),
        lambda: materialize(
            baskets.members()
            .groupBy("item")
            .count()
            .filter(col("count") >= min_tickets)
        ),
    )
    pair_count = col("pair_tickets")
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(side, f"tickets_{side}"),
            f"item_{side}",
            side,
            "inner",
        )
    return pairs.select(
        "item_a",
        "item_b",
        "pair_tickets",
        "tickets_a",
        "tickets_b",
        (pair_count / col("tickets_a")).alias("confidence_a_to_b"),
        (pair_count / col("tickets_b")).alias("confidence_b_to_a"),
        (pair_count / col("tickets_a") / col("tickets_b") * baskets.count).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    lines: DataFrame,
    min_tickets: int = MIN_TICKETS,
    one_basket_in: int = MIN_SUPPORT_DENOMINATOR,
) -> DataFrame:
    """Find all itemsets of two or more items that meet both support thresholds, using a level-wise search.

    Each basket's frequent itemsets are tracked with their candidate extensions: later items in sort order that form
    a frequent pair with every member. No other candidates are generated, which avoids a combinatorial explosion on
    wide baskets. Rows with the same itemset and extensions are merged into one weighted row.
    """
    ticket_items = select_ticket_items(lines)
    basket_count = ticket_items.select("ticket").distinct().count()
    min_support_count = max(min_tickets, ceil(basket_count / one_basket_in))
    # Prune by line count: it is an upper bound on an item's ticket count and can be computed without shuffling lines.
    candidate_items = materialize(
        ticket_items.groupBy("item").count().filter(col("count") >= min_support_count)
    )
    baskets = Baskets.gather(semi_join(ticket_items, candidate_items, "item"))

    pairs = materialize(baskets.frequent_pairs(min_support_count))
    partners = materialize(
        pairs.groupBy(col("item_a").alias("partnered")).agg(
            sort_array(collect_list("item_b")).alias("partners")
        )
    )
    skewed_items = most_frequent_keys(baskets.members(), "item")

    def with_partners(df: DataFrame) -> DataFrame:
        return lookup_join(df, partners, "item", "partnered", "inner", skewed_items)

    itemsets_by_level = [
        pairs.select(
            array("item_a", "item_b").alias("members"),
            col("pair_tickets").alias("tickets"),
        )
    ]
    prefixes = materialize(_build_singleton_itemsets(baskets, with_partners))
    extended = _extend_itemsets(prefixes)
    while True:
        previous_prefixes = prefixes
        prefixes, totals = materialize_with_totals(
            _get_extendable_itemsets(with_partners(extended)), n=count("*")
        )
        drop_materialized(previous_prefixes)
        if not totals["n"]:
            break
        support_counts = (
            _extend_itemsets(prefixes)
            .groupBy("members")
            .agg(F.sum("weight").alias("tickets"))
        )
        itemsets_by_level.append(
            materialize(support_counts.filter(col("tickets") >= min_support_count))
        )
        extended = lookup_join_on_columns(
            _extend_itemsets(prefixes),
            itemsets_by_level[-1].select("members"),
            ["members"],
        )

    return reduce(DataFrame.union, itemsets_by_level).select(
        array_join(col("members").cast("array<string>"), ",").alias("item_set"),
        size("members").alias("set_size"),
        "tickets",
        (col("tickets") / basket_count).alias("support"),
    )


def _build_singleton_itemsets(
    baskets: Baskets, with_partners: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build 1-itemsets with their candidate extensions. A semi join avoids collecting a wide basket into one row."""
    empty_members = array().cast("array<bigint>").alias("members")
    empty_itemsets = baskets.narrow.select(
        empty_members, col("items").alias("open"), lit(1).alias("weight")
    )
    narrow_itemsets = _get_extendable_itemsets(
        with_partners(_extend_itemsets(empty_itemsets))
    )
    if baskets.wide is None:
        return narrow_itemsets
    candidate_pairs = with_partners(baskets.wide).select(
        "ticket", "item", explode("partners").alias("partner")
    )
    matched_pairs = candidate_pairs.join(
        baskets.wide.withColumnRenamed("item", "partner"),
        ["ticket", "partner"],
        "left_semi",
    )
    wide_extensions = matched_pairs.groupBy("ticket", "item").agg(
        sort_array(collect_list("partner")).alias("open")
    )
    return narrow_itemsets.union(wide_extensions.groupBy(array("item"), "open").count())


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.withColumn("item", explode("open"))
    return exploded.withColumn("members", array_append("members", col("item")))


def _get_extendable_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets that can be extended by their last item's `partners`, summing the weights of duplicates."""
    pruned = itemsets.select(
        "members", array_intersect("partners", "open").alias("open"), "weight"
    )
    return (
        pruned.filter(size("open") > 0)
        .groupBy("members", "open")
        .agg(F.sum("weight").alias("weight"))
    )

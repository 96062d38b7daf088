"""Baskets (the distinct items on a ticket) and exact item co-occurrence counts.

A narrow basket is stored as one short array, and its pairs are counted in the task that reads it. A wide basket,
such as a default ticket number holding a third of all lines, is stored as one row per item. To handle this skew, each
item's largest wide baskets are excluded from pair generation and only used for lookups. No basket or pair is dropped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join_on_columns, lookup_join, tiled_join
from tillhouse.operators.skew import most_frequent_keys
from tillhouse.sources.scratch import materialize, materialize_with_totals
from tillhouse.sources.sizing import compute_task_count

WIDE_TICKET_LINES = 256

# Number of wide baskets per item to exclude from pair generation when counting neighbours.
_SET_ASIDE = 64


def select_ticket_items(lines: DataFrame) -> DataFrame:
    """Select `ticket` and `item` from order lines, dropping rows where either is null."""
    return lines.select(
        col("ss_ticket_number").alias("ticket"), col("ss_item_sk").alias("item")
    ).dropna()


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size into `narrow` and `wide` DataFrames.

    `narrow` has one (ticket, items) row per basket. `wide` has one (ticket, size, item) row per basket member, or
    is None if there are no wide baskets. Joins on the skewed keys in `largest_tickets` are salted.
    """

    narrow: DataFrame
    wide: DataFrame | None
    count: int
    largest_tickets: list[int]

    @classmethod
    def gather(
        cls, ticket_items: DataFrame, wide_lines: int = WIDE_TICKET_LINES
    ) -> "Baskets":
        """Materialize baskets from (ticket, item) rows. Lines per ticket are counted first to bound array sizes."""
        line_counts = ticket_items.groupBy(col("ticket").alias("wide_ticket")).count()
        wide_tickets, wide_totals = materialize_with_totals(
            line_counts.filter(col("count") > wide_lines), n=F.count("*")
        )
        wide, largest_tickets = None, []
        if wide_totals["n"]:
            wide_members = materialize(
                lookup_join(
                    ticket_items, wide_tickets, "ticket", "wide_ticket", "left_semi"
                ).distinct()
            )
            basket_sizes = materialize(
                wide_members.groupBy(col("ticket").alias("wide_ticket")).agg(
                    F.count("*").alias("size")
                )
            )
            largest_tickets = most_frequent_keys(wide_members, "ticket")
            members_with_size = lookup_join(
                wide_members,
                basket_sizes,
                "ticket",
                "wide_ticket",
                "inner",
                largest_tickets,
            )
            wide = materialize(members_with_size.select("ticket", "size", "item"))
            ticket_items = lookup_join(
                ticket_items, wide_tickets, "ticket", "wide_ticket", "left_anti"
            )
        narrow, narrow_totals = materialize_with_totals(
            ticket_items.groupBy("ticket").agg(
                sort_array(collect_set("item")).alias("items")
            ),
            n=F.count("*"),
        )
        return cls(narrow, wide, wide_totals["n"] + narrow_totals["n"], largest_tickets)

    def members(self) -> DataFrame:
        """Return one (ticket, size, item) row for each item in each basket."""
        narrow = self.narrow.select(
            "ticket", size("items").alias("size"), explode("items").alias("item")
        )
        return narrow if self.wide is None else narrow.unionByName(self.wide)

    def frequent_pairs(self, min_tickets: int) -> DataFrame:
        """Return (item_a, item_b, pair_tickets) for pairs in at least `min_tickets` baskets, with item_a < item_b.

        A frequent pair must co-occur outside item_a's `min_tickets - 1` largest baskets, so candidate generation
        can skip those baskets.
        """
        pair_keys = ["item_a", "item_b"]
        if self.wide is None:
            pair_counts = (
                self._narrow_meetings()
                .groupBy(pair_keys)
                .agg(F.count("*").alias("pair_tickets"))
            )
        else:
            excluded_baskets = self._largest_per_item(min_tickets - 1)
            cooccurrences = self._narrow_meetings().union(
                self._wide_meetings(excluded_baskets).filter("item_a < item_b")
            )
            candidates = materialize(cooccurrences.groupBy(pair_keys).count())
            candidate_tickets = lookup_join(
                candidates, excluded_baskets, "item_a", "item", "inner"
            ).select(*pair_keys, "ticket")
            matched_pairs = self._holding(
                candidate_tickets, "item_b", "left_semi"
            ).select(*pair_keys, lit(1))
            pair_counts = (
                candidates.union(matched_pairs)
                .groupBy(pair_keys)
                .agg(F.sum("count").alias("pair_tickets"))
            )
        return pair_counts.filter(col("pair_tickets") >= min_tickets)

    def neighbour_counts(self, set_aside_each: int = _SET_ASIDE) -> DataFrame:
        """Count the distinct other items that share a basket with each item.

        Items that have a basket in common among their `set_aside_each` largest wide baskets are counted in groups.
        Only pairs that co-occur elsewhere are enumerated.
        """
        cooccurrences = self._narrow_meetings()
        basket_size = size("items").cast("bigint")
        ordered_pair_count = (
            self.narrow.agg(F.sum(basket_size * (basket_size - 1))).first()[0] or 0
        )
        num_partitions = compute_task_count(
            cooccurrences.sparkSession, ordered_pair_count // 2, loads=4
        )
        if self.wide is None:
            pairs = cooccurrences.repartition(
                num_partitions, "item_a", "item_b"
            ).distinct()
            return (
                _symmetrize_pairs(pairs)
                .groupBy(col("item_a").alias("item"))
                .agg(F.count("*").alias("neighbours"))
            )
        excluded_baskets = self._largest_per_item(set_aside_each)
        tickets_by_size_desc = sort_array(collect_list(struct(-col("size"), "ticket")))[
            "ticket"
        ]
        item_tickets = materialize(
            excluded_baskets.groupBy("item").agg(tickets_by_size_desc.alias("tickets"))
        )

        wide_pairs = self._wide_meetings(excluded_baskets).select(
            least("item_a", "item_b"), greatest("item_a", "item_b")
        )
        pairs = materialize(
            cooccurrences.union(wide_pairs)
            .repartition(num_partitions, "item_a", "item_b")
            .distinct()
        )
        for side in ("a", "b"):
            pairs = lookup_join(
                pairs, item_tickets.toDF(side, f"tickets_{side}"), f"item_{side}", side
            )
        remaining_pairs = _symmetrize_pairs(
            pairs.filter(~arrays_overlap("tickets_a", "tickets_b").eqNullSafe(True))
        )
        partial_counts = _count_cooccurring_items(item_tickets).union(
            remaining_pairs.select("item_a", lit(1))
        )
        return (
            partial_counts.groupBy("item")
            .agg(F.sum("others").alias("neighbours"))
            .filter("neighbours > 0")
        )

    def _narrow_meetings(self) -> DataFrame:
        exploded = self.narrow.select(
            "items", posexplode("items").alias("place", "item_a")
        )
        subsequent_items = F.slice("items", col("place") + 2, size("items"))
        return exploded.select("item_a", explode(subsequent_items).alias("item_b"))

    def _largest_per_item(self, top_n: int) -> DataFrame:
        size_rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("size"), "ticket")
        )
        return materialize(
            self.wide.withColumn("place", size_rank)
            .filter(col("place") <= top_n)
            .drop("place")
        )

    def _wide_meetings(self, excluded_baskets: DataFrame) -> DataFrame:
        """Pair each item with the other items in its wide baskets, skipping the baskets excluded for that item."""
        members = self.wide.select("ticket", "item")
        included_members = materialize(
            members.join(excluded_baskets, ["ticket", "item"], "left_anti")
        )
        included_counts = materialize(included_members.groupBy("ticket").count())
        left, right = (
            lookup_join_on_columns(df, included_counts, ["ticket"])
            for df in (included_members, members)
        )
        pairs = tiled_join(
            left.withColumnRenamed("item", "item_a"), right, ["ticket"], "count"
        )
        return pairs.select("item_a", col("item").alias("item_b")).filter(
            "item_a != item_b"
        )

    def _holding(self, df: DataFrame, item_column: str, how: str) -> DataFrame:
        return df.join(
            self.wide.withColumnRenamed("item", item_column),
            ["ticket", item_column],
            how,
        )


def _count_cooccurring_items(item_tickets: DataFrame) -> DataFrame:
    """Return partial counts (item, others) that sum to the number of other items sharing any of an item's `tickets`.

    `tickets` must be sorted largest first. Each pair is counted only in its first shared ticket. Within a ticket, items
    with the same prefix of earlier tickets are equivalent and form one group. A very large ticket sorts early in every
    list, so it has only a few groups.
    """
    exploded = item_tickets.select(
        "item", "tickets", posexplode("tickets").alias("place", "ticket")
    )
    exploded = exploded.select(
        "item", "place", "ticket", F.slice("tickets", 1, col("place")).alias("earlier")
    )
    groups = materialize(
        exploded.groupBy("ticket", "earlier").agg(F.count("*").alias("items"))
    )
    groups_with_count = materialize(
        lookup_join_on_columns(groups, groups.groupBy("ticket").count(), ["ticket"])
    )
    group_pairs = tiled_join(
        groups_with_count.drop("items"),
        groups_with_count.withColumnRenamed("earlier", "their_earlier"),
        ["ticket"],
        "count",
    )
    new_neighbour_count = when(
        ~arrays_overlap("earlier", "their_earlier"), col("items")
    ).otherwise(0)
    group_totals = materialize(
        group_pairs.groupBy("ticket", "earlier").agg(
            F.sum(new_neighbour_count).alias("met")
        )
    )
    self_pair_count = (col("place") == 0).cast("int")
    return lookup_join_on_columns(exploded, group_totals, ["ticket", "earlier"]).select(
        "item", (col("met") - self_pair_count).alias("others")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item_a, item_b)"
    )

"""PageRank on the product co-purchase graph, where each edge is weighted by the number of shared tickets.

The edges are never materialized. The sum over an item's neighbours equals the sum of its basket totals minus its
own contributions, so each iteration scales with the number of basket members rather than pairs. Narrow baskets are
hash-partitioned into blocks once and cached: an iteration shuffles one value per distinct item to and from each block.

With W the edge weights, S their sums per item and x = centrality / S, PageRank is the symmetric linear system
(S - damping * W) x = (1 - damping) / N. The conjugate gradient method needs far fewer passes than power iteration.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import most_frequent_keys
from tillhouse.plans.baskets.contents import Baskets
from tillhouse.sources.scratch import (
    materialize,
    materialize_with_totals,
    drop_materialized,
)
from tillhouse.sources.sizing import compute_task_count

log = logging.getLogger(__name__)

DAMPING = 0.85


def compute_product_centrality(
    baskets: Baskets, damping: float = DAMPING, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the neighbour count, strength (weighted degree) and PageRank of each co-purchased item.

    The total (L1) error of the centrality scores is below `tolerance`.
    """
    with _cache_basket_blocks(baskets) as blocks:
        ranks, neighbour_counts = run_concurrently(
            baskets.narrow.sparkSession,
            lambda: _page_rank(blocks, damping, tolerance),
            lambda: materialize(baskets.neighbour_counts()),
        )
    return ranks.join(neighbour_counts, col("node") == col("item")).select(
        col("item").alias("ss_item_sk"), "neighbours", "strength", "centrality"
    )


@dataclass(frozen=True)
class _BasketBlocks:
    """Multi-item baskets. The `members` of narrow baskets are cached with one partition per `block`."""

    baskets: Baskets
    members: DataFrame
    count: int
    wide_best_sellers: list[int]

    def nodes(self) -> DataFrame:
        """Return each `node` with its `strength`, its number of `baskets` and the `blocks` that contain it."""
        aggregations = F.sum(col("size") - 1).alias("strength"), F.count("*").alias(
            "baskets"
        )
        partial_totals = self.members.groupBy("block", "item").agg(*aggregations)
        if self.baskets.wide is not None:
            partial_totals = partial_totals.unionByName(
                self._wide().groupBy("item").agg(*aggregations),
                allowMissingColumns=True,
            )
        return partial_totals.groupBy(col("item").alias("node")).agg(
            F.sum("strength").alias("strength"),
            F.sum("baskets").alias("baskets"),
            sort_array(collect_list("block")).alias("blocks"),
        )

    def basket_totals(self, state: DataFrame) -> DataFrame:
        """Return one (item, total) row per basket member, where `total` is the sum of `direction` over that basket."""
        block_directions = state.select(
            explode("blocks").alias("block"), col("node").alias("item"), "direction"
        )
        member_directions = self.members.join(
            block_directions.repartitionById(self.count, "block").hint("shuffle_hash"),
            ["block", "item"],
        )
        narrow_totals = member_directions.select(
            "item",
            F.sum("direction")
            .over(Window.partitionBy("block", "ticket"))
            .alias("total"),
        )
        if self.baskets.wide is None:
            return narrow_totals
        wide_members = self._wide()
        member_directions = lookup_join(
            wide_members,
            state.select("node", "direction"),
            "item",
            "node",
            "inner",
            self.wide_best_sellers,
        )
        ticket_totals = member_directions.groupBy(
            col("ticket").alias("wide_ticket")
        ).agg(F.sum("direction").alias("total"))
        wide_totals = lookup_join(
            wide_members,
            ticket_totals,
            "ticket",
            "wide_ticket",
            "inner",
            self.baskets.largest_tickets,
        )
        return narrow_totals.union(wide_totals.select(narrow_totals.columns))

    def _wide(self) -> DataFrame:
        return self.baskets.wide.filter(col("size") > 1)


@contextmanager
def _cache_basket_blocks(baskets: Baskets) -> Iterator[_BasketBlocks]:
    """Cache narrow baskets in hash-partitioned blocks for the duration of the context.

    Unlike a scratch table, the cache preserves partitioning and sort order, so iterations never shuffle or sort it.
    """
    narrow = baskets.narrow.filter(size("items") > 1)
    # Larger blocks reduce shuffle volume, because more members share the single value sent for their item.
    num_blocks = compute_task_count(
        narrow.sparkSession, narrow.agg(F.sum(size("items"))).first()[0] or 0, loads=6
    )
    members = (
        narrow.withColumn(
            "block", pmod(xxhash64("ticket"), lit(num_blocks)).cast("int")
        )
        .repartitionById(num_blocks, "block")
        .select(
            "block",
            "ticket",
            size("items").alias("size"),
            explode("items").alias("item"),
        )
        .sortWithinPartitions("block", "ticket")
        .persist()
    )
    try:
        # The planner only sees the cache's partitioning and ordering once it is populated.
        members.count()
        yield _BasketBlocks(
            baskets,
            members,
            num_blocks,
            [] if baskets.wide is None else most_frequent_keys(baskets.wide, "item"),
        )
    finally:
        members.unpersist()


def _page_rank(blocks: _BasketBlocks, damping: float, tolerance: float) -> DataFrame:
    """Compute `strength` and `centrality` per `node` using conjugate gradients, with one Spark write per iteration."""
    nodes, graph_totals = materialize_with_totals(
        blocks.nodes(), nodes=F.count("*"), strength=F.sum("strength")
    )
    if not graph_totals["nodes"]:
        return nodes.withColumn("centrality", lit(0.0))

    # Initialise centrality in proportion to strength, which is the exact solution without damping.
    x, residual, direction, matvec, strength = map(
        col, ("x", "residual", "direction", "image", "strength")
    )
    initial_residual = (1 - damping) * (
        1 / graph_totals["nodes"] - strength / graph_totals["strength"]
    )
    state = nodes.withColumns(
        {
            "x": lit(1 / graph_totals["strength"]),
            "residual": initial_residual,
            "direction": initial_residual / strength,
        }
    )
    error_bound, previous_state = math.inf, nodes
    while error_bound > tolerance:
        state, inner_products = materialize_with_totals(
            _with_matrix_vector_product(state, blocks, damping),
            curvature=F.sum(direction * matvec),
            residual=F.sum(residual * residual / strength),
            mixed=F.sum(residual * matvec / strength),
            image=F.sum(matvec * matvec / strength),
        )
        drop_materialized(previous_state)
        previous_state = state
        if not inner_products["residual"]:
            break
        step_size = inner_products["residual"] / inner_products["curvature"]
        # Expanding the square gives the next residual's weighted squared norm without another pass.
        next_norm_sq = abs(
            inner_products["residual"]
            - 2 * step_size * inner_products["mixed"]
            + step_size**2 * inner_products["image"]
        )
        state = state.withColumns(
            {"x": x + step_size * direction, "residual": residual - step_size * matvec}
        )
        state = state.withColumn(
            "direction",
            residual / strength + next_norm_sq / inner_products["residual"] * direction,
        )
        error_bound = math.sqrt(next_norm_sq * graph_totals["strength"]) / (1 - damping)
        log.info("centrality is within %.1e", error_bound)
    return state.select("node", "strength", (x * strength).alias("centrality"))


def _with_matrix_vector_product(
    state: DataFrame, blocks: _BasketBlocks, damping: float
) -> DataFrame:
    """Add `image`, the product of the matrix (S - damping * W) and the `direction` vector."""
    node_totals = (
        blocks.basket_totals(state)
        .groupBy(col("item").alias("node"))
        .agg(F.sum("total").alias("totals"))
    )
    neighbour_sum = col("totals") - col("baskets") * col("direction")
    matvec = col("strength") * col("direction") - damping * neighbour_sum
    return state.join(node_totals, "node").withColumn("image", matvec).drop("totals")

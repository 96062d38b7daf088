"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, and the edge count never increases. Neighbours are aggregated and hot keys are
salted, so neither long paths nor a giant component produce an oversized task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import most_frequent_keys
from tillhouse.sources.scratch import (
    materialize,
    materialize_with_totals,
    drop_materialized,
)
from tillhouse.sources.sizing import fits_broadcast


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where `root` is the smallest node in its component.

    `edges` must have two non-null columns of the same orderable type.
    """
    ordered = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    graph = materialize(ordered.filter("high != low").distinct())
    while True:
        hot_keys = (
            []
            if fits_broadcast(graph)
            else most_frequent_keys(graph, explode(array("high", "low")))
        )
        previous_graph = graph
        next_graph = _small_star(_large_star(graph, hot_keys), hot_keys)
        graph, totals = materialize_with_totals(next_graph, moved=bool_or("moved"))
        drop_materialized(previous_graph)
        if not totals["moved"]:
            return graph.select(col("high").alias("node"), col("low").alias("root"))


def _with_lowest_neighbour(
    edges: DataFrame, endpoint_col: str, hot_keys: list
) -> DataFrame:
    """Add `lowest`, the minimum neighbour of the node in `endpoint_col`, or null if it has no smaller neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, endpoint_col, "node", "left", hot_keys)


def _large_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Replace the `low` endpoint of each edge with its minimum neighbour, if that neighbour is smaller."""
    return _with_lowest_neighbour(edges, "low", hot_keys).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, hot_keys: list) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_unchanged = col("low") == col("lowest")
    updated_edges = _with_lowest_neighbour(edges, "high", hot_keys).select(
        when(is_unchanged, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | ~is_unchanged).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))

"""Market basket queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.baskets import affinity, centrality
from tillhouse.plans.baskets.contents import Baskets, select_ticket_items
from tillhouse.sources.tables import read_table


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product pair affinity for cross-sell recommendations.

    Returns one row per item pair that co-occurs on at least five tickets, with its lift and its confidence in both
    directions.
    """
    return affinity.compute_pair_affinity(
        Baskets.gather(select_ticket_items(read_table(spark, data_dir, "order_lines")))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that could be sold as product bundles.

    Returns one row per itemset of two or more items, with no size limit, that appears on at least five tickets and
    has support of at least 1 in 2,000.
    """
    return affinity.find_frequent_itemsets(read_table(spark, data_dir, "order_lines"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by centrality in the co-purchase graph to identify those that should always be in stock.

    Returns one row per co-purchased item, with its distinct neighbour count, strength (shared tickets summed over
    its neighbours) and PageRank.
    """
    return centrality.compute_product_centrality(
        Baskets.gather(select_ticket_items(read_table(spark, data_dir, "order_lines")))
    )

"""Top-k recommendations of products that each buyer has not yet purchased.

A buyer's next purchase is modelled as choosing a category, using preferences learned from their history and smoothed
towards a global prior, and then an item in that category, weighted by its number of buyers.

The exact top k is found without scoring every buyer-item pair. Items are ranked by popularity in lists identified
by the `shelf` column: one per category and one global. If a buyer has purchased n items from a list, its top k
unpurchased items are among the first n + k, so the work is proportional to the size of the purchase history.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.functions.text import normalise_text
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_total
from tillhouse.plans.curate.sales import (
    filter_dated_lines,
    exclude_anonymous,
    with_category,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import compute_task_count

OFFERS_PER_BUYER = 10

# Smoothing strength: the global prior carries the weight of this many of a buyer's own purchases.
SHARED_TASTE = 5
_ALL_ITEMS = "all"
_SLOTS_PER_ROW = 1024


@dataclass(frozen=True)
class Recommender:
    """Holds buyer-item pairs (`history`), popularity lists (`slots`) and item counts per buyer and list (`tastes`)."""

    history: DataFrame
    slots: DataFrame
    tastes: DataFrame

    @classmethod
    def learn(
        cls, lines: DataFrame, products: DataFrame, cutoff: date
    ) -> "Recommender":
        training_lines = exclude_anonymous(filter_dated_lines(lines)).filter(
            col("ss_sold_date_sk") < to_date_key(cutoff)
        )
        history = materialize(
            training_lines.select("ss_customer_sk", "ss_item_sk").distinct()
        )
        list_key = explode(
            array(
                lit(_ALL_ITEMS),
                concat_ws(":", lit("category"), normalise_text("i_category")),
            )
        )

        popularity = history.groupBy(col("ss_item_sk").alias("i_item_sk")).agg(
            count("*").alias("buyers")
        )
        active_items = popularity.join(products.filter("is_active"), "i_item_sk")
        list_items = active_items.select("i_item_sk", "buyers", list_key.alias("shelf"))
        ranked_items = materialize(
            with_running_total(
                list_items, "buyers", ["shelf", desc("buyers"), "i_item_sk"]
            )
        )

        list_stats = ranked_items.groupBy(col("shelf").alias("stocked")).agg(
            F.min("position").alias("first_slot"),
            F.max("position").alias("last_slot"),
            F.max("buyers").alias("top_buyers"),
            F.sum("buyers").alias("shelf_buyers"),
            (F.max("grand_total") / 2).alias("all_buyers"),
        )
        purchase_counts = (
            with_category(history, products)
            .select("ss_customer_sk", list_key.alias("shelf"))
            .groupBy("ss_customer_sk", "shelf")
            .agg(count("*").alias("owned"))
        )
        preferences = lookup_join(
            purchase_counts, materialize(list_stats), "shelf", "stocked", "inner"
        ).drop("stocked")
        return cls(history, ranked_items, materialize(preferences))

    def offers(self, top_k: int = OFFERS_PER_BUYER) -> DataFrame:
        """Return each buyer's top active products bought only by others. Scores are comparable within a buyer."""
        search_ranges = _with_search_depth(self.tastes, top_k)
        boundary_items = lookup_join(
            search_ranges,
            self.slots.select("position", "buyers"),
            "deepest",
            "position",
            "inner",
        )
        # A list with at least top_k unpurchased items gives a score lower bound for pruning all of the buyer's lists.
        lower_bound = when(col("is_enough"), col("weight") * col("buyers")).otherwise(0)
        min_score = F.max(lower_bound).over(Window.partitionBy("ss_customer_sk"))
        pruned_ranges = boundary_items.withColumn("least_score", min_score).filter(
            "weight * top_buyers >= least_score"
        )
        materialized_ranges = materialize(
            pruned_ranges.select(
                "ss_customer_sk", "weight", "least_score", "first_slot", "deepest"
            )
        )
        return self._best(materialized_ranges, top_k)

    def best_sellers(self, top_k: int = OFFERS_PER_BUYER) -> DataFrame:
        """Return the popularity baseline: each buyer's unpurchased products with the most buyers."""
        search_ranges = _with_search_depth(
            self.tastes.filter(col("shelf") == _ALL_ITEMS), top_k
        )
        return self._best(search_ranges.withColumn("least_score", lit(0)), top_k)

    def _best(self, search_ranges: DataFrame, top_k: int) -> DataFrame:
        """Score the items in each buyer's search ranges and return the `top_k` that the buyer has not purchased."""
        spark = search_ranges.sparkSession
        pair_keys = ["ss_customer_sk", "i_item_sk"]
        candidate_count = search_ranges.agg(
            F.sum(col("deepest") - col("first_slot") + 1)
        ).first()[0]
        num_partitions = compute_task_count(
            spark, (candidate_count or 0) + self.history.count()
        )

        # House accounts have long ranges in every list, so chunk and repartition before exploding to avoid skew.
        chunk_start = explode(sequence("first_slot", "deepest", lit(_SLOTS_PER_ROW)))
        chunks = search_ranges.select(
            "ss_customer_sk",
            "weight",
            "least_score",
            "deepest",
            chunk_start.alias("start"),
        )
        repartitioned = chunks.repartition(num_partitions, "ss_customer_sk", "start")
        position = explode(
            sequence("start", least("deepest", col("start") + _SLOTS_PER_ROW - 1))
        )
        items = self.slots.select("position", "i_item_sk", "buyers")
        score = col("weight") * col("buyers")
        scored = (
            lookup_join(
                repartitioned.withColumn("slot", position),
                items,
                "slot",
                "position",
                "inner",
            )
            .filter(score >= col("least_score"))
            .select(*pair_keys, score.alias("score"))
        )
        # Exclude purchased items via a union with null scores. Spark would push an anti join below the repartition.
        candidates = (
            scored.unionByName(self.history.toDF(*pair_keys), allowMissingColumns=True)
            .withColumn("task", pmod(F.hash(*pair_keys), lit(num_partitions)))
            .repartitionById(num_partitions, "task")
            .groupBy("task", *pair_keys)
            .agg(
                F.max("score").alias("score"),
                bool_or(isnull("score")).alias("is_owned"),
            )
            .filter("NOT is_owned")
        )
        # Take the top k within each partition first, so no single task receives all of a house account's candidates.
        local_top_k = _select_top_offers(candidates, top_k, "task", "ss_customer_sk")
        return _select_top_offers(
            local_top_k.repartition(num_partitions, "ss_customer_sk"),
            top_k,
            "ss_customer_sk",
        )


def _select_top_offers(
    candidates: DataFrame, top_k: int, *partition_keys: str
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*partition_keys).orderBy(desc("score"), "i_item_sk")
    )
    ranked = candidates.select(
        "ss_customer_sk", rank.alias("offer_rank"), "i_item_sk", "score"
    )
    return ranked.filter(col("offer_rank") <= top_k)


def _with_search_depth(preferences: DataFrame, top_k: int) -> DataFrame:
    """Add the scoring `weight` and search bounds for each buyer and list.

    `deepest` is the last position to scan, and `is_enough` flags lists guaranteed to hold `top_k` unpurchased items.
    """
    category_affinity = when(
        col("shelf") != _ALL_ITEMS, col("owned") / col("shelf_buyers")
    ).otherwise(0)
    required_position = col("first_slot") + col("owned") + top_k - 1
    return preferences.withColumns(
        {
            "weight": category_affinity + SHARED_TASTE / col("all_buyers"),
            "deepest": least("last_slot", required_position),
            "is_enough": required_position <= col("last_slot"),
        }
    )


def count_hits(offers: DataFrame, lines: DataFrame, cutoff: date) -> int:
    """Count the buyers who purchased a recommended product on or after the cutoff."""
    holdout_lines = exclude_anonymous(filter_dated_lines(lines)).filter(
        col("ss_sold_date_sk") >= to_date_key(cutoff)
    )
    purchases = holdout_lines.select(
        "ss_customer_sk", col("ss_item_sk").alias("i_item_sk")
    ).distinct()
    return (
        offers.join(purchases, purchases.columns, "left_semi")
        .select("ss_customer_sk")
        .distinct()
        .count()
    )

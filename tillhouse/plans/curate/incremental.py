"""Item and buyer totals that are updated incrementally, without rescanning earlier loads.

Both curated tables can be built from these totals, which are far smaller than the order lines. Each totals table
records its merged load IDs in its version file, so merges are idempotent: a replayed load is skipped.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import anti_join
from tillhouse.operators.merge import filter_by_batch_keys, find_new_rows
from tillhouse.plans.curate.buyers import (
    CATEGORY_TOTALS,
    PURCHASE_TOTALS,
    combine_category_totals,
    apply_catalogue_costs,
    compute_purchase_totals,
)
from tillhouse.plans.curate.products import (
    ITEM_TOTALS,
    compute_item_totals,
    aggregate_sales_by_item,
)
from tillhouse.plans.curate.sales import exclude_anonymous
from tillhouse.schemas import BIGINT, PRICE, STRING, build_schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_FIRST_PURCHASES = build_schema(
    ss_item_sk=BIGINT, ss_customer_sk=BIGINT, load_id=STRING
)
_PURCHASES = build_schema(PURCHASE_TOTALS, load_id=STRING)
_COSTING_FIELDS = build_schema(
    i_item_sk=BIGINT, i_category=STRING, i_wholesale_cost=PRICE
)
_CATALOGUE_SNAPSHOTS = build_schema(_COSTING_FIELDS, load_id=STRING)


@dataclass(frozen=True)
class ProductTotals:
    """Incremental state stored under `root`: additive totals per item and the first load of each item-buyer pair."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/totals", ITEM_TOTALS)

    def merge_load(self, load_id: str, lines: DataFrame) -> bool:
        """Merge a load of order lines. Return True if merged, or False if `load_id` was already processed.

        The totals are published last, together with the list of merged load IDs. First purchases are counted only
        for loads on that list, so a partially failed merge is safe to retry.
        """
        if (prior_ids := _get_prior_load_ids(self.table, load_id)) is None:
            return False
        first_purchases = VersionedTable(
            self.spark, f"{self.root}/first_purchases", _FIRST_PURCHASES, ["load_id"]
        )
        purchases = (
            exclude_anonymous(lines).select("ss_item_sk", "ss_customer_sk").distinct()
        )
        if prior_ids:
            purchases = find_new_rows(
                materialize(purchases),
                first_purchases.read({(prior_id,) for prior_id in prior_ids}),
            )
        first_purchases.overwrite(
            purchases.withColumn("load_id", lit(load_id)), [(load_id,)]
        )

        sales = self.table.read().unionByName(
            aggregate_sales_by_item(lines), allowMissingColumns=True
        )
        self.table.overwrite(
            compute_item_totals(sales, first_purchases.read([(load_id,)])),
            loads=[*prior_ids, load_id],
        )
        return True

    def read(self) -> DataFrame:
        """Return the main metrics per item, equivalent to a full recompute over all merged loads."""
        return self.table.read().select(
            "ss_item_sk",
            "total_sales",
            "total_units_sold",
            "total_revenue",
            safe_divide("price_sum", "priced_lines").alias("avg_selling_price"),
            "last_sold_date_sk",
            "unique_customers",
        )


@dataclass(frozen=True)
class BuyerTotals:
    """Incremental totals per buyer and category, stored under `root` and based on the latest load's catalogue.

    Each load appends its own partial totals, and every `fold_every` loads they are compacted to one row per key.
    Totals per buyer and item are also stored. Their history is read only when an item's category or cost changes,
    to recompute the totals for that item's buyers.
    """

    spark: SparkSession
    root: str
    fold_every: int = 30

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/totals", CATEGORY_TOTALS)

    def merge_load(self, load_id: str, lines: DataFrame, products: DataFrame) -> bool:
        """Merge a load of order lines. Return True if merged, or False if `load_id` was already processed.

        The totals are published last, so a partially failed merge is safe to retry.
        """
        if (prior_ids := _get_prior_load_ids(self.table, load_id)) is None:
            return False
        purchases = VersionedTable(
            self.spark, f"{self.root}/purchases", _PURCHASES, ["load_id"]
        )
        catalogues = VersionedTable(
            self.spark, f"{self.root}/catalogues", _CATALOGUE_SNAPSHOTS, ["load_id"]
        )
        current = {(load_id,)}
        previous = {(prior_id,) for prior_id in prior_ids[-1:]}
        load_ids = [*prior_ids, load_id]
        purchases.overwrite(
            compute_purchase_totals(lines).withColumn("load_id", lit(load_id)), current
        )
        catalogues.overwrite(
            products.withColumn("load_id", lit(load_id)),
            catalogues.version().partitions() - previous,
        )

        catalogue = catalogues.read(current)
        totals = self.table.read()
        changed_items = (
            catalogues.read(current | previous)
            .groupBy(_COSTING_FIELDS.names)
            .count()
            .filter("count = 1")
        )
        needs_restatement = bool(prior_ids) and not changed_items.isEmpty()
        if needs_restatement:
            totals = _restate_totals(
                totals,
                purchases.read({(prior_id,) for prior_id in prior_ids}),
                catalogue,
                changed_items,
            )
        new_totals = apply_catalogue_costs(purchases.read(current), catalogue)
        if needs_restatement or len(load_ids) % self.fold_every == 0:
            self.table.overwrite(
                combine_category_totals(totals.unionByName(new_totals)), loads=load_ids
            )
        else:
            self.table.append(combine_category_totals(new_totals), loads=load_ids)
        return True

    def read(self) -> DataFrame:
        """Return one row per buyer and category, aggregated over all merged loads."""
        # There are few stored rows per buyer and category, so shuffle once by buyer for this and downstream steps.
        return combine_category_totals(self.table.read().repartition("ss_customer_sk"))


def _restate_totals(
    totals: DataFrame,
    purchases: DataFrame,
    catalogue: DataFrame,
    changed_items: DataFrame,
) -> DataFrame:
    """Return partial totals, reapplying `catalogue` to all purchases of any buyer who bought a changed item."""
    item_keys = materialize(
        changed_items.select(col("i_item_sk").alias("ss_item_sk")).distinct()
    )
    # Join on a hash of the customer key so that the anonymous buyer's null key also matches.
    totals, purchases = (
        df.withColumn("buyer", xxhash64("ss_customer_sk")) for df in (totals, purchases)
    )
    changed_purchases = filter_by_batch_keys(
        purchases.select("ss_item_sk", "buyer"), item_keys, "ss_item_sk"
    )
    affected_buyers = materialize(changed_purchases.select("buyer").distinct())
    restated = apply_catalogue_costs(
        materialize(filter_by_batch_keys(purchases, affected_buyers, "buyer")),
        catalogue,
    )
    return (
        anti_join(totals, affected_buyers, "buyer").drop("buyer").unionByName(restated)
    )


def _get_prior_load_ids(table: VersionedTable, load_id: str) -> list[str] | None:
    """Return the load IDs already merged into the table, or None if `load_id` is one of them."""
    if not load_id:
        raise ValueError("a load needs an id")
    load_ids = table.version().marks.get("loads", [])
    if load_id in load_ids:
        log.info("%s already holds load %s", table.root, load_id)
        return None
    return load_ids

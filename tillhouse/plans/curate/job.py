"""Publish the two curated tables. Each run fully overwrites the previous output once the new version is complete."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import run_id_at
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.gates import require_unique
from tillhouse.plans.curate.buyers import compute_category_totals
from tillhouse.plans.curate.customer_360 import build_customer_360_from_totals
from tillhouse.plans.curate.products import (
    build_product_metrics,
    build_product_metrics_from_totals,
)
from tillhouse.schemas import CUSTOMER_360, PRODUCT_METRICS
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def customer_360_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, CUSTOMER_360, ["rfm_segment"])


def product_metrics_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, PRODUCT_METRICS, ["i_category"])


def is_from_run(table: VersionedTable, started_at: datetime) -> bool:
    """Return whether the table's current version was published by the run that started at `started_at`."""
    return table.version().marks.get("run_id") == run_id_at(started_at)


def publish_customer_360(
    customers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    target: VersionedTable,
    started_at: datetime,
    **options: bool,
) -> None:
    """Publish the customer 360 from all order lines, passing `options` to `publish_customer_360_from_totals`."""
    customer_count, product_count, _ = run_concurrently(
        target.spark,
        customers.count,
        products.count,
        lambda: publish_customer_360_from_totals(
            customers,
            compute_category_totals(lines, products),
            target,
            started_at,
            **options,
        ),
    )
    log.info("curated %d customer rows with %d products", customer_count, product_count)


def publish_customer_360_from_totals(
    customers: DataFrame,
    category_totals: DataFrame,
    target: VersionedTable,
    started_at: datetime,
    one_row_each: bool = False,
    recent_is_best: bool = False,
) -> None:
    """Publish the customer 360 from totals per buyer and category.

    If `one_row_each` is true, only the first tied category is kept and a duplicate customer key blocks publishing.
    """
    staged = target.stage(
        build_customer_360_from_totals(
            customers,
            category_totals,
            started_at,
            keep_ties=not one_row_each,
            recent_is_best=recent_is_best,
        )
    )
    if one_row_each:
        require_unique("the customer 360", target.read_staged(staged), "c_customer_sk")
    target.publish(staged, run_id=run_id_at(started_at))


def publish_product_metrics(
    lines: DataFrame, products: DataFrame, target: VersionedTable, started_at: datetime
) -> None:
    """Build the product metrics from all order lines and publish them."""
    target.overwrite(
        build_product_metrics(lines, products, started_at), run_id=run_id_at(started_at)
    )


def publish_product_metrics_from_totals(
    totals: DataFrame, products: DataFrame, target: VersionedTable, started_at: datetime
) -> None:
    """Publish the product metrics from totals per item."""
    target.overwrite(
        build_product_metrics_from_totals(totals, products, started_at),
        run_id=run_id_at(started_at),
    )

"""Orchestration of the nightly pipeline: ingest, conform and curate, in that order, under one lake root."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from tillhouse.defaults import RUN_START
from tillhouse.functions.numbers import money_sum_or_zero
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.plans.conform import job as conform
from tillhouse.plans.curate import job as curate
from tillhouse.plans.curate.incremental import BuyerTotals, ProductTotals
from tillhouse.plans.ingest import job as ingest
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.control import ControlTable
from tillhouse.sources.database import Database
from tillhouse.sources.open_folders import OpenTable
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import read_dataset, read_tables, table_path
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

LAYERS = ("ingest", "conform", "curate")
_INPUTS = ("source_customers", "raw_customers", "order_lines", "products")
_AMOUNTS = {
    "ingested_customers": "lifetime_value",
    "customer_360": "total_spend",
    "product_metrics": "total_revenue",
}


@dataclass(frozen=True)
class Inputs:
    """Parquet input paths for the nightly pipeline. If `database` is set, `source_customers` is a table name in it."""

    source_customers: str
    raw_customers: str
    order_lines: str
    products: str
    database: Database | None = None

    def __post_init__(self) -> None:
        if missing := [name for name in _INPUTS if not getattr(self, name)]:
            raise ValueError(f"no location is given for {', '.join(missing)}")

    @classmethod
    def in_folder(cls, data_dir: str) -> "Inputs":
        return cls(**{name: table_path(data_dir, name) for name in _INPUTS})

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_dataset(spark, getattr(self, name), INPUT_TABLES[name])


class Lake:
    """The four published datasets under one root, plus the job state persisted between runs.

    The job that publishes a dataset also refreshes its plain Parquet export, which external tools read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root:
            raise ValueError("no location is given for the lake")

        def build_table(
            factory: Callable[[SparkSession, str], VersionedTable],
            name: str,
            folder: str,
        ) -> OpenTable:
            return OpenTable.of(factory(spark, f"{root}/{name}"), f"{root}/{folder}")

        self.spark = spark
        self.control = ControlTable(spark, f"{root}/ingest_runs", ingest.JOB_NAME)
        self.extracts = ingest.kept_batches(spark, f"{root}/customer_extracts")
        self.ingested_customers = build_table(
            ingest.ingested_customers, "ingested_customers", "cdc/customers"
        )
        self.processed_customers = build_table(
            conform.processed_customers, "processed_customers", "processed/customers"
        )
        self.customer_360 = build_table(
            curate.customer_360_table, "customer_360", "curated/customer_360"
        )
        self.product_metrics = build_table(
            curate.product_metrics_table, "product_metrics", "curated/product_metrics"
        )
        self.buyer_totals = BuyerTotals(spark, f"{root}/buyer_totals")
        self.product_totals = ProductTotals(spark, f"{root}/product_totals")

    def run(
        self, inputs: Inputs, started_at: datetime, layers: Collection[str] = LAYERS
    ) -> dict[str, object]:
        """Run the layers in order, stopping at the first error, and return a report for each layer that did work.

        Ingest reports its row counts, conform its counts per delivery, and curate its output folders. Progress is
        derived from the published tables, so calling this again with the same `started_at` resumes an
        interrupted run.
        """
        if started_at is None:
            raise ValueError("no start time is given for the run")
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(f"unknown layers: {sorted(unknown)}")
        steps = {
            "ingest": self._ingest,
            "conform": self._conform,
            "curate": self._curate,
        }
        reports = {}
        for name in LAYERS:
            if name in layers and (report := steps[name](inputs, started_at)):
                log.info("layer %s is published", name)
                reports[name] = report
        for table, _ in self.datasets().values():
            table.catch_up()
        return reports

    def run_and_count(self, inputs: Inputs, started_at: datetime) -> DataFrame:
        """Run all layers and return one row per dataset with its Parquet export's row counts before and after.

        `batch_rows` is the ingest batch size. `amount` is the sum of the dataset's monetary column, if it has one.
        """
        existing_rows = {
            name: table.read_folder().count()
            for name, (table, _) in self.datasets().items()
        }
        ingest_counts = self.run(inputs, started_at).get("ingest")
        batch_rows = {"ingested_customers": ingest_counts and ingest_counts.batch_rows}
        dataset_counts = (
            table.read_folder().agg(
                lit(name).alias("dataset"),
                lit(existing_rows[name]).cast("bigint").alias("existing_rows"),
                lit(batch_rows.get(name)).cast("bigint").alias("batch_rows"),
                count("*").alias("final_rows"),
                count_distinct(key).alias("distinct_keys"),
                money_sum_or_zero(_AMOUNTS.get(name, lit(0))).alias("amount"),
            )
            for name, (table, key) in self.datasets().items()
        )
        return materialize(reduce(DataFrame.union, dataset_counts))

    def curate_load(
        self,
        load_id: str,
        lines: DataFrame,
        products: DataFrame,
        started_at: datetime,
        **options: bool,
    ) -> None:
        """Merge one load of order lines into the stored totals and publish both curated tables from them.

        The first load must contain the full history. Retry an interrupted run with the same `load_id`. `options`
        are forwarded to `publish_customer_360_from_totals`.
        """

        def curate_customers() -> None:
            self.buyer_totals.merge_load(load_id, lines, products)
            customers = self.processed_customers.read()
            totals = self.buyer_totals.read()
            curate.publish_customer_360_from_totals(
                customers, totals, self.customer_360, started_at, **options
            )

        def curate_products() -> None:
            self.product_totals.merge_load(load_id, lines)
            totals = self.product_totals.table.read()
            curate.publish_product_metrics_from_totals(
                totals, products, self.product_metrics, started_at
            )

        run_concurrently(self.spark, curate_customers, curate_products)

    def datasets(self) -> dict[str, tuple[OpenTable, str]]:
        """Map each published dataset name to its table and key column."""
        return {
            "ingested_customers": (self.ingested_customers.as_stored(), "customer_id"),
            "processed_customers": (self.processed_customers, "c_customer_sk"),
            "customer_360": (self.customer_360, "c_customer_sk"),
            "product_metrics": (self.product_metrics, "ss_item_sk"),
        }

    def inventory(self) -> DataFrame:
        """Count rows and distinct keys per partition in each dataset's Parquet export."""
        key_dfs = [
            table.read_folder().select(
                lit(name), expr(" || '/' || ".join(table.partition_by)), key
            )
            for name, (table, key) in self.datasets().items()
        ]
        return (
            reduce(DataFrame.union, key_dfs)
            .toDF("dataset", "partition_value", "key")
            .groupBy("dataset", "partition_value")
            .agg(
                count("*").alias("row_count"),
                count_distinct("key").alias("distinct_keys"),
            )
        )

    def _ingest(
        self, inputs: Inputs, started_at: datetime
    ) -> ingest.IngestCounts | None:
        if self.control.has_succeeded(started_at):
            return None
        read_source = partial(
            ingest.read_source, self.spark, inputs.source_customers, inputs.database
        )
        return ingest.run_ingest(
            read_source,
            self.ingested_customers,
            self.control,
            started_at,
            extracts=self.extracts,
        )

    def _conform(
        self, inputs: Inputs, started_at: datetime
    ) -> list[conform.DeliveryCounts]:
        return conform.run_backfill(
            inputs.read(self.spark, "raw_customers"),
            self.processed_customers,
            started_at,
        )

    def _curate(self, inputs: Inputs, started_at: datetime) -> list[str]:
        self.processed_customers.catch_up()
        publishers = [
            (
                self.customer_360,
                partial(
                    curate.publish_customer_360, self.processed_customers.read_folder()
                ),
            ),
            (self.product_metrics, curate.publish_product_metrics),
        ]
        pending = [
            (table, publish)
            for table, publish in publishers
            if not curate.is_from_run(table, started_at)
        ]
        if pending:
            sales = [
                inputs.read(self.spark, name) for name in ("order_lines", "products")
            ]
            run_concurrently(
                self.spark,
                *(
                    partial(publish, *sales, table, started_at)
                    for table, publish in pending
                ),
            )
        return [table.folder for table, _ in pending]


def run_all_layers(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Run the full nightly pipeline on a new lake and summarise the published datasets.

    The run stops before the curate layer and then resumes, skipping completed layers. Returns one row per dataset
    and partition, with row and distinct key counts read back from the output.
    """
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    existing_customers, runs = read_tables(
        spark, data_dir, "lake_customers", "ingest_runs"
    )
    ingest.adopt_ingest(lake.ingested_customers, lake.control, existing_customers, runs)
    inputs = Inputs.in_folder(data_dir)
    lake.run(inputs, started_at, layers=("ingest", "conform"))
    lake.run(inputs, started_at)
    return lake.inventory()

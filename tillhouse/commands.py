"""CLI command handlers. Each handler's docstring is also used as its help text."""

import os
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.gates import require_unique
from tillhouse.plans.conform import files
from tillhouse.plans.conform.job import run_backfill, run_conform
from tillhouse.plans.curate.changes import diff_snapshots
from tillhouse.plans.curate.job import publish_customer_360, publish_product_metrics
from tillhouse.plans.curate.sales import exclude_anonymous
from tillhouse.plans.ingest import upkeep
from tillhouse.plans.ingest.job import (
    adopt_ingest,
    ingested_customers,
    read_source,
    run_ingest,
)
from tillhouse.plans.ingest.purge import CustomerTables, purge_customers
from tillhouse.plans.layers import Inputs, Lake
from tillhouse.plans.marts.compaction import OrderLineStore
from tillhouse.plans.marts.release import RELEASE, publish_release
from tillhouse.plans.marts.star import SalesStarSchema
from tillhouse.registry import discover_queries
from tillhouse.schemas import CUSTOMER_PROFILE, INPUT_TABLES
from tillhouse.sources import catalog
from tillhouse.sources.database import Database
from tillhouse.sources.tables import read_dataset
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming import customers, orders, takeovers, totals
from tillhouse.streaming.batches import read_parquet_stream

# Read credentials from the environment so they never appear in a process list or job definition.
_CREDENTIAL_ENV_VARS = {
    "user": "TILLHOUSE_DB_USER",
    "password": "TILLHOUSE_DB_PASSWORD",
}
_SECRET_ENV_VAR = "TILLHOUSE_RELEASE_SECRET"

# Maps each streaming job name to its function and streaming input tables.
STREAMS = {
    "conform": (customers.conform_arrivals, ["raw_customers"]),
    "current-customers": (customers.keep_customers_current, ["customer_extracts"]),
    "segment-changes": (customers.track_segment_changes, ["customer_extracts"]),
    "customer-stats": (totals.keep_customer_stats, ["order_lines"]),
    "daily-revenue": (totals.keep_daily_revenue, ["order_lines"]),
    "distinct-lines": (orders.drop_copies, ["order_lines"]),
    "spells": (orders.track_spells, ["order_lines"]),
    "orders-after-updates": (
        takeovers.flag_orders_after_updates,
        ["customer_extracts", "order_lines"],
    ),
}


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a new lake from the customers and run records of an existing ingestion pipeline."""
    lake = Lake(spark, args.lake)
    customers_df = _read_input_table(spark, args, "lake_customers")
    runs_df = _read_input_table(spark, args, "ingest_runs")
    adopt_ingest(lake.ingested_customers, lake.control, customers_df, runs_df)
    if args.customer_extracts:
        lake.extracts.append(
            _read_input_table(spark, args, "customer_extracts").hint(
                "rebalance", "extracted_at"
            )
        )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert the customers changed since the last successful run, from a database or Parquet."""
    lake = Lake(spark, args.lake)
    source_reader = partial(read_source, spark, *_resolve_source(args))
    run_ingest(
        source_reader,
        lake.ingested_customers,
        lake.control,
        args.started_at,
        args.lookback,
        lake.extracts,
    )


def sync(spark: SparkSession, args: Namespace) -> None:
    """Merge the full source into the ingested customers, applying soft deletes and edits with no timestamp change."""
    upkeep.sync_table(
        Lake(spark, args.lake).ingested_customers,
        read_source(spark, *_resolve_source(args)),
        args.started_at,
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the ingested customers, keeping the most recently stored row for each."""
    upkeep.deduplicate_table(Lake(spark, args.lake).ingested_customers)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Publish a point-in-time snapshot of the ingested customers, rebuilt from retained extracts."""
    lake = Lake(spark, args.lake)
    snapshot_df = upkeep.get_customers_as_of(
        lake.extracts.read(), lake.control.records(), args.as_of
    )
    ingested_customers(spark, args.output).overwrite(snapshot_df)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Publish copies of the customer tables, excluding customers deleted from the source."""
    lake = Lake(spark, args.lake)
    tables = CustomerTables(
        lake_customers=lake.ingested_customers.as_stored().read(),
        customer_extracts=lake.extracts.read(),
        raw_customers=_read_input_table(spark, args, "raw_customers"),
        order_lines=_read_input_table(spark, args, "order_lines"),
    )
    purge_customers(
        read_source(spark, *_resolve_source(args)), tables, args.output
    ).write.parquet(f"{args.output}/report")


def load(spark: SparkSession, args: Namespace) -> None:
    """Parse delivered text lines into a raw catalog table, and quarantine the malformed ones."""
    quarantine = VersionedTable(
        spark, f"{args.lake}/quarantined_lines", files.QUARANTINED_LINES
    )
    files.load_lines(
        _read_input_table(spark, args, "customer_file_lines"),
        args.table,
        f"{args.lake}/raw_customers",
        quarantine,
    )


def conform(spark: SparkSession, args: Namespace) -> None:
    """Conform one delivery partition of a catalog table, or backfill all partitions that are new or have new rows."""
    target = Lake(spark, args.lake).processed_customers
    if args.delivery:
        run_conform(
            args.table,
            target,
            *args.delivery,
            args.started_at,
            exact_age=args.exact_age,
        )
    else:
        run_backfill(
            spark.table(args.table), target, args.started_at, exact_age=args.exact_age
        )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Publish the customer 360 and the product metrics."""
    lake = Lake(spark, args.lake)
    lines_df = _read_input_table(spark, args, "order_lines")
    products_df = _read_input_table(spark, args, "products")
    profiles_df = read_dataset(
        spark, args.customers or lake.processed_customers.root, CUSTOMER_PROFILE
    )
    scoring_lines_df = (
        exclude_anonymous(lines_df) if args.without_anonymous else lines_df
    )
    run_concurrently(
        spark,
        lambda: publish_customer_360(
            profiles_df,
            scoring_lines_df,
            products_df,
            lake.customer_360,
            args.started_at,
            **_get_scoring_options(args),
        ),
        lambda: publish_product_metrics(
            lines_df, products_df, lake.product_metrics, args.started_at
        ),
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add a batch of order lines to the stored aggregates, and publish both curated tables from the result."""
    lines_df = _read_input_table(spark, args, "order_lines")
    products_df = _read_input_table(spark, args, "products")
    Lake(spark, args.lake).curate_load(
        args.load_id,
        lines_df,
        products_df,
        args.started_at,
        **_get_scoring_options(args),
    )


def changes(spark: SparkSession, args: Namespace) -> None:
    """Write the customers that differ between an earlier version of the customer 360 and the current one."""
    table = Lake(spark, args.lake).customer_360
    base_version = (
        max(table.version().number - 1, 0)
        if args.since_version is None
        else args.since_version
    )
    diff_snapshots(table.read_version(base_version), table.read()).write.parquet(
        args.output
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, conform and curate in order. Repeat with the same --started-at to resume."""
    location, database = _resolve_source(args)
    inputs = Inputs(
        location, args.raw_customers, args.order_lines, args.products, database
    )
    Lake(spark, args.lake).run(inputs, args.started_at, args.layers)


def star(spark: SparkSession, args: Namespace) -> None:
    """Publish the sales fact table and its date, product and customer dimensions."""
    lines_df = _read_input_table(spark, args, "order_lines")
    products_df = _read_input_table(spark, args, "products")
    SalesStarSchema(spark, f"{args.lake}/star").publish(
        lines_df, products_df, Lake(spark, args.lake).extracts.read()
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish a masked release of a customer 360 that was curated with --one-row-each."""
    if not (secret := os.environ.get(_SECRET_ENV_VAR)):
        raise ValueError(
            f"set {_SECRET_ENV_VAR} to the secret that pseudonyms are made with"
        )
    customers_df = (
        Lake(spark, args.lake).customer_360.read().dropna(subset="c_customer_sk")
    )
    require_unique("the customer 360", customers_df, "c_customer_sk")
    publish_release(
        customers_df, VersionedTable(spark, args.output, RELEASE), secret.encode()
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Append any given order lines to the lake, then compact its order lines into large files per sale month."""
    store = OrderLineStore(spark, f"{args.lake}/order_lines")
    if args.order_lines:
        store.land(_read_input_table(spark, args, "order_lines"))
    store.compact()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have arrived since this streaming job last ran."""
    job, inputs = STREAMS[args.job]
    if job is customers.conform_arrivals:
        job = partial(job, started_at=args.started_at)
    elif job is totals.keep_daily_revenue:
        job = partial(job, products=_read_input_table(spark, args, "products"))
    streams = [
        read_parquet_stream(spark, _resolve_table_path(args, name), INPUT_TABLES[name])
        for name in inputs
    ]
    job(*streams, f"{args.lake}/streams/{args.job}")


def expose(spark: SparkSession, args: Namespace) -> None:
    """Register a catalog view over the current version of a published table."""
    catalog.register_view(VersionedTable.open(spark, args.root), args.view)


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the current version of a published table to a new folder of plain partitioned Parquet."""
    table = VersionedTable.open(spark, args.root)
    table.read().write.parquet(args.output, partitionBy=list(table.partition_by))


def unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a published table that its current version no longer uses."""
    for folder in VersionedTable.open(spark, args.root).unused_folders():
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables; write the result to a new folder, or show its first rows."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _get_scoring_options(args: Namespace) -> dict[str, bool]:
    return {"one_row_each": args.one_row_each, "recent_is_best": args.recent_is_best}


def _resolve_table_path(args: Namespace, name: str) -> str:
    if not (path := getattr(args, name)):
        raise ValueError(f"no location is given for {name}")
    return path


def _read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return read_dataset(spark, _resolve_table_path(args, name), INPUT_TABLES[name])


def _resolve_source(args: Namespace) -> tuple[str, Database | None]:
    """Return the customer source as `(table, database)` for JDBC or `(path, None)` for Parquet."""
    if not args.source.startswith("jdbc:"):
        return args.source, None
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return args.table, Database(
        args.source, credentials, args.connections, args.sparse_keys
    )

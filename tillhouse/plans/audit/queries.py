"""Audit queries that run against a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import AS_OF, RUN_START
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.plans.audit import ingest, master_data, order_lines
from tillhouse.plans.audit.deliveries import audit_deliveries
from tillhouse.plans.audit.loads import detect_load_anomalies
from tillhouse.plans.audit.profile import profile_columns
from tillhouse.plans.audit.revenue import find_late_restatements, reconcile_revenue
from tillhouse.plans.conform.customers import conform, get_latest_profiles
from tillhouse.plans.curate.customer_360 import build_customer_360
from tillhouse.plans.curate.products import build_product_metrics
from tillhouse.schemas import ORDER_LINES, POSITIONAL_FIELDS, YEAR_MONTH
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_sales, read_table
from tillhouse.sources.versioned import VersionedTable


def source_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the customers in the lake against the source to detect drift by month.

    Returns one row per last-modified month, with counts of rows that match in every column or exist on only one
    side, and the difference in lifetime value.
    """
    source = read_table(spark, data_dir, "source_customers")
    return ingest.reconcile_with_source(
        source, read_table(spark, data_dir, "lake_customers")
    )


def ingest_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the records extracted by each past ingest run.

    Returns one row per retained batch, with the run status, maximum lag, and counts of customers that are new,
    updated, re-read or stale (older than a version already seen).
    """
    extracts = read_table(spark, data_dir, "customer_extracts")
    return ingest.audit_runs(extracts, read_table(spark, data_dir, "ingest_runs"))


def raw_customer_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw customer columns to detect shifted or empty fields before a delivery is conformed.

    Returns one row per delivery and column, with null, blank and distinct counts, length range and mode.
    """
    return profile_columns(
        read_table(spark, data_dir, "raw_customers"),
        YEAR_MONTH.names,
        POSITIONAL_FIELDS.names,
    )


def order_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order lines that would distort the curated metrics.

    Publishes both valid and invalid lines, and returns the invalid ones with every failed rule: a missing ticket,
    date or amount, an unknown item, an out-of-range discount, or an incorrect missing-customer flag.
    """
    base_path = new_scratch_path(spark, "validated")
    clean_table = VersionedTable(spark, f"{base_path}/clean", ORDER_LINES)
    quarantine_table = VersionedTable(
        spark, f"{base_path}/quarantine", order_lines.QUARANTINED_LINES
    )
    order_lines.validate_and_publish_lines(
        *read_sales(spark, data_dir), clean_table, quarantine_table
    )
    return quarantine_table.read()


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that cause the curated tables to drop or double-count revenue.

    Returns one row per customer with no profile, customer with multiple profiles, or item missing from the
    catalogue, with the affected line count and revenue.
    """
    lines, products = read_sales(spark, data_dir)
    return order_lines.audit_join_keys(
        lines, read_table(spark, data_dir, "raw_customers"), products
    )


def curated_revenue_reconciliation(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Reconcile both curated tables against order line revenue, and raise on any unexplained difference.

    Returns a single row with the revenue in the lines and in each table, plus the revenue from anonymous, unknown
    and duplicate customers that explains the variance in the customer 360.
    """
    lines, products = read_sales(spark, data_dir)
    customers = conform(read_table(spark, data_dir, "raw_customers"), started_at)
    customer_360, product_metrics = run_concurrently(
        spark,
        lambda: build_customer_360(customers, lines, products, started_at),
        lambda: build_product_metrics(lines, products, started_at),
    )
    return reconcile_revenue(lines, customers, customer_360, product_metrics)


def late_order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue restatements caused by late-arriving order lines.

    Returns one row per sale date and late load, with that date's revenue before and after the load. A line is
    expected the day after its sale.
    """
    return find_late_restatements(read_table(spark, data_dir, "order_lines"))


def order_load_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Detect missing, partial or duplicated nightly loads of order lines.

    Returns one row per night through `as_of`, with the load size, the median for the same weekday over the previous
    eight weeks, and a status.
    """
    return detect_load_anomalies(read_table(spark, data_dir, "order_lines"), as_of)


def profile_source_mismatches(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Find mismatches between delivered customer profiles and the source system.

    Returns one row per customer and name or email field in which the latest profile differs, ignoring case and
    leading or trailing spaces.
    """
    profiles = conform(
        get_latest_profiles(read_table(spark, data_dir, "raw_customers")), started_at
    )
    return master_data.find_profile_mismatches(
        read_table(spark, data_dir, "source_customers"), profiles
    )


def product_margin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag catalogue entries with pricing or margin issues for category managers to review.

    Returns one row per product with a missing price or cost, a cost above its price, a stale margin, or loss-making
    sales.
    """
    return master_data.audit_margins(*read_sales(spark, data_dir))


def delivery_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect deliveries that resend an old file or contain conflicting records.

    Returns one row per delivery month, with total and null-key row counts, counts of new, changed and unchanged
    customers, and the number of customers with conflicting rows in that delivery.
    """
    return audit_deliveries(read_table(spark, data_dir, "raw_customers"))


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds with no matching purchase, which suggest fraud or lines that were never loaded.

    Returns one row per known customer, item and return date where cumulative units returned exceed cumulative
    units purchased at the end of that day.
    """
    return order_lines.unmatched_returns(read_table(spark, data_dir, "order_lines"))

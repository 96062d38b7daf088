"""Audit ingested customer data and ingestion runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, floor, least, lit

from tillhouse.functions.dates import format_run_id, seconds_between, year_month
from tillhouse.functions.numbers import money_sum_or_zero
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.ingest.job import JOB_NAME
from tillhouse.schemas import SOURCE_CUSTOMERS


def reconcile_with_source(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Reconcile the source and lake tables row by row and report per `updated_at` month, the unit of reload.

    Identical rows are matched by grouping instead of joining, so nulls compare equal and duplicates are cheap.
    """
    columns = SOURCE_CUSTOMERS.names
    lifetime_value = col("lifetime_value")
    tagged_source_df = source_df.select(
        *columns, lit(True).alias("is_source"), lifetime_value.alias("signed_value")
    )
    union_df = tagged_source_df.union(
        lake_df.select(*columns, lit(False), -lifetime_value)
    )
    row_counts_df = union_df.groupBy(columns).agg(
        count_if("is_source").alias("in_source"),
        count_if(~col("is_source")).alias("in_lake"),
        F.sum("signed_value").alias("difference"),
    )
    matched_count = least("in_source", "in_lake")
    return (
        row_counts_df.withColumns(year_month("updated_at"))
        .groupBy("year", "month")
        .agg(
            F.sum("in_source").alias("source_rows"),
            F.sum("in_lake").alias("lake_rows"),
            F.sum(matched_count).alias("matching_rows"),
            F.sum(col("in_source") - matched_count).alias("only_in_source"),
            F.sum(col("in_lake") - matched_count).alias("only_in_lake"),
            money_sum_or_zero("difference").alias("value_difference"),
            every(col("in_source") == col("in_lake")).alias("in_sync"),
        )
    )


def audit_runs(extracts_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Report each retained batch's run status and its counts of new, updated, reread and out-of-order customers."""
    customer_extracts_df = extracts_df.groupBy("customer_id", "extracted_at").agg(
        F.min("updated_at").alias("updated_at"), count("*").alias("copies")
    )
    updated_at = col("updated_at")
    prev_max_updated_at = col("newest_before")
    max_lag = seconds_between(F.min(updated_at), col("extracted_at"))
    batches_df = (
        Timeline.of(extracts_df, "customer_id", "extracted_at")
        .with_earlier(customer_extracts_df, "newest_before", F.max, updated_at)
        .groupBy("extracted_at")
        .agg(
            F.sum("copies").alias("rows_read"),
            count("*").alias("customers"),
            count_if(prev_max_updated_at.isNull()).alias("new_customers"),
            count_if(updated_at > prev_max_updated_at).alias("updated_customers"),
            count_if(updated_at == prev_max_updated_at).alias("reread_customers"),
            count_if(updated_at < prev_max_updated_at).alias("out_of_order_customers"),
            floor(max_lag).cast("bigint").alias("max_lag_seconds"),
        )
    )
    ingest_runs_df = runs_df.filter(col("job_name") == JOB_NAME)
    audit_df = batches_df.join(
        ingest_runs_df, format_run_id(col("extracted_at")) == col("run_id"), "left"
    )
    return audit_df.select("extracted_at", "status", *batches_df.columns[1:])

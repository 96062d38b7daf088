"""Customer purchase behaviour over time: ticket statistics, cohort retention and rolling spend."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    median,
    months_between,
    product,
    row_number,
    struct,
    trunc,
    unix_date,
    zeroifnull,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.functions.numbers import money_sum_or_zero, safe_divide
from tillhouse.operators.merge import latest_per_key
from tillhouse.plans.curate.sales import (
    filter_dated_lines,
    exclude_anonymous,
    with_category,
)

ROLLING_DAYS = 90


def compute_ticket_stats(lines: DataFrame) -> DataFrame:
    """Compute each customer's ticket-level statistics and the gaps between their purchase days."""
    tickets = (
        lines.dropna(subset=["ss_customer_sk", "ss_ticket_number"])
        .groupBy("ss_customer_sk", "ss_ticket_number")
        .agg(
            count("*").alias("lines"),
            money_sum_or_zero("ss_net_paid").alias("value"),
            F.min("ss_sold_date_sk").cast("bigint").alias("day"),
        )
    )
    daily_stats = tickets.groupBy("ss_customer_sk", "day").agg(
        count("*").alias("tickets"),
        F.sum("lines").alias("lines"),
        F.sum("value").alias("value"),
        F.max("value").alias("max_value"),
    )
    gap_days = col("day") - lag("day").over(
        Window.partitionBy("ss_customer_sk").orderBy("day")
    )
    return (
        daily_stats.withColumn("gap", gap_days)
        .groupBy("ss_customer_sk")
        .agg(
            F.sum("tickets").alias("tickets"),
            safe_divide(F.sum("lines"), F.sum("tickets")).alias("avg_ticket_lines"),
            safe_divide(F.sum("value"), F.sum("tickets")).alias("avg_ticket_value"),
            F.max("max_value").alias("max_ticket_value"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by month of first purchase."""
    monthly_spend = (
        exclude_anonymous(filter_dated_lines(lines))
        .groupBy("ss_customer_sk", "sale_month")
        .agg(F.sum("ss_net_paid").alias("spend"))
    )
    cohorts = monthly_spend.withColumn(
        "cohort_month", F.min("sale_month").over(Window.partitionBy("ss_customer_sk"))
    )
    months_since = (
        months_between("sale_month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = cohorts.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        money_sum_or_zero("spend").alias("revenue"),
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cumulative_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
        F.sum("revenue").over(cumulative_window).alias("cumulative_revenue"),
    )


def compute_repeat_purchase_curves(
    lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Compute Kaplan-Meier curves of days to repeat purchase, per category bought on a customer's first purchase day.

    Buyers with no repeat purchase before `as_of` are right-censored: they count as at risk only while observed.
    """
    last_day = to_date_key(as_of - timedelta(days=1))
    day = col("ss_sold_date_sk")
    purchases = exclude_anonymous(filter_dated_lines(lines)).filter(
        (col("ss_quantity") > 0) & (day <= last_day)
    )
    customer_window = Window.partitionBy("ss_customer_sk").orderBy(day)
    purchase_days = purchases.select("ss_customer_sk", day).distinct()
    ranked_days = purchase_days.withColumns(
        {
            "next_day": lead(day).over(customer_window),
            "place": row_number().over(customer_window),
        }
    )
    event_counts = (
        with_category(purchases, products)
        .groupBy("ss_customer_sk", "i_category")
        .agg(F.min(day).alias("entered"))
        .join(ranked_days.filter("place = 1"), "ss_customer_sk")
        .filter(col("entered") == day)
        .groupBy(
            "i_category", (coalesce("next_day", lit(last_day)) - day).alias("wait_days")
        )
        .agg(
            count("next_day").alias("repeaters"),
            count_if(isnull("next_day")).alias("censored"),
        )
    )
    category_window = Window.partitionBy("i_category")
    at_risk = F.sum(col("repeaters") + col("censored")).over(
        category_window.orderBy(desc("wait_days"))
    )
    survival_probability = product(1 - col("repeaters") / col("at_risk")).over(
        category_window.orderBy("wait_days")
    )
    risk_table = event_counts.select(
        "i_category", "wait_days", at_risk.alias("at_risk"), "repeaters", "censored"
    )
    return risk_table.withColumn("repeat_probability", 1 - survival_probability)


def compute_rolling_spend(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend as of the end of each purchase day."""
    daily_spend = (
        exclude_anonymous(filter_dated_lines(lines))
        .groupBy("ss_customer_sk", "sale_date")
        .agg(money_sum_or_zero("ss_net_paid").alias("day_spend"))
        .withColumn("day", unix_date("sale_date"))
    )
    customer_window = Window.partitionBy("ss_customer_sk").orderBy("day")
    cumulative_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    # Spark recomputes sliding frames per row but updates expanding frames incrementally, so subtract two running totals.
    expired_window = customer_window.rangeBetween(
        Window.unboundedPreceding, -ROLLING_DAYS
    )
    spend = F.sum("day_spend")
    active_days = count("*")
    return daily_spend.select(
        "ss_customer_sk",
        "sale_date",
        "day_spend",
        (spend.over(cumulative_window) - zeroifnull(spend.over(expired_window))).alias(
            "spend_90d"
        ),
        (active_days.over(cumulative_window) - active_days.over(expired_window)).alias(
            "active_days_90d"
        ),
        spend.over(cumulative_window).alias("spend_to_date"),
        (col("day") - lag("day").over(customer_window)).alias("days_since_previous"),
    )


def revenue_by_segment_at_sale(lines: DataFrame, extracts: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by each buyer's source segment as of the sale date.

    The as-of join avoids a range condition by unioning sales and segment changes into one timeline per customer,
    ordering changes before same-day sales, and forward-filling the latest version.
    """
    daily_sales = (
        filter_dated_lines(lines)
        .groupBy(
            col("ss_customer_sk").alias("customer_id"), col("sale_date").alias("day")
        )
        .agg(count("*").alias("lines"), F.sum("ss_net_paid").alias("spend"))
    )
    versions = extracts.select(
        "customer_id",
        col("updated_at").cast("date").alias("day"),
        "updated_at",
        "extracted_at",
        "customer_segment",
    )
    daily_changes = latest_per_key(
        versions, ["customer_id", "day"], ["updated_at", "extracted_at"]
    ).select("customer_id", "day", struct("customer_segment").alias("version"))
    is_sale = col("lines").isNotNull()
    fill_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", is_sale)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = daily_sales.unionByName(daily_changes, allowMissingColumns=True)
    return (
        timeline.withColumn(
            "version", last("version", ignorenulls=True).over(fill_window)
        )
        .filter(is_sale)
        .groupBy(
            trunc("day", "month").alias("sale_month"),
            isnotnull("version").alias("has_version"),
            col("version.customer_segment").alias("customer_segment"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("customer_id").alias("buyers"),
            money_sum_or_zero("spend").alias("revenue"),
        )
    )

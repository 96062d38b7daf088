"""Customer demographics, campaign audiences and holdout groups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    count,
    date_add,
    datediff,
    get,
    grouping_id,
    lit,
    xxhash64,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.functions.numbers import money_sum_or_zero, safe_divide
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.ranking import (
    is_at_or_after,
    collect_order_statistics,
    is_same_group,
)
from tillhouse.plans.conform.customers import age_band
from tillhouse.plans.curate.buyers import compute_category_totals
from tillhouse.plans.curate.customer_360 import summarize_buyers
from tillhouse.plans.curate.rfm import MEASURES, with_scores
from tillhouse.plans.curate.sales import filter_dated_lines, exclude_anonymous
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import compute_task_count

# Distinct purchase days needed for an item to count as recurring, and how many days before it is due to send a reminder.
MIN_PURCHASE_DAYS = 3
REMINDER_LEAD_DAYS = 7


def aggregate_spend_by_country_and_age(
    profiles: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate customers, buyers and spend by birth country and ten-year age band, with subtotals.

    Requires one profile per customer key.
    """
    spend = (
        exclude_anonymous(lines)
        .groupBy("ss_customer_sk")
        .agg(F.sum("ss_net_paid").alias("spend"))
    )
    customers = profiles.withColumn("age_band", age_band())
    group_level = get(
        lit(["country_age", "country", "age", "total"]), grouping_id().cast("int")
    )
    return (
        customers.join(spend, col("c_customer_sk") == col("ss_customer_sk"), "left")
        .cube("c_birth_country", "age_band")
        .agg(
            group_level.alias("group_level"),
            count("*").alias("customers"),
            count("ss_customer_sk").alias("buyers"),
            money_sum_or_zero("spend").alias("total_spend"),
        )
        .select(
            "group_level",
            "c_birth_country",
            "age_band",
            "customers",
            "buyers",
            "total_spend",
        )
    )


def winback_audience(
    profiles: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Select lapsed high spenders and deduplicate by email address, keeping the highest spender.

    Requires one profile per customer key. Uses the customer 360 RFM scores, where a high r_score means less recent.
    """
    summaries = summarize_buyers(compute_category_totals(lines, products)).select(
        "ss_customer_sk",
        *MEASURES,
        get("preferred_categories", 0).alias("preferred_category")
    )
    lapsed = with_scores(materialize(summaries)).filter("m_score >= 4 AND r_score >= 4")
    candidates = (
        profiles.filter(col("c_email_address") != "")
        .join(lapsed, col("c_customer_sk") == col("ss_customer_sk"))
        .select(
            "c_email_address",
            "c_customer_sk",
            "c_full_name",
            "total_spend",
            "preferred_category",
        )
    )
    # Bitwise NOT reverses the key's sort order and, unlike negation, cannot overflow.
    order_by = ["total_spend", bitwise_not("c_customer_sk")]
    return latest_per_key(
        candidates, ["c_email_address"], order_by, accounts=count("*")
    )


def replenishment_reminders(
    lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return each buyer's regularly purchased active items that are due soon or overdue for replenishment.

    An item is due one mean purchase interval after it was last bought. Reminders stop one interval after the due date.
    """
    purchases = exclude_anonymous(filter_dated_lines(lines)).filter(
        (col("ss_quantity") > 0) & (col("ss_sold_date_sk") < to_date_key(as_of))
    )
    # There are nearly as many groups as lines, so repartition before any partial aggregation.
    pair_keys = ["ss_customer_sk", "ss_item_sk"]
    num_partitions = compute_task_count(lines.sparkSession, lines.count())
    purchase_days = (
        purchases.select(*pair_keys, "sale_date")
        .repartition(num_partitions, *pair_keys, "sale_date")
        .distinct()
    )
    recurring_purchases = (
        purchase_days.repartition(num_partitions, *pair_keys)
        .groupBy(pair_keys)
        .agg(
            count("*").alias("purchase_days"),
            F.min("sale_date").alias("first_bought"),
            F.max("sale_date").alias("last_bought"),
        )
        .filter(col("purchase_days") >= MIN_PURCHASE_DAYS)
    )
    interval = ceil(
        safe_divide(datediff("last_bought", "first_bought"), col("purchase_days") - 1)
    ).cast("int")
    schedule = recurring_purchases.withColumns(
        {"interval_days": interval, "due_date": date_add("last_bought", interval)}
    )
    due_items = materialize(
        schedule.filter(
            datediff(lit(as_of), "due_date").between(-REMINDER_LEAD_DAYS, interval)
        )
    )
    active_products = products.filter("is_active").select("i_item_sk", "i_product_name")
    return lookup_join(
        due_items, active_products, "ss_item_sk", "i_item_sk", "inner"
    ).select(
        "ss_customer_sk",
        "ss_item_sk",
        "i_product_name",
        "purchase_days",
        "last_bought",
        "interval_days",
        "due_date",
    )


def assign_holdout_group(
    scores: DataFrame, seed: int, fraction: float = 0.1
) -> DataFrame:
    """Assign `fraction` of each segment, rounded to the nearest buyer, to a campaign's control group.

    Buyers are ordered by a seeded hash of their key, so the stratified sample is deterministic regardless of input
    order. Each segment is split by position, so sample sizes are exact rather than approximate.
    """
    buyers = exclude_anonymous(scores).select(
        "ss_customer_sk",
        "rfm_segment",
        xxhash64(lit(seed), "ss_customer_sk").alias("lot"),
    )

    def get_boundary_positions(segment_size: int) -> list[int]:
        holdout_size = round(segment_size * fraction)
        return [segment_size - holdout_size] if holdout_size else []

    in_holdout = lit(False)
    for boundary in collect_order_statistics(
        buyers, ["rfm_segment"], ["lot", "ss_customer_sk"], get_boundary_positions
    ):
        meets_boundary = is_at_or_after(
            col("lot"), col("ss_customer_sk"), boundary.lot, boundary.ss_customer_sk
        )
        in_holdout |= is_same_group(boundary, ["rfm_segment"]) & meets_boundary
    return buyers.select(
        "ss_customer_sk", "rfm_segment", in_holdout.alias("in_holdout")
    )

"""Revenue and profit by product category. Unlisted and uncategorised items are grouped under a null category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    month,
    when,
    year,
)

from tillhouse.functions.dates import explode_periods
from tillhouse.functions.numbers import money_or_zero, money_sum_or_zero, safe_divide
from tillhouse.operators.totals import rollup
from tillhouse.plans.curate.sales import (
    profit_input_aggregates,
    filter_dated_lines,
    total_profit,
    with_catalogue,
    with_category_and_profit,
)
from tillhouse.sources.scratch import materialize_with_totals

# Inclusive upper bound of each discount band, in percent.
DISCOUNT_BANDS = {"none": 0, "low": 10, "medium": 25, "high": 50, "clearance": 100}

# The rollup level at index n groups by the first n columns.
_ROLLUP_COLUMNS = ("i_category", "sale_year", "sale_month")
_ROLLUP_LEVELS = ["total", "category", "year", "month"]


def build_revenue_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up revenue, profit and exact distinct ticket and buyer counts by category, year and month, with subtotals."""
    sales = with_category_and_profit(filter_dated_lines(lines), products).withColumns(
        {"sale_year": year("sale_date"), "sale_month": month("sale_date")}
    )
    totals = rollup(
        sales,
        _ROLLUP_COLUMNS,
        sums={
            "line_count": lit(1),
            "revenue": "ss_net_paid",
            "gross_profit": "ss_gross_profit",
        },
        distinct_counts={"tickets": "ss_ticket_number", "buyers": "ss_customer_sk"},
    )
    return totals.select(
        get(lit(_ROLLUP_LEVELS), "depth").alias("group_level"),
        *_ROLLUP_COLUMNS,
        "line_count",
        "tickets",
        "buyers",
        money_or_zero("revenue").alias("revenue"),
        money_or_zero("gross_profit").alias("gross_profit"),
    )


def compute_monthly_trend(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute zero-filled monthly revenue per category, with a three-month moving average and year-over-year growth."""
    item_revenue = (
        filter_dated_lines(lines)
        .groupBy("ss_item_sk", "sale_month")
        .agg(F.sum("ss_net_paid").alias("paid"))
    )
    by_category_month = with_catalogue(item_revenue, products).groupBy(
        "i_category", "sale_month"
    )
    monthly_sales, month_range = materialize_with_totals(
        by_category_month.agg(F.sum("paid").alias("paid")),
        first=F.min("sale_month"),
        last=F.max("sale_month"),
    )
    all_months = explode_periods(month_range["first"], month_range["last"], "MONTH")
    date_spine = (
        monthly_sales.select("i_category")
        .distinct()
        .withColumn("sale_month", all_months)
    )
    series = (
        monthly_sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("i_category", "sale_month")
        .agg(money_sum_or_zero("paid").alias("revenue"))
    )
    category_window = Window.partitionBy("i_category").orderBy("sale_month")
    rolling_window = category_window.rowsBetween(-2, 0)
    prior_year_revenue = lag("revenue", 12).over(category_window)
    return series.withColumns(
        {
            "avg_revenue_3m": safe_divide(
                F.sum("revenue").over(rolling_window), count("*").over(rolling_window)
            ),
            "revenue_year_before": prior_year_revenue,
            "yoy_growth": when(
                prior_year_revenue > 0,
                safe_divide(col("revenue") - prior_year_revenue, prior_year_revenue),
            ),
        }
    )


def discount_band(percent: Column) -> Column:
    """Return the first band that includes the discount, or 'unknown' if it is null or outside 0-100."""
    band_cases = [
        when(percent.between(0, limit), name) for name, limit in DISCOUNT_BANDS.items()
    ]
    return coalesce(*band_cases, lit("unknown"))


def aggregate_profit_by_discount_band(
    lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate quantity, revenue, profit and unprofitable line counts by category and discount band."""
    item_totals = lines.groupBy(
        "ss_item_sk", discount_band(col("ss_discount_pct")).alias("discount_band")
    ).agg(
        count("*").alias("lines"),
        count_if(~col("is_profitable")).alias("unprofitable"),
        F.sum("ss_quantity").alias("units"),
        count("ss_quantity").alias("lines_with_units"),
        F.sum("ss_net_paid").alias("paid"),
        *profit_input_aggregates(),
    )
    return (
        with_catalogue(item_totals, products)
        .groupBy("i_category", "discount_band")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("unprofitable").alias("unprofitable_lines"),
            safe_divide(F.sum("units"), F.sum("lines_with_units")).alias(
                "avg_quantity"
            ),
            money_sum_or_zero("paid").alias("revenue"),
            money_sum_or_zero(total_profit()).alias("gross_profit"),
        )
    )

"""Revenue growth decomposition: customer revenue bridge and price-volume-mix analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import to_date_key
from tillhouse.functions.numbers import money_sum_or_zero, safe_divide
from tillhouse.plans.curate.sales import filter_dated_lines, exclude_anonymous


def build_revenue_bridge(lines: DataFrame, as_of: date) -> DataFrame:
    """Build a quarter-over-quarter revenue bridge for known buyers, covering quarters that ended before `as_of`.

    Buyers are classified as 'new', 'returned' (after an inactive quarter), 'grew', 'shrank', 'steady' or 'lapsed'.
    Each quarter's `revenue_before` sums to the previous quarter's total `revenue`.
    """
    quarterly_spend = (
        exclude_anonymous(filter_dated_lines(lines))
        .groupBy("ss_customer_sk", trunc("sale_date", "quarter").alias("quarter"))
        .agg(money_sum_or_zero("ss_net_paid").alias("spend"))
    )
    customer_window = Window.partitionBy("ss_customer_sk").orderBy("quarter")
    spend = col("spend")
    next_quarter = add_months("quarter", 3)
    last_active_quarter = lag("quarter").over(customer_window)
    prior_spend = when(
        last_active_quarter == add_months("quarter", -3),
        lag(spend).over(customer_window),
    )
    movement = (
        when(last_active_quarter.isNull(), "new")
        .when(prior_spend.isNull(), "returned")
        .when(spend > prior_spend, "grew")
        .when(spend < prior_spend, "shrank")
        .otherwise("steady")
    )
    active_movement = _movement_struct(col("quarter"), movement, prior_spend, spend)
    lapsed_movement = when(
        ~lead("quarter").over(customer_window).eqNullSafe(next_quarter),
        _movement_struct(next_quarter, lit("lapsed"), spend, lit(None)),
    )
    return (
        quarterly_spend.select(
            array(active_movement, lapsed_movement).alias("movements")
        )
        .select(inline("movements"))
        .filter(add_months("quarter", 3) <= as_of)
        .groupBy("quarter", "movement")
        .agg(
            count("*").alias("customers"),
            money_sum_or_zero("before").alias("revenue_before"),
            money_sum_or_zero("after").alias("revenue"),
        )
    )


def _movement_struct(
    quarter: Column, movement: Column, prior_spend: Column, spend: Column
) -> Column:
    return struct(
        quarter.alias("quarter"),
        movement.alias("movement"),
        prior_spend.alias("before"),
        spend.alias("after"),
    )


def compute_price_volume_mix(
    lines: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive effects.

    Items with positive units in both years contribute to `volume` (unit change at the prior year's mean price),
    `mix` (shifts between items) and `price` (like-for-like price changes). All other items make up the `range` effect.
    """
    day = col("ss_sold_date_sk")
    is_current_year = day >= to_date_key(date(year, 1, 1))
    item_totals = (
        lines.filter(
            day.between(
                to_date_key(date(year - 1, 1, 1)), to_date_key(date(year, 12, 31))
            )
        )
        .groupBy(col("ss_item_sk").alias("i_item_sk"))
        .agg(
            F.sum(when(~is_current_year, col("ss_quantity"))).alias("old_units"),
            F.sum(when(is_current_year, col("ss_quantity"))).alias("new_units"),
            money_sum_or_zero(when(~is_current_year, col("ss_net_paid"))).alias(
                "old_paid"
            ),
            money_sum_or_zero(when(is_current_year, col("ss_net_paid"))).alias(
                "new_paid"
            ),
        )
    )
    prior_units, current_units, prior_revenue, current_revenue = map(
        col, ("old_units", "new_units", "old_paid", "new_paid")
    )

    def sum_like_for_like(value: Column) -> Column:
        return zeroifnull(F.sum(when((prior_units > 0) & (current_units > 0), value)))

    revenue_at_prior_prices = sum_like_for_like(
        safe_divide(prior_revenue, prior_units) * current_units
    )
    revenue_at_prior_mean_price = zeroifnull(
        safe_divide(sum_like_for_like(prior_revenue), sum_like_for_like(prior_units))
    ) * sum_like_for_like(current_units)
    return (
        item_totals.join(products, "i_item_sk", "left")
        .groupBy("i_category")
        .agg(
            money_sum_or_zero(prior_revenue).alias("revenue_year_before"),
            money_sum_or_zero(current_revenue).alias("revenue"),
            (revenue_at_prior_mean_price - sum_like_for_like(prior_revenue)).alias(
                "volume_effect"
            ),
            (revenue_at_prior_prices - revenue_at_prior_mean_price).alias("mix_effect"),
            (sum_like_for_like(current_revenue) - revenue_at_prior_prices).alias(
                "price_effect"
            ),
            (
                F.sum(current_revenue - prior_revenue)
                - sum_like_for_like(current_revenue - prior_revenue)
            )
            .cast("double")
            .alias("range_effect"),
        )
    )

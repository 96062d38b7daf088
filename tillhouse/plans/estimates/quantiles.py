"""Approximate percentiles and the RFM scores derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from tillhouse.plans.curate import rfm
from tillhouse.plans.curate.sales import with_category
from tillhouse.sources.scratch import materialize_with_totals

PERCENTILES = (25, 50, 75, 95, 99)

# The rank error over n values is at most n / accuracy.
_ACCURACY = 1000


def estimate_spend_percentiles(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate percentiles of the amount paid per order line in each category, without interpolation."""
    estimates = percentile_approx(
        "ss_net_paid", [percentile / 100 for percentile in PERCENTILES], _ACCURACY
    )
    return (
        with_category(order_lines.filter(col("ss_net_paid").isNotNull()), products)
        .groupBy("i_category")
        .agg(
            count("*").alias("line_count"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_rfm_scores(order_lines: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries to avoid a sort. Ties get the same score."""
    buyers, totals = materialize_with_totals(
        rfm.compute_rfm_measures(order_lines), size=count("*")
    )
    sort_keys = {
        name: _null_to_negative_infinity(sort_key)
        for name, sort_key in rfm.score_sort_keys().items()
    }
    # Use fewer buckets when there are fewer than five buyers, as the exact scoring does.
    num_buckets = max(min(rfm.QUINTILES, totals["size"]), 2)
    fractions = [bucket / num_buckets for bucket in range(1, num_buckets)]
    boundaries = buyers.agg(
        *(
            percentile_approx(sort_key, fractions, _ACCURACY).alias(name)
            for name, sort_key in sort_keys.items()
        )
    ).first()
    scores = {
        name: sum(
            ((sort_key > boundary).cast("int") for boundary in boundaries[name] or ()),
            lit(1),
        )
        for name, sort_key in sort_keys.items()
    }
    return rfm.with_segment(buyers.withColumns(scores))


def _null_to_negative_infinity(value: Column) -> Column:
    return coalesce(value.cast("double"), lit(float("-inf")))

"""RFM scores per identity cluster, since per-account scores undervalue customers with multiple accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from tillhouse.plans.curate import rfm
from tillhouse.plans.curate.sales import exclude_anonymous
from tillhouse.sources.scratch import materialize


def score_households(order_lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute RFM measures, scores and segment for each cluster with orders. The most recent buyers score highest.

    `clusters` maps `customer_id` to `cluster_id`. An unmatched buyer is treated as a singleton cluster.
    """
    account_measures = (
        rfm.compute_rfm_measures(exclude_anonymous(order_lines))
        .join(clusters, col("ss_customer_sk") == col("customer_id"), "left")
        .withColumn("ss_customer_sk", coalesce("cluster_id", "ss_customer_sk"))
    )
    households = account_measures.groupBy("ss_customer_sk").agg(
        count("*").alias("buying_accounts"), *rfm.rfm_merge_aggregates()
    )
    scored = rfm.with_scores(materialize(households), recent_is_best=True)
    return scored.withColumnRenamed("ss_customer_sk", "cluster_id")

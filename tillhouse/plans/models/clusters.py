"""Customer segmentation by clustering on recency, frequency and spend, as an alternative to fixed RFM thresholds."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, datediff, get, lit, stddev_pop

from tillhouse.functions.numbers import log_amount, money_sum_or_zero
from tillhouse.plans.curate.sales import filter_dated_lines, exclude_anonymous
from tillhouse.sources.scratch import materialize_with_totals


def cluster_buyers(
    lines: DataFrame, as_of: date, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means on standardised recency, log orders and log spend. Cluster 0 has the lowest spend."""
    features = [
        col("recency_days"),
        log_amount("total_orders"),
        log_amount("total_spend"),
    ]
    buyers, stats = materialize_with_totals(
        exclude_anonymous(filter_dated_lines(lines))
        .groupBy("ss_customer_sk")
        .agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            count("ss_ticket_number").alias("total_orders"),
            money_sum_or_zero("ss_net_paid").alias("total_spend"),
        ),
        buyers=count("*"),
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    if not stats["buyers"]:
        return buyers.withColumn("cluster_id", lit(0))

    feature_stats = zip(features, stats["means"], stats["spreads"])
    standardised = [
        (feature - mean) / (stddev or 1) for feature, mean, stddev in feature_stats
    ]
    features_df = buyers.withColumn("features", array_to_vector(array(standardised)))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        features_df
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    cluster_id = get(
        lit([clusters_by_spend.index(cluster) for cluster in range(len(centroids))]),
        "prediction",
    )
    return model.transform(features_df).select(
        *buyers.columns, cluster_id.alias("cluster_id")
    )

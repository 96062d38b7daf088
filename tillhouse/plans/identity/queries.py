"""Entry points that run identity resolution on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_START
from tillhouse.plans.identity.clusters import build_identity_clusters
from tillhouse.plans.identity.duplicates import find_near_duplicates
from tillhouse.plans.identity.golden import resolve_identities
from tillhouse.plans.identity.households import score_households
from tillhouse.sources.tables import read_table


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customer registrations that differ by a typo.

    Returns one row per pair of customer keys whose raw records have the same birth date and country, and names
    within an edit distance of two. The search is exhaustive.
    """
    return find_near_duplicates(read_table(spark, data_dir, "raw_customers"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into people or households by transitively linking shared email addresses and phone numbers.

    Returns one row per account with its cluster ID (the lowest customer ID in the cluster) and cluster size.
    Contact values shared by more than ten accounts are ignored.
    """
    return build_identity_clusters(read_table(spark, data_dir, "source_customers"))


def golden_customer_records(
    spark: SparkSession, data_dir: str, started_at: datetime = RUN_START
) -> DataFrame:
    """Build one golden record per person from the source table and all raw deliveries.

    Accounts are matched by an unsupervised linkage model. Each row has the person's lowest customer key, the number
    of accounts and records merged, and the surviving value of every field.
    """
    source = read_table(spark, data_dir, "source_customers")
    return resolve_identities(
        source, read_table(spark, data_dir, "raw_customers"), started_at
    ).records


def household_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores per identity cluster, so that a customer with several accounts is scored as one.

    Returns one row per `customer_identity_clusters` cluster with at least one purchase. Scoring follows
    `rfm_scores_recent_best` and covers the order lines of all accounts in the cluster.
    """
    clusters = build_identity_clusters(read_table(spark, data_dir, "source_customers"))
    return score_households(read_table(spark, data_dir, "order_lines"), clusters)

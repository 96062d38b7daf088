"""Clustering of accounts that are linked, directly or transitively, by a shared email address or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from tillhouse.functions.text import comparable, extract_digits
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# An email or phone number shared by more accounts than this is treated as a placeholder and ignored for matching.
MAX_ACCOUNTS_PER_CONTACT = 10


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each account with its cluster ID (the lowest customer ID in the cluster) and cluster size."""
    contacts = (
        customers.select(
            "customer_id",
            comparable("email").alias("email"),
            extract_digits("phone").alias("phone"),
        )
        .unpivot("customer_id", None, "kind", "value")
        .select("customer_id", concat("kind", lit(":"), "value").alias("contact"))
        .dropna()
    )
    contact_stats = contacts.groupBy(col("contact").alias("shared_contact")).agg(
        count("*").alias("accounts"), F.min("customer_id").alias("first_holder")
    )
    shared_contacts = materialize(
        contact_stats.filter(col("accounts").between(2, MAX_ACCOUNTS_PER_CONTACT))
    )
    edges = lookup_join(
        contacts, shared_contacts, "contact", "shared_contact", "inner"
    ).select("customer_id", "first_holder")

    components = connected_components(edges)
    cluster_sizes = components.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    non_root_nodes = lookup_join(
        components, cluster_sizes, "root", "cluster_id", "inner"
    ).select("node", *cluster_sizes.columns)
    all_nodes = non_root_nodes.union(
        cluster_sizes.select("cluster_id", *cluster_sizes.columns)
    )
    return customers.join(all_nodes, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )

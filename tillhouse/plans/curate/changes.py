"""Change detection between two customer 360 snapshots, for syncing downstream systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.text import matching_condition_names

# Fields used by campaign tools. Totals and ranks are excluded because they change for nearly every customer.
TRACKED_FIELDS = (
    "c_full_name",
    "c_email_address",
    "c_preferred_cust_flag",
    "rfm_segment",
    "preferred_category",
)


def diff_snapshots(
    before: DataFrame, after: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per 'added', 'removed' or 'changed' customer, with the new values of the compared `fields`.

    `changed_fields` lists the fields that differ. Rows with a null customer key are ignored, and duplicate keys are
    resolved by taking the maximum struct of `fields`.
    """
    old = col("old")
    new = col("new")
    values = struct(*fields)
    customers = (
        before.select("c_customer_sk", values.alias("old"))
        .unionByName(
            after.select("c_customer_sk", values.alias("new")), allowMissingColumns=True
        )
        .filter(col("c_customer_sk").isNotNull())
        .groupBy("c_customer_sk")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
    )
    return customers.filter(~old.eqNullSafe(new)).select(
        "c_customer_sk",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        matching_condition_names(
            {name: ~old[name].eqNullSafe(new[name]) for name in fields}
        ).alias("changed_fields"),
        "new.*",
    )

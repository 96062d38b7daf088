"""Customer value data for analysts, with pseudonymised keys and k-anonymity on birth country and age band."""

import logging
from collections import Counter
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, sha2, struct, unhex, when

from tillhouse.operators.gates import QualityGateError
from tillhouse.operators.joins import lookup_join_on_columns
from tillhouse.operators.totals import with_grand_totals
from tillhouse.plans.conform.customers import age_band
from tillhouse.schemas import BIGINT, INT, MONEY, STRING, build_schema
from tillhouse.sources.scratch import materialize, materialize_with_totals
from tillhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MIN_GROUP_SIZE = 10

_QUASI_IDENTIFIERS = build_schema(c_birth_country=STRING, age_band=INT)
_ANALYTIC_FIELDS = build_schema(
    rfm_segment=STRING,
    preferred_category=STRING,
    total_orders=BIGINT,
    total_spend=MONEY,
)
RELEASE = build_schema(
    build_schema(pseudonym=STRING),
    _QUASI_IDENTIFIERS,
    build_schema(masked=STRING),
    _ANALYTIC_FIELDS,
)


def pseudonym(spark: SparkSession, key: Column, secret: bytes) -> Column:
    """Return the HMAC-SHA-256 (RFC 2104) of the key cast to a string.

    The secret is passed as DataFrame data to keep it out of query plans and logs.
    """
    key_block = (sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    padded_keys = tuple(bytes(byte ^ pad for byte in key_block) for pad in (0x36, 0x5C))
    pads = spark.createDataFrame(
        [(padded_keys,)], "pads struct<inner: binary, outer: binary>"
    ).scalar()
    inner_hash = unhex(
        sha2(concat(pads["inner"], key.cast("string").cast("binary")), 256)
    )
    return sha2(concat(pads["outer"], inner_hash), 256)


def publish_release(
    customers: DataFrame,
    target: VersionedTable,
    secret: bytes,
    min_group: int = MIN_GROUP_SIZE,
) -> Counter[str]:
    """Publish a masked release and return customer counts by `masked` level, with suppressed rows as 'withheld'.

    `customers` must be a customer 360 with one row per customer. Nothing is published unless every staged
    combination of country and age band has at least `min_group` rows.
    """
    quasi_identifiers = struct("c_birth_country", age_band().alias("age_band")).alias(
        "traits"
    )
    pseudonym_col = pseudonym(target.spark, col("c_customer_sk"), secret).alias(
        "pseudonym"
    )
    pseudonymised, totals = materialize_with_totals(
        customers.select(pseudonym_col, quasi_identifiers, *_ANALYTIC_FIELDS.names),
        size=count("*"),
    )
    staged = target.stage(
        lookup_join_on_columns(
            pseudonymised, materialize(_masks(pseudonymised, min_group)), ["traits"]
        )
    )

    staged_df = target.read_staged(staged)
    if (
        not staged_df.groupBy(_QUASI_IDENTIFIERS.names)
        .count()
        .filter(col("count") < min_group)
        .isEmpty()
    ):
        raise QualityGateError(
            f"the release has a group of fewer than {min_group} customers"
        )
    counts = Counter(dict(staged_df.groupBy("masked").count().collect()))
    counts["withheld"] = totals["size"] - counts.total()
    log.info(
        "%d customers masked and %d withheld",
        counts["country"] + counts["both"],
        counts["withheld"],
    )
    target.publish(staged)
    return counts


def _masks(people: DataFrame, min_group: int) -> DataFrame:
    """Map each `traits` combination to its masking level and released values, omitting suppressed groups."""
    group_size = col("count")
    merged_size = col("regrouped")
    groups = materialize(
        people.groupBy("traits").count().withColumn("band", struct("traits.age_band"))
    )
    age_bands = groups.groupBy("band").agg(
        F.sum(when(group_size < min_group, group_size).otherwise(0)).alias("regrouped")
    )
    age_bands = with_grand_totals(
        age_bands.withColumn("rest", when(merged_size < min_group, merged_size)), "rest"
    )
    mask_level = (
        when(group_size >= min_group, "none")
        .when(merged_size >= min_group, "country")
        .when(col("all_rest") >= min_group, "both")
    )
    return (
        lookup_join_on_columns(groups, age_bands, ["band"])
        .filter(mask_level.isNotNull())
        .select(
            "traits",
            mask_level.alias("masked"),
            when(mask_level == "none", col("traits.c_birth_country")).alias(
                "c_birth_country"
            ),
            when(mask_level != "both", col("traits.age_band")).alias("age_band"),
        )
    )

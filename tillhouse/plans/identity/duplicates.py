"""Near-duplicate customer detection by fuzzy name matching, blocked on birth date and birth country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tillhouse.functions.dates import date_from_parts
from tillhouse.functions.text import comparable, full_name
from tillhouse.operators.joins import tiled_join
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.plans.conform.customers import with_field_names
from tillhouse.sources.scratch import materialize

_BLOCKING_KEYS = ["birth_date", "country"]
_NAME_VARIANT_KEYS = [*_BLOCKING_KEYS, "text"]


def find_near_duplicates(raw_customers: DataFrame) -> DataFrame:
    """Return each pair of customer keys in a block whose names are within two edits, with the minimum edit distance.

    Each name variant is compared once, however many rows and keys share it. Keys are joined back only to
    matching variants, so no non-matching key pairs are generated.
    """
    customer_names = materialize(
        with_field_names(raw_customers)
        .select(
            date_from_parts(
                col("c_birth_year"), col("c_birth_month"), col("c_birth_day")
            ).alias("birth_date"),
            comparable("c_birth_country").alias("country"),
            full_name(comparable("c_first_name"), comparable("c_last_name")).alias(
                "text"
            ),
            col("c_customer_sk").alias("key"),
        )
        .dropna()
        .distinct()
    )
    variants = materialize(
        customer_names.groupBy(_NAME_VARIANT_KEYS).agg(count("*").alias("keys"))
    )
    exact_matches = variants.filter("keys > 1").selectExpr(
        *_NAME_VARIANT_KEYS, "text AS other_text", "0 AS distance"
    )
    matches = materialize(
        exact_matches.union(find_similar_pairs(variants, _BLOCKING_KEYS)).join(
            variants, _NAME_VARIANT_KEYS
        )
    )

    left = matches.join(customer_names, _NAME_VARIANT_KEYS)
    right = matches.join(
        customer_names.toDF(*_BLOCKING_KEYS, "other_text", "other_key"),
        [*_BLOCKING_KEYS, "other_text"],
    )
    return (
        tiled_join(left, right, [*_NAME_VARIANT_KEYS, "other_text", "distance"], "keys")
        .filter("key != other_key")
        .groupBy(
            least("key", "other_key").alias("customer_a"),
            greatest("key", "other_key").alias("customer_b"),
        )
        .agg(F.min("distance").alias("name_distance"))
    )

"""Golden records: one row per person, merged from the source table and all raw deliveries.

Two accounts are a candidate pair if they share an email address, phone number or full name, or if they share a birth
date and have similar names. Names are similar if first and last name are each within the model's edit distance threshold
(a third of the length), or if the full names are within three edits. Candidate selection does not depend on which other
accounts have that name or birth date. A fitted linkage model classifies the pairs, and matches are merged transitively.

A contact value shared by many accounts is not used to link them. It can still appear in a golden record, unless it
is shared by many distinct people after resolution.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    lower,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join_on_columns, lookup_join, tiled_join
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.plans.identity import linkage
from tillhouse.plans.identity.survivorship import (
    aggregate_account_values,
    select_surviving_values,
    build_customer_records,
    aggregate_by_owner,
    remove_placeholders,
)
from tillhouse.sources.scratch import materialize, materialize_with_totals

_IDENTIFYING_FIELDS = (*linkage.CONTACTS, "birth_date")
_MAX_NAME_EDITS = 3


@dataclass(frozen=True)
class ResolvedIdentities:
    """The golden `records` and the `accounts` mapping from each customer key to its person."""

    records: DataFrame
    accounts: DataFrame


def resolve_identities(
    source: DataFrame,
    raw_customers: DataFrame,
    started_at: datetime,
    min_probability: float = 0.9,
) -> ResolvedIdentities:
    """Link accounts and merge them into golden records. `person_id` is the person's lowest account ID."""
    records = materialize(build_customer_records(source, raw_customers, started_at))
    all_values = materialize(aggregate_account_values(records))
    valid_values = remove_placeholders(all_values)
    profiles, totals = materialize_with_totals(
        select_surviving_values(valid_values, "account"), accounts=count("*")
    )

    candidates = materialize(
        _compare_pairs(find_candidate_account_pairs(valid_values, profiles), profiles)
    )
    model = linkage.fit_linkage(
        candidates,
        _compare_random_pairs(profiles, totals["accounts"]),
        totals["accounts"],
    )
    # Reject pairs with different first names to avoid merging household members, who share many other fields.
    matches = candidates.filter(
        (model.probability() >= min_probability)
        & (col("first_name") != linkage.DIFFERENT)
    )
    components = connected_components(matches.select("account_a", "account_b"))
    linked_accounts = materialize(
        components.union(components.select("root", "root").distinct()).toDF(
            "linked_account", "person_id"
        )
    )

    join_condition = col("account") == col("linked_account")
    accounts = (
        records.groupBy("account", "customer_id")
        .agg(count("*").alias("records"))
        .join(linked_accounts, join_condition, "left")
        .select(
            coalesce("person_id", "account").alias("person_id"),
            "account",
            "customer_id",
            "records",
        )
    )
    person_stats = accounts.groupBy("person_id").agg(
        F.min("customer_id").alias("customer_id"),
        count("*").alias("accounts"),
        F.sum("records").alias("records"),
    )
    linked_values = lookup_join(
        all_values, linked_accounts, "account", "linked_account"
    )
    person_values = materialize(
        aggregate_by_owner(
            linked_values.withColumn("person_id", coalesce("person_id", "account")),
            "person_id",
        )
    )
    golden_records = person_stats.join(
        select_surviving_values(remove_placeholders(person_values), "person_id"),
        "person_id",
        "left",
    )
    return ResolvedIdentities(
        golden_records.withColumn("birth_date", col("birth_date").cast("date")),
        accounts,
    )


def find_candidate_account_pairs(
    field_values: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Generate candidate account pairs, each with the blocking fields it matched on.

    Within a block, accounts with an identical name are paired only with the lowest account ID, which acts as their
    representative. The pair count therefore grows linearly with the number of exact duplicates.
    """
    full_name = lower(concat_ws(" ", *linkage.NAMES))
    account_names = profiles.select(
        col("account").alias("named_account"), full_name.alias("text")
    )
    blocking_keys = ["field", "value"]
    variant_keys = ["field", "value", "text"]
    identifiers = field_values.filter(col("field").isin(*_IDENTIFYING_FIELDS))
    identifier_blocks = lookup_join(
        identifiers, account_names, "account", "named_account", "inner"
    ).select("account", *variant_keys)
    name_blocks = profiles.dropna(subset=linkage.NAMES).select(
        "account", lit("name"), full_name, full_name
    )
    block_members = materialize(identifier_blocks.union(name_blocks))
    representatives = materialize(
        block_members.groupBy(variant_keys).agg(F.min("account").alias("first"))
    )

    same_name_pairs = (
        lookup_join_on_columns(block_members, representatives, variant_keys)
        .filter("account != first")
        .select("field", "account", "first")
    )
    left = representatives.toDF(*blocking_keys, "text_a", "account")
    right = representatives.toDF(*blocking_keys, "text_b", "first")
    # Placeholders were already removed, so each contact has few accounts and this self-join stays small.
    same_contact_pairs = (
        left.filter(col("field").isin(*linkage.CONTACTS))
        .join(right, blocking_keys)
        .filter("account < first")
    )
    same_birth_date_pairs = (
        find_similar_pairs(
            representatives.filter(col("field") == "birth_date"),
            blocking_keys,
            max_edits=_MAX_NAME_EDITS,
        )
        .join(left, [*blocking_keys, "text_a"])
        .join(right, [*blocking_keys, "text_b"])
    )
    return (
        same_name_pairs.union(same_contact_pairs.select(same_name_pairs.columns))
        .union(same_birth_date_pairs.select(same_name_pairs.columns))
        .union(
            _find_similar_names(
                field_values.filter(col("field") == "birth_date"), profiles
            )
        )
        .groupBy(
            least("account", "first").alias("account_a"),
            greatest("account", "first").alias("account_b"),
        )
        .agg(collect_set("field").alias("shared"))
    )


def _find_similar_names(field_values: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return (`field`, `account`, `first`) for pairs in a block whose first and last names are both similar or equal.

    Each name variant is represented by its lowest account ID. A tiled self-join generates all variant pairs in a block.
    Each character found in only one of two names costs an edit, so a character bitmask prunes most pairs before the
    Levenshtein distance is computed.
    """

    def build_char_mask(column: str) -> Column:
        def set_char_bit(mask: Column, char: Column) -> Column:
            return mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), F.ascii(char) % 64)
            )

        return aggregate(split(column, ""), lit(0).cast("long"), set_char_bit)

    def get_max_edits(column: str) -> Column:
        return greatest(f"one.{column}_edits", f"other.{column}_edits")

    def passes_prefilter(column: str) -> Column:
        left_mask = col(f"one.{column}_letters")
        right_mask = col(f"other.{column}_letters")
        unmatched_counts = (
            bit_count(a.bitwiseAND(bitwise_not(b)))
            for a, b in ((left_mask, right_mask), (right_mask, left_mask))
        )
        return greatest(*unmatched_counts) <= get_max_edits(column)

    blocking_keys = ["field", "value"]
    lowercase_names = (lower(column).alias(column) for column in linkage.NAMES)
    account_names = profiles.select(
        col("account").alias("named_account"), *lowercase_names
    ).dropna()
    block_members = lookup_join(
        field_values, account_names, "account", "named_account", "inner"
    )
    variant_struct = struct(
        F.min("account").alias("account"),
        *linkage.NAMES,
        *(
            build_char_mask(column).alias(f"{column}_letters")
            for column in linkage.NAMES
        ),
        *(
            linkage.allowed_edits(col(column)).alias(f"{column}_edits")
            for column in linkage.NAMES
        ),
    )
    variants = materialize(
        block_members.groupBy(*blocking_keys, *linkage.NAMES).agg(
            variant_struct.alias("one")
        )
    )
    block_sizes = materialize(
        variants.groupBy(blocking_keys).agg(count("*").alias("size")).filter("size > 1")
    )
    sized_variants = lookup_join_on_columns(variants, block_sizes, blocking_keys)
    is_similar = col("one.account") < col("other.account")
    for column in linkage.NAMES:
        is_similar &= passes_prefilter(column)
    for column in linkage.NAMES:
        is_similar &= (
            call_function(
                "levenshtein",
                col("one")[column],
                col("other")[column],
                get_max_edits(column),
            )
            >= 0
        )
    pairs = tiled_join(
        sized_variants,
        sized_variants.withColumnRenamed("one", "other"),
        blocking_keys,
        "size",
    ).filter(is_similar)
    return pairs.select("field", "one.account", col("other.account").alias("first"))


def _compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each pair's agreement level per field. A value the two accounts shared at any time counts as equal."""
    profile_structs = profiles.select("account", struct(*linkage.FIELDS))
    agreement_levels = [
        when(array_contains("shared", field), linkage.EQUAL)
        .otherwise(linkage.agreement_level(field))
        .alias(field)
        for field in linkage.FIELDS
    ]
    return (
        lookup_join(
            materialize(pairs),
            profile_structs.toDF("least_account", "one"),
            "account_a",
            "least_account",
            "inner",
        )
        .join(profile_structs.toDF("account_b", "other"), "account_b")
        .select("account_a", "account_b", *agreement_levels)
    )


def _compare_random_pairs(profiles: DataFrame, num_accounts: int) -> DataFrame:
    """Compute agreement levels for about `num_accounts` pseudo-random pairs, sampled by joining on hash buckets."""

    def assign_buckets(side: str) -> DataFrame:
        bucket = pmod(xxhash64(lit(side), "account"), lit(max(num_accounts, 1)))
        return profiles.select(
            bucket.alias("lot"), struct("account", *linkage.FIELDS).alias(side)
        )

    pairs = (
        assign_buckets("one")
        .join(assign_buckets("other"), "lot")
        .filter("one.account != other.account")
    )
    return pairs.select(
        [linkage.agreement_level(field).alias(field) for field in linkage.FIELDS]
    )

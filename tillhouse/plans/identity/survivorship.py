"""Schema alignment for source and raw customer records, and survivorship rules for each field.

Records that share a customer key form an account. A raw record without a key is treated as its own account.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    md5,
    regexp_replace,
    struct,
    to_json,
    trim,
    unix_date,
    when,
)

from tillhouse.functions.text import comparable, extract_digits, empty_to_null
from tillhouse.operators.joins import anti_join
from tillhouse.plans.conform.customers import conform, delivery_month, has_plausible_age
from tillhouse.plans.identity.clusters import MAX_ACCOUNTS_PER_CONTACT
from tillhouse.plans.identity.linkage import CONTACTS, FIELDS
from tillhouse.sources.scratch import materialize

_MUTABLE_FIELDS = (*CONTACTS, "country")

# A record's trust score is its date in epoch days. Source records get this offset so they outrank any raw record.
_SOURCE_TRUST = 2**33
_NULL_DATE_SENTINEL = -(2**31)


def build_customer_records(
    source: DataFrame, raw_customers: DataFrame, started_at: datetime
) -> DataFrame:
    """Union source and raw records, add `account` and `trust`, and replace blank or implausible values with null."""
    source_records = source.select(
        "customer_id",
        (_epoch_day(col("updated_at")) + _SOURCE_TRUST).alias("trust"),
        "first_name",
        "last_name",
        comparable("email").alias("email"),
        extract_digits("phone").alias("phone"),
        "country",
    )
    delivery_records = conform(raw_customers, started_at).select(
        col("c_customer_sk").alias("customer_id"),
        _epoch_day(delivery_month()).alias("trust"),
        col("c_first_name").alias("first_name"),
        col("c_last_name").alias("last_name"),
        col("c_email_address").alias("email"),
        when(has_plausible_age(), col("c_birth_date").cast("string")).alias(
            "birth_date"
        ),
        col("c_birth_country").alias("birth_country"),
    )
    records = source_records.unionByName(delivery_records, allowMissingColumns=True)
    cleaned_columns = {
        field: empty_to_null(trim(regexp_replace(field, r"[\s\p{Z}]+", " ")))
        for field in FIELDS
    }
    key_based_id = concat(lit("C"), lpad(F.hex("customer_id"), 16, "0"))
    hash_based_id = concat(lit("X"), md5(to_json(struct(*FIELDS))))
    return records.withColumns(cleaned_columns).withColumn(
        "account", coalesce(key_based_id, hash_based_id)
    )


def aggregate_account_values(records: DataFrame) -> DataFrame:
    """Return each distinct `value` per account and `field`, with its record count (`votes`) and maximum `trust`."""
    field_values = records.unpivot(
        ["account", "trust"], list(FIELDS), "field", "value"
    ).dropna(subset="value")
    return aggregate_by_owner(field_values.withColumn("votes", lit(1)), "account")


def remove_placeholders(field_values: DataFrame) -> DataFrame:
    """Drop emails and phone numbers shared by too many owners. Expects materialized input aggregated by owner."""
    field_values = field_values.withColumn(
        "contact", when(col("field").isin(*CONTACTS), concat_ws(":", "field", "value"))
    )
    contact_counts = field_values.dropna(subset="contact").groupBy("contact").count()
    placeholders = materialize(
        contact_counts.filter(col("count") > MAX_ACCOUNTS_PER_CONTACT)
    )
    return anti_join(field_values, placeholders, "contact").drop("contact")


def aggregate_by_owner(field_values: DataFrame, owner_column: str) -> DataFrame:
    """Aggregate to one row per owner, field and value, with the total votes and maximum trust."""
    return field_values.groupBy(owner_column, "field", "value").agg(
        F.sum("votes").alias("votes"), F.max("trust").alias("trust")
    )


def select_surviving_values(field_values: DataFrame, owner_column: str) -> DataFrame:
    """Pivot values aggregated by owner into one row per owner, with the surviving value of each field.

    Contact details use the latest source value, falling back to the latest raw value. Names and birth details
    use the most frequent value, which filters out typos.
    """

    def select_best_value(field: str) -> Column:
        rank_columns = ["trust"] if field in _MUTABLE_FIELDS else ["votes", "trust"]
        return F.max(when(col("field") == field, struct(*rank_columns, "value")))[
            "value"
        ].alias(field)

    return field_values.groupBy(owner_column).agg(*map(select_best_value, FIELDS))


def _epoch_day(timestamp: Column) -> Column:
    return coalesce(unix_date(timestamp.cast("date")), lit(_NULL_DATE_SENTINEL)).cast(
        "bigint"
    )

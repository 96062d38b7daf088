"""Customer change history derived from the retained ingest batches.

Versions are deduplicated first, then ordered with a `Timeline`, which handles skew by spreading the versions
of a very frequently updated account across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.timeline import Timeline
from tillhouse.plans.ingest.job import PREMIUM
from tillhouse.schemas import BIGINT, BOOLEAN, INT, STRING, TIMESTAMP_NTZ, build_schema

PERIOD_FIELDS = ("email", "phone", "country", "customer_segment")
AUDITED_FIELDS = ("first_name", "last_name", *PERIOD_FIELDS)

CUSTOMER_PERIODS = build_schema(
    customer_id=BIGINT,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    period_no=INT,
    is_current=BOOLEAN,
    **dict.fromkeys(PERIOD_FIELDS, STRING),
)


def get_customer_versions(extracts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate on `customer_id` and `updated_at`, keeping the most recently extracted values of `fields`."""
    projected = extracts.select("customer_id", "updated_at", "extracted_at", *fields)
    return latest_per_key(projected, ["customer_id", "updated_at"], ["extracted_at"])


def build_validity_periods(extracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period of unchanged contact details and segment."""
    timeline = Timeline.of(extracts, "customer_id", "updated_at")
    versions = timeline.with_previous(
        get_customer_versions(extracts, PERIOD_FIELDS), *PERIOD_FIELDS
    )
    previous_values = struct(*(f"previous.{field}" for field in PERIOD_FIELDS))
    period_starts = versions.filter(
        isnull("previous") | (struct(*PERIOD_FIELDS) != previous_values)
    ).drop("previous")
    numbered_periods = timeline.with_earlier(
        period_starts, "earlier_periods", F.sum, lit(1)
    )
    return timeline.with_later(
        numbered_periods, "valid_to", F.min, col("updated_at")
    ).select(
        "customer_id",
        col("updated_at").alias("valid_from"),
        "valid_to",
        (zeroifnull("earlier_periods") + 1).cast("int").alias("period_no"),
        isnull("valid_to").alias("is_current"),
        *PERIOD_FIELDS,
    )


def detect_field_changes(
    extracts: DataFrame, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return one row for each string field that changed between consecutive versions of a customer."""
    comparisons = [
        struct(
            lit(field).alias("field_name"),
            col(f"previous.{field}").alias("old_value"),
            col(field).alias("new_value"),
        )
        for field in fields
    ]
    return (
        Timeline.of(extracts, "customer_id", "updated_at")
        .with_previous(get_customer_versions(extracts, fields), *fields)
        .filter(col("previous").isNotNull())
        .withColumn("previous_updated_at", col("previous.updated_at"))
        .select(
            "customer_id",
            "updated_at",
            inline(array(comparisons)),
            "previous_updated_at",
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def segment_changes(extracts: DataFrame) -> DataFrame:
    """Return source segment changes, flagging whether the customer gained or lost premium status."""
    return detect_field_changes(extracts, ["customer_segment"]).select(
        "customer_id",
        col("updated_at").alias("changed_at"),
        col("old_value").alias("old_segment"),
        col("new_value").alias("new_segment"),
        when(col("new_value") == PREMIUM, "gained")
        .when(col("old_value") == PREMIUM, "lost")
        .otherwise("none")
        .alias("premium_move"),
    )

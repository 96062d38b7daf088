"""A sales star schema with date, product and customer dimensions. Every foreign key matches exactly one dimension row.

Surrogate keys are assigned in natural key order, so they are deterministic across reruns. Key 0 is the unknown member,
referenced by lines with no sale date, no matching product or no known customer.

Regardless of dimension size, the lines are shuffled once on write and at most once when joined to the dimensions.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    floor,
    get,
    isnull,
    lit,
    pmod,
    quarter,
    trunc,
    weekday,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import date_of_key, explode_periods
from tillhouse.functions.text import json_literal
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.dealing import DealtFacts
from tillhouse.operators.gates import QualityGateError, require_unique
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ranking import with_running_total
from tillhouse.operators.skew import most_frequent_keys
from tillhouse.plans.curate.sales import (
    filter_dated_lines,
    exclude_anonymous,
    with_gross_profit,
)
from tillhouse.plans.ingest.history import CUSTOMER_PERIODS, build_validity_periods
from tillhouse.schemas import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    PRODUCTS,
    TILL_FIELDS,
    build_schema,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import fits_broadcast, compute_task_count
from tillhouse.sources.versioned import VersionedTable

UNKNOWN_KEY = 0
_SKEWED_TICKET_LINES = 10_000

# Dimension schemas. The first column of each is its surrogate key.
DIMENSIONS = {
    "dim_date": build_schema(
        date_key=BIGINT, sale_date=DATE, year=INT, quarter=INT, month=INT, weekday=INT
    ),
    "dim_product": build_schema(build_schema(product_key=BIGINT), PRODUCTS),
    "dim_customer": build_schema(build_schema(customer_key=BIGINT), CUSTOMER_PERIODS),
}
_SURROGATE_KEYS = [schema.names[0] for schema in DIMENSIONS.values()]
_NATURAL_KEYS = [
    ("product_key", "ss_item_sk", "i_item_sk"),
    ("customer_key", "ss_customer_sk", "customer_id"),
]
SALES_FACT = build_schema(
    build_schema(**dict.fromkeys(_SURROGATE_KEYS, BIGINT)),
    TILL_FIELDS,
    ss_gross_profit=MONEY,
    sale_month=DATE,
)


@dataclass(frozen=True)
class SalesStarSchema:
    """The fact table and three dimensions under `root`. The fact table records the dimension versions it references."""

    spark: SparkSession
    root: str

    @property
    def fact(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.root}/fact_sales",
            SALES_FACT,
            ["sale_month"],
            compression="zstd",
        )

    @property
    def dimensions(self) -> list[VersionedTable]:
        return [
            VersionedTable(self.spark, f"{self.root}/{name}", schema)
            for name, schema in DIMENSIONS.items()
        ]

    def publish(
        self, lines: DataFrame, products: DataFrame, extracts: DataFrame
    ) -> None:
        """Stage all four tables, check referential integrity, then publish the dimensions before the fact table."""
        dim_date, dim_product, dim_customer = dim_tables = self.dimensions
        staged_dims = run_concurrently(
            self.spark,
            lambda: dim_date.stage(_with_unknown(_build_date_dimension(lines))),
            lambda: dim_product.stage(
                _assign_surrogate_keys(products, "product_key", "i_item_sk")
            ),
            lambda: dim_customer.stage(
                _assign_surrogate_keys(
                    build_validity_periods(extracts),
                    "customer_key",
                    "customer_id",
                    "valid_from",
                )
            ),
        )
        dim_dfs = [
            table.read_staged(staged) for table, staged in zip(dim_tables, staged_dims)
        ]
        staged_fact = self.fact.stage(_build_sales_fact(lines, *dim_dfs[1:]))
        fact_df = self.fact.read_staged(staged_fact)
        run_concurrently(
            self.spark, *(partial(_require_one_match, fact_df, dim) for dim in dim_dfs)
        )
        for table, staged in zip(dim_tables, staged_dims):
            table.publish(staged)
        self.fact.publish(
            staged_fact,
            dimension_versions=[table.version().number for table in dim_tables],
        )

    def read_joined(self) -> DataFrame:
        """Return the fact table joined to all three dimensions."""
        versions = self.fact.version().marks["dimension_versions"]
        dim_dfs = [
            table.read_version(version)
            for table, version in zip(self.dimensions, versions)
        ]
        if all(map(fits_broadcast, dim_dfs)):
            return reduce(
                lambda fact, dim: fact.join(dim, dim.columns[0]),
                dim_dfs,
                self.fact.read(),
            )
        # Natural keys can be restored from the dimensions, so shuffle them only for rows with an unknown member.
        unmatched_keys = {
            fact_col: when(col(key) == UNKNOWN_KEY, col(fact_col))
            for key, fact_col, _ in _NATURAL_KEYS
        }
        lines = self.fact.read().withColumns(unmatched_keys)
        partitioned = _repartition_by_month(
            lines, col("sale_month"), ["product_key", "ss_item_sk"], loads=4
        )
        joined = reduce(
            lambda fact, dim: fact.lookup(dim, dim.columns[0], "inner"),
            dim_dfs,
            partitioned,
        ).rows
        return joined.withColumns(
            {
                fact_col: coalesce(fact_col, dim_col)
                for _, fact_col, dim_col in _NATURAL_KEYS
            }
        )


def _build_date_dimension(lines: DataFrame) -> DataFrame:
    """Build one row per date from the first sale to the last, keyed by Julian day number as in the order lines."""
    min_date, max_date, min_date_key = (
        filter_dated_lines(lines)
        .agg(F.min("sale_date"), F.max("sale_date"), F.min("ss_sold_date_sk"))
        .first()
    )
    dates = lines.sparkSession.range(1, numPartitions=1).select(
        explode_periods(min_date, max_date, "DAY").alias("sale_date")
    )
    return dates.select(
        (datediff("sale_date", lit(min_date)) + lit(min_date_key))
        .cast(BIGINT)
        .alias("date_key"),
        "sale_date",
        *(
            date_part("sale_date").alias(date_part.__name__)
            for date_part in (year, quarter, F.month, weekday)
        ),
    )


def _assign_surrogate_keys(
    members: DataFrame, key: str, *natural_key: str
) -> DataFrame:
    numbered = with_running_total(
        materialize(members).withColumn("one", lit(1)), "one", natural_key
    )
    return _with_unknown(numbered.select(col("position").alias(key), *members.columns))


def _with_unknown(members: DataFrame) -> DataFrame:
    unknown_member = members.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(members.columns[0])
    return members.unionByName(unknown_member, allowMissingColumns=True)


def _build_sales_fact(
    lines: DataFrame, products: DataFrame, customer_periods: DataFrame
) -> DataFrame:
    """Build the fact rows, packing each month into as few partitions as it needs to produce a few large files."""
    sale_date = date_of_key(col("ss_sold_date_sk"))
    product_lookup = products.select(
        col("i_item_sk").alias("ss_item_sk"), "product_key", "i_wholesale_cost"
    )
    keyed_lines = (
        _repartition_by_month(lines, sale_date, ["ss_item_sk"], loads=2)
        .with_answers(
            ["ss_customer_sk", "ss_sold_date_sk"],
            lambda customer_dates: _lookup_customer_keys_as_of(
                customer_dates, customer_periods
            ),
        )
        .lookup(product_lookup, "ss_item_sk")
    )
    sales = with_gross_profit(keyed_lines.rows).withColumns(
        {
            "date_key": when(
                sale_date.isNotNull(), col("ss_sold_date_sk").cast(BIGINT)
            ),
            "sale_month": trunc(sale_date, "month"),
            "ss_gross_profit": col("ss_gross_profit").cast(MONEY),
        }
    )
    return sales.fillna(UNKNOWN_KEY, _SURROGATE_KEYS)


def _repartition_by_month(
    lines: DataFrame, day: Column, item_cols: list[str], loads: int
) -> DealtFacts:
    """Range-partition the lines by month into evenly sized partitions, weighting each month by its row count.

    A ticket's lines are colocated within their month because they compress well together. Skewed tickets are salted.
    """
    month = year(day) * 12 + F.month(day)
    rows_per_month = dict(lines.groupBy(month).count().collect())
    undated_count = rows_per_month.pop(None, 0)
    months = range(min(rows_per_month, default=0), max(rows_per_month, default=0) + 1)
    offsets = list(
        accumulate([0, undated_count, *(rows_per_month.get(m, 0) for m in months)])
    )
    month_index = zeroifnull(month - months.start + 1)
    start, end = (
        get(json_literal(offsets, "array<bigint>"), month_index + shift)
        for shift in (0, 1)
    )

    ticket_hash = xxhash64("ss_customer_sk", "ss_ticket_number")
    is_skewed = ticket_hash.isin(
        most_frequent_keys(lines, ticket_hash, _SKEWED_TICKET_LINES)
    )
    salted_hash = when(
        is_skewed, xxhash64(ticket_hash, "ss_sold_date_sk", *item_cols, "ss_net_paid")
    ).otherwise(ticket_hash)
    num_partitions = compute_task_count(lines.sparkSession, offsets[-1], loads)
    return DealtFacts.of(
        lines,
        floor(
            (start + pmod(salted_hash, end - start))
            * num_partitions
            / max(offsets[-1], 1)
        ),
        num_partitions,
    )


def _lookup_customer_keys_as_of(
    customer_dates: DataFrame, customer_periods: DataFrame
) -> DataFrame:
    """For each customer and sale date, look up the `customer_key` of the latest period starting on or before that date.

    A customer's keys increase over time, so this is a running maximum. Each window has only a few rows per day.
    """
    start_date = col("valid_from").cast("date").alias("sale_date")
    periods_by_date = customer_periods.groupBy(
        col("customer_id").alias("ss_customer_sk"), start_date
    )
    period_starts = periods_by_date.agg(F.max("customer_key").alias("key"))
    running_window = Window.partitionBy("ss_customer_sk").orderBy("sale_date")
    timeline = filter_dated_lines(customer_dates).unionByName(
        exclude_anonymous(period_starts), allowMissingColumns=True
    )
    resolved = timeline.withColumn(
        "customer_key", F.max("key").over(running_window)
    ).filter(isnull("key"))
    return resolved.select(*customer_dates.columns, "customer_key")


def _require_one_match(fact: DataFrame, members: DataFrame) -> None:
    key = members.columns[0]
    require_unique("a dimension", members, key)
    if orphan := anti_join(fact.select(key).distinct(), members, key).first():
        raise QualityGateError(
            f"the fact has {key} = {orphan[key]}, which its dimension lacks"
        )

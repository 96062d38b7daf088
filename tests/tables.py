"""Helpers for building small test input tables. All names, addresses, numbers and malformed lines are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.dates import to_date_key, run_id_at
from tillhouse.schemas import INPUT_TABLES

NOW = datetime(2025, 1, 1, 2)
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def create_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to the folder as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_customer(customer_id: int, updated_at: str | None, **columns) -> dict:
    return {
        "customer_id": customer_id,
        "updated_at": updated_at and datetime.fromisoformat(updated_at),
        **columns,
    }


def make_order_line(
    customer_id: int | None,
    item_id: int | None = 1,
    paid: str = "1",
    day: str = "2024-01-01",
    ticket_number: int = 1,
) -> dict:
    return {
        "ss_customer_sk": customer_id,
        "ss_item_sk": item_id,
        "ss_ticket_number": ticket_number,
        "ss_sold_date_sk": to_date_key(date.fromisoformat(day)),
        "ss_quantity": 1,
        "ss_sales_price": Decimal(paid),
        "ss_net_paid": Decimal(paid),
        "processed_at": NOW,
    }


def _to_arrow_table(schema: StructType, rows: list[dict] | list[tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


_IDS = [*range(40), -3, 2**40, LOWEST_ID, HIGHEST_ID]
_FIRST_NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "Anne",
    "ÅSA",
    "Åsa",
    "𝒜nn",
    "Мира",
    "x" * 300,
]
_LAST_NAMES = [None, "", "Lee", "Lea", "LEE", "Leeds", 'O"Lee, jr', "Lee\nSmith"]
_EMAILS = [
    None,
    "",
    "  ",
    "\tt@a.example",
    "\u00a0n@a.example",
    " A@A.example ",
    "a@a.example",
    "b@a.example",
]
_PHONES = [
    None,
    "",
    "n/a",
    "٣٤٥",
    *(f"+999 {number}" for number in range(15)),
    "(999) 1",
    "999-2",
]
_COUNTRIES = [
    None,
    "",
    "NORTH  LAND",
    "north  land ",
    "côte d'or",
    "EAST-WEST",
    "ЗЕМЛЯ",
]
_SEGMENTS = [None, "premium", "premium", "Premium", "premium ", "basic", ""]
_CATEGORIES = [
    None,
    "",
    "Toys",
    "Toys",
    "TOYS",
    "Toys ",
    "A/B & C",
    "50%={x}*[y]?",
    "Küche",
    "007",
]
_AMOUNTS = [
    None,
    *map(
        Decimal, ("0", "10", "10", "10", "-10", "0.01", "99.99", "100", "9999999999.99")
    ),
]
_DISCOUNTS = [
    None,
    *map(Decimal, ("-0.01", "0", "10", "10.01", "25", "50", "100", "101")),
]
_DELIVERY_PARTITIONS = [("2024", "1")] * 6 + [
    ("2024", "01"),
    ("2024", "10"),
    ("2024", "9"),
    ("2023", "12"),
    ("", "x/y"),
]
_BIRTH_DATES = [("1980", "5", "7")] * 8 + [
    ("1980", "05", "07"),
    ("1980", "2", "30"),
    ("2000", "2", "29"),
    ("2030", "1", "1"),
    ("1900", "1", "1"),
    ("1500", "3", "1"),
    ("0000", "1", "1"),
    ("80", "5", "7"),
    ("1980", "5", None),
    ("1980-5", "7", None),
    ("1980", "May", "7"),
    ("1980", "5", " 7"),
    ("1980", "5", "7\n"),
    ("١٩٨٠", "5", "7"),
]
# One of these start times falls in New York's daylight saving time gap.
_RUN_STARTS = [
    datetime(2024, month, 10, 2, 0, month, 250_000 * (month % 2))
    for month in range(1, 13)
]
_CHANGE_TIMES = [
    datetime(1900, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 10, 10, 2, 0, 10),
    datetime(2024, 10, 10, 2, 0, 10, 1),
    datetime(2024, 12, 30),
    *(datetime(2024, 3, day, hour, 30) for day in (9, 10) for hour in (2, 20)),
]
_SALE_DAYS = [
    *(
        to_date_key(date(2023, 12, 31)) + days
        for days in (-40, 0, 1, 31, 62, 69, 70, 73, 74, 89, 90, 91, 150, 182)
    ),
    *(
        to_date_key(date(2024, 10, 3)) + days
        for days in (-60, -1, 0, 7, 27, 28, 89, 90)
    ),
]
_EDGE_CASE_SALE_DAYS = [
    None,
    0,
    -(2**31),
    2**31 - 1,
    to_date_key(date(1899, 12, 31)),
    to_date_key(date(1900, 1, 1)),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, skewed keys and extreme values, respecting key constraints."""
    rng = Random(seed)
    source_rows = [
        _random_source_row(rng, key, [None, *_CHANGE_TIMES])
        for key in rng.sample(_IDS, 36)
    ]
    synced_rows = [
        row | {"processed_at": NOW - timedelta(days=1)}
        for row in source_rows[:10]
        if row["updated_at"]
    ]
    raw_rows = [_random_raw_row(rng) for _ in range(160)]
    return {
        "source_customers": source_rows,
        "customer_extracts": _add_duplicates(
            rng, _random_timestamped_rows(rng, "extracted_at", 220)
        ),
        "lake_customers": _add_duplicates(
            rng, _random_timestamped_rows(rng, "processed_at", 50) + synced_rows
        ),
        "ingest_runs": _random_run_records(rng),
        "raw_customers": _add_duplicates(rng, raw_rows),
        "customer_file_lines": [
            _random_file_line(rng, line_id) for line_id in range(120)
        ],
        "products": [_random_product(rng, key) for key in rng.sample(_IDS, 38)],
        "order_lines": _add_duplicates(
            rng,
            [_random_order_line(rng) for _ in range(500)]
            + _random_single_line_orders(rng),
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_skewed_key(rng: Random, keys: list) -> object:
    return 7 if rng.random() < 1 / 3 else rng.choice([None, *keys])


def _random_source_row(rng: Random, customer_id: int, update_times: list) -> dict:
    return {
        "customer_id": customer_id,
        "first_name": rng.choice(_FIRST_NAMES),
        "last_name": rng.choice(_LAST_NAMES),
        "email": rng.choice(_EMAILS),
        "phone": rng.choice(_PHONES),
        "country": rng.choice(_COUNTRIES),
        "customer_segment": rng.choice(_SEGMENTS),
        "lifetime_value": rng.choice(_AMOUNTS),
        "created_at": rng.choice([None, *_CHANGE_TIMES]),
        "updated_at": rng.choice(update_times),
    }


def _random_timestamped_rows(
    rng: Random, timestamp_column: str, num_rows: int
) -> list[dict]:
    rows = []
    for key, run_start in rng.sample(
        [(key, run_start) for key in _IDS for run_start in _RUN_STARTS], num_rows
    ):
        row = _random_source_row(rng, key, _CHANGE_TIMES[:4] + _CHANGE_TIMES[5:]) | {
            timestamp_column: run_start
        }
        is_blank = rng.random() < 0.4
        rows.append(
            {
                name: row[name]
                for name in ("customer_id", "updated_at", timestamp_column)
            }
            if is_blank
            else row
        )
    return rows


def _random_run_records(rng: Random) -> list[dict]:
    def make_run_record(job_name: str, run_id: str, status: str) -> dict:
        return dict(
            job_name=job_name,
            run_id=run_id,
            last_run_timestamp=run_id,
            status=status,
            records_processed=1,
        )

    statuses = [rng.choice(["SUCCESS", "FAILED"]) for _ in range(7)] + [
        "SUCCESS",
        "success",
        "FAILED",
    ]
    malformed_run_ids = [
        "2024-11-31-02:00:00",
        "2024-12-01 02:00:00",
        "2024-12-02-24:00:00",
        "2024-12-03-02:00:00\n",
        "x",
    ]
    return [
        *(
            make_run_record("customers_cdc", run_id_at(run_start), status)
            for run_start, status in zip(_RUN_STARTS[2:], statuses)
        ),
        *(
            make_run_record("customers_cdc", run_id, "SUCCESS")
            for run_id in malformed_run_ids
        ),
        make_run_record("Customers_cdc", run_id_at(_RUN_STARTS[0]), "SUCCESS"),
        make_run_record("never_worked", run_id_at(_RUN_STARTS[1]), "FAILED"),
    ]


def _random_raw_row(rng: Random) -> dict:
    year, month = rng.choice(_DELIVERY_PARTITIONS)
    birth_year, birth_month, birth_day = rng.choice(_BIRTH_DATES)
    return {
        "col0": _random_skewed_key(rng, _IDS[3:] + [500, 501, 502]),
        "col1": rng.choice([None, "B", "a"]),
        "col4": rng.choice([None, 1]),
        "col8": rng.choice(_FIRST_NAMES),
        "col9": rng.choice(_LAST_NAMES),
        "col10": rng.choice([None, "Y", "n"]),
        "col11": birth_day,
        "col12": birth_month,
        "col13": birth_year,
        "col14": rng.choice(_COUNTRIES),
        "col15": rng.choice([None, "login"]),
        "col16": rng.choice(_EMAILS),
        "col17": rng.choice([None, HIGHEST_ID, -1]),
        "year": year,
        "month": month,
    }


def _random_file_line(rng: Random, line_id: int) -> dict:
    row = _random_raw_row(rng)
    if rng.random() < 0.4:
        row["col2"] = rng.choice(
            ["+1", " 1", "1\n", "1.0", "-", "-0", "0" * 30 + "7", "٣", 2**63, LOWEST_ID]
        )
    line = "|".join(
        "" if row.get(f"col{index}") is None else str(row[f"col{index}"])
        for index in range(18)
    )
    malformed_lines = [
        None,
        "",
        line + "|",
        line[:20],
        f'"{line}"',
        line.replace("|", "\\|", 1),
        "|" * 17,
    ]
    return {
        "line_id": line_id,
        "line": rng.choice([line] * 14 + malformed_lines),
        "year": row["year"],
        "month": row["month"],
    }


def _random_product(rng: Random, item_id: int) -> dict:
    return {
        "i_item_sk": item_id,
        "i_category": rng.choice(_CATEGORIES),
        "i_product_name": rng.choice(
            [None, "", "red kite", "Red pan ", "½ pan, 2-pack", "ノート"]
        ),
        "i_current_price": rng.choice(_AMOUNTS),
        "i_wholesale_cost": rng.choice(_AMOUNTS),
        "is_active": rng.choice([None, False, True, True, True]),
    }


def _random_order_line(rng: Random) -> dict:
    return {
        "ss_customer_sk": _random_skewed_key(rng, _IDS),
        "ss_item_sk": _random_skewed_key(
            rng, rng.choice([_IDS[:6], _IDS[:30], _IDS[-3:]])
        ),
        "ss_ticket_number": _random_skewed_key(rng, _IDS),
        "ss_sold_date_sk": rng.choice(
            _EDGE_CASE_SALE_DAYS if rng.random() < 0.1 else _SALE_DAYS
        ),
        "ss_quantity": rng.choice([None, 0, 1, 1, 2, -1, 2**31 - 1]),
        "ss_sales_price": rng.choice(_AMOUNTS),
        "ss_net_paid": rng.choice(_AMOUNTS),
        "ss_discount_pct": rng.choice(_DISCOUNTS),
        "is_profitable": rng.choice([None, True, False]),
        "has_missing_customer": rng.choice([None, True, False, False]),
        "processed_at": rng.choice(
            [*_RUN_STARTS, datetime(2024, 12, 1), datetime(2024, 12, 31)]
        ),
    }


def _random_single_line_orders(rng: Random) -> list[dict]:
    """Generate one order line per customer and item so that their totals include ties and nulls."""
    return [
        _random_order_line(rng) | {"ss_customer_sk": key, "ss_item_sk": key}
        for key in range(500, 540)
    ]

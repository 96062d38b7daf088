"""Test each report and audit against hand-calculated results for a small synthetic retail dataset.

Customer 1 buys a toy on the first of October, November and December 2024. Customer 2 buys two books and a toy in
October, and returns three books in December; that return is loaded four days late. Customer 3 never buys, customer 4
has no profile, and one anonymous order line references an item missing from the products table.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.tables import make_customer, make_order_line, write_tables
from tillhouse.registry import discover_queries

OCT, NOV, DEC, DEC_2, YEAR_END = (
    date(2024, *month_day)
    for month_day in ((10, 1), (11, 1), (12, 1), (12, 2), (12, 31))
)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
RUN_1 = datetime(2024, 9, 2)
RUN_2 = datetime(2024, 11, 2)
UPGRADED = datetime(2024, 11, 1, 23)


def make_sale(
    customer_key, item_key, paid, day, ticket, units=1, days_late=0, **overrides
):
    processed_at = datetime.fromisoformat(day.isoformat()) + timedelta(
        days=1 + days_late
    )
    return make_order_line(customer_key, item_key, paid, day.isoformat(), ticket) | {
        "ss_quantity": units,
        "processed_at": processed_at,
        **overrides,
    }


def make_product(key, category, price, cost, margin):
    amounts = {
        "i_current_price": Decimal(price),
        "i_wholesale_cost": Decimal(cost),
        "i_margin": Decimal(margin),
    }
    return {
        "i_item_sk": key,
        "i_category": category,
        "i_product_name": f"item {key}",
        "is_active": True,
        **amounts,
    }


def make_raw_customer(key, month, email=None):
    birth_fields = {"col11": "1", "col12": "6", "col13": "1990", "col14": "NORTH"}
    return {
        "col0": key,
        "col8": "Ann",
        "col9": "Lee",
        "col16": email,
        **birth_fields,
        "year": "2024",
        "month": month,
    }


BASIC_CUSTOMER = make_customer(1, "2024-09-01", customer_segment="basic")
PREMIUM_CUSTOMER = make_customer(
    1,
    UPGRADED.isoformat(),
    customer_segment="premium",
    first_name="Anna",
    phone="+999 1",
)
SECOND_CUSTOMER = make_customer(
    2, "2024-09-01", customer_segment="trade", first_name=" ann", phone="999-1"
)
EXAMPLE_TABLES = {
    "products": [
        make_product(1, "Toys", 10, 6, 4),
        make_product(2, "Books", 20, 25, 0),
        make_product(3, "Toys", 5, 1, 4),
    ],
    "order_lines": [
        *(
            make_sale(1, 1, "10", day, ticket)
            for ticket, day in enumerate([OCT, NOV, DEC])
        ),
        make_sale(2, 2, "100", OCT, 3, units=2, ss_discount_pct=Decimal(10)),
        make_sale(2, 1, "10", OCT, 3),
        make_sale(2, 2, "-60", DEC_2, 4, units=-3, days_late=4, is_profitable=False),
        make_sale(4, 1, "15", NOV, 5),
        make_sale(None, 99, "5", NOV, 6),
    ],
    "raw_customers": [
        *(make_raw_customer(key, "1", f"{key}@mail.example") for key in (1, 2, 3)),
        *(
            make_raw_customer(1, "2", "1@mail.example"),
            make_raw_customer(3, "2"),
            make_raw_customer(None, "2"),
        ),
        make_raw_customer(None, "13"),
    ],
    "source_customers": [PREMIUM_CUSTOMER, SECOND_CUSTOMER],
    "lake_customers": [
        row | {"processed_at": RUN_1} for row in (BASIC_CUSTOMER, SECOND_CUSTOMER)
    ],
    "customer_extracts": [
        *(row | {"extracted_at": RUN_1} for row in (BASIC_CUSTOMER, SECOND_CUSTOMER)),
        *(row | {"extracted_at": RUN_2} for row in (PREMIUM_CUSTOMER, SECOND_CUSTOMER)),
    ],
}

# Maps each query to the columns to compare and all expected rows. With four buyers, each quintile score is a rank from
# 1 to 4: customer 1 scores (2, 3, 3), customer 2 (1, 4, 4), customer 4 (4, 2, 2) and the anonymous buyer (3, 1, 1).
EXPECTED_RESULTS = {
    "cohort_retention": (
        "cohort_month months_since cohort_size retention cumulative_revenue",
        [
            (OCT, 0, 2, 1, 120),
            (OCT, 1, 2, 0.5, 130),
            (OCT, 2, 2, 1, 80),
            (NOV, 0, 1, 1, 15),
        ],
    ),
    "repeat_purchase_curves": (
        "i_category wait_days at_risk repeaters censored repeat_probability",
        [
            ("Toys", 31, 3, 1, 0, 1 / 3),
            ("Toys", 60, 2, 0, 1, 1 / 3),
            ("Toys", 91, 1, 0, 1, 1 / 3),
        ]
        + [("Books", 91, 1, 0, 1, 0)],
    ),
    "customer_ticket_stats": (
        "ss_customer_sk tickets avg_ticket_lines max_ticket_value median_gap_days",
        [(1, 3, 1, 10, 30.5), (2, 2, 1.5, 110, 62), (4, 1, 1, 15, None)],
    ),
    "customer_rolling_spend": (
        "ss_customer_sk spend_90d days_since_previous",
        [
            (1, 10, None),
            (1, 20, 31),
            (1, 30, 30),
            (2, 110, None),
            (2, 50, 62),
            (4, 15, None),
        ],
    ),
    "revenue_by_segment_at_sale": (
        "sale_month customer_segment revenue",
        [(OCT, "basic", 10), (OCT, "trade", 110), (NOV, "premium", 10), (NOV, None, 20)]
        + [(DEC, "premium", 10), (DEC, "trade", -60)],
    ),
    "rfm_segment_summary": (
        "rfm_segment customers segment_spend",
        [("potential_loyalists", 2, 80), (None, 1, 0)],
    ),
    "rfm_segment_migration": (
        "quarter_end from_segment to_segment customers",
        [(YEAR_END, None, "potential_loyalists", 3)],
    ),
    "segment_category_mix": (
        "i_category buyers segment_share mix_index",
        [("Toys", 3, 55 / 95, 1), ("Books", 1, 40 / 95, 1)],
    ),
    "household_rfm_scores": (
        "cluster_id buying_accounts total_spend rfm_score",
        [(1, 2, 80, 6), (4, 1, 15, 3)],
    ),
    "country_age_spend": (
        "c_birth_country age_band customers buyers total_spend",
        [
            (country, band, 3, 2, 80)
            for country in ("North", None)
            for band in (30, None)
        ],
    ),
    "replenishment_reminders": (
        "ss_customer_sk ss_item_sk interval_days due_date",
        [(1, 1, 31, date(2025, 1, 1))],
    ),
    "category_revenue_rollup": (
        "i_category sale_month tickets revenue",
        [
            (None, None, 7, 100),
            ("Toys", 10, 2, 20),
            ("Toys", 11, 2, 25),
            ("Toys", 12, 1, 10),
            (None, 11, 1, 5),
        ]
        + [("Books", 10, 1, 100), ("Books", 12, 1, -60)]
        + [("Toys", None, 5, 55), ("Books", None, 2, 40), (None, None, 1, 5)] * 2,
    ),
    "category_monthly_trend": (
        "i_category revenue avg_revenue_3m",
        [
            ("Toys", 20, 20),
            ("Toys", 25, 22.5),
            ("Toys", 10, 55 / 3),
            (None, 0, 0),
            (None, 5, 2.5),
            (None, 0, 5 / 3),
        ]
        + [("Books", 100, 100), ("Books", 0, 50), ("Books", -60, 40 / 3)],
    ),
    "discount_band_profit": (
        "i_category discount_band unprofitable_lines avg_quantity gross_profit",
        [
            ("Toys", "unknown", 0, 1, 25),
            ("Books", "low", 0, 2, 50),
            ("Books", "unknown", 1, -3, 15),
        ]
        + [(None, "unknown", 0, 1, 0)],
    ),
    "monthly_category_top_products": (
        "sale_month ss_item_sk previous_rank",
        [
            (OCT, 1, None),
            (NOV, 1, 1),
            (DEC, 1, 1),
            (OCT, 2, None),
            (DEC, 2, None),
            (NOV, 99, None),
        ],
    ),
    "product_abc_classes": (
        "ss_item_sk cumulative_share abc_class",
        [(1, 0.55, "A"), (2, 0.95, "A"), (99, 1, "C")],
    ),
    "dormant_products": (
        "i_item_sk last_sale_date units_sold",
        [(2, OCT, 2), (3, None, 0)],
    ),
    "curated_revenue_reconciliation": (
        "line_revenue product_revenue customer_360_revenue anonymous_revenue unknown_customer_revenue repeated_revenue",
        [(100, 100, 110, 5, 15, 30)],
    ),
    "join_key_audit": (
        "problem key_value revenue",
        [("unknown_customer", 4, 15), ("unknown_item", 99, 5)]
        + [("repeated_customer", 1, 30), ("repeated_customer", 3, 0)],
    ),
    "late_order_restatements": (
        "sale_date days_late revenue_before revenue_after",
        [(DEC_2, 4, 0, -60)],
    ),
    "order_line_quarantine": ("ss_ticket_number reasons", [(6, "unknown_item")]),
    "product_margin_audit": (
        "i_item_sk total_profit findings",
        [(2, 65, "cost_above_price,stale_margin")],
    ),
    "profile_source_mismatches": (
        "customer_id field_name source_value profile_value",
        [(1, "first_name", "Anna", "Ann")],
    ),
    "unmatched_returns": (
        "ss_customer_sk sale_date refunded bought_to_date returned_to_date",
        [(2, DEC_2, 60, 2, 3)],
    ),
    "delivery_change_audit": (
        "delivery_month row_count keyless_rows new_customers changed_customers resent_customers",
        [(JANUARY, 3, 0, 3, 0, 0), (FEBRUARY, 3, 1, 0, 1, 1), (None, 1, 1, 0, 0, 0)],
    ),
    "ingest_run_audit": (
        "extracted_at new_customers updated_customers reread_customers max_lag_seconds",
        [(RUN_1, 2, 0, 0, 86_400), (RUN_2, 0, 1, 1, 62 * 86_400)],
    ),
    "source_lake_reconciliation": (
        "month matching_rows only_in_source only_in_lake",
        [("9", 1, 0, 1), ("11", 0, 1, 0)],
    ),
}


def normalise_rows(rows) -> list[list[str]]:
    def format_value(value) -> str:
        return (
            f"{value:.9f}" if isinstance(value, int | float | Decimal) else repr(value)
        )

    return sorted(list(map(format_value, row)) for row in rows)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def results(spark, shop_dir):
    def run_query(name):
        return (
            discover_queries()[name](spark, shop_dir)
            .select(EXPECTED_RESULTS[name][0].split())
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert normalise_rows(results[name].result()) == normalise_rows(
        EXPECTED_RESULTS[name][1]
    )


def test_column_profile_reports_counts_and_top_value(spark, shop_dir):
    profile_df = discover_queries()["raw_customer_column_profile"](spark, shop_dir)
    row = profile_df.filter("month = '2' AND column_name = 'col16'").first()
    assert (row.row_count, row.null_count, row.distinct_count, row.top_value) == (
        3,
        2,
        1,
        "1@mail.example",
    )


def test_winback_audience_keeps_highest_spender_per_email(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            make_order_line(key, paid=str(key), day=f"2024-0{6 - key}-01")
            for key in range(1, 6)
        ],
        raw_customers=[
            make_raw_customer(key, "1", "family@mail.example") for key in range(1, 6)
        ],
    )
    (row,) = discover_queries()["winback_audience"](spark, data_dir).collect()
    assert (row.c_customer_sk, row.total_spend, row.accounts) == (5, 5, 2)

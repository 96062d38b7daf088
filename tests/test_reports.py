"""Test reports and audits on inputs with known expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.comparison import collect_job_metrics
from tests.tables import create_df, make_order_line
from tillhouse.defaults import AS_OF
from tillhouse.functions.dates import to_date_key
from tillhouse.plans.audit.loads import detect_load_anomalies
from tillhouse.plans.reports.assortment import compute_return_rates
from tillhouse.plans.reports.audiences import replenishment_reminders
from tillhouse.plans.reports.growth import (
    compute_price_volume_mix,
    build_revenue_bridge,
)
from tillhouse.plans.reports.queries import category_price_volume_mix
from tillhouse.schemas import ORDER_LINES, PRODUCTS
from tillhouse.sources import sizing
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table


def test_detects_missing_low_and_high_volume_loads(spark):
    sizes = [10, 10, 10, 0, 4, 21, 20, 5, 0, 0]
    sundays = [
        datetime(2024, 1, 7) + timedelta(weeks=week) for week in range(len(sizes))
    ]
    rows = [
        make_order_line(1) | {"processed_at": load_ts}
        for load_ts, size in zip(sundays, sizes)
        for _ in range(size)
    ]
    result = detect_load_anomalies(
        create_df(spark, ORDER_LINES, rows), sundays[-1].date()
    )
    verdicts = dict(result.select("load_date", "verdict").collect())
    expected = [
        "unknown",
        "normal",
        "normal",
        "missing",
        "low",
        "high",
        "normal",
        "normal",
        "missing",
        "missing",
    ]
    assert [verdicts.pop(load_ts.date()) for load_ts in sundays] == expected
    assert set(verdicts.values()) == {"unknown"} and len(verdicts) == 6 * (
        len(sizes) - 1
    )


def test_flags_only_return_rate_outliers_within_category(spark):
    def make_item_lines(key, sold, returned):
        return [make_order_line(1, key)] * sold + [
            make_order_line(1, key, "-1") | {"ss_quantity": -1}
        ] * returned

    lines = create_df(
        spark,
        ORDER_LINES,
        make_item_lines(1, 500, 5)
        + make_item_lines(2, 10, 10)
        + make_item_lines(3, 0, 1),
    )
    rates = compute_return_rates(lines, create_df(spark, PRODUCTS, []))
    assert [
        (row.ss_item_sk, row.refunded) for row in rates.filter("stands_out").collect()
    ] == [(2, 10)]


def test_revenue_bridge_reconciles_consecutive_quarters(spark, small_dir):
    bridge = build_revenue_bridge(read_table(spark, small_dir, "order_lines"), AS_OF)
    quarters = (
        bridge.groupBy("quarter")
        .sum("revenue_before", "revenue")
        .orderBy("quarter")
        .collect()
    )
    assert quarters[-1].quarter == date(2024, 10, 1)
    assert [before for _, before, _ in quarters] == [0] + [
        revenue for _, _, revenue in quarters[:-1]
    ]


def test_price_volume_mix_isolates_each_effect(spark):
    def make_sale(item, day, units, paid):
        return make_order_line(1, item, paid, day) | {"ss_quantity": units}

    old, new = "2023-12-31", "2024-01-01"
    by_category = {
        "volume": [make_sale(1, old, 10, "100"), make_sale(1, new, 15, "150")],
        "price": [make_sale(2, old, 10, "100"), make_sale(2, new, 10, "120")],
        "mix": [
            make_sale(3, old, 9, "9"),
            make_sale(4, old, 1, "5"),
            make_sale(3, new, 1, "1"),
            make_sale(4, new, 9, "45"),
        ],
        "range": [
            make_sale(5, old, 1, "7"),
            make_sale(6, new, None, "10"),
            make_sale(6, "2025-01-01", 1, "99"),
        ],
    }
    products = {
        (row["ss_item_sk"], name) for name, rows in by_category.items() for row in rows
    }
    effects = compute_price_volume_mix(
        create_df(
            spark, ORDER_LINES, [row for rows in by_category.values() for row in rows]
        ),
        create_df(
            spark,
            PRODUCTS,
            [{"i_item_sk": key, "i_category": name} for key, name in products],
        ),
        2024,
    )
    assert {
        row.i_category: pytest.approx(row[3:], abs=1e-9) for row in effects.collect()
    } == {
        "volume": (50, 0, 0, 0),
        "mix": (0, 32, 0, 0),
        "price": (0, 0, 20, 0),
        "range": (0, 0, 0, 3),
    }


def test_price_volume_mix_effects_sum_to_revenue_change_on_edge_cases(
    spark, awkward_dir
):
    categories = category_price_volume_mix(spark, awkward_dir).collect()
    assert len(categories) > 3
    for _, before, after, *effects in categories:
        tolerance = max(map(abs, effects)) * 1e-12 + 1e-9
        assert sum(effects) == pytest.approx(float(after - before), abs=tolerance)


def test_reminder_partition_count_scales_with_input_size(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000, raising=False)
    date_expr = f"int({to_date_key(AS_OF)} - 10 * (1 + id % 3)) AS ss_sold_date_sk"
    lines = spark.range(30_000).selectExpr(
        "id div 6 AS ss_customer_sk", "1L AS ss_item_sk", "1 AS ss_quantity", date_expr
    )
    lines, actual = materialize(lines), []
    products = materialize(
        create_df(spark, PRODUCTS, [{"i_item_sk": 1, "is_active": True}])
    )
    metrics = collect_job_metrics(
        spark,
        lambda: actual.extend(
            replenishment_reminders(lines, products, AS_OF).collect()
        ),
    )
    assert [(row.purchase_days, row.interval_days, row.due_date) for row in actual] == [
        (3, 10, AS_OF)
    ] * 5000
    assert metrics.most_rows_shuffled_to_a_task < 1500

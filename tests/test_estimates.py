"""Tests that estimates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import inf

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tests.comparison import assert_same_rows, run_sql
from tests.tables import create_df, make_order_line
from tillhouse.plans.curate.rfm import SEGMENTS
from tillhouse.plans.estimates import queries
from tillhouse.plans.estimates.hot_keys import hot_keys
from tillhouse.plans.estimates.quantiles import PERCENTILES, estimate_rfm_scores
from tillhouse.plans.reports.audiences import assign_holdout_group
from tillhouse.plans.reports.queries import campaign_holdout_sample
from tillhouse.schemas import ORDER_LINES
from tillhouse.sqlspec import load_statement, with_dependencies


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


def run_exact_query(query, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(with_dependencies(query), data_dir).to_pylist()
    ]


def test_approx_product_customers_within_tolerance(spark, data_dir):
    query = "SELECT ss_item_sk, count(ss_ticket_number), count(DISTINCT ss_customer_sk) FROM order_lines GROUP BY 1"
    expected = run_exact_query(query, data_dir)
    actual = {
        row[:2]: row[2]
        for row in queries.approx_product_customers(spark, data_dir).collect()
    }
    errors = [
        (abs(actual[item, sales] - buyers), buyers) for item, sales, buyers in expected
    ]
    assert len(actual) == len(expected)
    assert all(error <= max(0.15 * buyers, min(buyers, 3)) for error, buyers in errors)
    assert sum(
        error <= max(0.05 * buyers, 1) for error, buyers in errors
    ) >= 0.95 * len(errors)


def test_approx_active_customers_within_tolerance(spark, data_dir):
    query = """-- uses: dated_lines
        WITH bought AS (
            SELECT i_category, sale_month, ss_customer_sk, count(*) AS lines
            FROM dated_lines WHERE ss_customer_sk IS NOT NULL GROUP BY ALL)
        SELECT *, (SELECT count(DISTINCT ss_customer_sk) FROM bought b
                   WHERE b.i_category IS NOT DISTINCT FROM m.i_category
                     AND date_diff('month', b.sale_month, m.sale_month) BETWEEN 0 AND 11)
        FROM (SELECT i_category, sale_month, sum(lines), count(*) FROM bought GROUP BY ALL) m"""
    expected = {row[:3]: row[3:] for row in run_exact_query(query, data_dir)}
    actual = {
        row[:3]: row[3:]
        for row in queries.approx_active_customers(spark, data_dir).collect()
    }
    assert actual == {
        key: pytest.approx(buyers, rel=0.06, abs=2) for key, buyers in expected.items()
    }


def test_approx_spend_percentiles_within_rank_tolerance(spark, data_dir):
    query = """-- uses: enrich_order_lines
        SELECT i_category, list_sort(list(ss_net_paid)) FROM enrich_order_lines
        WHERE ss_net_paid IS NOT NULL GROUP BY 1"""
    amounts_by_category = dict(run_exact_query(query, data_dir))
    for row in queries.approx_category_spend_quantiles(spark, data_dir).collect():
        amounts = amounts_by_category.pop(row.i_category)
        assert row.line_count == len(amounts) and list(row[2:]) == sorted(row[2:])
        tolerance = 0.002 * len(amounts) + 1
        for percentile, estimate in zip(PERCENTILES, row[2:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(amounts)
                <= max_rank + tolerance
            )
    assert not amounts_by_category


def test_approx_rfm_scores_within_rank_tolerance(spark, data_dir):
    scores_df = queries.approx_rfm_scores(spark, data_dir)
    expected = run_sql(load_statement("rfm_scores"), data_dir)
    assert_same_rows(scores_df.select(scores_df.columns[:4]), expected.select(range(4)))
    rows = scores_df.collect()
    tolerance = int(0.01 * len(rows) + 1)
    sort_keys = {
        "f_score": lambda row: row.total_orders,
        "m_score": lambda row: -inf if row.total_spend is None else row.total_spend,
        "r_score": lambda row: (
            inf if row.last_purchase_date_sk is None else -row.last_purchase_date_sk
        ),
    }
    for score_col, sort_key in sort_keys.items():
        values = sorted(map(sort_key, rows))
        exact_scores = sorted(expected[score_col].to_pylist())
        score_by_value = dict(sorted({(sort_key(row), row[score_col]) for row in rows}))
        assert all(score_by_value[sort_key(row)] == row[score_col] for row in rows)
        assert list(score_by_value.values()) == sorted(score_by_value.values())
        for value, score in score_by_value.items():
            start = bisect_left(values, value)
            end = bisect_right(values, value)
            assert score in exact_scores[max(start - tolerance, 0) : end + tolerance]
    assert all(
        SEGMENTS[row.rfm_segment]
        <= row.rfm_score
        == row.r_score + row.f_score + row.m_score
        for row in rows
    )


@pytest.mark.parametrize("size", [1, 2, 3])
def test_fewer_than_five_buyers_use_the_lowest_scores(spark, size):
    lines_df = create_df(
        spark,
        ORDER_LINES,
        [make_order_line(buyer, paid=str(buyer)) for buyer in range(1, size + 1)],
    )
    assert all(
        row.m_score == row.ss_customer_sk
        for row in estimate_rfm_scores(lines_df).collect()
    )


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    ((total,),) = run_exact_query("SELECT count(*) FROM order_lines", data_dir)
    query = """SELECT name, key, count(*) FROM order_lines
        UNPIVOT (key FOR name IN (ss_customer_sk, ss_item_sk)) GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in run_exact_query(query, data_dir)}
    actual = queries.approx_hot_keys(spark, data_dir).collect()
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    }
    for row in actual:
        assert row.total_lines == total and exact_counts[row[:2]] >= 0.005 * total
        assert abs(row.line_count_est - exact_counts.pop(row[:2])) <= 0.005 * total


def test_hot_key_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(500_000).selectExpr(key_expr)
    (hot_key,) = hot_keys(df, ["key"]).collect()
    assert hot_key.key_value == -1 and abs(hot_key.line_count_est - 5000) <= 500


def test_holdout_samples_ten_percent_of_each_segment(spark, data_dir):
    sample_df = campaign_holdout_sample(spark, data_dir)
    query = "-- uses: rfm_scores\nSELECT ss_customer_sk, rfm_segment FROM rfm_scores WHERE ss_customer_sk IS NOT NULL"
    assert_same_rows(
        sample_df.dropna(subset="in_holdout").drop("in_holdout"),
        run_sql(with_dependencies(query), data_dir),
    )
    for _, segment_size, holdout_size in (
        sample_df.groupBy("rfm_segment")
        .agg(F.count("*"), count_if("in_holdout"))
        .collect()
    ):
        assert abs(holdout_size - segment_size / 10) < 1


def test_holdout_assignment_depends_only_on_seed(spark):
    buyers_df = spark.range(5000).selectExpr(
        "id AS ss_customer_sk", "'lost' AS rfm_segment"
    )

    def collect_holdout_keys(df, seed):
        return {
            row.ss_customer_sk
            for row in assign_holdout_group(df, seed).filter("in_holdout").collect()
        }

    baseline_keys = collect_holdout_keys(buyers_df, seed=1)
    assert baseline_keys == collect_holdout_keys(buyers_df.repartition(3), seed=1)
    assert len(baseline_keys & collect_holdout_keys(buyers_df, seed=2)) < 100
    assert 200 < sum(key < 2500 for key in baseline_keys) < 300

"""Test that models beat their baselines on held-out data, avoid data leakage, and handle edge cases."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows, run_sql, collect_job_metrics
from tests.tables import create_df, make_order_line
from tillhouse.defaults import AS_OF, MODEL_CUTOFF
from tillhouse.functions.dates import to_date_key
from tillhouse.plans.models import category_fill, churn, demand, queries, spend
from tillhouse.plans.models.clusters import cluster_buyers
from tillhouse.plans.models.recommendations import SHARED_TASTE, Recommender, count_hits
from tillhouse.schemas import ORDER_LINES, PRODUCTS
from tillhouse.sources import sizing
from tillhouse.sources.tables import read_sales, read_table
from tillhouse.sqlspec import load_statement


@pytest.mark.parametrize(
    "query, facts, guess, highest",
    [
        (queries.churn_scores, "buyers_at_cutoff", "churn_probability", 1),
        (queries.customer_spend_forecast, "buyers_at_cutoff", "predicted_spend", 1e30),
        (
            queries.category_demand_forecast,
            "units_after_cutoff",
            "predicted_units",
            1e30,
        ),
        (queries.customer_behaviour_clusters, "buyer_behaviour", "cluster_id", 4),
    ],
)
def test_actuals_match_sql_and_predictions_are_in_range_on_edge_cases(
    spark, awkward_dir, query, facts, guess, highest
):
    result = query(spark, awkward_dir).toArrow()
    actuals = result.drop_columns(guess)
    assert_same_rows(
        actuals,
        run_sql(load_statement(facts), awkward_dir).select(actuals.column_names),
    )
    assert all(0 <= value <= highest for value in result[guess].to_pylist())


@pytest.mark.parametrize(
    "predict",
    [
        lambda lines, _: churn.score_churn(lines, MODEL_CUTOFF).drop("churned"),
        lambda lines, _: spend.forecast_spend(lines, MODEL_CUTOFF).drop("actual_spend"),
        lambda lines, products: demand.forecast_demand(
            lines, products, MODEL_CUTOFF
        ).drop("actual_units"),
        lambda lines, products: Recommender.learn(
            lines, products, MODEL_CUTOFF
        ).offers(),
    ],
    ids=["churn", "spend", "demand", "offers"],
)
def test_predictions_ignore_lines_on_or_after_cutoff(spark, small_dir, predict):
    lines, products = read_sales(spark, small_dir)
    training_lines = lines.where(col("ss_sold_date_sk") < to_date_key(MODEL_CUTOFF))
    assert_same_rows(predict(lines, products), predict(training_lines, products))


@pytest.mark.parametrize("day, probability", [("2024-10-01", 0.5), ("2023-01-01", 1.0)])
def test_churn_handles_empty_or_single_class_training_data(spark, day, probability):
    lines = create_df(
        spark, ORDER_LINES, [make_order_line(1, day=day), make_order_line(2, day=day)]
    )
    assert [
        row.churn_probability
        for row in churn.score_churn(lines, MODEL_CUTOFF).collect()
    ] == [probability] * 2


def test_churn_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scores = queries.churn_scores(spark, medium_dir)
    pdf = scores.toPandas()
    churned, retained = (
        pdf.churn_probability[pdf.churned == label].to_numpy()
        for label in (True, False)
    )
    auc = (churned[:, None] > retained).mean()
    assert auc >= 0.78 and churn.area_under_roc(scores) == pytest.approx(auc, abs=0.005)
    assert abs(pdf.churn_probability.mean() - pdf.churned.mean()) < 0.1


def test_spend_forecast_beats_previous_period_baseline(spark, medium_dir):
    forecast = queries.customer_spend_forecast(spark, medium_dir)
    errors = spend.compute_mean_absolute_errors(forecast)
    predicted, actual = forecast.agg(
        F.sum("predicted_spend"), F.sum("actual_spend").cast("double")
    ).first()
    assert errors["model"] < errors["baseline"] and predicted == pytest.approx(
        actual, rel=0.35
    )


@pytest.mark.parametrize(
    "cutoff", [MODEL_CUTOFF, date(2024, 12, 1)], ids=["autumn", "december"]
)
def test_demand_forecast_beats_recent_mean_baseline(spark, large_dir, cutoff):
    errors = demand.compute_absolute_errors(
        demand.forecast_demand(*read_sales(spark, large_dir), cutoff)
    )
    assert errors["model"] < 0.8 * errors["baseline"]


def test_clusters_have_lower_inertia_than_spend_quintiles(spark, medium_dir):
    buyers = queries.customer_behaviour_clusters(spark, medium_dir).toPandas()
    buyers = buyers.sort_values(["total_spend", "ss_customer_sk"])
    total_spend = buyers.total_spend.astype(float).clip(lower=0)
    features = np.column_stack(
        [buyers.recency_days, np.log1p(buyers.total_orders), np.log1p(total_spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    cluster_ids = buyers.cluster_id.to_numpy()
    quintiles = np.arange(len(features)) * 5 // len(features)
    assert set(cluster_ids) == set(range(5))
    assert (squared_distances(cluster_ids).argmin(axis=1) == cluster_ids).mean() >= 0.95
    inertias = [
        squared_distances(labels)[np.arange(len(features)), labels].sum()
        for labels in (cluster_ids, quintiles)
    ]
    assert inertias[0] <= inertias[1]


def test_identical_buyers_share_a_cluster(spark):
    lines = create_df(
        spark, ORDER_LINES, [make_order_line(buyer, paid="0.10") for buyer in range(7)]
    )
    assert {row.cluster_id for row in cluster_buyers(lines, AS_OF).collect()} == {0}


def test_fewer_buyers_than_clusters_yields_singleton_clusters(spark):
    lines = create_df(
        spark,
        ORDER_LINES,
        [make_order_line(0, paid="1", day="2024-06-01"), make_order_line(1, paid="9")],
    )
    assert dict(
        cluster_buyers(lines, AS_OF).select("ss_customer_sk", "cluster_id").collect()
    ) == {0: 0, 1: 1}


def test_recommendations_get_more_hits_than_best_sellers(spark, medium_dir):
    lines, products = read_sales(spark, medium_dir)
    model = Recommender.learn(lines, products, MODEL_CUTOFF)
    assert count_hits(model.offers(), lines, MODEL_CUTOFF) > count_hits(
        model.best_sellers(), lines, MODEL_CUTOFF
    )


def test_recommendation_partition_count_scales_with_candidates(
    spark, medium_dir, configure, monkeypatch
):
    model = Recommender.learn(*read_sales(spark, medium_dir), MODEL_CUTOFF)
    actual = []
    expected = model.best_sellers().collect()
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2000, raising=False)
    metrics = collect_job_metrics(
        spark, lambda: actual.extend(model.best_sellers().collect())
    )
    assert sorted(actual) == sorted(expected)
    assert metrics.most_rows_shuffled_to_a_task < 2 * 2000


def test_recommendations_match_brute_force_top_k(spark, awkward_dir, as_if_large):
    item_category, active_items, items_by_buyer = {}, set(), defaultdict(set)
    for row in run_sql(load_statement("dated_lines"), awkward_dir).to_pylist():
        if row["ss_customer_sk"] is not None and row["sale_date"] < MODEL_CUTOFF:
            items_by_buyer[row["ss_customer_sk"]].add(row["ss_item_sk"])
            item_category[row["ss_item_sk"]] = (
                row["i_category"] and row["i_category"].strip().lower()
            )
            active_items |= {row["ss_item_sk"]} if row["is_active"] else set()
    popularity = Counter(
        item for items in items_by_buyer.values() for item in items & active_items
    )
    category_totals = Counter(item_category[item] for item in popularity.elements())

    expected = []
    for buyer, items in items_by_buyer.items():
        affinity = Counter(item_category[item] for item in items)
        weights = {
            cat: affinity[cat] / category_totals[cat]
            + SHARED_TASTE / popularity.total()
            for cat in category_totals
        }
        top_k = sorted(
            (-weights[item_category[item]] * popularity[item], item)
            for item in active_items - items
        )[:10]
        expected += [
            (buyer, rank, item, -score) for rank, (score, item) in enumerate(top_k, 1)
        ]
    assert sorted(
        map(tuple, queries.product_recommendations(spark, awkward_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    "folder, least_accuracy", [("medium_dir", 0.6), ("large_dir", 0.8)]
)
def test_category_predictions_meet_accuracy_threshold(
    spark, request, folder, least_accuracy
):
    predictions = queries.product_category_fill(spark, request.getfixturevalue(folder))
    assert category_fill.compute_accuracy(predictions) >= least_accuracy


@pytest.mark.parametrize("other_category", [None, "toys", "Unheard of"])
def test_category_prediction_has_no_label_leakage(spark, awkward_dir, other_category):
    products = read_table(spark, awkward_dir, "products")
    is_target = (
        col("i_item_sk") == products.where("i_category = 'Küche'").first().i_item_sk
    )
    relabelled = products.withColumn(
        "i_category", when(is_target, other_category).otherwise(col("i_category"))
    )
    before, after = (
        category_fill.predict_categories(df).drop("known_category")
        for df in (products, relabelled)
    )
    assert_same_rows(after.where(is_target), before.where(is_target))
    assert (
        after.where(
            "predicted_category IS NOT NULL AND confidence BETWEEN 0 AND 1"
        ).count()
        == products.count()
    )


def test_sole_categorised_product_gets_no_prediction(spark):
    products = create_df(
        spark,
        PRODUCTS,
        [{"i_item_sk": 1, "i_category": " Toys"}, {"i_item_sk": 2, "i_category": " "}],
    )
    predictions = category_fill.predict_categories(products).collect()
    assert sorted(map(tuple, predictions)) == [
        (1, "toys", None, None),
        (2, None, "toys", 1.0),
    ]


def test_weekday_factors_use_full_history(spark):
    days = [MODEL_CUTOFF - timedelta(days=offset) for offset in range(1, 701)]
    early_spike = [MODEL_CUTOFF - timedelta(days=700)] * 100
    lines = create_df(
        spark,
        ORDER_LINES,
        [make_order_line(1, day=day.isoformat()) for day in days + early_spike],
    )
    first, second = (
        demand.forecast_demand(lines, create_df(spark, PRODUCTS, []), MODEL_CUTOFF)
        .sort("sale_date")
        .take(2)
    )
    assert first.predicted_units == pytest.approx(2 * second.predicted_units)


@pytest.mark.parametrize(
    "query, report",
    [
        (queries.churn_scores, r"area under the ROC curve 0\.\d"),
        (queries.customer_spend_forecast, r"'model': [\d.]+, 'baseline': [\d.]+"),
        (queries.category_demand_forecast, r"'model': [\d.]+, 'baseline': [\d.]+"),
        (
            queries.product_recommendations,
            r"taken up by \d+ buyers, best sellers by \d+",
        ),
        (queries.product_category_fill, r"accuracy 0\.\d"),
    ],
)
def test_each_model_logs_evaluation_metrics(spark, small_dir, logged, query, report):
    query(spark, small_dir)
    assert re.search(report, logged.text)

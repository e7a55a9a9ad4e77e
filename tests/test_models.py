"""Tests that each model beats a simple baseline on held-out data and has no target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.cases import on
from tests.compare import assert_same_rows, expected, collect_rows
from tests.landing import at, table
from tillworks.plans.models import buyers, categories, demand, prices, recommendations
from tillworks.plans.models.queries import LAST_FOUR_WEEKS_START, LAST_QUARTER_START

MODELS = [
    "predict_category",
    "estimate_price",
    "segment_users",
    "predict_repeat_purchase",
    "recommend_products",
    "forecast_category_demand",
]
PRODUCT_SCHEMA = (
    "id long, title string, description string, category string, price double"
)
LINE_SCHEMA = (
    "cart_id long, user_id long, date timestamp, product_id long, quantity long"
)


def get_expected_lines(data_dir, *columns):
    return collect_rows(expected(data_dir, "priced_lines").select(columns).drop_null())


def make_small_catalog(spark, first_category, first_price):
    mugs = [(i, "MUG", None, "kitchen", 10.0 + i) for i in range(1, 9)]
    bikes = [(i, None, "A bike", "cycles", 400.0 + i) for i in range(9, 15)]
    first_product = (0, "Mug", "", first_category, first_price)
    return table(spark, PRODUCT_SCHEMA, [first_product, *mugs, *bikes])


@on(MODELS, "empty")
def test_empty_training_data_returns_no_rows(result):
    assert result.num_rows == 0


@on("predict_category", "medium", "awkward")
def test_category_predictions_meet_accuracy_threshold(result, data_dir):
    predictions = result.to_pandas()
    ids = expected(data_dir, "clean_products").select(["id"]).drop_null()
    assert_same_rows(result.select(["id"]), ids)
    labelled = predictions.dropna(subset="category")
    assert predictions.predicted_category.isin(labelled.category).all()
    assert predictions.confidence.between(0, 1).all()
    if len(labelled) >= 1_000:
        assert (labelled.predicted_category == labelled.category).mean() >= 0.85


def test_category_prediction_has_no_target_leakage(spark):
    def predict_first(category):
        predictions_df = categories.predict_category(
            make_small_catalog(spark, category, 1.0)
        )
        return collect_rows(predictions_df.where("id = 0").drop("category"))

    assert predict_first("cycles") == predict_first(None)


@on("estimate_price", "medium", "awkward")
def test_price_estimates_beat_global_and_category_median_baselines(result, data_dir):
    catalog = expected(data_dir, "clean_products").to_pandas(integer_object_nulls=True)
    predictions = result.to_pandas().merge(
        catalog[["id", "category"]].dropna(subset="id")
    )
    assert len(predictions) == result.num_rows == catalog.id.count()
    assert (predictions.estimated_price > 0).all() and np.isfinite(
        predictions.estimated_price
    ).all()
    labelled = predictions[predictions.price > 0]

    def median_abs_log_error(estimates):
        return np.log(estimates / labelled.price).abs().median()

    if len(labelled) >= 1_000:
        category_medians = labelled.groupby("category", dropna=False).price.transform(
            "median"
        )
        assert median_abs_log_error(
            labelled.estimated_price
        ) <= 0.6 * median_abs_log_error(labelled.price.median())
        assert median_abs_log_error(
            labelled.estimated_price
        ) <= 0.9 * median_abs_log_error(category_medians)


def test_price_estimate_has_no_target_leakage(spark):
    def estimate_first(price):
        predictions_df = prices.estimate_price(
            make_small_catalog(spark, "kitchen", price), n_folds=2
        )
        return predictions_df.where("id = 0").first().estimated_price

    assert estimate_first(10.0) == pytest.approx(estimate_first(90_000.0), rel=1e-9)


def test_single_training_example_is_used_only_to_predict_other_rows(spark):
    products_df = table(
        spark,
        PRODUCT_SCHEMA,
        [(1, "Mug", None, "kitchen", 8.0), (2, None, None, "", -1.0)],
    )
    assert_same_rows(
        prices.estimate_price(products_df), [(1, 8.0, None), (2, -1.0, 8.0)]
    )
    expected_rows = [(1, "kitchen", None, None), (2, None, "kitchen", 1.0)]
    assert_same_rows(categories.predict_category(products_df), expected_rows)


@on("segment_users", "medium", "awkward")
def test_segments_are_compact_and_ordered_by_spend(result, data_dir):
    rfm = result.drop_columns("segment")
    assert_same_rows(
        rfm, expected(data_dir, "user_rfm_scores").select(rfm.column_names)
    )
    log_features = np.log1p(rfm.to_pandas().to_numpy()[:, 1:].clip(min=0))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = result["segment"].to_numpy() - 1
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 2]) >= 0).all()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_identical_buyers_share_one_segment(spark):
    schema = "user_id long, recency_days long, n_carts long, revenue_cents long"
    rfm_df = table(spark, schema, [(i, 3, 1, -i) for i in range(4)])
    assert collect_rows(buyers.segment_users(rfm_df).select("segment")) == [(1,)] * 4


@on("predict_repeat_purchase", "medium", "awkward")
def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(result, data_dir):
    carts = defaultdict(set)
    last_day = {}
    repeat_buyers = set()
    lines = expected(data_dir, "priced_lines").select(["user_id", "day", "cart_id"])
    for user_id, day, cart_id in collect_rows(lines):
        if user_id is not None and day and day < LAST_QUARTER_START:
            carts[user_id].add(cart_id)
            last_day[user_id] = max(day, last_day.get(user_id, day))
        elif day and day < LAST_QUARTER_START + timedelta(90):
            repeat_buyers.add(user_id)
    history = [
        (u, len(carts[u] - {None}), (LAST_QUARTER_START - last_day[u]).days)
        for u in carts
    ]
    assert_same_rows(result.drop_columns("probability"), history)

    predictions = result.to_pandas()
    assert predictions.probability.between(0, 1).all()
    if len(predictions) >= 1_000:
        is_repeat = predictions.user_id.isin(repeat_buyers)
        mean_negatives_outranked = (
            predictions.probability.rank()[is_repeat].mean() - (is_repeat.sum() + 1) / 2
        )
        assert mean_negatives_outranked / (~is_repeat).sum() >= 0.8
        assert abs(predictions.probability.mean() - is_repeat.mean()) <= 0.15


@on("recommend_products", "medium", "awkward")
def test_recommendations_are_unpurchased_complete_and_beat_popularity_baseline(
    result, data_dir
):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    for user_id, product_id, day in get_expected_lines(
        data_dir, "user_id", "id", "day"
    ):
        (purchased if day < LAST_QUARTER_START else held_out)[user_id].add(product_id)
    buyer_counts = Counter(
        product_id for products in purchased.values() for product_id in products
    )
    popular = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    for user_id, *recommendation in sorted(collect_rows(result)):
        recommended[user_id].append(recommendation)
    assert set(recommended) <= set(purchased)

    hits = baseline_hits = 0
    for user_id, products in purchased.items():
        candidates = [
            product_id for product_id in popular if product_id not in products
        ]
        user_recs = pd.DataFrame(
            recommended[user_id], columns=["position", "product_id", "score"]
        )
        assert list(user_recs.position) == list(range(1, len(candidates[:10]) + 1))
        assert user_recs.product_id.is_unique and set(user_recs.product_id) <= set(
            candidates
        )
        assert user_recs.score.is_monotonic_decreasing and all(
            map(math.isfinite, user_recs.score)
        )
        hits += len(held_out[user_id] & set(user_recs.product_id))
        baseline_hits += len(held_out[user_id] & set(candidates[:10]))
    if len(purchased) >= 1_000:
        assert hits >= 1.1 * baseline_hits


@on("forecast_category_demand", "medium", "awkward")
def test_forecast_beats_seasonal_naive_baseline(result, data_dir):
    units_sold = Counter()
    lines = expected(data_dir, "priced_lines")
    for category, day, quantity in collect_rows(
        lines.select(["category", "day", "quantity"])
    ):
        if category is not None and day:
            units_sold[category, day] += quantity or 0
    known_categories = {
        category for category, day in units_sold if day < LAST_FOUR_WEEKS_START
    }
    expected_rows = [
        (category, LAST_FOUR_WEEKS_START + timedelta(i))
        for category in known_categories
        for i in range(28)
    ]
    assert_same_rows(result.select(["category", "day"]), expected_rows)

    error = naive_error = 0
    for category, day, forecast in collect_rows(result):
        assert 0 <= forecast < math.inf
        same_day_last_week = LAST_FOUR_WEEKS_START + timedelta(
            (day - LAST_FOUR_WEEKS_START).days % 7 - 7
        )
        error += abs(forecast - units_sold[category, day])
        naive_error += abs(
            units_sold[category, same_day_last_week] - units_sold[category, day]
        )
    if lines.num_rows >= 10_000:
        assert error < 0.8 * naive_error


def test_lines_on_or_after_cutoff_do_not_affect_predictions(spark):
    cutoff = date(2024, 3, 31)
    products_df = make_small_catalog(spark, "kitchen", 1.0)
    history = [(i // 2, i // 2 % 4, at(days=i // 2), i % 7, 2) for i in range(20)]
    future = [
        (0, 0, at(days=30), 12, 500),
        (99, 9, at(days=31), 3, 1),
        (1, 1, None, 13, 1),
    ]
    models = [
        lambda lines_df: buyers.predict_repeat_purchase(lines_df, cutoff),
        lambda lines_df: recommendations.recommend_products(
            products_df, lines_df, cutoff
        ),
        lambda lines_df: demand.forecast_category_demand(products_df, lines_df, cutoff),
    ]
    for predict in models:
        expected_df = predict(table(spark, LINE_SCHEMA, history))
        assert_same_rows(
            predict(table(spark, LINE_SCHEMA, history + future)), expected_df
        )

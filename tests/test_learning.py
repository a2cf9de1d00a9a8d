"""Model tests: independently recompute metrics on held-out rows and check for data leakage."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_sales_facts,
    make_df,
    collect_sorted_rows,
    make_sale,
    read_rows,
)
from tillstream.analytics.customers import customer_activity
from tillstream.learning.categories import (
    evaluate_categories,
    fit_word_weights,
    predict_categories,
)
from tillstream.learning.costs import evaluate_costs
from tillstream.learning.forecast import evaluate_forecast, forecast_totals
from tillstream.learning.recommendations import evaluate_recommendations
from tillstream.learning.repurchase import evaluate_repurchase
from tillstream.learning.segments import SegmentModel
from tillstream.queries import predictions
from tillstream.sources.datasets import read_table


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def archive(spark, data_dir):
    return read_table(spark, data_dir, "sale_events")


def test_segments_have_lower_inertia_than_spend_quintiles(spark, data_dir):
    rows = sorted(
        predictions.customer_segments(spark, data_dir).collect(),
        key=lambda row: (row.spend, row.email),
    )
    features = np.array(
        [
            (math.log1p(row.purchases), math.log1p(max(row.spend, 0)), row.recency_days)
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )

    row_indices = np.arange(len(rows))
    segments = np.array([row.segment for row in rows])
    quintiles = row_indices * 5 // len(rows)
    assert set(segments) == set(range(5))
    assert (squared_distances(segments).argmin(axis=0) == segments).mean() >= 0.95
    assert (
        squared_distances(segments)[segments, row_indices].sum()
        <= 0.8 * squared_distances(quintiles)[quintiles, row_indices].sum()
    )


def test_saved_segment_model_assigns_new_customers(spark, tmp_path):
    sales = [
        make_sale(seq, email=f"e{seq}", sale_price=price)
        for seq, price in enumerate(["1", "1", "900", "-5", "850"])
    ]
    activity = customer_activity(make_df(spark, "sale_events", sales))
    SegmentModel.fit(activity.filter("email < 'e3'")).save(spark, tmp_path)
    assignments = collect_sorted_rows(
        SegmentModel.load(spark, tmp_path).assign(activity), "email", "segment"
    )
    assert [segment for _, segment in assignments] == [0, 0, 1, 0, 1]


def check_recommendations(evaluation, purchases) -> tuple[int, int]:
    """Validate each customer's recommendations and return hit counts for the model and the popularity baseline."""
    history = defaultdict(dict)
    recommendations = defaultdict(list)
    for customer, product in purchases:
        if None not in (customer, product):
            history[customer][product] = True
    held_out = {
        customer: products.popitem()[0]
        for customer, products in history.items()
        if len(products) >= 3
    }
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, *row in collect_sorted_rows(evaluation.predictions):
        recommendations[customer].append(row)
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        best_sellers = [
            product
            for product in popularity_ranking[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        products, scores = [row[1] for row in recommendations[customer]], [
            row[2] for row in recommendations[customer]
        ]
        assert [row[0] for row in recommendations[customer]] == list(
            range(1, len(best_sellers) + 1)
        )
        assert len(set(products)) == len(products) and all(
            p in buyer_counts and p not in purchased for p in products
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        assert all(
            row[3] == held_out.get(customer) for row in recommendations[customer]
        )
        hits += held_out.get(customer) in products
        baseline_hits += held_out.get(customer) in best_sellers
    assert (evaluation.model, evaluation.baseline) == (
        hits / len(held_out),
        baseline_hits / len(held_out),
    )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, data_root):
    sales_rows = sorted(
        tuple(row.values()) for row in read_rows(data_root / "sf0.1", "wh_sales")
    )
    evaluation = evaluate_recommendations(
        read_table(spark, data_root / "sf0.1", "wh_sales")
    )
    hits, baseline_hits = check_recommendations(
        evaluation, [row[1:] for row in sales_rows]
    )
    assert hits > 1.2 * baseline_hits


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, as_if_large
):
    rng = random.Random(11)
    purchases = [
        (rng.randrange(30), rng.choice([0, rng.randrange(40)])) for _ in range(150)
    ] + [(None, 1), (3, None)]
    purchases += [(-size, product) for size in (41, 38, 30) for product in range(size)]
    check_recommendations(
        evaluate_recommendations(make_sales_facts(spark, purchases)), purchases
    )


def test_category_model_beats_majority_class_baseline(archive, tmp_path):
    evaluation = evaluate_categories(archive)
    labelled_rows = [
        row for row in evaluation.predictions.collect() if row.category is not None
    ]
    assert evaluation.model == pytest.approx(
        np.mean([row.category == row.predicted_category for row in labelled_rows])
    )
    assert evaluation.model >= evaluation.baseline + 0.3
    evaluation.report(tmp_path)
    assert json.loads((tmp_path / "scores.json").read_text())["test_rows"] == len(
        labelled_rows
    )


def test_category_predictions_use_only_training_products(spark, as_if_large):
    labels = [
        ("Red Kite", ""),
        ("Blue Kite", "Toys"),
        ("Red Mug", "Home"),
        ("Tea Mug", "Home"),
        ("Big Pan", "Home"),
    ]
    labels += [("Big KITE", "Secret"), ("Red Kite", "Toys"), ("", None), (None, "Toys")]
    sales = [
        make_sale(seq, product_name=name, category=category)
        for seq, (name, category) in enumerate(labels)
    ]
    predictions_df = evaluate_categories(
        make_df(spark, "sale_events", sales)
    ).predictions
    assert collect_sorted_rows(predictions_df) == [
        ("", None, "Home"),
        ("Big KITE", "Secret", "Toys"),
    ]
    untrained_predictions_df = evaluate_categories(
        make_df(spark, "sale_events", sales[:1])
    ).predictions
    assert collect_sorted_rows(untrained_predictions_df) == [("Red Kite", None, None)]


def test_word_shared_by_many_categories_contributes_to_prediction(spark):
    train_df = spark.range(31).selectExpr(
        "'thing ' || id AS product_name", "string(id % 30) AS category"
    )
    test_df = spark.range(1).selectExpr("'new thing' AS product_name")
    assert collect_sorted_rows(
        predict_categories(test_df, fit_word_weights(train_df), "none")
    ) == [("new thing", "0")]


def test_cost_estimates_beat_global_ratio_baseline(archive):
    evaluation = evaluate_costs(archive)
    rows = evaluation.predictions.collect()
    relative_errors = [
        abs(row.estimated_cost / float(row.cost_price) - 1)
        for row in rows
        if row.cost_price is not None
    ]
    assert all(0 < row.estimated_cost < math.inf for row in rows)
    assert len(relative_errors) == evaluation.test_rows > 1000
    assert median(relative_errors) <= evaluation.baseline / 2


def test_cost_estimates_use_most_specific_training_match(spark, as_if_large):
    rows = [
        ("kite", "toys", "10", "2"),
        ("kite", "toys", "10", "8"),
        ("mug", "home", "10", "1"),
        ("pan", "home", "20", "2"),
        ("kite", "toys", "10", "999"),
        ("kite", "home", "20", "n/a"),
        (None, "home", "50", None),
        ("new", None, "50", None),
        ("kite", "toys", "10", "0"),
        ("kite", "toys", "-10", None),
    ]
    fields = ("product_name", "category", "sale_price", "cost_price")
    sales = make_df(
        spark,
        "sale_events",
        [make_sale(seq, **dict(zip(fields, row))) for seq, row in enumerate(rows)],
    )
    estimates = dict(
        collect_sorted_rows(evaluate_costs(sales).predictions, "seq", "estimated_cost")
    )
    assert estimates == pytest.approx({4: 8, 5: 8, 6: 5, 7: 10})
    assert collect_sorted_rows(
        evaluate_costs(sales.filter("seq = 6")).predictions, "seq", "estimated_cost"
    ) == [(6, None)]


def test_repurchase_probabilities_meet_auc_and_calibration_thresholds(archive):
    evaluation = evaluate_repurchase(archive)
    table = evaluation.predictions.toArrow()
    repurchased, probability, recency = (
        np.array(table[name])
        for name in ("bought_again", "probability", "recency_days")
    )

    def roc_auc(scores: np.ndarray) -> float:
        return (
            np.sign(scores[repurchased][:, None] - scores[~repurchased]).mean() + 1
        ) / 2

    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (roc_auc(probability), roc_auc(-recency))
    )
    assert evaluation.model >= evaluation.baseline - 0.03
    assert abs(probability.mean() - repurchased.mean()) <= 0.1


@pytest.mark.parametrize(
    "start", ["2025-01-01", "2025-10-15", "2025-10-28", "2025-11-05"]
)
def test_repurchase_model_is_robust_to_history_length(spark, data_root, start):
    sales = read_table(spark, data_root / "sf0.1", "sale_events").filter(
        f"sent_at >= timestamp'{start} 00:00:00Z'"
    )
    evaluation = evaluate_repurchase(sales)
    assert evaluation.model >= evaluation.baseline - 0.03
    assert (
        abs(
            evaluation.predictions.selectExpr(
                "avg(probability - int(bought_again))"
            ).first()[0]
        )
        <= 0.1
    )


def test_repurchase_probabilities_have_no_holdout_leakage(
    spark, awkward_dir, as_if_large
):
    events = read_rows(awkward_dir, "sale_events")
    dates_by_email = defaultdict(list)
    holdout_start = max(event["sent_at"] for event in events).date() - timedelta(days=6)
    for event in events:
        dates_by_email[event["email"]].append(event["sent_at"].date())
    expected = [
        (
            email,
            len(prior_dates),
            (holdout_start - max(prior_dates)).days,
            len(prior_dates) < len(purchase_dates),
        )
        for email, purchase_dates in dates_by_email.items()
        if email
        and (prior_dates := [day for day in purchase_dates if day < holdout_start])
    ]
    sales = read_table(spark, awkward_dir, "sale_events")
    actual = collect_sorted_rows(evaluate_repurchase(sales, horizon_days=7).predictions)
    assert [row[:4] for row in actual] == sorted(expected)

    masked_sales = sales.withColumn(
        "email",
        F.expr(f"if(sent_at < timestamp'{holdout_start} 00:00:00Z', email, NULL)"),
    )
    masked_predictions = collect_sorted_rows(
        evaluate_repurchase(masked_sales, horizon_days=7).predictions
    )
    assert [row[4] for row in masked_predictions] == pytest.approx(
        [row[4] for row in actual]
    )


@pytest.mark.parametrize("resent", [0, 5000])
def test_forecast_beats_seasonal_naive_baseline_despite_duplicates(
    spark, archive, resent
):
    evaluation = evaluate_forecast(
        archive.union(
            make_df(spark, "sale_events", [make_sale(0, category="Toys")] * resent)
        )
    )
    rows = evaluation.predictions.collect()
    assert evaluation.model == pytest.approx(
        sum(abs(row.forecast_sales - row.actual_sales) for row in rows)
    )
    assert (
        evaluation.model
        < evaluation.baseline
        == sum(abs(row.naive_sales - row.actual_sales) for row in rows)
    )


def test_forecast_covers_full_horizon_without_holdout_leakage(spark, awkward_dir):
    daily_counts = Counter(
        (event["category"], event["sent_at"].date())
        for event in read_rows(awkward_dir, "sale_events")
    )
    days = [
        max(day for _, day in daily_counts) - timedelta(days=20 - offset)
        for offset in range(21)
    ]
    expected = [
        (
            category,
            day,
            daily_counts[category, day],
            daily_counts[category, days[offset % 7]],
        )
        for category in {
            category
            for category, day in daily_counts
            if category is not None and day < days[7]
        }
        for offset, day in enumerate(days[7:])
    ]
    sales = read_table(spark, awkward_dir, "sale_events")
    actual = collect_sorted_rows(evaluate_forecast(sales).predictions)
    assert [row[:4] for row in actual] == sorted(expected)
    assert all(0 <= row[4] < math.inf for row in actual)

    perturbed_sales = sales.union(
        sales.filter(f"sent_at >= timestamp'{days[7]} 00:00:00Z'")
    )
    perturbed_predictions = collect_sorted_rows(
        evaluate_forecast(perturbed_sales).predictions
    )
    assert [row[4] for row in perturbed_predictions] == pytest.approx(
        [row[4] for row in actual]
    )


def test_old_sale_still_contributes_to_forecast(spark):
    sales = [make_sale(seq, seq % 60 * 86_400) for seq in range(120)] + [
        make_sale(-1, -400 * 86_400, category="Old")
    ]
    totals = (
        evaluate_forecast(make_df(spark, "sale_events", sales))
        .predictions.groupBy("category")
        .sum("forecast_sales")
    )
    (_, inactive_total), (_, active_total) = collect_sorted_rows(totals)
    assert 0 < inactive_total < 0.1 and active_total == pytest.approx(28, rel=0.05)


def test_forecast_fits_trend_and_weekly_seasonality_and_ignores_outliers():
    days = np.arange(114)
    ground_truth = (200 + days) * np.array([1, 1, 1.2, 1.5, 2, 1.7, 0])[days % 7]
    observed = ground_truth[:100].copy()
    observed[95] *= 3
    assert forecast_totals(observed, 14)[0] == pytest.approx(
        ground_truth[100:], rel=0.01
    )
    assert forecast_totals(np.array([6.0]), 3)[0] == pytest.approx([6, 6, 6])
    assert forecast_totals(np.zeros(40), 2)[0].tolist() == [0, 0]

"""Tests that evaluate the models against brute-force reference fits and on held-out data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df
from tallyhouse.models.clusters import FEATURES, cluster_customers
from tallyhouse.models.declines import score_recent_transactions
from tallyhouse.models.forecast import forecast_spend
from tallyhouse.models.logistic import fit_logistic
from tallyhouse.queries import models, sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    collect_rows,
)


def fit_and_predict(
    spark, train_counts: list[tuple], test_rows: list[tuple]
) -> list[float]:
    """Fit on (size, kind, cases, positives) and return a probability for each (size, kind)."""
    rows = [
        (size, kind, outcome, positives if outcome else cases - positives)
        for size, kind, cases, positives in train_counts
        for outcome in (True, False)
    ]
    train_df = create_small_df(
        spark, rows, "size double, kind string, outcome boolean, cases int"
    )
    predict = fit_logistic(train_df, "outcome", ["size"], ["kind"], weight="cases")
    predictions_df = predict(
        create_small_df(spark, test_rows, "size double, kind string")
    )
    return [prob for (prob,) in collect_rows(predictions_df, "probability")]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.to_numpy(dtype=bool)
    ranks = scores.rank().to_numpy()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def fit_newton_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(weights))
        weights += np.linalg.solve(hessian, features.T @ (labels - probs) - weights)
    return weights


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def lloyd_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_logistic_fit_recovers_known_probabilities_and_scores_unseen_rows(spark):
    effects = {"a": 1.0, "b": -1.5, None: 0.0}
    true_probs = {
        (size, kind): 1 / (1 + np.exp(2 - 0.5 * size - effect))
        for size in (-2.0, 0.0, 3.0)
        for kind, effect in effects.items()
    }
    rows = [
        (*features, 10**6, round(prob * 10**6)) for features, prob in true_probs.items()
    ]
    *seen_probs, unseen_prob = fit_and_predict(
        spark, rows, [*true_probs, (None, "unseen")]
    )
    assert seen_probs == pytest.approx(list(true_probs.values()), abs=1e-3)
    assert true_probs[0.0, "b"] < unseen_prob < true_probs[0.0, "a"]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], 0.0), ([(1.0, "a", 3, 0)], 0.0), ([(1.0, "a", 3, 3)], 1.0)],
)
def test_empty_or_single_class_training_set_predicts_base_rate(spark, rows, expected):
    assert fit_and_predict(spark, rows, [(0.0, "b")]) == [expected]


def test_logistic_fit_is_finite_with_separable_data_and_high_cardinality_feature(spark):
    rows = [(float(i % 2), f"note {i}", 1000, 1000 * (i % 2)) for i in range(300)]
    probs = fit_and_predict(spark, rows, [row[:2] for row in rows])
    assert probs == pytest.approx([row[0] for row in rows], abs=0.01)


def test_rarest_of_many_categories_gets_its_own_coefficient(spark):
    rows = [(0.0, f"kind {i}", 10_000, 1000) for i in range(100)] + [
        (0.0, "rare", 5000, 4000)
    ]
    probs = fit_and_predict(spark, rows, [(0.0, "kind 7"), (0.0, "rare")])
    assert probs == pytest.approx([0.1, 0.8], abs=0.02)


def test_every_loan_is_labelled_split_and_scored(spark, archive):
    query = """
        -- uses: silver_loans
        SELECT loan_id,
               if(days_past_due IS NOT NULL AND origination_date < '2025-07-01', 'train', 'score'),
               days_past_due >= 30
        FROM silver_loans
    """
    predictions = collect_rows(models.loan_delinquency_model(spark, archive))
    assert_same_rows(
        [row[:3] for row in predictions], run_reference_query(archive, query).fetchall()
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    errors = [
        prob - delinquent
        for _, split, delinquent, prob in predictions
        if split == "train"
    ]
    assert abs(sum(errors)) <= 0.01 * len(errors)


def test_holdout_loan_auc_is_comparable_to_credit_score_baseline(spark, sample_archive):
    predictions = models.loan_delinquency_model(spark, sample_archive).toPandas()
    loans = (
        connect_duckdb(sample_archive)
        .sql(sql.statement("loan_tape"))
        .df()
        .merge(predictions, on="loan_id")
    )
    holdout = loans[loans.split == "score"].dropna(
        subset=["delinquent", "credit_score"]
    )
    baseline_auc = roc_auc(holdout.delinquent, -holdout.credit_score)
    assert roc_auc(holdout.delinquent, holdout.probability) >= max(
        0.6, baseline_auc - 0.03
    )


def test_statuses_of_scored_transactions_do_not_leak_into_model(awkward_warehouse):
    transactions_df = awkward_warehouse.read("silver", "transactions")
    altered_status = F.expr("if(txn_ts >= '2026-03-01', 'declined', status)")
    original_probs, altered_probs = (
        dict(collect_rows(score_recent_transactions(df), "txn_id", "probability"))
        for df in (
            transactions_df,
            transactions_df.withColumn("status", altered_status),
        )
    )
    assert len(set(original_probs.values())) > 1
    assert altered_probs == pytest.approx(original_probs)


def test_identical_customers_form_one_cluster(spark):
    schema = ", ".join(["customer_id string", *(f"{name} int" for name in FEATURES)])
    customers_df = create_small_df(
        spark, [(f"C{i}", 7, 0, -3, 1) for i in range(3)], schema
    )
    assert (
        collect_rows(cluster_customers(customers_df), "cluster", "distance")
        == [(0, 0.0)] * 3
    )


def test_clustering_logs_non_convergence(awkward_warehouse, caplog):
    cluster_customers(awkward_warehouse.read("gold", "customer_360"), max_iterations=1)
    assert "has not converged" in caplog.text


def test_forecast_requires_two_observations_per_weekday_and_is_not_clipped(spark):
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(14)]
    rows = [
        (day, channel, "debit", 14 - day.day)
        for day in days
        for channel in ("card", "atm", None)
    ]
    schema = "txn_date date, channel string, txn_type string, posted_amount int"
    daily_df = create_small_df(
        spark, [row for row in rows if row[:2] != (days[0], "atm")], schema
    )
    actual = sorted(collect_rows(forecast_spend(daily_df, weeks=1)))
    assert actual == [
        ("card", date(2026, 1, d), pytest.approx(14 - d), 14) for d in range(15, 22)
    ]

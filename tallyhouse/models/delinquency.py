"""Predict the probability that a loan becomes 30 or more days past due."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import banking
from tallyhouse.functions.measures import signed_log
from tallyhouse.models.logistic import fit_logistic
from tallyhouse.storage.scratch import materialize

# Approximate typical values used to centre the features. Nulls are imputed with the baseline.
_BASELINE_CREDIT_SCORE = 680
_FEATURE_BASELINES = {
    "principal": 10_000,
    "interest_rate": 12,
    "term_months": 48,
    "total_debt": 10_000,
    "delinquencies_24m": 0,
}


def _build_numeric_features() -> dict[str, Column]:
    score = F.col("credit_score")
    clamped_score = (
        F.when(score < banking.LOWEST_SCORE, banking.LOWEST_SCORE)
        .when(score > banking.HIGHEST_SCORE, banking.HIGHEST_SCORE)
        .otherwise(score)
    )
    return {
        # Scale to units of ten points so regularisation barely shrinks the only proven predictor.
        "credit_score": (clamped_score - _BASELINE_CREDIT_SCORE) / 10,
        "unscored": score.isNull().cast("double"),
        **{
            name: signed_log(name) - math.log1p(baseline)
            for name, baseline in _FEATURE_BASELINES.items()
        },
    }


def score_loans(loans_with_reports: DataFrame, train_before: date) -> DataFrame:
    """Train on loans with known arrears originated before ``train_before``, then score all loans."""
    is_delinquent = F.col("days_past_due") >= banking.DELINQUENT_DAYS
    is_train = is_delinquent.isNotNull() & (F.col("origination_date") < train_before)
    numeric_features = _build_numeric_features()
    loans = materialize(
        loans_with_reports.select(
            "loan_id",
            "product",
            F.when(is_train, "train").otherwise("score").alias("split"),
            is_delinquent.alias("delinquent"),
            *(value.alias(name) for name, value in numeric_features.items()),
        )
    )
    score = fit_logistic(
        loans.where("split = 'train'"),
        "delinquent",
        list(numeric_features),
        ["product"],
    )
    return score(loans).select("loan_id", "split", "delinquent", "probability")

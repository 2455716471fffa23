"""Banking business rules. Label comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookback window for recent activity, measured from the latest transaction.
ACTIVITY_DAYS = 90

# Minimum days past due for a loan to be delinquent or seriously delinquent.
DELINQUENT_DAYS = 30
SERIOUSLY_DELINQUENT_DAYS = 90

# Credit score range, and the thresholds below which a customer is high or medium risk.
LOWEST_SCORE = 300
HIGHEST_SCORE = 850
HIGH_RISK_SCORE = 580
MEDIUM_RISK_SCORE = 670

# Delinquency bucket labels, from least to most severe.
BUCKETS = ("1. Current", "2. 1-29 DPD", "3. 30-59 DPD", "4. 60-89 DPD", "5. 90+ DPD")
DELINQUENT_BUCKETS = BUCKETS[2:]
WORST_BUCKET = BUCKETS[-1]
_BUCKET_WIDTH_DAYS = 30


def is_posted() -> Column:
    return F.col("status") == "posted"


def is_declined() -> Column:
    return F.col("status") == "declined"


def is_debit() -> Column:
    return F.col("txn_type") == "debit"


def is_credit() -> Column:
    return F.col("txn_type") == "credit"


def is_active() -> Column:
    return F.col("status") == "Active"


def is_high_risk() -> Column:
    return F.col("risk_tier") == "High"


def is_delinquent() -> Column:
    """Match rows whose delinquency bucket indicates 30+ or unknown days past due."""
    return F.col("delinquency_bucket").isin(*DELINQUENT_BUCKETS)


def risk_tier(days_past_due: Column, credit_score: Column) -> Column:
    """Return ``High``, ``Medium`` or ``Low`` from the riskier input. Nulls never raise the tier."""

    def breaches_threshold(days_threshold: int, score_threshold: int) -> Column:
        return (days_past_due >= days_threshold) | (credit_score < score_threshold)

    return (
        F.when(breaches_threshold(SERIOUSLY_DELINQUENT_DAYS, HIGH_RISK_SCORE), "High")
        .when(breaches_threshold(DELINQUENT_DAYS, MEDIUM_RISK_SCORE), "Medium")
        .otherwise("Low")
    )


def delinquency_bucket(days_past_due: Column) -> Column:
    """Assign a loan to a 30-day delinquency bucket.

    Only exactly 0 days counts as current, so negative values fall in the first past-due bucket.
    Nulls fall in the most severe bucket.
    """
    bucket = F.when(days_past_due == 0, BUCKETS[0])
    for index, label in enumerate(BUCKETS[1:-1], start=1):
        bucket = bucket.when(days_past_due < index * _BUCKET_WIDTH_DAYS, label)
    return bucket.otherwise(WORST_BUCKET)

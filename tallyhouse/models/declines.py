"""Predict the probability that a payment is declined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import banking
from tallyhouse.models.logistic import fit_logistic
from tallyhouse.operators.recency import subtract_days, max_time_expr
from tallyhouse.storage.scratch import materialize

# Columns the model reads from the silver transactions table.
INPUT_COLUMNS = (
    "txn_id",
    "txn_ts",
    "amount",
    "txn_type",
    "channel",
    "merchant_category",
    "status",
)

_CATEGORICAL_FEATURES = ("channel", "txn_type", "merchant_category", "hour")


def score_recent_transactions(
    transactions: DataFrame, days: int = banking.ACTIVITY_DAYS
) -> DataFrame:
    """Score transactions from the last ``days`` days with a model trained on all earlier ones.

    ``transactions`` is scanned multiple times.
    """
    payments = transactions.withColumns(
        {
            "declined": F.coalesce(banking.is_declined(), F.lit(False)),
            "size": F.log1p(F.abs("amount")),
            "hour": F.hour("txn_ts"),
        }
    )
    is_recent = F.col("txn_ts") >= subtract_days(
        max_time_expr(transactions, "txn_ts"), days
    )
    train_df = materialize(
        payments.where(~is_recent).select("declined", "size", *_CATEGORICAL_FEATURES)
    )
    score = fit_logistic(train_df, "declined", ["size"], _CATEGORICAL_FEATURES)
    return score(payments.where(is_recent)).select("txn_id", "declined", "probability")

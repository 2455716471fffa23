"""Queries for the six executive dashboard tiles. Each reads a single mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import top_k
from tallyhouse.functions import banking
from tallyhouse.functions.measures import (
    MEAN_PLACES,
    round_percentage,
    rate_pct,
    rounded_avg,
    weighted_rate,
)
from tallyhouse.plans.metrics import SPEND


def kpi_tiles(customer_360: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the headline KPIs. Deposits and loans of unknown customers are excluded."""
    customer_count = F.count("*")
    return customer_360.groupBy(*by).agg(
        customer_count.alias("customers"),
        F.sum("total_balance").alias("total_deposits"),
        F.sum("loan_outstanding").alias("loan_book"),
        rate_pct(F.count_if(banking.is_high_risk()), customer_count, 1).alias(
            "high_risk_pct"
        ),
    )


def monthly_spend(daily_transactions: DataFrame) -> DataFrame:
    """Sum posted debits per month and channel."""
    month = F.date_trunc("month", "txn_date").alias("month")
    return SPEND.by(daily_transactions, month, "channel").orderBy("month", "channel")


def decline_rate_by_channel(daily_transactions: DataFrame) -> DataFrame:
    """Roll up the stored daily decline rates by channel, weighted by volume, highest first."""
    rate = weighted_rate("decline_rate_pct", "txn_count", MEAN_PLACES)
    return (
        daily_transactions.groupBy("channel")
        .agg(
            F.sum("txn_count").alias("transactions"),
            round_percentage(rate, 2).alias("decline_rate_pct"),
        )
        .orderBy(F.desc("decline_rate_pct"), "channel")
    )


def loan_exposure(loan_portfolio_risk: DataFrame) -> DataFrame:
    """Return loan count, exposure and average credit score by product and delinquency bucket."""
    keys = ["product", "delinquency_bucket"]
    tile_df = loan_portfolio_risk.select(
        *keys, "loans", "outstanding_balance", "avg_credit_score"
    )
    return tile_df.orderBy(*keys)


def risk_by_segment(customer_360: DataFrame) -> DataFrame:
    """Compute customer count and average credit score per segment and risk tier."""
    group_keys = ["segment", "risk_tier"]
    mean_score = rounded_avg("credit_score", 0).cast("double")
    return (
        customer_360.groupBy(*group_keys)
        .agg(F.count("*").alias("customers"), mean_score.alias("avg_credit_score"))
        .orderBy(*group_keys)
    )


def watch_list(customer_360: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` high-risk customers by outstanding loan balance."""
    customer_cols = ["customer_id", "first_name", "last_name", "segment"]
    high_risk_df = customer_360.where(banking.is_high_risk())
    tile_df = high_risk_df.select(
        *customer_cols, "credit_score", "loan_outstanding", "max_days_past_due"
    )
    return top_k(tile_df, "loan_outstanding", k, tie="customer_id")

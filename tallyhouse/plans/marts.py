"""Queries for the three marts and their intermediate aggregates.

Every input is pre-aggregated to its join key to avoid skew. An account with a third of all
transactions, or a customer with a third of all loans, contributes only a few rows to each join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import SILVER_UPDATED_TS
from tallyhouse.frames import union_all
from tallyhouse.functions import banking
from tallyhouse.functions.measures import (
    MEAN_PLACES,
    conditional_sum,
    rate_pct,
    ratio,
    total,
)
from tallyhouse.operators.joins import left_join_all
from tallyhouse.operators.recency import subtract_days, filter_trailing_days
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.session import parallel_map
from tallyhouse.storage.warehouse import LayerReader

CUSTOMER_KEYS = ("customer_id",)

CUSTOMER_360_COLUMNS = (
    *("customer_id", "first_name", "last_name", "state", "segment", "signup_date"),
    *("accounts", "active_accounts", "total_balance"),
    *("txn_count_90d", "spend_90d", "last_txn_ts"),
    *("credit_score", "delinquencies_24m"),
    *("loans", "loan_outstanding", "max_days_past_due", "risk_tier"),
)

_DAILY_KEYS = ("txn_date", "channel", "txn_type")
# The two system columns are stored so that the mean and the rate can be updated exactly.
_DAILY_TOTALS = ("txn_count", "posted_amount", "_posted_count", "_declined_count")


def account_summary(
    accounts: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS
) -> DataFrame:
    """Compute total and active account counts per customer, and the balance over all statuses."""
    return accounts.groupBy(*keys).agg(
        F.count("*").alias("accounts"),
        F.count_if(banking.is_active()).alias("active_accounts"),
        total("balance").alias("total_balance"),
    )


def filter_recent_posted(
    transactions: DataFrame, days: int = banking.ACTIVITY_DAYS
) -> DataFrame:
    """Return posted transactions within ``days`` of the latest transaction of any status."""
    return filter_trailing_days(transactions, "txn_ts", days).where(banking.is_posted())


def activity_summary(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate recent posted transactions per customer: count, spend and latest timestamp."""
    per_account = (
        filter_recent_posted(transactions)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("txn_count_90d"),
            conditional_sum(banking.is_debit(), "amount").alias("spend_90d"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
    )
    return _aggregate_activity(per_account.join(accounts, "account_id"), "customer_id")


def account_days(transactions: DataFrame, *keys: str) -> DataFrame:
    """Compute posted totals and the latest timestamp of any status per account and day."""
    is_posted = banking.is_posted()
    return transactions.groupBy(
        *keys, "account_id", F.to_date("txn_ts").alias("txn_date")
    ).agg(
        F.count_if(is_posted).alias("txn_count"),
        conditional_sum(is_posted & banking.is_debit(), "amount").alias("spend"),
        F.max(F.when(is_posted, F.col("txn_ts"))).alias("last_txn_ts"),
        F.max("txn_ts").alias("newest_ts"),
    )


def summarize_activity_from_daily(
    daily_totals: DataFrame, transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute ``activity_summary`` from the daily aggregates produced by ``account_days``.

    The window starts mid-day, so only that partial first day is read from ``transactions``.
    """
    window_start = subtract_days(F.max("newest_ts"), banking.ACTIVITY_DAYS)
    next_midnight = F.date_add(F.to_date(window_start), 1).cast("timestamp")
    window_start, next_midnight = (
        daily_totals.select(bound).scalar() for bound in (window_start, next_midnight)
    )
    first_day_txns = transactions.where(
        (F.col("txn_ts") >= window_start) & (F.col("txn_ts") < next_midnight)
    )
    recent_activity = (
        union_all(
            [
                daily_totals.where(F.col("newest_ts") >= next_midnight),
                account_days(first_day_txns),
            ]
        )
        .where("txn_count > 0")
        .withColumnsRenamed({"txn_count": "txn_count_90d", "spend": "spend_90d"})
    )
    per_account = _aggregate_activity(recent_activity, "account_id")
    return _aggregate_activity(per_account.join(accounts, "account_id"), "customer_id")


def _aggregate_activity(activity: DataFrame, key: str) -> DataFrame:
    return activity.groupBy(key).agg(
        F.sum("txn_count_90d").alias("txn_count_90d"),
        F.sum("spend_90d").cast("decimal(28,2)").alias("spend_90d"),
        F.max("last_txn_ts").alias("last_txn_ts"),
    )


def loan_summary(loans: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS) -> DataFrame:
    """Compute loan count, outstanding balance and maximum known days past due per borrower."""
    return loans.groupBy(*keys).agg(
        F.count("*").alias("loans"),
        total("outstanding_balance").alias("loan_outstanding"),
        F.max("days_past_due").alias("max_days_past_due"),
    )


def latest_credit_reports(
    credit_bureau: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS
) -> DataFrame:
    """Return each customer's latest credit report. Nulls are not filled from older reports."""
    report_cols = ["report_date", "credit_score", "total_debt", "delinquencies_24m"]
    return get_latest_records(
        credit_bureau.select(*keys, *report_cols), keys, "report_date"
    )


def risk_profile(
    customers: DataFrame,
    credit_bureau: DataFrame,
    loans: DataFrame,
    keys: Sequence[str] = CUSTOMER_KEYS,
) -> DataFrame:
    """Enrich each customer with their latest credit report, loan summary and ``risk_tier``."""
    summaries = [latest_credit_reports(credit_bureau, keys), loan_summary(loans, keys)]
    tier = banking.risk_tier(F.col("max_days_past_due"), F.col("credit_score"))
    return (
        left_join_all(customers, summaries, keys)
        .fillna(0, ["loans", "loan_outstanding", "max_days_past_due"])
        .withColumn("risk_tier", tier)
    )


def customer_360(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    credit_bureau: DataFrame,
    loans: DataFrame,
) -> DataFrame:
    """Build one row per customer: balances, 90-day activity, credit profile, loans and risk tier.

    Missing measures default to 0, except the last transaction time and the credit columns.
    """
    summaries = [account_summary(accounts), activity_summary(transactions, accounts)]
    return (
        left_join_all(
            risk_profile(customers, credit_bureau, loans), summaries, CUSTOMER_KEYS
        )
        .fillna(
            0,
            [
                "accounts",
                "active_accounts",
                "total_balance",
                "txn_count_90d",
                "spend_90d",
            ],
        )
        .select(*CUSTOMER_360_COLUMNS)
    )


def daily_transactions(transactions: DataFrame) -> DataFrame:
    """Compute volume, posted amount, mean ticket and decline rate per UTC day, channel and type."""
    return _with_daily_rates(_aggregate_daily_totals(transactions))


def compute_daily_delta(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Compute the net change in daily totals when ``added`` silver rows replace ``removed`` ones.

    A group is included if its totals change, or if one of its rows was updated with equal values.
    """
    after = _aggregate_daily_totals(added, F.max(SILVER_UPDATED_TS).alias("after"))
    before = _aggregate_daily_totals(removed, F.max(SILVER_UPDATED_TS).alias("before"))
    retractions = before.withColumns({name: F.negative(name) for name in _DAILY_TOTALS})
    timestamp_changed = ~F.max("after").eqNullSafe(F.max("before"))
    delta = _merge_daily_totals(
        [after, retractions], timestamp_changed.alias("restamped")
    )
    totals_changed = F.greatest(*map(F.abs, _DAILY_TOTALS)) > 0
    return delta.where(F.col("restamped") | totals_changed).drop("restamped")


def apply_daily_delta(daily_mart: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply the output of ``compute_daily_delta`` to the daily mart, dropping empty groups."""
    return _with_daily_rates(
        _merge_daily_totals([daily_mart, delta]).where(F.col("txn_count") > 0)
    )


def _aggregate_daily_totals(transactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    is_posted = banking.is_posted()
    return transactions.groupBy(
        F.to_date("txn_ts").alias("txn_date"), "channel", "txn_type"
    ).agg(
        F.count("*").alias("txn_count"),
        conditional_sum(is_posted, "amount").alias("posted_amount"),
        F.count_if(is_posted).alias("_posted_count"),
        F.count_if(banking.is_declined()).alias("_declined_count"),
        *extra_aggs,
    )


def _merge_daily_totals(totals: Sequence[DataFrame], *extra_aggs: Column) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _DAILY_TOTALS)
    return union_all(totals).groupBy(*_DAILY_KEYS).agg(*sum_exprs, *extra_aggs)


def _with_daily_rates(totals: DataFrame) -> DataFrame:
    txn_count, posted_amount, posted_count, declined_count = map(F.col, _DAILY_TOTALS)
    return totals.select(
        *_DAILY_KEYS,
        txn_count,
        posted_amount.cast("decimal(28,2)").alias("posted_amount"),
        ratio(posted_amount, posted_count, MEAN_PLACES)
        .cast("decimal(22,6)")
        .alias("avg_ticket"),
        rate_pct(declined_count, txn_count, 2).alias("decline_rate_pct"),
        posted_count,
        declined_count,
    )


def loan_portfolio_risk(loans: DataFrame, credit_bureau: DataFrame) -> DataFrame:
    """Compute exposure, mean interest rate and mean score per product and delinquency bucket.

    Both means are per loan, so a borrower's latest score counts once for each of their loans.
    """
    bucket = banking.delinquency_bucket(F.col("days_past_due")).alias(
        "delinquency_bucket"
    )
    per_borrower = loans.groupBy("customer_id", "product", bucket).agg(
        F.count("*").alias("held"),
        F.sum("principal").alias("lent"),
        F.sum("outstanding_balance").alias("owed"),
        F.sum("interest_rate").alias("rate_sum"),
        F.count("interest_rate").alias("rated"),
    )
    loan_count = F.col("held")
    score = F.col("credit_score")
    mean_rate = ratio(F.sum("rate_sum"), F.sum("rated"), MEAN_PLACES)
    mean_score = ratio(
        F.sum(score * loan_count), F.sum(F.when(score.isNotNull(), loan_count)), 0
    )
    return (
        per_borrower.join(latest_credit_reports(credit_bureau), "customer_id", "left")
        .groupBy("product", "delinquency_bucket")
        .agg(
            F.sum(loan_count).alias("loans"),
            F.sum("lent").cast("decimal(28,2)").alias("principal"),
            F.sum("owed").cast("decimal(28,2)").alias("outstanding_balance"),
            mean_rate.cast("decimal(6,2)").alias("avg_interest_rate"),
            mean_score.cast("double").alias("avg_credit_score"),
        )
    )


SILVER_INPUTS = ("customers", "accounts", "transactions", "credit_bureau", "loans")

# Maps each mart name to its query function and silver input tables.
MARTS = {
    "customer_360": (customer_360, SILVER_INPUTS),
    "daily_transactions": (daily_transactions, ("transactions",)),
    "loan_portfolio_risk": (loan_portfolio_risk, ("loans", "credit_bureau")),
}


def build_mart(reader: LayerReader, mart_name: str) -> DataFrame:
    """Build the named mart from the silver tables provided by ``reader``."""
    query, input_tables = MARTS[mart_name]
    return query(
        *parallel_map(
            reader.spark, lambda name: reader.read("silver", name), input_tables
        )
    )

"""Common queries for the operations and risk teams. Percentages have one decimal place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import top_k
from tallyhouse.functions import banking
from tallyhouse.functions.measures import (
    round_percentage,
    conditional_sum,
    percent,
    weighted_rate,
)
from tallyhouse.plans import metrics


def loan_book_by_product(loan_portfolio_risk: DataFrame) -> DataFrame:
    """Return the total outstanding loan balance per product."""
    return metrics.LOAN_BOOK.by(loan_portfolio_risk, "product")


def delinquent_share(loan_portfolio_risk: DataFrame) -> DataFrame:
    """Return the amount and share of each product's balance that is 30+ and 90+ days past due."""
    is_90_plus = F.col("delinquency_bucket") == banking.WORST_BUCKET
    loan_book = F.sum(metrics.LOAN_BOOK.per_row())
    delinquent_balance = F.sum(metrics.DELINQUENT_BALANCE.per_row())
    balance_90_plus = conditional_sum(is_90_plus, "outstanding_balance")
    return loan_portfolio_risk.groupBy("product").agg(
        loan_book.alias("loan_book"),
        delinquent_balance.alias("delinquent_balance"),
        percent(delinquent_balance, loan_book).alias("delinquent_pct"),
        balance_90_plus.alias("balance_90_plus"),
        percent(balance_90_plus, loan_book).alias("pct_90_plus"),
    )


def high_risk_customers(customer_360: DataFrame) -> DataFrame:
    """Return high-risk customers with their risk indicators."""
    id_columns = ["customer_id", "first_name", "last_name", "state", "segment"]
    high_risk_df = customer_360.where(banking.is_high_risk())
    return high_risk_df.select(
        *id_columns, "credit_score", "max_days_past_due", "loan_outstanding"
    )


def high_risk_by_segment(customer_360: DataFrame) -> DataFrame:
    """Count high-risk customers per segment, including segments with none."""
    metric = metrics.HIGH_RISK_CUSTOMERS
    return customer_360.groupBy("segment").agg(
        F.sum(metric.per_row()).alias(metric.name)
    )


def top_delinquent_customers(customer_360: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by outstanding balance among those 90+ days past due."""
    overdue_df = customer_360.where(
        F.col("max_days_past_due") >= banking.SERIOUSLY_DELINQUENT_DAYS
    )
    id_columns = ["customer_id", "first_name", "last_name", "segment"]
    selected_df = overdue_df.select(
        *id_columns, "loan_outstanding", "max_days_past_due"
    )
    return top_k(selected_df, "loan_outstanding", k, tie="customer_id")


def top_deposit_segment(customer_360: DataFrame) -> DataFrame:
    """Return the non-null segment with the highest total deposits."""
    deposits_df = metrics.DEPOSITS.by(
        customer_360.where(F.isnotnull("segment")), "segment"
    )
    return top_k(deposits_df, "deposits", 1, tie="segment")


def most_declines_channel(transactions: DataFrame) -> DataFrame:
    """Return the non-null channel with the most declined transactions."""
    by_channel = transactions.where(F.isnotnull("channel")).groupBy("channel")
    decline_counts = by_channel.agg(F.count_if(banking.is_declined()).alias("declines"))
    return top_k(decline_counts, "declines", 1, tie="channel")


def worst_decline_channel(
    daily_transactions: DataFrame, year: int | None = None
) -> DataFrame:
    """Return the non-null channel with the highest decline rate in ``year`` (default: latest)."""
    daily_df = (
        daily_transactions if year is None else daily_transactions.where(_in_year(year))
    )
    weighted_bps = F.sum(
        (F.col("decline_rate_pct") * 100).cast("bigint") * F.col("txn_count")
    )
    rates = daily_df.groupBy(F.year("txn_date").alias("year"), "channel").agg(
        F.sum("txn_count").alias("transactions"),
        round_percentage(weighted_rate("decline_rate_pct", "txn_count", 1), 1).alias(
            "rate"
        ),
        (weighted_bps / F.sum("txn_count")).alias("unrounded"),
    )
    # Filter out null channels last, since those rows count when determining the latest year.
    ranked = rates.orderBy(
        F.desc("year"), F.isnull("channel"), F.desc("unrounded"), "channel"
    )
    worst = ranked.limit(1).where(F.isnotnull("channel"))
    return worst.select(
        "year", "channel", "transactions", F.col("rate").alias("decline_rate_pct")
    )


def monthly_channel_spend(
    daily_transactions: DataFrame, channel: str, year: int
) -> DataFrame:
    """Return monthly spend for the given channel and year."""
    monthly_df = _aggregate_monthly_spend(
        daily_transactions.where(_in_year(year)), channel
    )
    return monthly_df.select("month", "spend").orderBy("month")


def spend_trend(daily_transactions: DataFrame, channel: str) -> DataFrame:
    """Return a channel's monthly spend and its change from the previous calendar month."""
    window = Window.partitionBy("channel").orderBy("month")
    has_prev = F.lag("month").over(window) == F.add_months("month", -1)
    spend = F.col("spend")
    previous_spend = F.col("previous_spend")
    return (
        _aggregate_monthly_spend(daily_transactions, channel)
        .select(
            "month",
            spend,
            F.when(has_prev, F.lag(spend).over(window)).alias("previous_spend"),
        )
        .withColumn("change_pct", percent(spend - previous_spend, previous_spend))
        .orderBy("month")
    )


def _aggregate_monthly_spend(daily_transactions: DataFrame, channel: str) -> DataFrame:
    daily_df = daily_transactions.where(F.col("channel") == channel)
    return metrics.SPEND.by(
        daily_df, "channel", F.trunc("txn_date", "month").alias("month")
    )


def _in_year(year: int) -> Column:
    return F.col("txn_date").between(date(year, 1, 1), date(year, 12, 31))

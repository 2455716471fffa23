"""Dashboard reports, business metrics and common business queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.columns import business_columns
from tallyhouse.plans import dashboard, metrics, questions
from tallyhouse.queries.view import DataLocation, get_view


def _read_customer_360(spark: SparkSession, data: DataLocation) -> DataFrame:
    return get_view(spark, data).gold("customer_360")


def _read_daily_transactions(spark: SparkSession, data: DataLocation) -> DataFrame:
    return get_view(spark, data).gold("daily_transactions")


def _read_loan_portfolio_risk(spark: SparkSession, data: DataLocation) -> DataFrame:
    return get_view(spark, data).gold("loan_portfolio_risk")


def kpi_tiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the customer count, deposits, loan book and share of high-risk customers."""
    return dashboard.kpi_tiles(_read_customer_360(spark, data))


def monthly_spend(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Sum posted debits per month and channel."""
    return dashboard.monthly_spend(_read_daily_transactions(spark, data))


def decline_rate_by_channel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank channels by decline rate."""
    return dashboard.decline_rate_by_channel(_read_daily_transactions(spark, data))


def loan_exposure(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return loan exposure by product and delinquency bucket."""
    return dashboard.loan_exposure(_read_loan_portfolio_risk(spark, data))


def risk_by_segment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the customer count and average credit score per segment and risk tier."""
    return dashboard.risk_by_segment(_read_customer_360(spark, data))


def watch_list(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top 20 high-risk customers by outstanding balance."""
    return dashboard.watch_list(_read_customer_360(spark, data))


def business_metrics(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return bank-wide totals for the five business metrics."""
    return metrics.business_metrics(get_view(spark, data))


def loan_book_by_product(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the total outstanding loan balance per product."""
    return questions.loan_book_by_product(_read_loan_portfolio_risk(spark, data))


def delinquent_share(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the amount and share of each product's balance that is 30+ and 90+ days past due."""
    return questions.delinquent_share(_read_loan_portfolio_risk(spark, data))


def high_risk_customers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return high-risk customers with the credit score and days past due used to rate them."""
    return questions.high_risk_customers(_read_customer_360(spark, data))


def high_risk_by_segment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count high-risk customers per segment."""
    return questions.high_risk_by_segment(_read_customer_360(spark, data))


def top_delinquent_customers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top 10 customers by outstanding balance among those 90+ days past due."""
    return questions.top_delinquent_customers(_read_customer_360(spark, data))


def top_deposit_segment(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the segment with the highest total deposits."""
    return questions.top_deposit_segment(_read_customer_360(spark, data))


def most_declines_channel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the channel with the most declined transactions."""
    return questions.most_declines_channel(get_view(spark, data).silver("transactions"))


def worst_decline_channel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the channel with the highest decline rate in the latest year."""
    return questions.worst_decline_channel(_read_daily_transactions(spark, data))


def monthly_card_spend(
    spark: SparkSession, data: DataLocation, year: int = 2025
) -> DataFrame:
    """Return monthly card spend for the given year."""
    return questions.monthly_channel_spend(
        _read_daily_transactions(spark, data), "card", year
    )


def card_spend_trend(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return monthly card spend with its month-over-month change."""
    return questions.spend_trend(_read_daily_transactions(spark, data), "card")


def display_rounding(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the daily mart with amounts rounded to two decimal places and percentages to one."""
    mart_df = get_view(spark, data).gold("daily_transactions")
    df = metrics.round_for_display(mart_df.select(*business_columns(mart_df)))
    sql_types = {"avg_ticket": "decimal(28,2)", "decline_rate_pct": "decimal(16,1)"}
    return df.withColumns(
        {name: df[name].cast(sql_type) for name, sql_type in sql_types.items()}
    )

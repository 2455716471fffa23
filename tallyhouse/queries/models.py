"""Scoring, clustering and forecasting models, each trained on the tables it is applied to."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import declines
from tallyhouse.models.clusters import cluster_customers
from tallyhouse.models.delinquency import score_loans
from tallyhouse.models.forecast import forecast_spend
from tallyhouse.plans.lending import join_latest_credit_report
from tallyhouse.queries.view import DataLocation, get_view


def loan_delinquency_model(
    spark: SparkSession, data: DataLocation, train_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict each loan's delinquency probability, training on loans before ``train_before``."""
    view = get_view(spark, data)
    salts = view.salts("loans", "customer_id")
    loans = join_latest_credit_report(
        view.silver("loans"), view.silver("credit_bureau"), salts
    )
    return score_loans(loans, train_before)


def decline_model(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict decline probability for the last 90 days' transactions, training on earlier ones."""
    view = get_view(spark, data)
    transactions = view.reusable(
        view.silver("transactions").select(*declines.INPUT_COLUMNS)
    )
    return declines.score_recent_transactions(transactions)


def customer_clusters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group customers into five clusters by balances, activity and borrowing."""
    return cluster_customers(get_view(spark, data).gold("customer_360"))


def spend_forecast(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Forecast daily spend per channel for the next 28 days."""
    view = get_view(spark, data)
    return forecast_spend(view.reusable(view.gold("daily_transactions")))

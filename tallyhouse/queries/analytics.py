"""Customer, account and loan analytics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.columns import INGEST_TS, business_columns
from tallyhouse.frames import union_all
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.versions import get_snapshots_as_of
from tallyhouse.plans import activity, history, lending, marts
from tallyhouse.queries.view import DataLocation, View, get_view
from tallyhouse.session import parallel_map
from tallyhouse.times import collect_max_time, collect_load_times


def account_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize accounts and balances per owner, including owners with no customer record."""
    return marts.account_summary(get_view(spark, data).silver("accounts"))


def loan_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize loans, debt and maximum days past due per borrower, including unknown customers."""
    return marts.loan_summary(get_view(spark, data).silver("loans"))


def recent_posted_transactions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the posted transactions used in all 90-day metrics."""
    recent_df = marts.filter_recent_posted(get_view(spark, data).silver("transactions"))
    return recent_df.select(*business_columns(recent_df))


def activity_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize the last 90 days' transactions and spend per account owner with activity."""
    view = get_view(spark, data)
    return marts.activity_summary(view.silver("transactions"), view.silver("accounts"))


def latest_credit_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the latest credit report for each customer who has one."""
    return marts.latest_credit_reports(get_view(spark, data).silver("credit_bureau"))


def transactions_with_owner(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return transactions with a matching account, enriched with customer and account type."""
    view = get_view(spark, data)
    salts = view.salts("transactions", "account_id")
    return activity.join_account_owner(
        view.silver("transactions"), view.silver("accounts"), salts
    )


def segment_category_spend(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Aggregate the last 90 days' spend by customer segment and merchant category."""
    tables = map(
        get_view(spark, data).silver, ("transactions", "accounts", "customers")
    )
    return activity.segment_category_spend(*tables)


def account_monthly_cash_flow(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return inflow, outflow and cumulative net flow per account and month."""
    return activity.monthly_cash_flow(get_view(spark, data).silver("transactions"))


def account_balance_reconciliation(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Reconcile each account's balance change between two snapshots with posted transactions."""
    view = get_view(spark, data)
    snapshots = view.per_load("accounts")
    load_times = collect_load_times(view.raw("accounts"))
    return activity.balance_reconciliation(
        snapshots, view.silver("transactions"), load_times
    )


def idle_active_accounts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return accounts marked active that have no posted transactions in the last 90 days."""
    view = get_view(spark, data)
    return activity.idle_active_accounts(
        view.silver("accounts"), view.silver("transactions")
    )


def approx_active_accounts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate the number of distinct transacting accounts per month and channel."""
    return activity.active_accounts(get_view(spark, data).silver("transactions"))


def approx_ticket_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate the median and tail quantiles of transaction amounts per channel and type."""
    return activity.estimate_amount_quantiles(
        get_view(spark, data).silver("transactions")
    )


def approx_heavy_accounts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the heavy-hitter accounts in the raw transaction feed."""
    return activity.find_heavy_hitter_accounts(
        get_view(spark, data).raw("transactions")
    )


def loan_tape(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each loan with its delinquency bucket and the borrower's latest credit score."""
    view = get_view(spark, data)
    salts = view.salts("loans", "customer_id")
    return lending.loan_tape(view.silver("loans"), view.silver("credit_bureau"), salts)


def loan_score_drift(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each loan with the borrower's origination and latest credit scores."""
    view = get_view(spark, data)
    salts = view.salts("loans", "customer_id")
    return lending.score_drift(
        view.silver("loans"), view.silver("credit_bureau"), salts
    )


def _load_bucket_transitions(spark: SparkSession, data: DataLocation) -> DataFrame:
    view = get_view(spark, data)
    return lending.count_bucket_transitions(
        view.per_load("loans"), collect_load_times(view.raw("loans"))
    )


def loan_roll_rates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute roll rates between delinquency buckets across consecutive deliveries."""
    return lending.roll_rates(_load_bucket_transitions(spark, data))


def delinquency_projection(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Project the delinquency distribution of existing loans over the next 12 deliveries."""
    return lending.delinquency_projection(_load_bucket_transitions(spark, data))


def _load_snapshots(
    view: View, sources: Sequence[str], cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    def load_source_snapshots(name: str) -> DataFrame:
        return get_snapshots_as_of(
            view.per_load(name), view.config.source(name).primary_key, cutoffs
        )

    return parallel_map(view.spark, load_source_snapshots, sources)


def kpi_backfill(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute KPIs as of each customer delivery, using only the data ingested by then."""
    view = get_view(spark, data)
    cutoffs = collect_load_times(view.raw("customers"))
    snapshots = _load_snapshots(
        view, ("customers", "accounts", "credit_bureau", "loans"), cutoffs
    )
    return history.kpi_history(*snapshots, cutoffs)


def risk_tier_migration(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize the customers and exposure that changed risk tier in the latest load."""
    view = get_view(spark, data)
    sources = ("customers", "credit_bureau", "loans")
    latest_ts = collect_max_time(
        union_all(view.raw(name).select(INGEST_TS) for name in sources)
    )
    cutoffs = [latest_ts - timedelta.resolution, latest_ts] if latest_ts else []
    return history.tier_migration(*_load_snapshots(view, sources, cutoffs), latest_ts)


def customer_identity_groups(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Group customers into connected components by shared current or past email addresses."""
    customers = get_view(spark, data).accepted("customers")
    return find_connected_components(customers, member="customer_id", link="email")

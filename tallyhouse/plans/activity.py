"""Transaction activity reports for accounts and customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS
from tallyhouse.frames import union_all
from tallyhouse.functions import banking
from tallyhouse.functions.measures import MONEY_TOTAL, conditional_sum, total
from tallyhouse.functions.sketches import (
    amount_quantile,
    amount_sketch,
    distinct_sketch,
    frequent_items,
    coalesce_for_sketch,
)
from tallyhouse.operators.cleaning import null_if_blank
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.recency import subtract_days, max_time_expr
from tallyhouse.plans.marts import filter_recent_posted

_AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _txn_month() -> Column:
    return F.trunc("txn_ts", "month").alias("month")


def join_account_owner(
    transactions: DataFrame, accounts: DataFrame, salt_counts: Column | None = None
) -> DataFrame:
    """Inner join transactions to accounts to add the customer ID and account type.

    Skewed account keys are salted; see ``salted_join`` for how salt counts are used.
    """
    owners = accounts.select("account_id", "customer_id", "account_type")
    return salted_join(
        transactions, owners, ["account_id"], "inner", ["txn_id"], salt_counts
    ).select(
        "txn_id", *owners.columns, "txn_ts", "amount", "txn_type", "channel", "status"
    )


def segment_category_spend(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate known customers' spend over the last 90 days by segment and merchant category.

    Pre-aggregating by account and then by customer avoids join skew from high-volume accounts,
    and replaces a distinct count of customers with a plain count.
    """
    sum_exprs = F.sum("transactions").alias("transactions"), F.sum("spend").alias(
        "spend"
    )
    per_account = (
        filter_recent_posted(transactions)
        .where(banking.is_debit())
        .groupBy("account_id", "merchant_category")
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("spend"))
    )
    with_owner = per_account.join(accounts, "account_id")
    per_customer = with_owner.groupBy("customer_id", "merchant_category").agg(
        *sum_exprs
    )
    group_keys = ["segment", "merchant_category"]
    return (
        per_customer.join(customers, "customer_id")
        .groupBy(*group_keys)
        .agg(*sum_exprs, F.count("*").alias("customers"))
        .select(
            *group_keys,
            "transactions",
            "customers",
            F.col("spend").cast("decimal(28,2)"),
        )
    )


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute posted inflow, outflow and cumulative net flow per account and month.

    The running sum is computed over monthly aggregates rather than individual transactions.
    """
    is_credit = banking.is_credit()
    is_debit = banking.is_debit()
    money_in = conditional_sum(is_credit, "amount")
    money_out = conditional_sum(is_debit, "amount")
    monthly_totals = (
        transactions.where(banking.is_posted() & (is_credit | is_debit))
        .groupBy("account_id", _txn_month())
        .agg(
            F.count("*").alias("transactions"),
            money_in.alias("money_in"),
            money_out.alias("money_out"),
            (money_in - money_out).cast(MONEY_TOTAL).alias("net_flow"),
        )
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("month")
    return monthly_totals.withColumn(
        "cumulative_net", F.sum("net_flow").over(cumulative_window)
    )


def balance_reconciliation(
    snapshots: DataFrame, transactions: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Reconcile each account's consecutive known balances against its posted transactions.

    Any difference is reported as ``unexplained``. ``snapshots`` has one row per account and load,
    and ``load_times`` lists those loads. Transactions are pre-aggregated per account and load
    interval, so even the busiest account has only a few rows per load in its window partition,
    and no range join is needed.
    """
    load_times_array = F.array(*map(F.lit, load_times)).cast("array<timestamp>")
    interval_start = F.array_max(
        F.filter(load_times_array, lambda ts: ts <= F.col("txn_ts"))
    )
    signed_amount = F.when(banking.is_credit(), F.col("amount")).when(
        banking.is_debit(), -F.col("amount")
    )
    flows = (
        transactions.where(banking.is_posted())
        .groupBy("account_id", interval_start.alias(INGEST_TS))
        .agg(
            F.count(signed_amount).alias("transactions"),
            F.sum(signed_amount).alias("net_flow"),
        )
    )
    balances = snapshots.select("account_id", INGEST_TS, "balance").dropna()
    account_window = Window.partitionBy("account_id")
    last_balance_ts = F.max(F.when(F.isnotnull("balance"), F.col(INGEST_TS)))
    periods = (
        union_all([balances, flows])
        .withColumn("from_ts", last_balance_ts.over(account_window.orderBy(INGEST_TS)))
        .groupBy("account_id", "from_ts")
        .agg(
            F.max("balance").alias("opening_balance"),
            total("transactions").alias("transactions"),
            total("net_flow").cast(MONEY_TOTAL).alias("net_flow"),
        )
    )
    period_window = account_window.orderBy("from_ts")
    closed_periods = periods.select(
        "account_id",
        "from_ts",
        F.lead("from_ts").over(period_window).alias("to_ts"),
        "opening_balance",
        F.lead("opening_balance").over(period_window).alias("closing_balance"),
        "transactions",
        "net_flow",
    ).dropna(subset=["from_ts", "to_ts"])
    return closed_periods.withColumn(
        "unexplained", F.expr("closing_balance - opening_balance - net_flow")
    )


def idle_active_accounts(
    accounts: DataFrame, transactions: DataFrame, days: int = banking.ACTIVITY_DAYS
) -> DataFrame:
    """Return active accounts with nothing posted within ``days`` of the latest transaction."""
    posted = transactions.where(banking.is_posted())
    last_posted = posted.groupBy("account_id").agg(
        F.max("txn_ts").alias("last_posted_ts")
    )
    max_txn_ts = max_time_expr(transactions, "txn_ts")
    last_posted_ts = F.col("last_posted_ts")
    return (
        accounts.where(banking.is_active())
        .select("account_id", "customer_id", "open_date", "balance")
        .join(last_posted, "account_id", "left")
        .where(
            last_posted_ts.isNull() | (last_posted_ts < subtract_days(max_txn_ts, days))
        )
        .withColumn("idle_days", F.datediff(max_txn_ts, last_posted_ts))
    )


def active_accounts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct accounts with posted transactions per month, by channel and overall.

    Monthly totals merge the per-channel HLL sketches, so transactions are aggregated only once.
    """
    per_channel = (
        coalesce_for_sketch(transactions.where(banking.is_posted()))
        .groupBy(_txn_month(), "channel")
        .agg(
            F.count("*").alias("rows"), distinct_sketch("account_id").alias("accounts")
        )
    )
    return per_channel.groupingSets(
        [["month", "channel"], ["month"]], "month", "channel"
    ).agg(
        (F.grouping("channel") == 1).alias("all_channels"),
        F.sum("rows").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of posted amounts per channel and transaction type."""
    return (
        coalesce_for_sketch(transactions.where(banking.is_posted()))
        .groupBy("channel", "txn_type")
        .agg(
            F.count("*").alias("transactions"), amount_sketch("amount").alias("amounts")
        )
        .withColumns(
            {
                name: amount_quantile("amounts", q)
                for name, q in _AMOUNT_QUANTILES.items()
            }
        )
        .drop("amounts")
    )


def find_heavy_hitter_accounts(
    raw_transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find accounts that appear in at least ``min_share`` of the raw rows with an account ID.

    Counts are approximate, so accounts just below the threshold may be included. A frequent-items
    sketch is built in a single scan, so the long tail of accounts is never shuffled.
    """
    account_ids = raw_transactions.select(
        null_if_blank("account_id").alias("account_id")
    ).dropna()
    sketch_df = coalesce_for_sketch(account_ids).agg(
        frequent_items("account_id", min_share).alias("frequent"),
        F.count("*").alias("total_rows"),
    )
    candidates = sketch_df.selectExpr(
        "inline(frequent) AS (account_id, estimated_rows)", "total_rows"
    )
    return candidates.where(F.col("estimated_rows") / F.col("total_rows") >= min_share)

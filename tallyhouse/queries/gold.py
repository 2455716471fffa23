"""Replays that build, refresh and query the gold marts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import GOLD_UPDATED_TS, business_columns
from tallyhouse.jobs import gold
from tallyhouse.jobs.refresh import LIVE_DAILY_TABLE, refresh_daily_transactions
from tallyhouse.jobs.silver import upsert_rows
from tallyhouse.jobs.summaries import mart_summary
from tallyhouse.plans import metrics, quality
from tallyhouse.queries.replay import Replay, split_backfill_and_latest
from tallyhouse.queries.view import ArchiveView
from tallyhouse.storage.warehouse import Warehouse

METRIC_BREAKDOWN_SQL = """
    WITH parts AS (
        SELECT 'segment' AS dimension, segment AS member,
               stack(2, 'deposits', SUM(deposits),
                        'high_risk_customers', CAST(SUM(high_risk_customers) AS DECIMAL(38, 2)))
               AS (metric, value)
        FROM customer_360 GROUP BY segment
        UNION ALL
        SELECT 'product', product,
               stack(2, 'loan_book', SUM(loan_book), 'delinquent_balance', SUM(delinquent_balance))
        FROM loan_portfolio_risk GROUP BY product
        UNION ALL
        SELECT 'channel', channel, 'spend', SUM(spend)
        FROM daily_transactions GROUP BY channel
    )
    SELECT metric, dimension, member, value,
           ROUND(try_divide(100 * value, SUM(value) OVER (PARTITION BY metric)), 1) AS share_pct
    FROM parts
    ORDER BY metric, value DESC, member
"""


def _build_and_read_mart(spark: SparkSession, archive: str, name: str) -> DataFrame:
    warehouse = Replay(spark, archive).warehouse
    gold.materialize_mart(warehouse, name, ArchiveView(spark, archive).gold(name))
    mart_df = warehouse.read("gold", name)
    return mart_df.select(*business_columns(mart_df))


def customer_360(spark: SparkSession, archive: str) -> DataFrame:
    """Materialize the mart of each customer's balances, activity, credit, loans and risk tier."""
    return _build_and_read_mart(spark, archive, "customer_360")


def daily_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Materialize the mart of volume, amounts and decline rate per day, channel and type."""
    return _build_and_read_mart(spark, archive, "daily_transactions")


def loan_portfolio_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Materialize the mart of exposure, rate and score per product and delinquency bucket."""
    return _build_and_read_mart(spark, archive, "loan_portfolio_risk")


def _build_warehouse_with_marts(spark: SparkSession, archive: str) -> Warehouse:
    warehouse = Replay(spark, archive).store_silver()
    gold.build_marts(warehouse)
    return warehouse


def gold_build_marts(spark: SparkSession, archive: str) -> DataFrame:
    """Build the three marts from stored silver tables and report their sizes and totals."""
    return mart_summary(_build_warehouse_with_marts(spark, archive))


def mart_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile counts and monetary totals in the stored marts against the silver tables."""
    return quality.mart_reconciliation(_build_warehouse_with_marts(spark, archive))


def adhoc_mart_question(
    spark: SparkSession, archive: str, question: str = METRIC_BREAKDOWN_SQL
) -> DataFrame:
    """Run an ad hoc SQL query on the stored marts, defaulting to a breakdown of each metric."""
    return metrics.round_for_display(
        metrics.ask(_build_warehouse_with_marts(spark, archive), question)
    )


def daily_transactions_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Return the daily mart after the latest delivery, flagging updated rows as ``refreshed``."""
    replay, spec = Replay.of(spark, archive, "transactions")
    for batch_df in split_backfill_and_latest(replay.loaded(spec)):
        run_ts = datetime.now(UTC)
        upsert_rows(replay.warehouse, spec, batch_df, run_ts)
        refresh_daily_transactions(replay.warehouse, run_ts)
    mart_df = replay.warehouse.read("gold", LIVE_DAILY_TABLE)
    is_refreshed = (F.col(GOLD_UPDATED_TS) == run_ts).alias("refreshed")
    return mart_df.select(*business_columns(mart_df), is_refreshed)

"""Streaming steps that monitor the incoming transaction feed before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS
from tallyhouse.config import SourceSpec
from tallyhouse.functions import banking
from tallyhouse.functions.measures import conditional_sum
from tallyhouse.operators import cleaning
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.tables import Table, TableGroup
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import Batch

# Number of declined transactions per account and clock hour that triggers an alert.
DECLINE_ALERT_THRESHOLD = 3

_SOURCE = "transactions"
_ACCOUNT_HOUR_KEYS = ["account_id", "hour_start"]


def delivery_quality(
    raw_df: DataFrame, spec: SourceSpec, accounts_df: DataFrame
) -> DataFrame:
    """Compute data quality metrics for each delivery.

    Counts total rows, rejected rows, and valid rows with a negative amount or an unknown account.
    """
    is_valid = cleaning.is_valid(spec.required_columns)
    # Group rejected rows under a null account, and pre-aggregate so hot keys do not skew the join.
    account_key = F.when(is_valid, F.col("account_id")).alias("account_id")
    account_counts_df = (
        cleaning.conform_to_schema(raw_df, spec)
        .groupBy(F.col(INGEST_TS).alias("delivered_at"), account_key)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_valid & (F.col("amount") < 0)).alias("negative"),
        )
    )
    known_accounts_df = accounts_df.select("account_id", F.lit(True).alias("known"))
    is_rejected = F.isnull("account_id")
    return (
        account_counts_df.join(known_accounts_df, "account_id", "left")
        .groupBy("delivered_at")
        .agg(
            F.sum("n").alias("rows"),
            conditional_sum(is_rejected, "n").alias("rejected"),
            F.sum("negative").alias("negative_amounts"),
            conditional_sum(~is_rejected & F.isnull("known"), "n").alias(
                "unknown_accounts"
            ),
        )
    )


def monitor_quality(warehouse: Warehouse, batch: Batch) -> None:
    """Add the batch's counts to ``gold.delivery_quality``, exactly once."""
    name = "delivery_quality"
    group = warehouse.group("gold", name)
    if batch.is_in(group):
        return
    spec = warehouse.config.source(_SOURCE)
    accounts_df = warehouse.read("silver", "accounts")
    counts_df = delivery_quality(batch.rows[_SOURCE], spec, accounts_df)
    if name in group.tables:
        sums = [F.sum(column).alias(column) for column in counts_df.columns[1:]]
        counts_df = (
            counts_df.unionByName(group.tables[name].read())
            .groupBy("delivered_at")
            .agg(*sums)
        )
    group.commit({name: group.write(counts_df)}, batch.receipt)


def detect_decline_bursts(
    declines_df: DataFrame, threshold: int = DECLINE_ALERT_THRESHOLD
) -> DataFrame:
    """Return the account-hours with at least ``threshold`` distinct declined transactions."""
    return (
        declines_df.groupBy(*_ACCOUNT_HOUR_KEYS)
        .agg(
            F.count_distinct("txn_id").alias("declines"),
            F.min("txn_ts").alias("first_ts"),
            F.max("txn_ts").alias("last_ts"),
        )
        .where(F.col("declines") >= threshold)
    )


def raise_decline_alerts(warehouse: Warehouse, batch: Batch) -> None:
    """Update ``gold.decline_alerts``, which has one row per account and hour.

    Every decline is logged in ``gold.declines``, since late data can push an earlier hour to the
    threshold. Both tables are partitioned by date, and only affected partitions are recomputed.
    """
    group = warehouse.group("gold", "decline_alerts")
    if batch.is_in(group):
        return
    valid_df = cleaning.clean_and_validate(
        batch.rows[_SOURCE], warehouse.config.source(_SOURCE)
    )
    hour = F.date_trunc("hour", "txn_ts").alias("hour_start")
    declines_df = valid_df.where(banking.is_declined()).select(
        "account_id", hour, "txn_id", "txn_ts"
    )
    new_declines = _write_by_date(group, declines_df.distinct())
    all_declines = group.table("declines") + new_declines
    alerts = group.table("decline_alerts")
    bursts_df = detect_decline_bursts(all_declines.only(new_declines.partitions).read())
    alerts = (
        alerts - alerts.only(new_declines.partitions) + _write_by_date(group, bursts_df)
    )
    group.commit({"declines": all_declines, "decline_alerts": alerts}, batch.receipt)


def _write_by_date(group: TableGroup, df: DataFrame) -> Table:
    """Write ``df`` partitioned by date.

    Range partitioning gives a low-volume date one file, but spreads a skewed hour over many tasks.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    repartitioned_df = df.repartitionByRange(
        num_partitions, "hour_start", F.xxhash64(*df.columns)
    )
    return group.write(repartitioned_df, F.to_date("hour_start"))

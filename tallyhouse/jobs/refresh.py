"""Refresh jobs that keep gold tables in sync with silver between pipeline runs.

These jobs bypass the quality gate, so they never modify the published marts. Each table is
committed with the silver versions it was built from. A refresh compares those with the current
versions, so it is idempotent and can run after any number of loads, from a batch job or a stream.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from hashlib import sha256

from pyspark.sql import functions as F

from tallyhouse.functions.banking import ACTIVITY_DAYS
from tallyhouse.jobs.gold import (
    SilverSnapshot,
    add_updated_timestamp,
    write_refreshed_daily_mart,
)
from tallyhouse.plans import marts
from tallyhouse.storage.tables import PART_COLUMN, PARTITION_COLUMN, Table, TableGroup
from tallyhouse.storage.warehouse import Warehouse

LIVE_DAILY_TABLE = "daily_transactions_live"
ACTIVITY_TABLE = "customer_activity"
ACCOUNT_DAYS_TABLE = "account_days"
TIERS_TABLE = "risk_tiers"

_TIER_COLUMNS = ("customer_id", "credit_score", "max_days_past_due", "risk_tier")
_ACTIVITY_MICROS = ACTIVITY_DAYS * 24 * 3600 * 10**6
# Progress metadata key: the latest transaction timestamp in each silver part, in microseconds.
_MAX_TS_PER_PART_KEY = "newest_per_part"


def refresh_daily_transactions(
    warehouse: Warehouse, now: datetime | None = None
) -> None:
    """Refresh the live, unvalidated version of the daily mart, replacing only the affected days."""
    gold = warehouse.group("gold", LIVE_DAILY_TABLE)
    silver = SilverSnapshot(warehouse, ["transactions"])
    if gold.progress.get(LIVE_DAILY_TABLE) != silver.versions:
        table = write_refreshed_daily_mart(gold, silver, now, LIVE_DAILY_TABLE)
        gold.commit({LIVE_DAILY_TABLE: table}, {LIVE_DAILY_TABLE: silver.versions})


def refresh_customer_activity(
    warehouse: Warehouse, now: datetime | None = None
) -> None:
    """Refresh ``gold.customer_activity``, which covers each customer's trailing 90 days.

    A newer transaction advances the window for all customers, so activity is aggregated from
    ``gold.account_days``. Those daily totals are computed when a silver part enters the window and
    dropped when it leaves.
    """
    gold = warehouse.group("gold", ACTIVITY_TABLE)
    silver = SilverSnapshot(warehouse, ["transactions", "accounts"])
    if gold.progress.get(ACTIVITY_TABLE) != silver.versions:
        transactions, accounts = silver.tables.values()
        max_ts_per_part = _get_max_ts_per_part(
            transactions, gold.progress.get(_MAX_TS_PER_PART_KEY, {})
        )
        account_days = _write_account_days(
            gold, _prune_parts_to_window(transactions, max_ts_per_part)
        )
        activity_df = marts.summarize_activity_from_daily(
            account_days.read(), transactions.read(), accounts.read()
        )
        tables = {
            ACCOUNT_DAYS_TABLE: account_days,
            ACTIVITY_TABLE: gold.write(add_updated_timestamp(activity_df, now)),
        }
        gold.commit(
            tables,
            {ACTIVITY_TABLE: silver.versions, _MAX_TS_PER_PART_KEY: max_ts_per_part},
        )


def refresh_risk_tiers(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Recompute all risk tiers from current loans and credit reports, so tiers can also go down."""
    gold = warehouse.group("gold", TIERS_TABLE)
    silver = SilverSnapshot(warehouse, ["customers", "credit_bureau", "loans"])
    if gold.progress.get(TIERS_TABLE) != silver.versions:
        profile_df = marts.risk_profile(
            *(table.read() for table in silver.tables.values())
        )
        tiers = gold.write(
            add_updated_timestamp(profile_df.select(*_TIER_COLUMNS), now)
        )
        gold.commit({TIERS_TABLE: tiers}, {TIERS_TABLE: silver.versions})


def _get_max_ts_per_part(
    transactions: Table, cached: Mapping[str, int | None]
) -> dict[str, int | None]:
    """Return each part's max timestamp. Parts are immutable, so ``cached`` ones are not reread."""
    new_parts_df = transactions.keeping(
        lambda part: part not in cached
    ).read_with_part()
    max_ts = F.unix_micros(F.max("txn_ts").cast("timestamp"))
    max_ts_per_part = {
        **cached,
        **dict(new_parts_df.groupBy(PART_COLUMN).agg(max_ts).collect()),
    }
    return {part: max_ts_per_part.get(part) for part in transactions.parts}


def _prune_parts_to_window(
    transactions: Table, max_ts_per_part: Mapping[str, int | None]
) -> Table:
    """Return the parts with data in the trailing window that ends at the latest transaction."""
    non_null_ts = {
        part: micros for part, micros in max_ts_per_part.items() if micros is not None
    }
    window_start = max(non_null_ts.values(), default=0) - _ACTIVITY_MICROS
    return transactions.keeping(
        lambda part: part in non_null_ts and non_null_ts[part] >= window_start
    )


def _write_account_days(gold: TableGroup, transactions: Table) -> Table:
    """Write daily account totals partitioned by source silver part, so they are dropped with it."""
    part_hashes = {
        part: sha256(part.encode()).hexdigest() for part in transactions.parts
    }
    retained = gold.table(ACCOUNT_DAYS_TABLE).only(set(part_hashes.values()))
    existing_partitions = retained.partitions
    new_parts_df = transactions.keeping(
        lambda part: part_hashes[part] not in existing_partitions
    ).read_with_part()
    totals_df = marts.account_days(
        new_parts_df.withColumn(PARTITION_COLUMN, F.sha2(PART_COLUMN, 256)),
        PARTITION_COLUMN,
    )
    return retained + gold.write(totals_df, F.col(PARTITION_COLUMN))


# Maps each refreshable gold table to its refresh job.
REFRESHES = {
    LIVE_DAILY_TABLE: refresh_daily_transactions,
    ACTIVITY_TABLE: refresh_customer_activity,
    TIERS_TABLE: refresh_risk_tiers,
}

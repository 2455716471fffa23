"""Streaming steps that update the warehouse layers. Each is idempotent for a given batch."""

from __future__ import annotations

from tallyhouse.jobs import refresh, silver
from tallyhouse.jobs.bronze import append_streamed
from tallyhouse.session import parallel_map
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import Batch


def store_and_refine(warehouse: Warehouse, batch: Batch) -> None:
    """Append the batch to bronze exactly once, then update the silver and quarantine tables."""

    def load_source(name: str) -> None:
        spec = warehouse.config.source(name)
        bronze = warehouse.group("bronze", name)
        if not batch.is_in(bronze):
            raw_df = None if name in batch.files else batch.rows[name]
            append_streamed(bronze, spec, raw_df, batch.receipt, batch.files.get(name))
        silver.refine_source(warehouse, spec)

    parallel_map(warehouse.spark, load_source, batch.rows)


def upsert_silver(warehouse: Warehouse, batch: Batch) -> None:
    """Upsert the batch directly into silver, for feeds whose raw rows are archived elsewhere."""

    def upsert_source(name: str) -> None:
        raw_df = batch.rows[name]
        # With multiple feeds, a batch may contain rows from only one of them.
        skip_if_empty = (
            len(batch.rows) > 1 and name in warehouse.group("silver", name).tables
        )
        if not (skip_if_empty and raw_df.isEmpty()):
            silver.upsert_rows(warehouse, warehouse.config.source(name), raw_df)

    parallel_map(warehouse.spark, upsert_source, batch.rows)


def update_daily_transactions(warehouse: Warehouse, batch: Batch) -> None:
    """Apply what changed in the silver transactions to ``gold.daily_transactions_live``."""
    refresh.refresh_daily_transactions(warehouse)


def update_customer_activity(warehouse: Warehouse, batch: Batch) -> None:
    """Advance the 90-day window of ``gold.customer_activity`` to the latest silver transaction."""
    refresh.refresh_customer_activity(warehouse)


def update_risk_tiers(warehouse: Warehouse, batch: Batch) -> None:
    """Apply changes in silver loans and credit reports to ``gold.risk_tiers``."""
    refresh.refresh_risk_tiers(warehouse)

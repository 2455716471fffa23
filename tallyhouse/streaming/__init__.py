"""Incremental updates to the warehouse layers with Structured Streaming.

A single query reads one or more feeds and runs a list of steps on each micro-batch::

    steps = [store_and_refine, update_daily_transactions, raise_decline_alerts]
    follow(warehouse, "payments", [file_feed(warehouse, spec)], steps).start()

Transactions and corrections can arrive arbitrarily late, so no watermark could safely expire
state. Steps therefore persist their state in tables instead of the state store.
"""

from tallyhouse.streaming.feeds import Feed, file_feed, row_feed
from tallyhouse.streaming.monitors import monitor_quality, raise_decline_alerts
from tallyhouse.streaming.runner import Batch, catch_up, follow
from tallyhouse.streaming.steps import (
    store_and_refine,
    update_customer_activity,
    update_daily_transactions,
    update_risk_tiers,
    upsert_silver,
)

# Maps each gold table to the step that updates it.
GOLD_STEPS = {
    "daily_transactions_live": update_daily_transactions,
    "customer_activity": update_customer_activity,
    "risk_tiers": update_risk_tiers,
    "delivery_quality": monitor_quality,
    "decline_alerts": raise_decline_alerts,
}

__all__ = [
    "GOLD_STEPS",
    "Batch",
    "Feed",
    "catch_up",
    "file_feed",
    "follow",
    "monitor_quality",
    "raise_decline_alerts",
    "row_feed",
    "store_and_refine",
    "update_customer_activity",
    "update_daily_transactions",
    "update_risk_tiers",
    "upsert_silver",
]

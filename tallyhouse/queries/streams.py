"""Queries that replay the archive through the streaming jobs.

Each stream consumes the backlog and stops. It is then restarted from its checkpoint once the last
delivery has arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import streaming
from tallyhouse.columns import INGEST_TS, business_columns
from tallyhouse.config import SourceSpec
from tallyhouse.jobs.bronze import create_if_missing
from tallyhouse.jobs.silver import refine_source
from tallyhouse.jobs.summaries import file_summary
from tallyhouse.queries.replay import Replay, split_backfill_and_latest
from tallyhouse.session import parallel_map
from tallyhouse.sources.landing import DELIVERED_AT
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import Step


def _replay_streams(
    spark: SparkSession,
    archive: str,
    sources: Sequence[str],
    steps: Sequence[Step],
    fixed: str | None = None,
) -> Warehouse:
    """Stream ``sources`` through ``steps``, preloading the static source ``fixed`` into silver."""
    replay = Replay(spark, archive)
    warehouse = replay.warehouse
    specs = [replay.config.source(name) for name in sources]
    if fixed:
        replay.store_silver(fixed)

    def get_landing_path(spec: SourceSpec) -> str:
        return (warehouse.landing / spec.path).path

    def write_batch(source_batch: tuple[SourceSpec, DataFrame]) -> None:
        spec, batch_df = source_batch
        batch_df.write.mode("append").parquet(get_landing_path(spec))

    batches_by_source = parallel_map(
        spark, lambda s: split_backfill_and_latest(replay.rows(s), DELIVERED_AT), specs
    )
    for batches in zip(*batches_by_source, strict=True):
        parallel_map(spark, write_batch, zip(specs, batches, strict=True))
        feeds = [
            streaming.row_feed(replay.spark, spec, get_landing_path(spec))
            for spec in specs
        ]
        streaming.catch_up(streaming.follow(warehouse, "replay", feeds, steps))
    return warehouse


def _gold(warehouse: Warehouse, name: str) -> DataFrame:
    gold_df = warehouse.read("gold", name)
    return gold_df.select(*business_columns(gold_df))


def stream_silver_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Stream transactions into bronze, silver and quarantine, and return the silver table."""
    warehouse = _replay_streams(
        spark, archive, ["transactions"], [streaming.store_and_refine]
    )
    silver_df = warehouse.read("silver", "transactions")
    return silver_df.select(*business_columns(silver_df), INGEST_TS)


def stream_daily_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Return the daily mart, updated after each batch of new, late and corrected transactions."""
    steps = [streaming.upsert_silver, streaming.update_daily_transactions]
    return _gold(
        _replay_streams(spark, archive, ["transactions"], steps),
        "daily_transactions_live",
    )


def stream_customer_activity(spark: SparkSession, archive: str) -> DataFrame:
    """Return each customer's trailing 90-day activity, updated after each transaction batch."""
    steps = [streaming.upsert_silver, streaming.update_customer_activity]
    warehouse = _replay_streams(
        spark, archive, ["transactions"], steps, fixed="accounts"
    )
    return _gold(warehouse, "customer_activity")


def stream_risk_tiers(spark: SparkSession, archive: str) -> DataFrame:
    """Return each customer's risk tier, updated from the loan and credit report streams."""
    steps = [streaming.upsert_silver, streaming.update_risk_tiers]
    warehouse = _replay_streams(
        spark, archive, ["loans", "credit_bureau"], steps, fixed="customers"
    )
    return _gold(warehouse, "risk_tiers")


def stream_quality_monitor(spark: SparkSession, archive: str) -> DataFrame:
    """Return the bad row counts per transaction delivery, computed during streaming."""
    steps = [streaming.monitor_quality]
    warehouse = _replay_streams(
        spark, archive, ["transactions"], steps, fixed="accounts"
    )
    return _gold(warehouse, "delivery_quality")


def stream_decline_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return streaming alerts for each account and hour with three or more declines."""
    steps = [streaming.raise_decline_alerts]
    return _gold(
        _replay_streams(spark, archive, ["transactions"], steps), "decline_alerts"
    )


def stream_file_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Stream landed payment files across two restarts and summarize each file's outcome."""
    replay, spec = Replay.of(spark, archive, "payment_files")
    warehouse = replay.warehouse

    def run_stream() -> None:
        feeds = [streaming.file_feed(warehouse, spec)]
        steps = [streaming.store_and_refine]
        streaming.catch_up(streaming.follow(warehouse, "replay", feeds, steps))

    for files_df in split_backfill_and_latest(replay.files(spec), DELIVERED_AT):
        replay.land(spec, files_df)
        run_stream()
    run_stream()

    # A stream with no input files never runs a batch, so its tables may not exist yet.
    create_if_missing(warehouse.group("bronze", spec.name), spec)
    refine_source(warehouse, spec)
    return file_summary(warehouse, spec)

"""Queries that build silver and quarantine tables from archived deliveries."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.columns import INGEST_TS, SOURCE_FILE, SOURCE_SYSTEM, business_columns
from tallyhouse.jobs import silver
from tallyhouse.jobs.run import run
from tallyhouse.jobs.upsert import upsert_actions
from tallyhouse.operators import cleaning
from tallyhouse.operators.versions import build_scd2_history
from tallyhouse.queries.replay import (
    Replay,
    split_backfill_and_latest,
    ingest_payment_files,
)
from tallyhouse.queries.view import ArchiveView
from tallyhouse.sources.landing import DELIVERED_AT
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.times import collect_load_times


def standardize_text(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the text rules to all raw customer rows: blanks to null, trimming and casing."""
    view = ArchiveView(spark, archive)
    cleaned_df = cleaning.apply_text_rules(
        view.raw("customers"), view.config.source("customers")
    )
    return cleaned_df.withColumnRenamed(INGEST_TS, DELIVERED_AT)


def safe_cast(spark: SparkSession, archive: str) -> DataFrame:
    """Cast all raw loan rows to their declared types, returning null where a cast fails."""
    view = ArchiveView(spark, archive)
    typed_df = cleaning.conform_to_schema(
        view.raw("loans"), view.config.source("loans")
    )
    return typed_df.withColumnRenamed(INGEST_TS, DELIVERED_AT)


def _build_and_read_silver(spark: SparkSession, archive: str, source: str) -> DataFrame:
    replay, spec = Replay.of(spark, archive, source)
    for batch_df in split_backfill_and_latest(replay.loaded(spec)):
        silver.refine_rows(replay.warehouse, spec, batch_df)
    return replay.warehouse.read("silver", source).select(
        *spec.columns, SOURCE_SYSTEM, INGEST_TS
    )


def silver_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver table with the latest valid record for each customer ever delivered."""
    return _build_and_read_silver(spark, archive, "customers")


def silver_accounts(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver table with the latest valid record for each account ever delivered."""
    return _build_and_read_silver(spark, archive, "accounts")


def silver_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Build deduplicated silver transactions, handling late, resent and corrected records."""
    return _build_and_read_silver(spark, archive, "transactions")


def silver_loans(spark: SparkSession, archive: str) -> DataFrame:
    """The stored silver table with the latest valid row of every loan ever delivered."""
    return _build_and_read_silver(spark, archive, "loans")


def silver_credit_bureau(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver table with the latest valid report per customer and report date."""
    return _build_and_read_silver(spark, archive, "credit_bureau")


def silver_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Return the silver transactions after the last delivery, with each row's upsert action."""
    replay, spec = Replay.of(spark, archive, "transactions")
    backfill_df, latest_df = split_backfill_and_latest(replay.loaded(spec))
    before = silver.upsert_rows(replay.warehouse, spec, backfill_df)
    now = datetime.now(UTC)
    after = silver.upsert_rows(replay.warehouse, spec, latest_df, now)
    return upsert_actions(before, after, spec, now).select(
        *spec.columns, INGEST_TS, "action"
    )


def quarantine_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Build the quarantine table with every invalid transaction row and its reject reason."""
    replay, spec = Replay.of(spark, archive, "transactions")
    silver.replace_quarantine(replay.warehouse, spec, replay.loaded(spec))
    return replay.warehouse.read("silver", spec.quarantine_table).drop(SOURCE_FILE)


def quarantine_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Build the customer quarantine table, which retains only the last delivery's rejects."""
    replay, spec = Replay.of(spark, archive, "customers")
    bronze_df = replay.loaded(spec)
    for batch_df in [
        bronze_df.where(bronze_df[INGEST_TS] == ts)
        for ts in collect_load_times(bronze_df)
    ] or [bronze_df]:
        silver.replace_quarantine(replay.warehouse, spec, batch_df)
    return replay.warehouse.read("silver", spec.quarantine_table).drop(SOURCE_FILE)


def csv_files_to_silver(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver table from the payment files, including each row's source file."""
    warehouse, spec = ingest_payment_files(spark, archive)
    silver.refine_source(warehouse, spec)
    return warehouse.read("silver", spec.name).select(
        *spec.columns, SOURCE_FILE, INGEST_TS
    )


def onboard_new_source(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver table for app events, a source defined entirely in configuration."""
    replay, spec = Replay.of(spark, archive, "app_events")
    warehouse = Warehouse(spark, replace(replay.config, landing_path=str(archive)))
    run(warehouse, ["bronze", "silver"])
    events_df = warehouse.read("silver", spec.name)
    return events_df.select(*business_columns(events_df), SOURCE_SYSTEM)


def customer_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build the SCD Type 2 customer history table, with a validity period for each version."""
    replay, spec = Replay.of(spark, archive, "customers")
    history_df = build_scd2_history(
        ArchiveView(spark, archive).per_load(spec.name), spec.primary_key
    )
    return replay.warehouse.replace("silver", "customer_history", history_df)

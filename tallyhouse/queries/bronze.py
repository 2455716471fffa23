"""Replays that load archived deliveries into bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.columns import INGEST_TS, SOURCE_FILE
from tallyhouse.jobs import bronze
from tallyhouse.jobs.run import run
from tallyhouse.jobs.silver import upsert_rows
from tallyhouse.jobs.summaries import ingest_summary
from tallyhouse.operators.cleaning import align_columns
from tallyhouse.plans.feeds import column_completeness
from tallyhouse.queries.replay import (
    Replay,
    split_backfill_and_latest,
    land_archive_as_csv,
    ingest_payment_files,
)

LOOKBACK_DAYS = 3


def bronze_ingest_sources(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest every enabled source from landed CSV files and report the table sizes."""
    warehouse = land_archive_as_csv(spark, archive)
    run(warehouse, ["bronze"])
    return ingest_summary(warehouse)


def bronze_csv_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw transaction fields and lineage columns for each line of the payment files."""
    warehouse, spec = ingest_payment_files(spark, archive)
    return align_columns(warehouse.read("bronze", spec.name), spec)


def bronze_schema_evolution(spark: SparkSession, archive: str) -> DataFrame:
    """Ingest the payment files with schema evolution and report column completeness."""
    warehouse, spec = ingest_payment_files(spark, archive)
    return column_completeness(warehouse.read("bronze", spec.name))


def _backfill_bronze(spark: SparkSession, archive: str, source: str) -> DataFrame:
    replay, spec = Replay.of(spark, archive, source)
    bronze.backfill_source(replay.warehouse, spec, replay.loaded(spec))
    return replay.warehouse.read("bronze", source).drop(SOURCE_FILE)


def bronze_full_load(spark: SparkSession, archive: str) -> DataFrame:
    """Return bronze accounts after overwriting the table with each full delivery in order."""
    return _backfill_bronze(spark, archive, "accounts")


def bronze_append_load(spark: SparkSession, archive: str) -> DataFrame:
    """Return bronze transactions after appending each incremental delivery."""
    return _backfill_bronze(spark, archive, "transactions")


def high_water_load(spark: SparkSession, archive: str) -> DataFrame:
    """Return the rows ingested from the latest transaction delivery with a three-day lookback."""
    replay, spec = Replay.of(
        spark, archive, "transactions", lookback_days=LOOKBACK_DAYS
    )
    backfill_df, latest_df = split_backfill_and_latest(replay.loaded(spec))
    upsert_rows(replay.warehouse, spec, backfill_df)
    bronze.backfill_source(replay.warehouse, spec, latest_df)
    return replay.warehouse.read("bronze", spec.name).select(*spec.columns, INGEST_TS)

"""End-to-end pipeline runs over the archive, including interrupted and failed runs."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS, REJECT_REASON
from tallyhouse.config import LAYERS, SourceSpec
from tallyhouse.frames import create_small_df, union_with_label, union_all
from tallyhouse.functions.measures import total
from tallyhouse.jobs import bronze, gold, silver, summaries
from tallyhouse.jobs.run import run
from tallyhouse.operators.checks import QualityError
from tallyhouse.plans.dashboard_sql import read_dashboard
from tallyhouse.plans.quality import get_quality_checks
from tallyhouse.queries.replay import (
    Replay,
    split_backfill_and_latest,
    land_archive_as_csv,
    replay_bronze_and_silver,
)
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.times import collect_load_times

_DASHBOARD_HISTORY_SCHEMA = (
    "run_ts timestamp, tile string, label_1 string, label_2 string, measure string, "
    "value decimal(38,2)"
)


def end_to_end_run(spark: SparkSession, archive: str) -> DataFrame:
    """Run from landed CSVs to marts with no quality gate; return table sizes and check results."""
    warehouse = land_archive_as_csv(spark, archive)
    try:
        report = run(warehouse, gated=False)
    except QualityError as exc:
        report = exc.report
    return summaries.run_summary(warehouse, report)


def silver_refine_sources(spark: SparkSession, archive: str) -> DataFrame:
    """Build silver from stored bronze for every source and summarize the row outcomes."""
    return summaries.refine_summary(replay_bronze_and_silver(spark, archive).warehouse)


def resume_stopped_run(spark: SparkSession, archive: str) -> DataFrame:
    """Interrupt the last transaction load after bronze, rerun it, and reconcile row counts."""
    replay, spec = Replay.of(spark, archive, "transactions")
    backfill_df, latest_df = split_backfill_and_latest(replay.loaded(spec))
    for batch_df, run_silver in (
        (backfill_df, True),
        (latest_df, False),
        (latest_df, True),
    ):
        warehouse = Warehouse(replay.spark, replay.config)
        bronze.backfill_source(warehouse, spec, batch_df)
        if run_silver:
            silver.refine_source(warehouse, spec)
    return summaries.delivery_summary(warehouse, spec)


def run_after_rule_change(spark: SparkSession, archive: str) -> DataFrame:
    """Return silver and quarantined transactions after tightening the rules for the last run."""
    replay, spec = Replay.of(spark, archive, "transactions")
    label_cols = ["txn_type", "channel", "status"]
    strict_spec = replace(
        spec, trim=label_cols, lowercase=label_cols, required=[*spec.required, "status"]
    )
    for run_spec, batch_df in zip(
        (spec, strict_spec), split_backfill_and_latest(replay.loaded(spec)), strict=True
    ):
        warehouse = Warehouse(replay.spark, replace(replay.config, sources=[run_spec]))
        bronze.backfill_source(warehouse, run_spec, batch_df)
        run(warehouse, ["silver"])
    tables = {"silver": spec.name, "quarantine": spec.quarantine_table}
    stored_df = union_with_label(
        "stored_in",
        {label: warehouse.read("silver", name) for label, name in tables.items()},
    )
    return stored_df.select("stored_in", *spec.columns, INGEST_TS, REJECT_REASON)


def live_sql_dashboard(spark: SparkSession, archive: str) -> DataFrame:
    """Return the results of re-executing the same dashboard queries after each ungated run.

    Each layer uses a temporary schema so that no production view is replaced.
    """
    replay = Replay(spark, archive)
    schemas = {layer: f"{layer}_replay_{uuid.uuid4().hex}" for layer in LAYERS}
    warehouse = Warehouse(spark, replace(replay.config, schemas=schemas, views=True))
    snapshots = [create_small_df(spark, [], _DASHBOARD_HISTORY_SCHEMA)]

    def backfill_bronze(run_ts: datetime, spec: SourceSpec) -> None:
        bronze.backfill_source(
            warehouse, spec, replay.loaded(spec).where(F.col(INGEST_TS) <= run_ts)
        )

    try:
        for run_ts in collect_load_times(
            replay.loaded(replay.config.source("customers"))
        ):
            replay.each_source(partial(backfill_bronze, run_ts))
            run(warehouse, ["silver", "gold"], now=run_ts)
            dashboard_df = read_dashboard(spark, schemas["gold"]).withColumn(
                "run_ts", F.lit(run_ts)
            )
            snapshots.append(materialize(dashboard_df))
    finally:
        for schema in schemas.values():
            spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")
    return union_all(snapshots)


def gated_mart_publish(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize the published marts after a quality-gated run for each customer delivery."""
    replay = Replay(spark, archive)
    warehouse = replay.warehouse
    run_times = collect_load_times(replay.loaded(replay.config.source("customers")))

    def run_with_quality_gate(previous_ts: datetime | None, run_ts: datetime) -> tuple:
        in_window = F.col(INGEST_TS) <= run_ts
        if previous_ts:
            in_window &= F.col(INGEST_TS) > previous_ts
        replay.each_source(
            lambda spec: silver.upsert_rows(
                warehouse, spec, replay.loaded(spec).where(in_window)
            )
        )
        try:
            gold.publish_checked_marts(
                warehouse, get_quality_checks(replay.config), run_ts
            )
            failed_count = 0
        except QualityError as exc:
            failed_count = len(exc.failed)
        return (
            run_ts,
            failed_count,
            not failed_count,
            *_read_published_summary(warehouse),
        )

    return create_small_df(
        spark,
        [
            run_with_quality_gate(previous_ts, run_ts)
            for previous_ts, run_ts in pairwise([None, *run_times])
        ],
        "run_ts timestamp, failed_checks int, published boolean, current_run_ts timestamp, "
        "current_customers bigint, current_deposits decimal(38,2)",
    )


def _read_published_summary(warehouse: Warehouse) -> tuple:
    published_ts = gold.published_at(warehouse)
    if published_ts is None:
        return None, None, None
    customers_df = warehouse.read("gold", "customer_360")
    return published_ts, *customers_df.agg(F.count("*"), total("total_balance")).first()

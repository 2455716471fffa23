"""Replay archived deliveries through the production jobs in a scratch warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS
from tallyhouse.config import SourceSpec, load_config
from tallyhouse.jobs.bronze import backfill_source, ingest_source
from tallyhouse.jobs.silver import refine_source, upsert_rows
from tallyhouse.session import parallel_map
from tallyhouse.sources.archive import (
    get_archive_session,
    read_archived_files,
    read_archived_rows,
    to_bronze_rows,
)
from tallyhouse.sources.landing import land_files, land_rows
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.times import collect_max_time


class Replay:
    """An empty warehouse on shared scratch storage, paired with the archive to load into it.

    ``sources`` selects a subset of the configured sources; ``overrides`` apply to each source spec.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        sources: Sequence[str] = (),
        **overrides: Any,
    ) -> None:
        config = load_config().only(*sources) if sources else load_config()
        self.spark = get_archive_session(spark, archive, config.sources)
        self.archive = archive
        scratch_dir = create_scratch_folder(spark)
        self.config = replace(
            config,
            sources=[replace(spec, **overrides) for spec in config.sources],
            landing_path=(scratch_dir / "landing").path,
            warehouse_path=(scratch_dir / "warehouse").path,
            views=False,
        )
        self.warehouse = Warehouse(self.spark, self.config)

    @classmethod
    def of(
        cls, spark: SparkSession, archive: str, source: str, **overrides: Any
    ) -> tuple[Replay, SourceSpec]:
        """Create a single-source replay and return it with the source spec."""
        replay = cls(spark, archive, [source], **overrides)
        return replay, replay.config.source(source)

    def rows(self, spec: SourceSpec) -> DataFrame:
        """Read the source's archived rows as delivered."""
        return read_archived_rows(self.spark, self.archive, spec)

    def files(self, spec: SourceSpec) -> DataFrame:
        """Read the source's archived files, one row per file."""
        return read_archived_files(self.spark, self.archive, spec)

    def loaded(self, spec: SourceSpec) -> DataFrame:
        """Return the source's archived rows with lineage columns."""
        return to_bronze_rows(self.rows(spec), spec)

    def land(self, spec: SourceSpec, files_df: DataFrame) -> None:
        """Write archived files to the source's landing folder."""
        land_files(files_df, self.warehouse.landing / spec.path)

    def each_source(self, job: Callable[[SourceSpec], Any]) -> list:
        """Run a job for every enabled source in parallel."""
        return parallel_map(self.spark, job, self.config.enabled_sources)

    def store_silver(self, *names: str) -> Warehouse:
        """Upsert the full history of the named sources (default: all enabled) into silver."""
        specs = map(self.config.source, names) if names else self.config.enabled_sources
        parallel_map(
            self.spark, lambda s: upsert_rows(self.warehouse, s, self.loaded(s)), specs
        )
        return self.warehouse


def split_backfill_and_latest(
    df: DataFrame, ts_col: str = INGEST_TS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into all earlier deliveries and the latest delivery.

    A replay loads the earlier deliveries as one backfill and the latest as a regular run against
    the stored tables, so it takes two passes regardless of the number of deliveries.
    """
    latest_ts = F.lit(collect_max_time(df, ts_col))
    return df.where(F.col(ts_col) < latest_ts), df.where(F.col(ts_col) == latest_ts)


def replay_bronze_and_silver(spark: SparkSession, archive: str) -> Replay:
    """Replay each delivery in order into the bronze, silver and quarantine tables."""
    replay = Replay(spark, archive)

    def load_source(spec: SourceSpec) -> None:
        backfill_source(
            replay.warehouse, spec, replay.loaded(spec), after_each=refine_source
        )
        # Ensure the tables exist even if the source has no deliveries.
        refine_source(replay.warehouse, spec)

    replay.each_source(load_source)
    return replay


def land_archive_as_csv(spark: SparkSession, archive: str) -> Warehouse:
    """Return an empty warehouse with every archived delivery written to its landing area as CSV."""
    # Archived values may contain newlines, and the files are small enough to read unsplit.
    replay = Replay(spark, archive, options={"multiLine": True})
    landing_dir = replay.warehouse.landing
    replay.each_source(
        lambda spec: land_rows(replay.rows(spec), landing_dir / spec.path)
    )
    return replay.warehouse


def ingest_payment_files(
    spark: SparkSession, archive: str
) -> tuple[Warehouse, SourceSpec]:
    """Land all payment files, ingest them into bronze and return the warehouse and source spec."""
    replay, spec = Replay.of(spark, archive, "payment_files")
    replay.land(spec, replay.files(spec))
    ingest_source(replay.warehouse, spec)
    return replay.warehouse, spec

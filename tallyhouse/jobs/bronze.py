"""Bronze ingestion: store raw deliveries with lineage columns.

Each load is a single commit that also records its load time and files. Recorded input is skipped,
so an interrupted batch run or stream can be resumed in either mode without data loss or duplicates.

A full load overwrites the source's table. Earlier loads remain available in ``<source>_history``
for silver rebuilds and historical reporting.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.columns import INGEST_TS, LINEAGE_SCHEMA
from tallyhouse.config import SourceSpec
from tallyhouse.frames import create_small_df
from tallyhouse.operators.recency import filter_by_high_watermark, max_time_expr
from tallyhouse.session import parallel_map
from tallyhouse.sources.jdbc import jdbc_scan
from tallyhouse.sources.landing import (
    Delivery,
    list_landed_deliveries,
    with_lineage_columns,
    find_new_deliveries,
    read_deliveries,
    read_files,
)
from tallyhouse.sources.secrets import SecretResolver, environment_secret
from tallyhouse.storage.tables import Table, TableGroup
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.times import from_micros, to_utc, collect_load_times, to_micros

log = logging.getLogger(__name__)

# Callback invoked after each load of a source.
PostLoadHook = Callable[[Warehouse, SourceSpec], None]

# Progress metadata keys for the load times committed by batch runs and by streams.
_BATCH_LOADS = "batch_loads"
_STREAMED_LOADS = "streamed_loads"


def ingest_sources(
    warehouse: Warehouse,
    now: datetime | None = None,
    resolve_secret: SecretResolver = environment_secret,
    after_each: PostLoadHook | None = None,
) -> None:
    """Ingest all enabled sources in parallel."""
    parallel_map(
        warehouse.spark,
        lambda spec: ingest_source(warehouse, spec, now, resolve_secret, after_each),
        warehouse.config.enabled_sources,
    )


def ingest_source(
    warehouse: Warehouse,
    spec: SourceSpec,
    now: datetime | None = None,
    resolve_secret: SecretResolver = environment_secret,
    after_each: PostLoadHook | None = None,
) -> None:
    """Ingest a source's new deliveries into bronze, oldest first.

    JDBC tables and undated files use ``now`` as their load time. Pass the scheduler's logical
    time to make retries idempotent. An unreadable delivery fails the job, but only after the
    remaining deliveries have been loaded.
    """
    spark = warehouse.spark
    bronze = warehouse.group("bronze", spec.name)
    now = to_utc(now)
    if spec.format == "jdbc":
        deliveries = [Delivery(now, [])]
    else:
        deliveries = list_landed_deliveries(
            warehouse.landing, spec, now, _loaded_files(bronze, spec)
        )
    committed_times = set(get_committed_load_times(bronze))
    errors = []
    pending = [
        d for d in deliveries if d.dated_names or d.loaded_at not in committed_times
    ]

    def write_delivery(delivery: Delivery) -> Table | None:
        try:
            if spec.format == "jdbc":
                df = jdbc_scan(spark, spec.jdbc, resolve_secret, spec.options)
            else:
                df = read_files(spark, spec, delivery.paths)
            df = with_lineage_columns(df, spec, delivery.loaded_at)
            return bronze.write(_filter_lookback_window(warehouse, spec, df))
        except Exception as error:
            errors.append(error)
            return None

    file_log = _write_loaded_files(bronze, pending)
    for delivery, staged in zip(
        pending, parallel_map(spark, write_delivery, pending), strict=True
    ):
        if staged is not None:
            delivery_file_log = file_log.only({str(to_micros(delivery.loaded_at))})
            _commit_load(bronze, spec, delivery.loaded_at, staged, delivery_file_log)
            if after_each:
                after_each(warehouse, spec)
    if errors:
        raise errors[0]
    create_if_missing(bronze, spec)


def load_rows(
    warehouse: Warehouse, spec: SourceSpec, df: DataFrame, loaded_at: datetime
) -> None:
    """Ingest a DataFrame as a single delivery. It must have a ``_source_file`` column."""
    backfill_source(warehouse, spec, with_lineage_columns(df, spec, to_utc(loaded_at)))


def backfill_source(
    warehouse: Warehouse,
    spec: SourceSpec,
    df: DataFrame,
    after_each: PostLoadHook | None = None,
) -> None:
    """Backfill complete deliveries that already have lineage columns, e.g. from an archive.

    The data is read and written once, then each new load time is committed as a separate load.
    Loads already started by a stream are rejected because their missing rows cannot be identified.
    """
    bronze = warehouse.group("bronze", spec.name)
    pending_df = df.where(
        ~F.col(INGEST_TS).isin(_read_load_progress(bronze, _BATCH_LOADS))
    )
    staged = bronze.write(
        _filter_lookback_window(warehouse, spec, pending_df), F.unix_micros(INGEST_TS)
    )
    loads = {
        from_micros(int(micros)): staged.only({micros}) for micros in staged.partitions
    }
    if conflicts := loads.keys() & _read_load_progress(bronze, _STREAMED_LOADS):
        raise ValueError(
            f"a stream has begun the load of {min(conflicts)}, and must finish it"
        )
    for loaded_at in sorted(loads):
        _commit_load(bronze, spec, loaded_at, loads[loaded_at], bronze.nothing)
        if after_each:
            after_each(warehouse, spec)
    create_if_missing(bronze, spec, staged.schema)


def append_streamed(
    bronze: TableGroup,
    spec: SourceSpec,
    df: DataFrame | None,
    stream_progress: Mapping[str, int],
    files_df: DataFrame | None = None,
) -> None:
    """Append a micro-batch and record its ``stream_progress`` in the same commit.

    If ``files_df`` is given, read and record the files not yet in bronze, ignoring ``df``.
    Otherwise, append ``df``, excluding deliveries already loaded by a batch run.
    """
    if not spec.incremental:
        raise ValueError(
            f"{spec.name!r} is loaded in full, so a stream cannot append to it"
        )
    if files_df is None:
        pending = []
        df = df.where(~F.col(INGEST_TS).isin(_read_load_progress(bronze, _BATCH_LOADS)))
    else:
        pending = find_new_deliveries(files_df, to_utc(), _loaded_files(bronze, spec))
        df = read_deliveries(files_df.sparkSession, spec, pending)
    staged = bronze.write(df)
    file_log = _write_loaded_files(bronze, pending)
    progress = _build_load_progress(
        bronze, _STREAMED_LOADS, collect_load_times(staged.read())
    )
    bronze.commit(
        _stage_append(bronze, spec, staged, file_log), {**progress, **stream_progress}
    )


def create_if_missing(
    bronze: TableGroup, spec: SourceSpec, schema: StructType | None = None
) -> None:
    """Create an empty table if the source has none. The schema defaults to the lineage columns."""
    if spec.name not in bronze.tables:
        empty_table = Table(bronze.folder, schema or StructType.fromDDL(LINEAGE_SCHEMA))
        bronze.commit({spec.name: empty_table, spec.history_table: empty_table})


def get_committed_load_times(bronze: TableGroup) -> list[datetime]:
    """Return the committed load times, oldest first."""
    return sorted(
        _read_load_progress(bronze, _BATCH_LOADS)
        + _read_load_progress(bronze, _STREAMED_LOADS)
    )


def get_loads_since_version(
    bronze: TableGroup, spec: SourceSpec, version: int
) -> Table:
    """Return all data loaded after ``version``, including superseded full loads."""
    base_snapshot = TableGroup(bronze.folder, version)
    return bronze.table(spec.history_table) - base_snapshot.table(spec.history_table)


def filter_retained_loads(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return the rows bronze retains: all incremental loads, or only the latest full load."""
    return (
        df
        if spec.incremental
        else df.where(F.col(INGEST_TS) == max_time_expr(df, INGEST_TS))
    )


def _filter_lookback_window(
    warehouse: Warehouse, spec: SourceSpec, df: DataFrame
) -> DataFrame:
    if spec.lookback_days is None:
        return df
    target = warehouse.group("silver", spec.name).tables.get(spec.name)
    if target is None:
        return df
    return filter_by_high_watermark(
        df, target.read(), spec.watermark_column, spec.lookback_days
    )


def _loaded_files(bronze: TableGroup, spec: SourceSpec) -> DataFrame | None:
    return (
        bronze.tables[spec.files_table].read()
        if spec.files_table in bronze.tables
        else None
    )


def _write_loaded_files(bronze: TableGroup, deliveries: Iterable[Delivery]) -> Table:
    """Stage the deliveries' entries for the loaded-files table, partitioned by load time."""
    entries = [(name, d.loaded_at) for d in deliveries for name in d.dated_names]
    if not entries:
        return bronze.nothing
    df = create_small_df(
        bronze.folder.spark, entries, f"file string, {INGEST_TS} timestamp"
    )
    return bronze.write(df.coalesce(1), F.unix_micros(INGEST_TS))


def _stage_append(
    bronze: TableGroup, spec: SourceSpec, staged: Table, file_log: Table
) -> dict[str, Table]:
    tables = {spec.history_table: bronze.table(spec.history_table) + staged}
    if file_log.parts:
        tables[spec.files_table] = bronze.table(spec.files_table) + file_log
    return tables


def _commit_load(
    bronze: TableGroup,
    spec: SourceSpec,
    loaded_at: datetime,
    staged: Table,
    file_log: Table,
) -> None:
    """Commit a load to history. A newer full load overwrites the table; its late files append."""
    tables = _stage_append(bronze, spec, staged, file_log)
    latest = max(get_committed_load_times(bronze), default=None)
    if not spec.incremental and (latest is None or latest <= loaded_at):
        tables[spec.name] = (
            bronze.table(spec.name) + staged if latest == loaded_at else staged
        )
    bronze.commit(tables, _build_load_progress(bronze, _BATCH_LOADS, [loaded_at]))
    log.info("bronze.%s: %s load of %s", spec.name, spec.load_type, loaded_at)


def _read_load_progress(bronze: TableGroup, key: str) -> list[datetime]:
    return [datetime.fromisoformat(ts) for ts in bronze.progress.get(key, [])]


def _build_load_progress(
    bronze: TableGroup, key: str, load_times: Iterable[datetime]
) -> dict[str, list[str]]:
    return {
        key: [
            ts.isoformat()
            for ts in sorted({*_read_load_progress(bronze, key), *load_times})
        ]
    }

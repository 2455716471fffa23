"""Silver layer: keep the latest valid, typed row per key and quarantine invalid rows.

A source's silver table, quarantine table and last processed bronze version are committed
atomically, so each run reads only the bronze data added since the last successful run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS
from tallyhouse.config import SourceSpec
from tallyhouse.frames import union_all
from tallyhouse.jobs.bronze import (
    filter_retained_loads,
    get_loads_since_version,
    get_committed_load_times,
)
from tallyhouse.jobs.upsert import write_upsert
from tallyhouse.operators.cleaning import conform_to_schema, rejected_rows
from tallyhouse.operators.recency import max_time_expr
from tallyhouse.session import parallel_map, run_concurrently
from tallyhouse.storage.tables import Table, TableGroup
from tallyhouse.storage.warehouse import MissingTableError, Warehouse
from tallyhouse.times import to_utc

log = logging.getLogger(__name__)

# Progress metadata keys: the last processed bronze version and the rules used to build the tables.
_BRONZE_VERSION = "bronze_version"
_RULES = "rules"


def refine_sources(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Refine all enabled sources in parallel."""
    parallel_map(
        warehouse.spark,
        lambda spec: refine_source(warehouse, spec, rebuild),
        warehouse.config.enabled_sources,
    )


def refine_source(
    warehouse: Warehouse, spec: SourceSpec, rebuild: bool = False
) -> None:
    """Bring a source's silver and quarantine tables up to date with its bronze table.

    A backlog of loads is processed in one pass, with the same result as processing each in turn.

    If the source's rules have changed, all of bronze is reprocessed. The results overwrite existing
    rows and the quarantine table, but a key that no longer has a valid row keeps its existing one.
    ``rebuild``, a primary key change or a column type change starts from an empty table instead.
    """
    bronze = warehouse.group("bronze", spec.name)
    silver = warehouse.group("silver", spec.name)
    if spec.name not in bronze.tables:
        raise MissingTableError(f"source {spec.name!r} has not been loaded into bronze")
    rules = {"fingerprint": spec.rules_fingerprint, "key": list(spec.primary_key)}
    old_rules = silver.progress.get(_RULES, rules)
    rules_changed = old_rules != rules
    processed_version = (
        0 if rebuild or rules_changed else silver.progress.get(_BRONZE_VERSION, 0)
    )
    if processed_version == bronze.version:
        return
    typed_df = conform_to_schema(
        get_loads_since_version(bronze, spec, processed_version).read(), spec
    )
    types_changed = rules_changed and _has_type_changes(
        typed_df, silver.table(spec.name)
    )
    if rebuild or types_changed or old_rules["key"] != rules["key"]:
        silver.start_over()
    last_load_ts = F.lit(max(get_committed_load_times(bronze), default=None))
    progress = {_BRONZE_VERSION: bronze.version, _RULES: rules}
    _refine(silver, spec, typed_df, last_load_ts, progress, again=rules_changed)


def _has_type_changes(typed_df: DataFrame, target: Table) -> bool:
    target_types = {
        column.name.lower(): column.dataType.simpleString() for column in target.schema
    }
    return any(
        target_types.get(name.lower(), dtype) != dtype
        for name, dtype in typed_df.dtypes
    )


def refine_rows(warehouse: Warehouse, spec: SourceSpec, raw_df: DataFrame) -> None:
    """Refine new loads that are not stored in bronze, such as loads from an archive."""
    silver = warehouse.group("silver", spec.name)
    _refine(
        silver,
        spec,
        conform_to_schema(raw_df, spec),
        max_time_expr(raw_df, INGEST_TS),
        {},
    )


def upsert_rows(
    warehouse: Warehouse,
    spec: SourceSpec,
    raw_df: DataFrame,
    now: datetime | None = None,
) -> Table:
    """Upsert valid rows into the silver table and return it, leaving quarantine unchanged."""
    silver = warehouse.group("silver", spec.name)
    silver.commit(
        {
            spec.name: write_upsert(
                silver, spec, conform_to_schema(raw_df, spec), to_utc(now)
            )
        }
    )
    return silver.tables[spec.name]


def replace_quarantine(
    warehouse: Warehouse, spec: SourceSpec, raw_df: DataFrame
) -> None:
    """Overwrite only the quarantine table, using invalid rows from the loads bronze retains."""
    silver = warehouse.group("silver", spec.name)
    rejected_df = rejected_rows(
        conform_to_schema(filter_retained_loads(raw_df, spec), spec),
        spec.required_columns,
    )
    silver.commit({spec.quarantine_table: silver.write(rejected_df)})


def _refine(
    silver: TableGroup,
    spec: SourceSpec,
    typed_df: DataFrame,
    last_load_ts: Column,
    progress: Mapping[str, Any],
    again: bool = False,
) -> None:
    """Upsert ``typed_df`` and replace the quarantine table in one commit.

    Quarantine follows bronze retention: it holds rejected rows from every load of an incremental
    source, or from the load at ``last_load_ts`` for a full-load source. Previously quarantined rows
    are carried over unless ``again`` is set, meaning all loads are being reprocessed.
    """
    in_bronze = F.lit(spec.incremental) | (F.col(INGEST_TS) == last_load_ts)
    rejected_df = rejected_rows(typed_df, spec.required_columns)
    old_quarantine = silver.nothing if again else silver.table(spec.quarantine_table)
    if old_quarantine.parts and not spec.incremental:
        rejected_df, old_quarantine = (
            union_all([rejected_df, old_quarantine.read()]),
            silver.nothing,
        )
    # Each write scans the input separately. Finding rejected rows casts only the required columns,
    # which is cheaper than caching every column and leaves memory free for the upsert's sort.
    table, new_quarantine = run_concurrently(
        typed_df.sparkSession,
        lambda: write_upsert(silver, spec, typed_df, to_utc(), overrule=again),
        lambda: silver.write(rejected_df.where(in_bronze)),
    )
    silver.commit(
        {spec.name: table, spec.quarantine_table: old_quarantine + new_quarantine},
        progress,
    )
    log.info("silver.%s: version %d", spec.name, silver.version)

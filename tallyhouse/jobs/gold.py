"""Gold layer: build the three marts from stored silver tables and publish them atomically."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import GOLD_UPDATED_TS
from tallyhouse.operators.checks import Check, enforce_quality_gate, quality_report
from tallyhouse.plans import marts
from tallyhouse.session import parallel_map
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import Table, TableGroup
from tallyhouse.storage.warehouse import MissingTableError, Warehouse
from tallyhouse.times import to_utc

log = logging.getLogger(__name__)

MART_GROUP = "marts"
DAILY_MART = "daily_transactions"


class SilverSnapshot:
    """Silver tables pinned to fixed versions, isolated from concurrent loads.

    ``sources`` lists the tables to pin at their current versions, or maps them to earlier versions.
    """

    def __init__(
        self, warehouse: Warehouse, sources: Iterable[str] | Mapping[str, int]
    ) -> None:
        requested = sources if isinstance(sources, Mapping) else dict.fromkeys(sources)
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._groups = {
            name: warehouse.group("silver", name, requested[name]) for name in requested
        }
        if missing := [
            name for name, group in self._groups.items() if name not in group.tables
        ]:
            raise MissingTableError(
                f"these sources have not been refined into silver: {missing}"
            )
        self.versions = {name: group.version for name, group in self._groups.items()}
        self.tables = {name: group.tables[name] for name, group in self._groups.items()}

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == "silver" and name in self.tables:
            return self.tables[name].read()
        return self._warehouse.read(layer, name)

    def at(self, versions: Mapping[str, int]) -> SilverSnapshot:
        """Return a snapshot of the same warehouse at the given table versions."""
        return SilverSnapshot(self._warehouse, versions)


class StagedMarts:
    """Newly written marts, visible only through this object until ``publish`` is called.

    Also exposes the silver snapshot the marts were built from, so checks see consistent data
    during concurrent loads. If ``rebuild`` is false, the daily mart is updated incrementally from
    the published version instead of being recomputed from the full history.
    """

    def __init__(
        self, warehouse: Warehouse, now: datetime | None = None, rebuild: bool = True
    ) -> None:
        self.spark = warehouse.spark
        self._gold = warehouse.group("gold", MART_GROUP)
        self._silver = SilverSnapshot(warehouse, marts.SILVER_INPUTS)
        self._now, self._rebuild = to_utc(now), rebuild
        tables = parallel_map(warehouse.spark, self._write, marts.MARTS)
        self._staged = dict(zip(marts.MARTS, tables, strict=True))

    def _write(self, name: str) -> Table:
        if name == DAILY_MART and not self._rebuild:
            return write_refreshed_daily_mart(self._gold, self._silver, self._now)
        return write_mart(
            self._gold,
            name,
            add_updated_timestamp(marts.build_mart(self._silver, name), self._now),
        )

    def read(self, layer: str, name: str) -> DataFrame:
        if layer == "gold" and name in self._staged:
            return self._staged[name].read()
        return self._silver.read(layer, name)

    def publish(self) -> None:
        """Replace all three marts in one commit."""
        source_versions = {"transactions": self._silver.versions["transactions"]}
        self._gold.commit(
            self._staged,
            {"built_at": self._now.isoformat(), DAILY_MART: source_versions},
        )
        log.info("gold: published version %d", self._gold.version)


def build_marts(
    warehouse: Warehouse, now: datetime | None = None, rebuild: bool = True
) -> None:
    """Build and publish the three marts without running quality checks."""
    StagedMarts(warehouse, now, rebuild).publish()


def publish_checked_marts(
    warehouse: Warehouse,
    checks: Sequence[Check],
    now: datetime | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Build the marts, publish them if every check passes, and return the quality report.

    If any check fails, raises ``QualityError`` and leaves the published marts unchanged.
    """
    staged = StagedMarts(warehouse, now, rebuild)
    report = enforce_quality_gate(quality_report(staged, checks))
    staged.publish()
    return report


def published_at(warehouse: Warehouse) -> datetime | None:
    """Return the build time of the currently published marts, or ``None`` if there are none."""
    built_at = warehouse.group("gold", MART_GROUP).progress.get("built_at")
    return datetime.fromisoformat(built_at) if built_at else None


def materialize_mart(
    warehouse: Warehouse, name: str, df: DataFrame, now: datetime | None = None
) -> None:
    """Create or replace a single gold table from any DataFrame, adding an update timestamp."""
    gold = warehouse.group("gold", MART_GROUP if name in marts.MARTS else name)
    # The source silver version is unknown, so the next refresh does a full rebuild.
    gold.commit(
        {name: write_mart(gold, name, add_updated_timestamp(df, now))}, {name: None}
    )


def add_updated_timestamp(df: DataFrame, now: datetime | None) -> DataFrame:
    """Add the gold update timestamp column, defaulting to the current time."""
    return df.withColumn(GOLD_UPDATED_TS, F.lit(to_utc(now)))


def write_mart(gold: TableGroup, name: str, df: DataFrame) -> Table:
    """Write a gold table. The daily mart gets one file per month to allow incremental refresh."""
    if name != DAILY_MART:
        return gold.write(df)
    month = F.trunc("txn_date", "month")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return gold.write(df.repartition(parallelism, month), month)


def write_refreshed_daily_mart(
    gold: TableGroup,
    silver: SilverSnapshot,
    now: datetime | None,
    name: str = DAILY_MART,
) -> Table:
    """Refresh the affected days of the daily mart to match ``silver``, without committing.

    Late-arriving rows affect almost every day, so recomputing those days would scan the full
    history. Instead, subtract the totals of the rewritten silver partitions and add the totals of
    their replacements. Rows for unaffected days keep their values and update timestamp.
    """
    base_versions = gold.progress.get(name)
    current = silver.tables["transactions"]
    if base_versions is None:
        return write_mart(
            gold,
            DAILY_MART,
            add_updated_timestamp(marts.daily_transactions(current.read()), now),
        )
    existing_mart = gold.tables[name]
    previous = silver.at(base_versions).tables["transactions"]
    delta_df = materialize(
        marts.compute_daily_delta(
            (previous - current).read(), (current - previous).read()
        )
    )
    affected_days = delta_df.agg(
        F.collect_set(F.col("txn_date").cast("string"))
    ).first()[0]
    if not affected_days:
        return existing_mart
    affected_parts = existing_mart.only({day[:-2] + "01" for day in affected_days})
    is_affected = F.expr(
        "txn_date IN ({})".format(", ".join(f"DATE '{day}'" for day in affected_days))
    )
    existing_df = affected_parts.read()
    updated_df = add_updated_timestamp(
        marts.apply_daily_delta(existing_df.where(is_affected), delta_df), now
    )
    rewritten_parts = write_mart(
        gold, DAILY_MART, existing_df.where(~is_affected).unionByName(updated_df)
    )
    return existing_mart - affected_parts + rewritten_parts

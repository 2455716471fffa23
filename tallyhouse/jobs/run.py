"""Pipeline entry point: run any or all stages, from landing files to validated marts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.jobs import bronze, gold, silver
from tallyhouse.operators.checks import Check, enforce_quality_gate, quality_report
from tallyhouse.plans.quality import get_quality_checks
from tallyhouse.session import RAW_SIZE_MULTIPLIER, sized_shuffles
from tallyhouse.sources.secrets import SecretResolver, environment_secret
from tallyhouse.storage.catalog import register_views
from tallyhouse.storage.warehouse import Warehouse

STAGES = ("bronze", "silver", "gold", "checks")


def run(
    warehouse: Warehouse,
    stages: Collection[str] = STAGES,
    *,
    checks: Sequence[Check] | None = None,
    gated: bool = True,
    rebuild: bool = False,
    now: datetime | None = None,
    resolve: SecretResolver = environment_secret,
) -> DataFrame | None:
    """Run the given stages in pipeline order. An interrupted run is safe to retry.

    With both ``bronze`` and ``silver``, each delivery is refined before the next is committed.

    Args:
        warehouse: The landing area and layers, created if missing.
        stages: Any of ``bronze``, ``silver``, ``gold`` and ``checks``.
        checks: Data quality checks. Defaults to the built-in banking checks plus configured ones.
        gated: When both ``gold`` and ``checks`` run, publish the marts only if all checks pass.
        rebuild: Reprocess every load instead of applying only the new ones.
        now: Load timestamp for database tables and undated files. Defaults to the current time.
        resolve: Resolves secrets for database sources.

    Returns:
        The quality report, or ``None`` if the checks did not run.

    Raises:
        QualityError: If any check fails. Raised after all checks have run.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    checks = get_quality_checks(warehouse.config) if checks is None else checks
    warehouse.create()
    if warehouse.config.views:
        register_views(warehouse)
    with sized_shuffles(warehouse.spark, _get_largest_input_bytes(warehouse)):
        if "bronze" in stages:
            post_load_hook = (
                silver.refine_source if "silver" in stages and not rebuild else None
            )
            bronze.ingest_sources(warehouse, now, resolve, post_load_hook)
        if "silver" in stages:
            silver.refine_sources(warehouse, rebuild)
        if gated and "gold" in stages and "checks" in stages:
            return gold.publish_checked_marts(warehouse, checks, now, rebuild)
        if "gold" in stages:
            gold.build_marts(warehouse, now, rebuild)
        if "checks" in stages:
            return enforce_quality_gate(quality_report(warehouse, checks))
    return None


def _get_largest_input_bytes(warehouse: Warehouse) -> int:
    """Return the max of the landing area size and each bronze table's estimated raw size."""
    bronze_sizes = (
        RAW_SIZE_MULTIPLIER * table.size
        for table in warehouse.tables("bronze").values()
    )
    return max([warehouse.landing.size(), *bronze_sizes])

"""Data quality checks and diagnostic reports for source feeds."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import SourceSpec
from tallyhouse.frames import create_small_df
from tallyhouse.jobs.gold import materialize_mart
from tallyhouse.operators import checks
from tallyhouse.plans import feeds, marts, quality
from tallyhouse.queries.replay import Replay
from tallyhouse.queries.view import DataLocation, get_view
from tallyhouse.storage.warehouse import Warehouse


def quality_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the violations and result of each quality check.

    Checks run against stored tables, so the tables are materialized first for an archive.
    """
    if not isinstance(data, Warehouse):
        data = Replay(spark, data).store_silver()
        materialize_mart(data, "customer_360", marts.build_mart(data, "customer_360"))
    return checks.quality_report(data, quality.get_quality_checks(data.config))


def quality_gate(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the quality gate result as a single row instead of raising ``QualityError``."""
    try:
        checks.enforce_quality_gate(quality_report(spark, data))
        failed_checks = []
    except checks.QualityError as error:
        failed_checks = error.failed
    result = not failed_checks, len(failed_checks), "; ".join(failed_checks)
    return create_small_df(
        spark, [result], "passed boolean, failed_checks int, failed_names string"
    )


def orphan_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return silver rows that reference a missing customer or account."""
    view = get_view(spark, data)

    def find_orphans(spec: SourceSpec) -> DataFrame:
        parent, fk_col = quality.FOREIGN_KEYS[spec.name]
        child_df = view.silver(spec.name)
        salts = view.salts(spec.name, fk_col)
        return quality.orphan_rows(
            child_df, spec.primary_key, view.silver(parent), fk_col, salts
        )

    return view.per_source(
        find_orphans, [view.config.source(name) for name in quality.FOREIGN_KEYS]
    )


def orphan_causes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report why each customer or account referenced by orphan rows is missing."""
    view = get_view(spark, data)
    child_dfs = defaultdict(list)
    for child, (parent, _) in quality.FOREIGN_KEYS.items():
        child_dfs[parent].append(view.silver(child))
    return view.per_source(
        lambda spec: quality.orphan_causes(
            child_dfs[spec.name], view.raw(spec.name), spec
        ),
        [view.config.source(parent) for parent in child_dfs],
    )


def out_of_range_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return silver rows with a negative amount or an out-of-range credit score."""
    view = get_view(spark, data)
    return quality.out_of_range_rows(
        view.silver("transactions"), view.silver("credit_bureau")
    )


def quarantine_reasons(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report rejection reasons per source and delivery."""
    view = get_view(spark, data)
    return view.per_source(
        lambda spec: feeds.rejection_reasons(view.raw(spec.name), spec)
    )


def cast_failures(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the raw values in each typed column that become null when cast."""
    view = get_view(spark, data)
    return view.per_source(lambda spec: feeds.cast_failures(view.raw(spec.name), spec))


def approx_source_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Profile each raw column's blank values, lengths and approximate cardinality."""
    view = get_view(spark, data)
    return view.per_source(lambda spec: feeds.column_profile(view.raw(spec.name), spec))


def rule_change_impact(
    spark: SparkSession, data: DataLocation, proposed: SourceSpec | None = None
) -> DataFrame:
    """Preview how new rules affect silver (default: normalize transaction IDs and labels)."""
    view = get_view(spark, data)
    if proposed is None:
        ids = ["txn_id", "account_id"]
        labels = ["txn_type", "channel", "status"]
        current_spec = view.config.source("transactions")
        proposed = replace(
            current_spec, trim=ids + labels, uppercase=ids, lowercase=labels
        )
    spec = view.config.source(proposed.name)
    return feeds.rule_change_impact(view.raw(spec.name), spec, proposed)


def duplicate_keys(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return duplicate keys in bronze, classified as exact duplicates or conflicting versions."""
    view = get_view(spark, data)
    return view.per_source(
        lambda spec: feeds.duplicate_keys(view.bronze(spec.name), spec)
    )


def unresolved_rejects(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return quarantined keys that no later delivery has corrected."""
    view = get_view(spark, data)
    return view.per_source(
        lambda spec: feeds.unresolved_rejects(view.raw(spec.name), spec)
    )


def stale_keys(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return silver keys with no valid record in the latest full delivery."""
    view = get_view(spark, data)
    specs = view.config.full_sources
    return view.per_source(
        lambda spec: feeds.stale_keys(view.raw(spec.name), spec), specs
    )


def snapshot_changes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report added, changed, unchanged and removed keys for each full delivery."""
    view = get_view(spark, data)
    specs = view.config.full_sources
    return view.per_source(
        lambda spec: feeds.snapshot_changes(view.raw(spec.name), spec), specs
    )


def late_arrivals(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report new, resent, corrected and late-arriving transactions per delivery."""
    view = get_view(spark, data)
    return feeds.late_arrivals(
        view.raw("transactions"), view.config.source("transactions")
    )

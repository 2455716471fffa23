"""Tests for the physical plan properties that let reports scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tallyhouse.queries import REPORTS, analytics, models, reports
from tallyhouse.queries.view import ArchiveView
from tests.support import get_physical_plan

UNSCALABLE_OPERATORS = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
# A window spec that starts with a sort order or a frame has no PARTITION BY clause.
GLOBAL_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((\S+ (ASC|DESC) |specifiedwindowframe)"
)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if not hasattr(models, name)]
)
def test_report_avoids_python_udfs_cross_joins_unbounded_broadcasts_and_global_windows(
    spark, set_conf, monkeypatch, awkward_archive, name
):
    monkeypatch.setattr("tallyhouse.operators.versions.MAX_BROADCAST_LOADS", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(REPORTS[name](spark, awkward_archive))
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    assert "BroadcastExchange" not in plan
    assert not GLOBAL_WINDOW_PATTERN.search(plan)


@pytest.mark.parametrize(
    "name", ["late_arrivals", "loan_roll_rates", "snapshot_changes"]
)
def test_calendar_join_avoids_shuffle(spark, set_conf, awkward_archive, name):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in get_physical_plan(
        REPORTS[name](spark, awkward_archive)
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name.startswith("approx_")]
)
def test_approx_report_coalesces_to_limit_sketches_to_merge(
    spark, awkward_archive, name
):
    assert ") Coalesce" in get_physical_plan(REPORTS[name](spark, awkward_archive))


def test_quality_report_reads_materialized_mart(spark, awkward_archive):
    files = REPORTS["quality_report"](spark, awkward_archive).inputFiles()
    assert any("/gold/marts/" in file for file in files)


def test_refine_casts_each_value_once_and_partially_aggregates_before_single_shuffle(
    spark, awkward_archive
):
    plan = get_physical_plan(ArchiveView(spark, awkward_archive).silver("transactions"))
    assert plan.count("try_cast(") == 2
    assert plan.count(") Exchange") == 1
    assert "partial_max(" in plan


def test_report_scans_only_required_sources(spark, awkward_archive):
    plan = get_physical_plan(reports.top_deposit_segment(spark, awkward_archive))
    assert set(re.findall(r"raw_(\w+)\.parquet", plan)) == {"customers", "accounts"}


def test_stored_table_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_warehouse
):
    spend_plan = get_physical_plan(reports.monthly_card_spend(spark, awkward_warehouse))
    assert "EqualTo(channel,card)" in spend_plan
    assert "GreaterThanOrEqual(txn_date,2025-01-01)" in spend_plan
    activity_plan = get_physical_plan(
        analytics.activity_summary(spark, awkward_warehouse)
    )
    assert "EqualTo(status,posted)" in activity_plan
    assert "GreaterThanOrEqual(txn_ts,ScalarSubquery" in activity_plan
    assert "merchant_category" not in activity_plan

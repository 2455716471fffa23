"""Tests for each type of data quality check and for the quality gate."""

from __future__ import annotations

from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_small_df
from tallyhouse.operators import checks
from tests.support import collect_rows

TABLES = {
    "parents": [(1, 0), (2, 0), (3, 0)],
    "sound": [(1, 300), (2, 850), (3, None)],
    "flawed": [(1, 299), (1, 851), (8, -1), (8, 0), (None, None)],
}


@dataclass
class FakeLayerReader:
    spark: SparkSession

    def read(self, layer: str, name: str) -> DataFrame:
        return create_small_df(self.spark, TABLES[name], "id int, score int")


def build_all_checks(table: str) -> list[checks.Check]:
    return [
        checks.check_unique("unique", table, "id"),
        checks.check_references("known", table, "silver.parents", "id"),
        checks.check_non_negative("not negative", table, "score"),
        checks.check_range("in range", table, "score", 300, 850),
        checks.check_row_parity("same size", "silver.parents", table),
        checks.check_sql("not eight", f"SELECT count(*) FROM {{{table}}} WHERE id = 8"),
    ]


def test_valid_rows_pass_quality_gate(spark):
    report = checks.enforce_quality_gate(
        checks.quality_report(FakeLayerReader(spark), build_all_checks("silver.sound"))
    )
    assert collect_rows(report, "failing_rows", "result") == [(0, "PASS")] * 6


def test_quality_gate_runs_all_checks_and_lists_failures_in_order(spark):
    all_checks = [
        *build_all_checks("silver.flawed"),
        checks.check_unique("fine", "silver.sound", "id"),
    ]
    with pytest.raises(
        checks.QualityError, match=r"\(6\): unique; known; .*not eight$"
    ) as exc_info:
        checks.enforce_quality_gate(
            checks.quality_report(FakeLayerReader(spark), all_checks)
        )
    assert collect_rows(exc_info.value.report) == [
        ("unique", 3, "FAIL"),
        ("known", 3, "FAIL"),
        ("not negative", 1, "FAIL"),
        ("in range", 4, "FAIL"),
        ("same size", 2, "FAIL"),
        ("not eight", 2, "FAIL"),
        ("fine", 0, "PASS"),
    ]


def test_sql_check_passes_only_on_single_zero_result(spark):
    expected_by_query = {
        "SELECT 0": (0, "PASS"),
        "SELECT 0.0": (0, "PASS"),
        "SELECT -2": (-2, "FAIL"),
        "SELECT NULL": (None, "FAIL"),
        "SELECT 0 WHERE FALSE": (None, "FAIL"),
        "SELECT 0.75": (None, "FAIL"),
        "SELECT explode(array(3, -3))": (None, "FAIL"),
        "SELECT explode(array(0, 0))": (None, "FAIL"),
    }
    report = checks.quality_report(
        FakeLayerReader(spark), [checks.check_sql(q, q) for q in expected_by_query]
    )
    assert collect_rows(report, "failing_rows", "result") == list(
        expected_by_query.values()
    )


def test_quality_report_rejects_empty_check_list(spark):
    with pytest.raises(ValueError, match="no checks"):
        checks.quality_report(FakeLayerReader(spark), [])

"""Data-quality checks, reporting, and a quality gate that fails the job on violations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df, union_all
from tallyhouse.functions.measures import total
from tallyhouse.storage.catalog import run_sql
from tallyhouse.storage.warehouse import LayerReader


@dataclass(frozen=True)
class TableRef:
    """A ``layer.name`` table reference that reads the table when called."""

    address: str

    def __call__(self, reader: LayerReader) -> DataFrame:
        return reader.read(*self.address.split(".", 1))


@dataclass(frozen=True)
class Check:
    """A data-quality rule that passes when it has no violations.

    Attributes:
        name: Description of the expectation.
        rows: Returns the DataFrame to validate. Checks with equal ``rows`` share one scan.
        violations: Returns the aggregate expression that counts violations in that DataFrame.
    """

    name: str
    rows: Callable[[LayerReader], DataFrame]
    violations: Callable[[], Column]


def check_unique(name: str, table: str, *keys: str) -> Check:
    """Check uniqueness by counting rows after the first for each key, plus rows with a null key."""
    return Check(name, TableRef(table), lambda: F.count("*") - F.count_distinct(*keys))


def check_non_negative(name: str, table: str, column: str) -> Check:
    """Count negative values as violations; nulls pass."""
    return Check(name, TableRef(table), lambda: F.count_if(F.col(column) < 0))


def check_range(name: str, table: str, column: str, low: float, high: float) -> Check:
    """Count values outside the inclusive range ``low`` to ``high`` as violations; nulls pass."""
    return Check(
        name, TableRef(table), lambda: F.count_if(~F.col(column).between(low, high))
    )


def check_references(name: str, child: str, parent: str, key: str) -> Check:
    """Check referential integrity by counting child rows with an unmatched or null key."""

    def find_orphan_keys(reader: LayerReader) -> DataFrame:
        # Pre-aggregate to one row per key so that hot keys cannot skew the join.
        key_counts = (
            TableRef(child)(reader).groupBy(key).agg(F.count("*").alias("_children"))
        )
        return key_counts.join(TableRef(parent)(reader), key, "left_anti")

    return Check(name, find_orphan_keys, lambda: total("_children"))


def check_row_parity(name: str, left_table: str, right_table: str) -> Check:
    """Compare the row counts of two tables, reporting the absolute difference as violations."""

    def union_signed_rows(reader: LayerReader) -> DataFrame:
        return union_all(
            TableRef(table)(reader).select(F.lit(sign).alias("sign"))
            for table, sign in ((left_table, 1), (right_table, -1))
        )

    return Check(name, union_signed_rows, lambda: F.abs(total("sign")))


def check_sql(name: str, query: str) -> Check:
    """Count violations with a SQL query that references tables as ``{layer.name}``.

    Unless the query returns exactly one row with a whole number, the check fails with a null count.
    """
    count_sql = "if(count(*) = 1, max(if(found = floor(found), found, NULL)), NULL)"
    return Check(
        name,
        lambda reader: run_sql(reader, query).toDF("found"),
        lambda: F.expr(count_sql),
    )


def quality_report(reader: LayerReader, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, in input order, with ``check``, ``failing_rows`` and ``result``.

    All checks are evaluated in a single query, so one failure never masks another.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    aggregates_by_source = defaultdict(list)
    for position, check in enumerate(checks):
        aggregates_by_source[check.rows].append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(check.name).alias("check"),
                check.violations().cast("bigint").alias("failing_rows"),
            )
        )
    violation_counts = union_all(
        read_source(reader)
        .agg(F.array(*aggregates).alias("outcomes"))
        .select(F.inline("outcomes"))
        for read_source, aggregates in aggregates_by_source.items()
    )
    result = F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL")
    return violation_counts.orderBy("position").select(
        "check", "failing_rows", result.alias("result")
    )


class QualityError(RuntimeError):
    """Raised when quality checks fail. ``failed`` lists them and ``report`` holds all results."""

    def __init__(self, failed: Sequence[str], report: DataFrame) -> None:
        super().__init__(
            f"failed data-quality checks ({len(failed)}): {'; '.join(failed)}"
        )
        self.failed = list(failed)
        self.report = report


def enforce_quality_gate(report: DataFrame) -> DataFrame:
    """Evaluate a quality report and return it, or raise ``QualityError`` if any check failed."""
    results = report.collect()
    evaluated_report = create_small_df(report.sparkSession, results, report.schema)
    failed = [row["check"] for row in results if row["result"] != "PASS"]
    if failed:
        raise QualityError(failed, evaluated_report)
    return evaluated_report

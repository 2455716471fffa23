"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from textwrap import dedent

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import SourceSpec, Warehouse
from tallyhouse.columns import LINEAGE_SCHEMA
from tallyhouse.frames import create_small_df
from tallyhouse.queries import sql


def make_raw_df(
    spark: SparkSession, spec: SourceSpec, rows: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame of raw rows with the bronze schema. Missing fields default to null."""
    schema = ", ".join([*(f"{name} string" for name in spec.columns), LINEAGE_SCHEMA])
    values = [
        (
            *map(row.get, spec.columns),
            "test.csv",
            spec.source_system,
            row["delivered_at"],
        )
        for row in rows
    ]
    return create_small_df(spark, values, schema)


def write_file(path: Path | str, text: str) -> str:
    """Write text to a file, preserving line endings, and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC datetimes."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        tuple(map(normalize, row)) for row in df.select(*columns or ["*"]).collect()
    ]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows and their counts match in any order, to ten significant digits for floats."""

    def count_rows(rows: Sequence[tuple]) -> Counter:
        return Counter(
            tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    extra = count_rows(actual) - count_rows(expected)
    missing = count_rows(expected) - count_rows(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"


def assert_matches_sql(
    dtypes: Sequence[tuple[str, str]], rows: Sequence[tuple], data_dir: str, query: str
) -> list[tuple]:
    """Assert that column names, types and rows match the DuckDB result, and return its rows."""
    expected = connect_duckdb(data_dir).sql(query)
    duckdb_to_spark = {"varchar": "string", "integer": "int"}
    types = [
        duckdb_to_spark.get(name, name)
        for name in (str(t).lower() for t in expected.types)
    ]
    assert list(dtypes) == list(zip(expected.columns, types, strict=True))
    expected_rows = expected.fetchall()
    assert_same_rows(rows, expected_rows)
    return expected_rows


def land(
    warehouse: Warehouse,
    delivered_at: datetime,
    name: str = "1.csv",
    **csv_by_source: str,
) -> None:
    """Write one CSV file per source to its ``delivered_at`` partition in the landing zone."""
    for source, text in csv_by_source.items():
        write_file(
            Path(
                warehouse.landing.path,
                source,
                f"delivered_at={delivered_at:%Y%m%dT%H}",
                name,
            ),
            text,
        )


def run_reference_query(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a SELECT in DuckDB, inlining any project SQL files it references as CTEs."""
    return connect_duckdb(data_dir).sql(sql.inline_ctes(dedent(query)))

"""System column names. A leading underscore distinguishes them from business columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"
SOURCE_SYSTEM = "_source_system"
INGEST_TS = "_ingest_ts"
REJECT_REASON = "_reject_reason"
SILVER_UPDATED_TS = "_silver_updated_ts"
GOLD_UPDATED_TS = "_gold_updated_ts"

LINEAGE = (SOURCE_FILE, SOURCE_SYSTEM, INGEST_TS)
LINEAGE_SCHEMA = f"{SOURCE_FILE} string, {SOURCE_SYSTEM} string, {INGEST_TS} timestamp"


def business_columns(df: DataFrame) -> list[str]:
    """Return the column names of ``df``, excluding system columns."""
    return [name for name in df.columns if not name.startswith("_")]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so dots and spaces in a header are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_column_list(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL argument list."""
    return ", ".join(map(quoted, names))


def hash_columns(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the given columns. Collisions are rare but possible."""
    return F.expr(f"xxhash64({to_sql_column_list(names)})")

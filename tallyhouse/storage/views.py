"""Register stored tables as views in the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from tallyhouse.columns import quoted
from tallyhouse.storage.folders import escape_glob
from tallyhouse.storage.tables import Table


def renew_views(schema: str, tables: Mapping[str, Table]) -> None:
    """Create or replace the view ``schema.name`` for each table snapshot."""
    for name, table in tables.items():
        spark = table.folder.spark
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} AS {_build_select_sql(table)}"
        )


def _build_select_sql(table: Table) -> str:
    """Build a SELECT statement that reads the table using only built-in Spark SQL."""
    source_clause, stored_columns = "WHERE FALSE", []
    if table.parts:
        path_glob = (
            f"{escape_glob(table.folder.qualified())}/{{{','.join(table.parts)}}}"
        )
        source_clause = (
            f"FROM parquet.{quoted(path_glob)} WITH ('mergeSchema' = '{table.widened}')"
        )
        stored_columns = table.schema.names
        if table.widened:
            stored_columns = table.folder.spark.sql(f"SELECT * {source_clause}").columns
    stored_names = {name.lower() for name in stored_columns}
    select_exprs = (
        (
            ""
            if c.name.lower() in stored_names
            else f"NULL::{c.dataType.simpleString()} AS "
        )
        + quoted(c.name)
        for c in table.schema
    )
    return f"SELECT {', '.join(select_exprs)} {source_clause}"

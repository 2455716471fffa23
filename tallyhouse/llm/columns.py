"""Helpers for adding an operator's output columns while preserving the other input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import unique_column_name
from tallyhouse.operators.joins import salt_counts_from_frequencies, salted_join


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_name = unique_column_name("result", df)
    struct_df = df.withColumn(temp_name, struct_col)
    fields = {
        field: F.col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_name)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    salt_by: Column | str,
    result_fn: Callable[[Column], Column] = lambda entry: entry,
) -> DataFrame:
    """Left join ``lookup_df`` on ``key`` and add the fields of ``result_fn(entry)`` as columns.

    ``lookup_df`` has one row per ``key`` with its ``entry``; unmatched keys get a null entry.
    Hot keys are salted by ``salt_by`` to spread their rows across tasks. They are identified from
    the lookup's ``n_rows`` column if present, and otherwise by an extra pass over ``df``.
    """
    key_name = unique_column_name("key", df)
    entry_name = unique_column_name("entry", df)
    lookup_df = lookup_df.withColumnsRenamed({"key": key_name, "entry": entry_name})
    salt_counts = (
        salt_counts_from_frequencies(lookup_df, [key_name], "n_rows")
        if "n_rows" in lookup_df.columns
        else None
    )
    entries_df = lookup_df.select(key_name, entry_name)
    joined_df = salted_join(
        df.withColumn(key_name, key),
        entries_df,
        [key_name],
        "left",
        [salt_by],
        salt_counts,
    )
    return with_struct_fields(joined_df, result_fn(F.col(entry_name))).drop(
        key_name, entry_name
    )

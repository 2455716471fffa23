"""Deduplication, SCD Type 2 history and point-in-time snapshots of versioned records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.columns import (
    INGEST_TS,
    business_columns,
    hash_columns,
    to_sql_column_list,
    quoted,
)
from tallyhouse.config import SourceSpec
from tallyhouse.frames import create_small_df
from tallyhouse.operators.cleaning import is_valid, filter_valid_rows
from tallyhouse.operators.joins import salted_join

AS_OF = "as_of"
NEXT_LOAD = "_next_load"

# Broadcast load-time lookups of up to this many rows (a few megabytes); salt the join otherwise.
MAX_BROADCAST_LOADS = 100_000


def dedupe_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    required: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order`` with other columns as tiebreakers.

    Rows with a null ``required`` column are excluded, and other nulls rank lowest. Every column
    is compared, so the result is deterministic regardless of row order or task retries. Using an
    aggregate instead of a window means each task shuffles at most one row per key, however many
    duplicates there are.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    # Null out invalid rows instead of filtering them: Spark would push a filter below the
    # casts that produced its columns, parsing every timestamp and amount twice.
    version = F.when(
        is_valid(required), F.expr(f"struct({to_sql_column_list(sort_columns)})")
    ).alias("_version")
    return (
        filter_valid_rows(rows, [name for name in required if name in keys])
        .select(*map(quoted, keys), version)
        .groupBy(*_hash_prefixed_keys(keys))
        .agg(F.expr("max(_version) AS _winner"))
        .where("_winner IS NOT NULL")
        .selectExpr(
            *(quoted(n) if n in keys else f"_winner.{quoted(n)}" for n in rows.columns)
        )
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Return the latest row per key by ``date_column``. The input must be unique on key and date.

    With no ties, each column can be aggregated independently. This allows column pruning and lets
    numeric columns use hash aggregation instead of sort aggregation.
    """
    value_columns = [quoted(name) for name in rows.columns if name not in keys]
    aggregates = (
        F.expr(f"max_by({column}, {quoted(date_column)}) AS {column}")
        for column in value_columns
    )
    return rows.groupBy(*map(quoted, keys)).agg(*aggregates)


def _hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix the keys with their hash to speed up sort-based grouping.

    Spark can compare only the first eight bytes of the first sort column without fetching the row.
    Zero-padded ids share that prefix, whereas their hashes resolve nearly every comparison.
    """
    return [hash_columns(keys), *map(quoted, keys)]


def _version_order_columns(spec: SourceSpec) -> list[str]:
    return [INGEST_TS, spec.watermark_column] if spec.watermark_column else [INGEST_TS]


def get_current_versions(typed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return each key's silver row: the latest valid row by load time, then event time."""
    return dedupe_latest(
        typed, spec.primary_key, _version_order_columns(spec), spec.required_columns
    )


def deduplicate_per_load(typed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return the latest valid row for each key within each load.

    A key has at most one such row per load, so window partitions by key stay small.
    """
    keys = [*spec.primary_key, INGEST_TS]
    return dedupe_latest(
        typed, keys, _version_order_columns(spec), spec.required_columns
    )


def load_order_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window over ``deduplicate_per_load`` output, oldest load first."""
    return Window.partitionBy(*_hash_prefixed_keys(keys)).orderBy(INGEST_TS)


def with_mapped_load_time(
    rows: DataFrame, name: str, time_pairs: Sequence[tuple]
) -> DataFrame:
    """Add the column ``name`` from ``time_pairs``, which maps each load time to another timestamp.

    A single load may contain most of the rows, so avoid the skew of shuffling by load time alone.
    """
    lookup_df = create_small_df(
        rows.sparkSession, time_pairs, f"{INGEST_TS} timestamp, {name} timestamp"
    )
    if len(time_pairs) <= MAX_BROADCAST_LOADS:
        return rows.join(F.broadcast(lookup_df), INGEST_TS)
    return salted_join(
        rows, lookup_df, [INGEST_TS], "inner", [*map(quoted, rows.columns)]
    )


def with_next_load(versions: DataFrame, load_times: Sequence[datetime]) -> DataFrame:
    """Add ``_next_load``: the entry in ``load_times`` after the row's load, or null if none."""
    return with_mapped_load_time(
        versions, NEXT_LOAD, list(pairwise([*load_times, None]))
    )


def differs_from_previous(versions: DataFrame, keys: Sequence[str]) -> Column:
    """Flag each key's first row and rows with changed business values, using null-safe equality."""
    values = F.struct(*map(quoted, business_columns(versions)))
    return ~values.eqNullSafe(F.lag(values).over(load_order_window(keys)))


def with_validity_interval(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``valid_from`` (the row's load time) and ``valid_to`` (that of the key's next row)."""
    return versions.withColumns(
        {
            "valid_from": F.col(INGEST_TS),
            "valid_to": F.lead(INGEST_TS).over(load_order_window(keys)),
        }
    )


def build_scd2_history(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged values."""
    flagged_df = versions.withColumn("_changed", differs_from_previous(versions, keys))
    return with_validity_interval(flagged_df.where("_changed"), keys).select(
        *map(quoted, business_columns(versions)),
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def get_snapshots_as_of(
    versions: DataFrame, keys: Sequence[str], timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a snapshot of the silver table at each timestamp, identified by an ``as_of`` column.

    ``versions`` is scanned once, regardless of the number of timestamps.
    """
    snapshot_times = F.array(*map(F.lit, timestamps)).cast("array<timestamp>")

    def is_valid_at(timestamp: Column) -> Column:
        not_expired = F.isnull("valid_to") | (timestamp < F.col("valid_to"))
        return (F.col("valid_from") <= timestamp) & not_expired

    intervals = with_validity_interval(versions, keys)
    return intervals.select(
        F.explode(F.filter(snapshot_times, is_valid_at)).alias(AS_OF),
        *map(quoted, versions.columns),
    )

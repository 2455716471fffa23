"""Joins that handle key skew and stay efficient when few rows match."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.columns import to_sql_column_list, unique_column_name
from tallyhouse.functions.sketches import frequent_items, coalesce_for_sketch
from tallyhouse.session import get_shuffle_partitions

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 16
# Keys below this share of rows are left to adaptive query execution, keeping the sketch small.
_MIN_HOT_KEY_SHARE = 1e-4
_MAX_SALTS_PER_GROUP = 1024


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate how many salts each key needs to avoid an oversized shuffle partition.

    Hot key frequencies are estimated in one pass over the key columns; other keys get one salt.
    """
    key_hash = f"xxhash64({to_sql_column_list(keys)})"
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sketch = frequent_items(key_hash, max(_MIN_HOT_KEY_SHARE, 0.5 / num_partitions))
    frequent_keys, total_rows = (
        coalesce_for_sketch(df).agg(sketch, F.count("*")).first()
    )
    return _allocate_salts(key_hash, frequent_keys, total_rows, num_partitions)


def salt_counts_from_frequencies(
    frequencies: DataFrame, keys: Sequence[str], count_column: str
) -> Column:
    """Compute salt counts like ``estimate_salt_counts``, from a table with one count per key."""
    key_hash = f"xxhash64({to_sql_column_list(keys)})"
    num_partitions = get_shuffle_partitions(frequencies.sparkSession)
    total_rows = frequencies.agg(F.sum(count_column)).first()[0] or 0
    frequent_keys = frequencies.where(
        F.col(count_column) > total_rows / (2 * num_partitions)
    ).selectExpr(key_hash, count_column)
    return _allocate_salts(
        key_hash, frequent_keys.collect(), total_rows, num_partitions
    )


def _allocate_salts(
    key_hash: str,
    frequent_keys: Iterable[tuple[int, int]],
    total_rows: int,
    num_partitions: int,
) -> Column:
    """Allocate salts to keys larger than half a partition (at most two such keys per partition)."""
    total_salts = _SALTS_PER_PARTITION * num_partitions
    hot_key_salts = {
        key: n * total_salts // total_rows
        for key, n in frequent_keys
        if 2 * n * num_partitions > total_rows
    }
    if not hot_key_salts:
        return F.lit(1)
    in_list = ", ".join(f"{key}L" for key in hot_key_salts)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in hot_key_salts.items())
    return F.expr(f"if({key_hash} IN ({in_list}), map({map_entries})[{key_hash}], 1)")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[Column | str],
    salt_counts: Column | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key, salting the hot keys.

    Fact rows of a hot key are distributed across tasks by a hash of ``spread_by``, and the
    dimension row is replicated for each salt. The result matches an unsalted join regardless of
    ``salt_counts``, which defaults to ``estimate_salt_counts(facts, keys)`` and can come from a
    cheaper table with similar keys. Spark still broadcasts the dimension if it is small enough.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted on its left side")
    salt_counts = (
        estimate_salt_counts(facts, keys) if salt_counts is None else salt_counts
    )
    salt_column = unique_column_name("salt", facts, dimension)
    salted_facts = facts.withColumn(
        salt_column, F.pmod(F.xxhash64(*spread_by), salt_counts).cast("int")
    )
    replicated_dim = dimension.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), salt_counts - 1))
    )
    return salted_facts.join(replicated_dim, [*keys, salt_column], how).drop(
        salt_column
    )


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, dropping rows with a null ``key``.

    An equivalent window function would process each key in a single task. Instead, all rows are
    salted, and a key's aggregates are replicated only for the salts present in its rows.
    """
    num_salts = min(
        _MAX_SALTS_PER_GROUP,
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), num_salts))
    groups = salted.groupBy(key).agg(*aggregates, F.collect_set("_salt").alias("_salt"))
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def left_join_all(
    base_df: DataFrame, right_dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join ``base_df`` to each of ``right_dfs``, which must have at most one row per key.

    All joins share one partitioning, and Spark eliminates joins whose columns are never used.
    """
    return reduce(lambda acc, df: acc.join(df, list(keys), "left"), right_dfs, base_df)


def as_of_join(
    requests: DataFrame, history: DataFrame, key: str, date: str, value: str
) -> DataFrame:
    """Look up ``value`` in ``history`` for each distinct ``key`` and ``date`` in ``requests``.

    ``value_then`` is the latest value on or before the date, or null for a null date.
    ``value_now`` is the key's latest value overall. ``history`` must have one row per key and date.

    Both sides are unioned, aggregated to one row per key and day, and forward-filled by date.
    This avoids a range join and limits even a hot key to one row per calendar day.
    """
    lookup_keys = requests.select(key, date, F.lit(True).alias("_wanted"))
    daily_df = (
        lookup_keys.unionByName(
            history.select(key, date, value), allowMissingColumns=True
        )
        .groupBy(key, date)
        .agg(F.max("_wanted").alias("_wanted"), F.max(value).alias(value))
    )
    date_window = Window.partitionBy(key).orderBy(date)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_value = F.last(value, ignorenulls=True)
    filled_df = daily_df.withColumns(
        {
            "value_then": last_value.over(running_window),
            "value_now": last_value.over(full_window),
        }
    )
    return filled_df.where("_wanted").select(key, date, "value_then", "value_now")

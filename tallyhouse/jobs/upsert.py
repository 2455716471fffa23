"""Upsert into a silver table, keeping the latest version of each key and never deleting keys.

Versions are ordered by their own load timestamp, so batches can arrive out of order or be replayed.

A batch is appended as new parts. A key-only join finds the keys that already exist, and only the
parts containing them are rewritten. Corrections mostly affect recent loads and events, so most of
the history needs only a key column scan.

A batch that restates the table matches nearly every key, so in that case the join collects the
keys that are not superseded instead.
"""

from __future__ import annotations

from datetime import datetime
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS, SILVER_UPDATED_TS, hash_columns, quoted
from tallyhouse.config import SourceSpec
from tallyhouse.frames import union_all
from tallyhouse.operators.versions import get_current_versions
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import PART_COLUMN, Table, TableGroup

# Events older than this at load time are rarely corrected later.
_SETTLED_SECONDS = 90 * 24 * 3600
# Spark estimates from compressed size, so it would broadcast millions of keys from a larger batch.
MAX_BROADCAST_BATCH_BYTES = 32 * 2**20


def write_upsert(
    silver: TableGroup,
    spec: SourceSpec,
    typed: DataFrame,
    now: datetime,
    overrule: bool = False,
) -> Table:
    """Upsert the valid rows of ``typed`` into the source's silver table, without committing.

    With ``overrule``, incoming rows replace existing rows even if those come from a later load.
    """
    target = silver.table(spec.name)
    keys = list(spec.primary_key)
    latest_df = get_current_versions(typed, spec).withColumn(
        SILVER_UPDATED_TS, F.lit(now)
    )
    batch = _write(silver, spec, latest_df)
    if not (target.parts and batch.parts):
        return target + batch
    if (overrule or not spec.incremental) and 2 * batch.size >= target.size:
        return _write_restatement(silver, spec, batch, overrule)

    # A part name is larger than a key, so shuffle and sort its checksum instead. A checksum
    # collision only causes an extra part to be rewritten unchanged.
    target_df = target.read_with_part().withColumn(PART_COLUMN, F.crc32(PART_COLUMN))
    joined_df = _flag_older_rows(target_df, batch, keys, "inner")
    matched_df = materialize(
        joined_df.select(*map(quoted, keys), PART_COLUMN, "_is_older")
    )
    all_older_by_part = dict(
        matched_df.groupBy(PART_COLUMN).agg(F.every("_is_older")).collect()
    )
    affected = target.keeping(lambda part: crc32(part.encode()) in all_older_by_part)
    if not affected.parts:
        return target + batch
    if not (overrule or all(all_older_by_part.values())):
        batch = _write_latest_records(
            silver, spec, batch, affected.read().join(matched_df, keys, "left_semi")
        )
    retained = _write(silver, spec, affected.read().join(matched_df, keys, "left_anti"))
    return target - affected + retained + batch


def _write_restatement(
    silver: TableGroup, spec: SourceSpec, batch: Table, overrule: bool
) -> Table:
    """Rebuild the table from the batch plus the few existing rows it does not supersede."""
    target = silver.table(spec.name)
    keys = list(spec.primary_key)
    joined_df = _flag_older_rows(target.read(), batch, keys, "left").select(
        *map(quoted, keys), "_is_older"
    )
    is_unmatched = F.isnull("_is_older")
    candidates_df = materialize(
        joined_df.where(
            is_unmatched if overrule else is_unmatched | ~F.col("_is_older")
        )
    )
    conflict_keys_df = candidates_df.where(~is_unmatched)
    if not conflict_keys_df.isEmpty():
        conflicts_df = target.read().join(conflict_keys_df, keys, "left_semi")
        batch = _write_latest_records(silver, spec, batch, conflicts_df)
    retained = _write(
        silver,
        spec,
        target.read().join(candidates_df.where(is_unmatched), keys, "left_semi"),
    )
    return target.only([]) + retained + batch


def _flag_older_rows(
    target_df: DataFrame, batch: Table, keys: list[str], how: str
) -> DataFrame:
    """Add ``_is_older``: whether a target row was loaded before its batch match; null if none."""
    key_aliases = {key: f"_arriving_{position}" for position, key in enumerate(keys)}
    incoming_df = batch.read().select(*map(quoted, key_aliases), INGEST_TS)
    incoming_df = incoming_df.toDF(*key_aliases.values(), "_arriving_ts")
    if batch.size > MAX_BROADCAST_BATCH_BYTES:
        incoming_df = incoming_df.hint("merge")
    # Use the hash as the first join key because IDs with a common prefix are slow to sort.
    join_conditions = [hash_columns(key_aliases) == hash_columns(key_aliases.values())]
    join_conditions += [
        F.col(quoted(key)) == F.col(alias) for key, alias in key_aliases.items()
    ]
    is_older = F.col(INGEST_TS) < F.col("_arriving_ts")
    return target_df.join(incoming_df, join_conditions, how).withColumn(
        "_is_older", is_older
    )


def _write_latest_records(
    silver: TableGroup, spec: SourceSpec, batch: Table, conflicts_df: DataFrame
) -> Table:
    """Write the latest record per key across the batch and the conflicting existing rows."""
    return _write(
        silver,
        spec,
        get_current_versions(union_all([batch.read(), conflicts_df]), spec),
    )


def _write(silver: TableGroup, spec: SourceSpec, rows: DataFrame) -> Table:
    """Write rows partitioned by load month, so a correction does not rewrite other months.

    A single load can span years of history, so old and recent events go in separate partitions.
    """
    partition_key = F.year(INGEST_TS) * 100 + F.month(INGEST_TS)
    if spec.watermark_column:
        event_ts = F.col(quoted(spec.watermark_column)).try_cast("timestamp")
        age_seconds = F.unix_seconds(INGEST_TS) - F.unix_seconds(event_ts)
        # Flag old events with a final digit: numbers are much cheaper per row than strings.
        partition_key = partition_key * 10 + F.when(
            age_seconds > _SETTLED_SECONDS, 1
        ).otherwise(0)
    return silver.write(rows, partition_key)


def upsert_actions(
    before: Table, after: Table, spec: SourceSpec, now: datetime
) -> DataFrame:
    """Label rows of ``after`` as ``inserted``, ``updated`` or ``kept`` by the upsert at ``now``.

    Only the partitions written by the upsert are joined.
    """
    keys = list(spec.primary_key)
    is_upserted = F.col(SILVER_UPDATED_TS) == now
    existing_keys_df = (
        (before - after)
        .read()
        .select(*map(quoted, keys), F.lit("updated").alias("action"))
    )
    changed_df = (
        (after - before).read().where(is_upserted).join(existing_keys_df, keys, "left")
    )
    unchanged_df = after.read().where(~is_upserted).withColumn("action", F.lit("kept"))
    return unchanged_df.unionByName(changed_df.fillna("inserted", ["action"]))

"""Readers for the delivery archive, which stores all source deliveries in Parquet.

``raw_<source>.parquet`` holds a source's declared columns as strings and each row's
``delivered_at``. ``payment_files.parquet`` holds whole CSV files, one per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import (
    INGEST_TS,
    SOURCE_FILE,
    SOURCE_SYSTEM,
    quoted,
    unique_column_name,
)
from tallyhouse.config import SourceSpec
from tallyhouse.session import (
    RAW_SIZE_MULTIPLIER,
    SPLIT_BYTES,
    configure_session,
    get_sized_session,
    with_small_splits,
)
from tallyhouse.sources.landing import DELIVERED_AT
from tallyhouse.storage.folders import Folder

# Row groups cross split boundaries, so a task can read up to this much even when they are small.
_MAX_TASK_BYTES = 2 * SPLIT_BYTES


def archive_schema(spec: SourceSpec) -> str:
    """Return the DDL schema of the source's archive table."""
    string_fields = (f"{quoted(name)} string" for name in spec.columns)
    return ", ".join([*string_fields, f"{DELIVERED_AT} timestamp"])


def read_archived_rows(
    spark: SparkSession, archive: str, spec: SourceSpec
) -> DataFrame:
    """Read all of a source's archived rows in partitions small enough to sort in memory."""
    table_dir = Folder(spark, f"{archive}/raw_{spec.name}.parquet")
    df = spark.read.schema(archive_schema(spec)).parquet(table_dir.path)
    return (
        _repartition_if_oversized(df, table_dir.size())
        if table_dir.has_file_over(_MAX_TASK_BYTES)
        else df
    )


def _repartition_if_oversized(df: DataFrame, stored_bytes: int) -> DataFrame:
    """Repartition a Parquet scan evenly if any task would read too many rows.

    A task reads a whole row group regardless of split size. Rows are hash-partitioned by file path
    and row index because keys or entire rows can be heavily duplicated, and round-robin
    partitioning would sort the row group first.
    """
    # This reads no column data: the counts come from the Parquet footers.
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    max_fraction = (
        partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] or 0
    )
    if max_fraction * stored_bytes <= _MAX_TASK_BYTES:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    hash_col = unique_column_name("place", df)
    hashed_df = df.withColumn(
        hash_col, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    return hashed_df.repartition(
        max(parallelism, stored_bytes // SPLIT_BYTES + 1), hash_col
    ).drop(hash_col)


def get_archive_session(
    spark: SparkSession, archive: str, specs: Iterable[SourceSpec]
) -> SparkSession:
    """Return a session with splits and shuffles sized for the largest source's full history."""
    folder = Folder(spark, str(archive))
    names = filter(folder.has, (f"raw_{spec.name}.parquet" for spec in specs))
    max_bytes = max(((folder / name).size() for name in names), default=0)
    return get_sized_session(
        with_small_splits(configure_session(spark), max_bytes),
        RAW_SIZE_MULTIPLIER * max_bytes,
    )


def read_archived_files(
    spark: SparkSession, archive: str, spec: SourceSpec
) -> DataFrame:
    """Read a source's archived files as rows of ``name``, ``content`` and ``delivered_at``."""
    reader = spark.read.schema(
        f"file_id bigint, content string, {DELIVERED_AT} timestamp"
    )
    files_df = reader.parquet(f"{archive}/{spec.name}.parquet")
    return files_df.select(
        F.concat("file_id", F.lit(".csv")).alias("name"), "content", DELIVERED_AT
    )


def to_bronze_rows(archived_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Convert an archive scan or stream to the bronze schema, using delivery time as load time.

    Empty strings become null, as empty CSV fields do; all other values are unchanged.
    """
    column_exprs = [
        f"nullif({quoted(name)}, '') AS {quoted(name)}" for name in spec.columns
    ]
    return archived_df.select(
        *map(F.expr, column_exprs),
        F.col("_metadata.file_name").alias(SOURCE_FILE),
        F.lit(spec.source_system).alias(SOURCE_SYSTEM),
        F.col(DELIVERED_AT).alias(INGEST_TS),
    )

"""Discover, read and write file deliveries in the landing area.

A source's path is either a file, glob or folder that is fully reloaded on every run, or a folder
of dated deliveries such as ``transactions/delivered_at=20260401T020000/``. Each dated file is
loaded once, with its delivery time as the load time, even if it arrives late. Files must appear
atomically: write to a dot-prefixed name, then rename.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS, LINEAGE_SCHEMA, SOURCE_FILE, SOURCE_SYSTEM
from tallyhouse.config import SourceSpec
from tallyhouse.frames import create_small_df, union_all
from tallyhouse.session import parallel_map
from tallyhouse.sources.csv_files import CSV_OPTIONS, csv_raw_scan, csv_scan_by_header
from tallyhouse.sources.task_files import write_files
from tallyhouse.storage.folders import Folder, escape_glob
from tallyhouse.times import to_utc

DELIVERED_AT = "delivered_at"

_ROWS_PER_FILE = 1_000_000
# Files are identified by their path from the delivery folder down, so the landing area can move.
_DATED_PATH_PATTERN = rf".*/({DELIVERED_AT}=.*)"


@dataclass(frozen=True)
class Delivery:
    """A batch of files with one load time. ``dated_names`` holds dated files' relative paths."""

    loaded_at: datetime
    paths: Sequence[str]
    dated_names: Sequence[str] = ()


def parse_delivery_time(path: str) -> datetime | None:
    """The ISO 8601 time that a path's ``delivered_at=`` folder states; UTC unless it has a zone."""
    matches = re.findall(rf"(?:^|/){DELIVERED_AT}=([^/]+)", path)
    return to_utc(datetime.fromisoformat(unquote(matches[-1]))) if matches else None


def list_landed_deliveries(
    landing: Folder, spec: SourceSpec, now: datetime, loaded: DataFrame | None = None
) -> list[Delivery]:
    """List the source's deliveries that are not yet ``loaded``; see ``find_new_deliveries``."""
    folder = landing / spec.path
    if not folder.exists():
        return [Delivery(now, [folder.path])]
    reader = folder.spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true"
    )
    return find_new_deliveries(reader.load(escape_glob(folder.path)), now, loaded)


def find_new_deliveries(
    files_df: DataFrame, now: datetime, loaded: DataFrame | None
) -> list[Delivery]:
    """Group each ``path`` with no matching ``file`` in ``loaded`` by delivery, oldest first.

    Undated files form one delivery at ``now``. An empty folder produces no delivery.
    """
    paths_df = files_df.select(
        "path", F.regexp_extract("path", _DATED_PATH_PATTERN, 1).alias("file")
    )
    files_by_load_time = defaultdict(list)
    for row in (
        paths_df if loaded is None else paths_df.join(loaded, "file", "left_anti")
    ).collect():
        files_by_load_time[parse_delivery_time(row.file) or now].append(row)
    return [
        Delivery(
            loaded_at,
            sorted(escape_glob(row.path) for row in rows),
            sorted(row.file for row in rows if row.file),
        )
        for loaded_at, rows in sorted(files_by_load_time.items())
    ]


def read_files(
    spark: SparkSession, spec: SourceSpec, paths: Sequence[str]
) -> DataFrame:
    """Read the raw rows of a file source, adding each row's source file name."""
    if spec.format == "csv":
        read_csv = csv_scan_by_header if spec.mixed_headers else csv_raw_scan
        return read_csv(spark, paths, spec.options)
    rows = spark.read.load(list(paths), format=spec.format, **spec.options)
    return rows.withColumn(SOURCE_FILE, F.col("_metadata.file_name"))


def with_lineage_columns(
    rows: DataFrame, spec: SourceSpec, loaded_at: datetime
) -> DataFrame:
    """Add the source system and load time to rows that already have a source file column."""
    return rows.withColumns(
        {SOURCE_SYSTEM: F.lit(spec.source_system), INGEST_TS: F.lit(loaded_at)}
    )


def read_deliveries(
    spark: SparkSession, spec: SourceSpec, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read the deliveries into one DataFrame with lineage columns."""

    def read_delivery(delivery: Delivery) -> DataFrame:
        return with_lineage_columns(
            read_files(spark, spec, delivery.paths), spec, delivery.loaded_at
        )

    dfs = parallel_map(spark, read_delivery, deliveries)
    return union_all(dfs) if dfs else create_small_df(spark, [], LINEAGE_SCHEMA)


def format_delivery_time(timestamp: Column | str) -> Column:
    """Format a load time for use in a delivery folder name."""
    return F.date_format(timestamp, "yyyyMMdd'T'HHmmss.SSSSSS")


def land_rows(rows: DataFrame, folder: Folder) -> None:
    """Write rows of strings as CSV files with headers, partitioned by ``delivered_at``."""
    formatted_df = rows.withColumn(DELIVERED_AT, format_delivery_time(DELIVERED_AT))
    writer = formatted_df.write.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.partitionBy(DELIVERED_AT).mode("append").csv(folder.path)


def land_files(files_df: DataFrame, folder: Folder) -> None:
    """Write each row's ``content`` to the file ``name`` in its ``delivered_at`` folder.

    Spark's writers generate their own file names, so tasks write these files directly. Each file
    is renamed into place only when complete, and task retries are idempotent.
    """
    write_partition = partial(write_files, folder.create().uri())
    delivery_dir = F.concat(
        F.lit(f"{DELIVERED_AT}="), format_delivery_time(DELIVERED_AT)
    ).alias("delivery")
    files_df.select(delivery_dir, "name", "content").mapInArrow(
        write_partition, "name string"
    ).count()

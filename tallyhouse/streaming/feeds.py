"""Streaming readers for source deliveries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import SourceSpec
from tallyhouse.sources.archive import archive_schema, to_bronze_rows
from tallyhouse.sources.landing import find_new_deliveries, read_deliveries
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.times import to_utc

_FILES_PER_BATCH = 10_000
# By default Spark ignores files over a week older than the newest, which could skip copied files.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A source's ``stream`` and a function converting each micro-batch to raw rows with lineage."""

    spec: SourceSpec
    stream: DataFrame
    to_rows: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df
    lists_files: bool = False


def row_feed(
    spark: SparkSession,
    spec: SourceSpec,
    folder: str,
    files_per_batch: int = _FILES_PER_BATCH,
) -> Feed:
    """Stream a folder of Parquet files that use the delivery archive schema."""
    reader = spark.readStream.options(
        **_FILE_STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return Feed(
        spec, to_bronze_rows(reader.schema(archive_schema(spec)).parquet(folder), spec)
    )


def file_feed(
    warehouse: Warehouse, spec: SourceSpec, files_per_batch: int = _FILES_PER_BATCH
) -> Feed:
    """Stream a source's landing folder, tracking processed files in the checkpoint.

    The stream contains only file paths. Each batch is read by the batch loader, so new columns are
    picked up without a restart, which a fixed-schema CSV stream could not do.
    """
    spark = warehouse.spark
    reader = spark.readStream.options(
        **_FILE_STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    folder = warehouse.landing / spec.path
    listing_df = reader.format("binaryFile").schema(_LISTING_SCHEMA).load(folder.path)

    def read_files(files_df: DataFrame) -> DataFrame:
        return read_deliveries(
            spark, spec, find_new_deliveries(files_df, to_utc(), loaded=None)
        )

    return Feed(spec, listing_df.select("path"), read_files, lists_files=True)

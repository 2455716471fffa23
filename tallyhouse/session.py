"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# This much Parquet expands to about half a gigabyte of rows, which a task can sort in memory.
STORED_BYTES_PER_SHUFFLE_PARTITION = 64 * 2**20
# Raw Parquet deliveries expand up to 30x in memory, so their size is scaled by this factor.
RAW_SIZE_MULTIPLIER = 8
MAX_SHUFFLE_PARTITIONS = 100_000
SPLIT_BYTES = 16 * 2**20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Unless both are enabled, Spark ignores initialPartitionNum and uses spark.sql.shuffle.partitions.
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Applied only to keys that are not already set on the session.
_DEFAULT_CONF = {
    # INT96, Spark's default, has no min/max statistics, so time filters cannot skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Raw text compresses well and is costly to convert, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Raw text also expands 20x in memory, so the 128 MB default would make a task sort gigabytes.
    _MAX_PARTITION_BYTES_KEY: f"{SPLIT_BYTES // 2**20}m",
    # A task writes this many partitions concurrently before falling back to a sort-based write.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # By default, file listing runs one task per path, each reporting back separately.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Arrow batches are held off-heap in both the JVM and Python; the default is eight times this.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Static settings that must be supplied at session startup.
_STARTUP_CONF = {
    # A run compiles far more than the default of 100 classes, and the same ones on every load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC, which defines the bank's days and months, and apply defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` to take it from ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=_STARTUP_CONF | dict(overrides or {})
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def sized_shuffles(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count to suit a table of this size.

    AQE coalesces the partitions of small shuffles. The previous setting is restored on exit.
    """
    num_partitions = _estimate_partition_count(stored_bytes)
    if num_partitions <= get_shuffle_partitions(spark):
        yield
        return
    previous_value = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_INITIAL_PARTITIONS_KEY)
        else:
            spark.conf.set(_INITIAL_PARTITIONS_KEY, previous_value)


def get_sized_session(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Return a session sized as in ``sized_shuffles``, for DataFrames that are evaluated later.

    If ``spark`` has too few shuffle partitions, return a clone with more. The clone shares the
    cluster and the catalog, but not the temporary views.
    """
    num_partitions = _estimate_partition_count(stored_bytes)
    overrides = (
        {_INITIAL_PARTITIONS_KEY: num_partitions}
        if num_partitions > get_shuffle_partitions(spark)
        else {}
    )
    coalesce_enabled = all(
        spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_KEYS
    )
    if not coalesce_enabled and num_partitions > int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    ):
        overrides[_SHUFFLE_PARTITIONS_KEY] = num_partitions
    return _clone_session(spark, overrides) if overrides else spark


def with_small_splits(spark: SparkSession, raw_bytes: int) -> SparkSession:
    """Return a session that reads raw Parquet of this size in splits a task can sort in memory.

    If ``spark`` would use larger splits, return a clone that overrides only ``maxPartitionBytes``.
    """
    split_size = _DEFAULT_CONF[_MAX_PARTITION_BYTES_KEY]
    if min(
        raw_bytes, _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_KEY))
    ) <= _parse_byte_size(split_size):
        return spark
    return _clone_session(spark, {_MAX_PARTITION_BYTES_KEY: split_size})


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``16m``, ``1GB`` or ``4096``, to bytes."""
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the configuration of ``spark`` and apply ``overrides``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be set at runtime, but are already shared.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def _estimate_partition_count(stored_bytes: int) -> int:
    return min(
        MAX_SHUFFLE_PARTITIONS, stored_bytes // STORED_BYTES_PER_SHUFFLE_PARTITION
    )


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently so that small jobs share the cluster.

    Results preserve the order of ``items``. Exceptions are raised only after all calls finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)

"""Helpers for handling load timestamps as Python datetimes.

Timestamps are collected as epoch microseconds, because Spark would otherwise return them in the
driver's local time zone, where the repeated hour at the end of daylight saving time is ambiguous.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS

_EPOCH = datetime.fromtimestamp(0, UTC)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def to_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def to_utc(timestamp: datetime | None = None) -> datetime:
    """Convert ``timestamp`` (default: now) to UTC. Naive datetimes are assumed to be in UTC."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def collect_load_times(df: DataFrame) -> list[datetime]:
    """Return the distinct load timestamps in ``df``, oldest first."""
    load_times_df = df.select(F.unix_micros(INGEST_TS)).distinct()
    return sorted(from_micros(row[0]) for row in load_times_df.collect())


def collect_max_time(df: DataFrame, column: str = INGEST_TS) -> datetime | None:
    """Return the latest timestamp in ``column``, or ``None`` if there is none."""
    micros = df.agg(F.max(F.unix_micros(column))).first()[0]
    return None if micros is None else from_micros(micros)

"""Time filters relative to a table's latest timestamp rather than wall-clock time.

The reference time stays in the plan as a scalar subquery. Spark pushes a predicate down to Parquet
scans only if it compares directly with the subquery, so all arithmetic is done inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import quoted


def max_time_expr(df: DataFrame, time_column: str) -> Column:
    """Return the maximum of ``time_column`` as a scalar subquery; null if ``df`` is empty."""
    return df.select(F.max(quoted(time_column))).scalar()


def subtract_days(timestamp: Column, days: int) -> Column:
    """Subtract ``days`` from a timestamp, preserving the time of day."""
    return timestamp - F.make_dt_interval(F.lit(days))


def filter_trailing_days(df: DataFrame, time_column: str, days: int) -> DataFrame:
    """Return rows at most ``days`` days older than the latest row."""
    cutoff = df.select(subtract_days(F.max(quoted(time_column)), days)).scalar()
    return df.where(F.col(quoted(time_column)) >= cutoff)


def filter_by_high_watermark(
    raw_df: DataFrame, target_df: DataFrame, time_column: str, lookback_days: int
) -> DataFrame:
    """Drop raw rows older than the target's high watermark minus ``lookback_days``.

    All rows are kept if the target is empty. Rows with a null or unparseable timestamp are kept
    for quarantine. Late-arriving rows older than the cutoff are skipped, so this filter is opt-in.
    """
    event_time = F.col(quoted(time_column)).try_cast("timestamp")
    watermark = max_time_expr(target_df.select(event_time.alias("moment")), "moment")
    return raw_df.where(
        F.coalesce(event_time >= subtract_days(watermark, lookback_days), F.lit(True))
    )

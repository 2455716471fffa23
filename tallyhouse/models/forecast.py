"""Forecast daily spend per channel for the coming weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import banking
from tallyhouse.operators.recency import max_time_expr

_DAYS_PER_WEEK = 7
_MIN_SAMPLES_PER_WEEKDAY = 2


def forecast_spend(daily_transactions: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecast spend with a least-squares fit of per-weekday intercepts and a shared linear trend.

    The fit has a closed form: the slope pools the within-weekday covariation of day and spend,
    and each weekday's line passes through its own means. A single aggregation therefore fits all
    channels. Channels with fewer than two observations on any weekday are excluded.
    """
    day = F.unix_date("txn_date").cast("double")
    spend = F.col("posted_amount").cast("double")
    weekday_stats = (
        daily_transactions.where(banking.is_debit() & F.isnotnull("channel"))
        .groupBy("channel", F.weekday("txn_date").alias("weekday"))
        .agg(
            F.count("*").alias("seen"),
            F.avg(day).alias("mean_day"),
            F.avg(spend).alias("mean_spend"),
            F.regr_sxy(spend, day).alias("covariation"),
            F.regr_sxx(spend, day).alias("variation"),
        )
    )
    channel_window = Window.partitionBy("channel")
    coefficients = weekday_stats.withColumns(
        {
            "slope": F.try_divide(
                F.sum("covariation").over(channel_window),
                F.sum("variation").over(channel_window),
            ),
            "observations": F.sum("seen").over(channel_window),
            "covered": F.count_if(F.col("seen") >= _MIN_SAMPLES_PER_WEEKDAY).over(
                channel_window
            ),
            "start": F.date_add(max_time_expr(daily_transactions, "txn_date"), 1),
        }
    ).where(F.col("covered") == _DAYS_PER_WEEK)

    first_offset = F.pmod(F.col("weekday") - F.weekday("start"), _DAYS_PER_WEEK)
    offsets = F.sequence(
        first_offset, F.lit(weeks * _DAYS_PER_WEEK - 1), F.lit(_DAYS_PER_WEEK)
    )
    target_date = F.date_add("start", "offset")
    forecast = F.col("mean_spend") + F.col("slope") * (
        F.unix_date(target_date) - F.col("mean_day")
    )
    return coefficients.withColumn("offset", F.explode(offsets)).select(
        "channel",
        target_date.alias("forecast_date"),
        forecast.alias("forecast"),
        "observations",
    )

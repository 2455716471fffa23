"""Tests for business rules at boundary values and for arithmetic against exact fractions."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df, top_k
from tallyhouse.functions import banking, measures
from tests.support import collect_rows


def test_risk_tier_uses_worse_of_delinquency_and_credit_score(spark):
    cases = [
        (90, 800, "High"),
        (0, 579, "High"),
        (90, None, "High"),
        (89, 580, "Medium"),
        (30, 800, "Medium"),
        (0, 669, "Medium"),
        (29, 670, "Low"),
        (None, None, "Low"),
    ]
    df = create_small_df(spark, cases, "days int, score int, tier string")
    assert (
        collect_rows(df.withColumn("tier", banking.risk_tier(df.days, df.score)))
        == cases
    )


def test_delinquency_buckets_are_thirty_days_wide(spark):
    bucket_by_days = {
        0: 1,
        1: 2,
        29: 2,
        30: 3,
        59: 3,
        60: 4,
        89: 4,
        90: 5,
        -1: 2,
        None: 5,
    }
    df = create_small_df(spark, [(days,) for days in bucket_by_days], "days int")
    actual = collect_rows(df.select("days", banking.delinquency_bucket(df.days)))
    assert dict(actual) == {
        days: banking.BUCKETS[bucket - 1] for days, bucket in bucket_by_days.items()
    }


@pytest.mark.parametrize("places", [0, 1, 5, 6])
def test_ratio_rounds_once_with_ties_away_from_zero(spark, places):
    numerators = [
        "0",
        "1",
        "-1",
        "5",
        "0.01",
        "-7.77",
        "4999996",
        "9999999999999999999.99",
    ]
    pairs = [
        (Decimal(n), d)
        for n in numerators
        for d in (1, 2, -2, 3, 11, 20_000, 10_000_000)
    ]
    df = create_small_df(spark, pairs, "n decimal(28,2), d bigint")
    for n, d, actual in collect_rows(
        df.select("*", measures.ratio(df.n, df.d, places))
    ):
        exact = Fraction(n) / d * 10**places
        magnitude = math.floor(abs(exact) + Fraction(1, 2))
        assert Fraction(actual) * 10**places == (magnitude if exact > 0 else -magnitude)


def test_ratio_returns_null_for_zero_denominator(spark):
    assert collect_rows(
        spark.range(1).select(measures.ratio(F.lit(5), F.col("id"), 2))
    ) == [(None,)]


def test_rate_pct_matches_rounded_average_of_decimal_flag(spark):
    pairs = [(k, n) for n in range(1, 40) for k in range(n + 1)]
    events_df = create_small_df(spark, pairs, "k int, n int").selectExpr(
        "*", "explode(sequence(1, n)) i"
    )
    rates_df = events_df.groupBy("k", "n").agg(
        measures.rate_pct(
            F.count_if(events_df.i <= events_df.k), F.count("*"), 2
        ).alias("ours"),
        F.expr("round(100 * avg(CAST(i <= k AS DECIMAL(2, 1))), 2)").alias("sparks"),
    )
    rates = {
        (k, n): (actual, expected) for k, n, actual, expected in collect_rows(rates_df)
    }
    assert all(actual == expected for actual, expected in rates.values())
    assert rates[5, 11][0] == Decimal("45.46")


def test_aggregates_handle_weights_nulls_and_no_matching_rows(spark):
    df = create_small_df(
        spark, [(100, 1, 1), (0, 3, 2), (0, 0, None)], "rate int, n int, score int"
    )
    actual_df = df.agg(
        measures.weighted_rate("rate", "n", 2),
        measures.conditional_sum(df.rate < 0, "n"),
        measures.rounded_avg("score", 0),
        measures.rounded_avg(F.when(df.rate < 0, df.score), 0),
    )
    assert collect_rows(actual_df) == [(25, 0, 2, None)]


def test_top_k_breaks_ties_by_lowest_key(spark):
    df = create_small_df(
        spark, [("d", 5), ("c", 5), ("z", 9), ("a", None)], "id string, size int"
    )
    assert collect_rows(top_k(df, "size", 2, tie="id")) == [("z", 9), ("c", 5)]

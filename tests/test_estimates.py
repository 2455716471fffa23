"""Tests comparing sketch-based approximate reports with exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse import load_config
from tallyhouse.functions import sketches
from tallyhouse.plans.activity import find_heavy_hitter_accounts
from tallyhouse.queries import analytics, quality
from tests.support import assert_same_rows, run_reference_query, collect_rows


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_heavy_hitters_match_accounts_meeting_share_threshold(spark, archive):
    query = """
        SELECT account_id, count(*) AS own, (sum(count(*)) OVER ())::BIGINT AS everyone
        FROM raw_transactions WHERE trim(account_id, ' ') <> ''
        GROUP BY account_id QUALIFY own * 500 >= everyone
    """
    actual = collect_rows(analytics.approx_heavy_accounts(spark, archive))
    assert_same_rows(actual, run_reference_query(archive, query).fetchall())


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = "CASE WHEN id % 500 = 0 THEN 'edge' WHEN id % 1001 = 1 THEN 'light' "
    account_expr += "WHEN id % 3 = 0 THEN 'giant' ELSE string(id) END AS account_id"
    raw_df = spark.range(600_000).selectExpr(account_expr)
    exact_counts = dict(
        collect_rows(
            raw_df.where("account_id IN ('edge', 'giant')")
            .groupBy("account_id")
            .count()
        )
    )
    estimated_counts = dict(
        collect_rows(find_heavy_hitter_accounts(raw_df), "account_id", "estimated_rows")
    )
    assert estimated_counts == pytest.approx(exact_counts, abs=600)


def test_source_profile_is_exact_except_for_distinct_counts(spark, archive):
    query = " UNION ALL ".join(
        f"""SELECT '{spec.name}', '{name}', count(*), count(*) - count(v), max(length(v)),
                   count(DISTINCT v)
            FROM (SELECT if(trim({name}, ' ') <> '', {name}, NULL) AS v FROM raw_{spec.name})"""
        for spec in load_config().enabled_sources
        for name in spec.columns
    )
    expected = [
        (*row[:5], approx_count(row[5]))
        for row in sorted(run_reference_query(archive, query).fetchall())
    ]
    assert (
        sorted(collect_rows(quality.approx_source_profile(spark, archive))) == expected
    )


def test_sketches_stay_accurate_at_capacity_when_merged_across_partitions(spark):
    n = 1_000_003
    cents_df = spark.range(n, numPartitions=16).selectExpr(f"id * 7919 % {n} AS cents")
    amounts_df = cents_df.selectExpr(
        "cents", "CAST(cents / 100 AS DECIMAL(18, 2)) AS amount"
    )
    summary_df = amounts_df.agg(
        sketches.amount_sketch("amount").alias("amounts"),
        F.hll_sketch_estimate(sketches.distinct_sketch("cents")).alias("distinct"),
    )
    quantiles = (0.5, 0.9, 0.99)
    quantile_cols = (
        sketches.amount_quantile("amounts", quantile) for quantile in quantiles
    )
    distinct_count, *quantile_values = summary_df.select(
        "distinct", *quantile_cols
    ).first()
    assert distinct_count == approx_count(n)
    assert [float(amount) * 100 / n for amount in quantile_values] == pytest.approx(
        quantiles, abs=0.001
    )

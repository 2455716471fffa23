"""Tests comparing salted joins, as-of joins and connected components with reference results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import (
    salt_counts_from_frequencies,
    salted_join,
    left_join_all,
    estimate_salt_counts,
    as_of_join,
    with_group_aggregates,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark, set_conf):
    """Return a fact table with a third of its rows on one key, and a dimension table.

    Auto-broadcast and AQE are disabled so that they join as if both were large.
    """
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id % 500 END AS key"
    return spark.range(6000).selectExpr("id", key_expr), spark.range(400).selectExpr(
        "id AS key", "-id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    fact_df, dim_df = skewed
    salted_df = salted_join(fact_df, dim_df, ["key"], how, spread_by=["id"])
    assert_same_rows(
        collect_rows(salted_df), collect_rows(fact_df.join(dim_df, "key", how))
    )


def assert_balanced_partitions(df: DataFrame) -> None:
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert len(sizes) > 1 and max(sizes) < 1.5 * sum(sizes) / len(sizes)


def test_salted_join_balances_hot_key_across_partitions(skewed):
    assert_balanced_partitions(salted_join(*skewed, ["key"], "left", spread_by=["id"]))


def test_only_hot_keys_are_salted(skewed):
    fact_df, dim_df = skewed
    assert collect_rows(
        dim_df.where(estimate_salt_counts(fact_df, ["key"]) > 1), "key"
    ) == [(7,)]


def test_group_aggregates_match_window_function_with_balanced_partitions(skewed):
    fact_df, _ = skewed
    actual_df = with_group_aggregates(fact_df, "key", "id", F.sum("id"))
    expected_df = fact_df.dropna().selectExpr(
        "key", "id", "sum(id) OVER (PARTITION BY key)"
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert_balanced_partitions(actual_df)


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(*skewed, ["key"], "full", spread_by=["id"])


def test_precomputed_frequencies_salt_only_hot_keys(skewed):
    fact_df, dim_df = skewed
    salt_counts = salt_counts_from_frequencies(
        fact_df.groupBy("key").count(), ["key"], "count"
    )
    assert collect_rows(dim_df.where(salt_counts > 1), "key") == [(7,)]


def test_left_join_all_keeps_exactly_the_base_rows(spark):
    base_df = create_small_df(spark, [(1,), (2,)], "id int")
    right_dfs = [
        create_small_df(spark, [(i, i), (9, 9)], f"id int, part_{i} int")
        for i in (1, 2)
    ]
    assert_same_rows(
        collect_rows(left_join_all(base_df, right_dfs, ["id"])),
        [(1, 1, None), (2, None, 2)],
    )


def test_as_of_join_returns_latest_value_on_or_before_each_day(spark):
    history_df = create_small_df(
        spark, [("a", 10, 600), ("a", 20, 700)], "id string, day int, score int"
    )
    expected = [
        ("a", None, None, 700),
        ("a", 9, None, 700),
        ("a", 10, 600, 700),
        ("a", 19, 600, 700),
        ("a", 99, 700, 700),
        ("b", 10, None, None),
    ]
    lookup_keys_df = create_small_df(
        spark, [row[:2] for row in expected * 2], "id string, day int"
    )
    assert_same_rows(
        collect_rows(as_of_join(lookup_keys_df, history_df, "id", "day", "score")),
        expected,
    )


def test_connected_components_match_flood_fill(spark):
    rng = random.Random(3)
    chain_edges = [
        (f"chain{i + step:03d}", f"c{i}") for i in range(150) for step in (0, 1)
    ]
    star_edges = [(f"star{i}", "shared by many") for i in range(250)]
    random_edges = [
        (f"m{rng.randrange(150)}", f"l{rng.randrange(150)}") for _ in range(180)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *chain_edges[:5],
        ("no link", None),
        ("no link either", None),
    ]

    expected = []
    unvisited = {member for member, _ in edges}
    while unvisited:
        component, reachable = set(), {min(unvisited)}
        while reachable != component:
            component = reachable
            links = {link for member, link in edges if member in component} - {None}
            reachable = component | {member for member, link in edges if link in links}
        expected += [(member, min(component), len(component)) for member in component]
        unvisited -= component

    edges_df = create_small_df(spark, edges, "who string, address string")
    assert_same_rows(
        collect_rows(find_connected_components(edges_df, "who", "address")), expected
    )

from __future__ import annotations

import random

import pytest

from tallyhouse.frames import create_small_df
from tallyhouse.llm.graph import connected_components
from tests.llm.corpora import brute_force_components
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("edges_at_once", [7, 2**20])
def test_components_are_independent_of_edge_batch_size(spark, edges_at_once):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(60)]
    star = [(500, n) for n in range(100, 200)]
    edges = (
        chain
        + star
        + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    )
    rng.shuffle(edges)
    edge_set = {frozenset(edge) for edge in edges}
    expected = brute_force_components(
        sorted(frozenset.union(*edge_set)), lambda *nodes: {*nodes} in edge_set
    )
    result_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), edges_at_once
    )
    assert_same_rows(collect_rows(result_df), list(expected.items()))

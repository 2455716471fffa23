"""Find connected components of members that share links, using randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every member into its neighbour with the lowest hash, itself included.
The hash is reseeded between iterations, so a constant fraction of the members is eliminated each
time: even a long chain converges in a logarithmic number of progressively smaller iterations.
Members of a link are compared only with the link's minimum, never pairwise.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    salted_join,
    estimate_salt_counts,
    with_group_aggregates,
)
from tallyhouse.storage.scratch import materialize


def find_connected_components(df: DataFrame, member: str, link: str) -> DataFrame:
    """Group members that are transitively connected through shared links.

    Returns one row per member with ``group_id`` (the minimum member of its component) and
    ``group_size``. Null links do not connect members.
    """
    edges = materialize(
        df.select(F.col(member).alias("member"), F.col(link).alias("link")).distinct()
    )
    group_aggs = F.min("member").alias("group_id"), F.count("*").alias("group_size")
    components = with_group_aggregates(
        materialize(_find_component_roots(edges)), "leader", "member", *group_aggs
    )
    return (
        edges.select("member")
        .distinct()
        .join(components, "member", "left")
        .select(
            F.col("member").alias(member),
            F.coalesce("group_id", "member").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each member that shares a link to the root (``leader``) of its component."""
    contractions = []
    for seed in count():
        contracted = materialize(_contract_edges(edges, seed))
        if contracted.isEmpty():
            break
        contractions.append(contracted)
        edges = contracted.select(F.col("leader").alias("member"), "link").distinct()

    # Propagate roots from the last iteration back to the first. Root ids cannot collide across
    # components, because a leader is always chosen from within its own component.
    roots = (
        (contractions.pop() if contractions else contracted)
        .select("member", "leader")
        .distinct()
    )
    for contracted in reversed(contractions):
        leader_roots = roots.select(
            F.col("member").alias("leader"), F.col("leader").alias("root")
        )
        leaders = contracted.select("member", "leader").distinct()
        salt_counts = estimate_salt_counts(contracted, ["leader"])
        resolved = salted_join(
            leaders, leader_roots, ["leader"], "left", ["member"], salt_counts
        )
        roots = resolved.select("member", F.coalesce("root", "leader").alias("leader"))
    return roots


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return the distinct edges of shared links, with the ``leader`` each member merges into."""
    rank = F.struct(F.xxhash64("member", F.lit(seed)).alias("hash"), "member")
    link_aggs = F.min(rank).alias("lowest"), F.count("*").alias("members")
    candidates = with_group_aggregates(edges, "link", "member", *link_aggs).where(
        "members > 1"
    )
    leader = F.min("lowest")["member"].alias("leader")
    return with_group_aggregates(candidates, "member", "link", leader).select(
        "member", "link", "leader"
    )

"""Find cliques of mutually similar vectors without pairwise comparisons.

Angular distance satisfies the triangle inequality, so vectors within half the maximum angle of a
centroid are within the maximum angle of each other. This needs only one exact cosine per vector.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import let
from tallyhouse.operators.joins import (
    salt_counts_from_frequencies,
    salted_join,
    with_group_aggregates,
)
from tallyhouse.storage.scratch import materialize

# Safety margin, well above cosine rounding error, so no pair below the threshold is accepted.
_EPSILON = 1e-9


def find_cliques(vectors_df: DataFrame, threshold: float) -> DataFrame:
    """Find vectors close enough to their cluster centroid that every pair meets ``threshold``.

    ``vectors_df`` has a unique ``id``, a finite non-zero ``vector``, the number of rows it
    represents (``n_rows``), and a candidate cluster (``crowd``). Any heuristic grouping of vectors
    with the same dimension can serve as the clusters.

    Returns each member's ``id``, its ``clique`` (the smallest member ID), and ``links`` (the number
    of rows represented by the other members).
    """
    normalized_df = vectors_df.withColumn("vector", _l2_normalize(F.col("vector")))
    sum_vector = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    centroids_df = materialize(
        normalized_df.select(
            "crowd", F.posexplode_outer("vector").alias("axis", "value")
        )
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("value"), F.count("*").alias("size"))
        .groupBy("crowd")
        .agg(_l2_normalize(sum_vector).alias("centre"), F.max("size").alias("size"))
    )
    salt_counts = salt_counts_from_frequencies(centroids_df, ["crowd"], "size")
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    members_df = materialize(
        salted_join(
            normalized_df, centroids_df, ["crowd"], "inner", ["id"], salt_counts
        )
        .where(_dot(F.col("vector"), F.col("centre")) >= half_angle_cosine + _EPSILON)
        .select("id", "n_rows", "crowd")
    )
    aggregates = F.min("id").alias("clique"), F.sum("n_rows").alias("all_rows")
    cliques_df = with_group_aggregates(members_df, "crowd", "id", *aggregates)
    return materialize(
        cliques_df.selectExpr("id", "clique", "all_rows - n_rows AS links")
    )


def _l2_normalize(vector: Column) -> Column:
    """Return the unit vector, or nulls for a zero vector. Pre-scale so squares cannot overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: F.try_divide(x, d)))

    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    return let(
        divide(vector, max_abs),
        lambda scaled: divide(scaled, F.sqrt(_dot(scaled, scaled))),
    )


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )

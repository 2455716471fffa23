"""Behavioural customer segmentation with k-means."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import signed_log
from tallyhouse.session import parallel_map
from tallyhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("total_balance", "txn_count_90d", "spend_90d", "loan_outstanding")

# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.005


def cluster_customers(
    customer_360: DataFrame, k: int = 5, max_iterations: int = 300
) -> DataFrame:
    """Return each customer's k-means ``cluster`` and ``distance`` to its centroid.

    Features are signed-log transformed and standardised first. Logs a warning if the model has
    not converged within ``max_iterations``.
    """
    log_features = materialize(
        customer_360.select(
            "customer_id", *(signed_log(name).alias(name) for name in FEATURES)
        )
    )
    z_scores = _standardize_features(log_features)
    if not z_scores:
        # K-means needs at least two distinct points.
        return log_features.select(
            "customer_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    points = log_features.withColumns(
        {name: z_scores.get(name, F.lit(0.0)) for name in FEATURES}
    )
    model = _fit_best_kmeans(points, k, max_iterations)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    distances = F.array(*map(_euclidean_distance, centres))
    nearest_cluster = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    assignments = points.withColumn("cluster", nearest_cluster)

    for cluster, *mean in assignments.groupBy("cluster").avg(*FEATURES).collect():
        centres[cluster] = mean
    distance = F.array(*map(_euclidean_distance, centres))[F.col("cluster")]
    return assignments.select("customer_id", "cluster", distance.alias("distance"))


def _standardize_features(log_features: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each non-constant feature."""
    stats = log_features.agg(
        *(
            F.struct(F.avg(n), F.stddev_pop(n), F.min(n) < F.max(n)).alias(n)
            for n in FEATURES
        )
    ).first()
    return {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats, strict=True)
        if has_variance
    }


def _fit_best_kmeans(points: DataFrame, k: int, max_iterations: int) -> KMeansModel:
    vectors = points.select(array_to_vector(F.array(*FEATURES)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=max_iterations, tol=_TOLERANCE).fit(
            vectors
        )

    models = parallel_map(points.sparkSession, fit, range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        log.warning("k-means has not converged within %d iterations", max_iterations)
    return best_model


def _euclidean_distance(centre: list[float]) -> Column:
    diffs = (
        f"({name} - ({value!r}D))" for name, value in zip(FEATURES, centre, strict=True)
    )
    return F.expr("sqrt({})".format(" + ".join(f"{diff} * {diff}" for diff in diffs)))

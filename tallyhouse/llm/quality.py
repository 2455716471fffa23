"""Document quality scoring that combines a text classifier with host and path priors.

A classifier gives the log odds that each text is high quality. The scores are aggregated by path
and host in a hierarchical model: path quality varies around the host mean, and host quality around
the corpus mean. The variances are estimated from the corpus and determine how far a site with few
documents is shrunk towards its parent level (Jewell's hierarchical credibility, 1975). The path
posterior then replaces the corpus-wide prior in each document's odds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import join_lookup
from tallyhouse.storage.scratch import materialize

# Clip site priors to this range so that strong text evidence can always outweigh them.
_PRIOR_RANGE = 0.01, 0.99
_MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class VarianceComponents:
    """Corpus ``mean`` quality and the variance contributed by each level of the hierarchy."""

    mean: float = 0.5
    between_hosts: float = 0.0
    between_paths: float = 0.0
    within_paths: float = 1.0

    def weight(self, doc_count: Column) -> Column:
        """Return the per-document weight in the host estimate, which decreases with path size."""
        return 1 / (doc_count * self.between_paths + self.within_paths)


def score_quality(
    scored_df: DataFrame,
    host: str = "host",
    path: str = "path",
    threshold: float = 0.5,
    evidence: str = "evidence",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each document's posterior ``quality`` and a ``keep`` flag (quality >= ``threshold``).

    ``evidence`` names a column of classifier log odds, e.g. from ``text_classifier``. ``host`` and
    ``path`` name the grouping columns, which ``urls`` can derive from a URL. Also adds
    ``host_quality`` and ``path_quality`` as leave-one-out posteriors, so that a document does not
    count towards its own site prior. Null hosts and paths are treated as regular keys, and
    duplicate rows count separately. A document with null evidence gets quality 0, is not kept, and
    does not contribute to site statistics.

    ``scored_df`` is read twice, for aggregation and for scoring. Materialize it first if it is
    narrow and expensive to compute.
    """
    site_key = F.array(F.col(host).cast("string"), F.col(path).cast("string"))
    doc_prob = _sigmoid(F.col(evidence))
    path_stats_df = materialize(
        scored_df.groupBy(site_key.alias("key")).agg(
            F.count("*").alias("n_rows"),
            F.count(doc_prob).cast("double").alias("n"),
            F.coalesce(F.sum(doc_prob), F.lit(0.0)).alias("total"),
            F.sum(doc_prob * doc_prob).alias("squares"),
        )
    )
    model = estimate_variance_components(path_stats_df)

    def compute_posterior(stats: Column) -> Column:
        n = stats["n"] - doc_prob.isNotNull().cast("int")
        total = stats["total"] - F.zeroifnull(doc_prob)
        host_total = stats["others_total"] + total * model.weight(n)
        host_n = stats["others_n"] + n * model.weight(n)
        host_quality = _shrink_to_prior(
            host_total, host_n, model.mean, model.between_hosts
        )
        path_quality = _shrink_to_prior(
            total, n, host_quality, model.between_paths / model.within_paths
        )
        quality = _sigmoid(
            F.col(evidence) + (_logit(path_quality) - _logit(F.lit(model.mean)))
        )
        return F.struct(
            host_quality.alias("host_quality"),
            path_quality.alias("path_quality"),
            F.zeroifnull(quality).alias("quality"),
            F.coalesce(quality >= threshold, F.lit(False)).alias("keep"),
        )

    return join_lookup(
        scored_df,
        site_key,
        materialize(_aggregate_site_stats(path_stats_df, model)),
        id_column,
        compute_posterior,
    )


def estimate_variance_components(path_stats_df: DataFrame) -> VarianceComponents:
    """Estimate the variance components of a nested ANOVA by the method of moments.

    ``path_stats_df`` holds the count (``n``), sum (``total``) and sum of squares (``squares``) of
    each path's probabilities. A level indistinguishable from the one below it gets zero variance.
    """
    host_stats_df = (
        path_stats_df.where("n > 0")
        .groupBy(_host_key())
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
            F.count("*").alias("paths"),
            F.expr("sum(n * n) AS path_sizes"),
            F.expr("sum(total * total / n) AS by_path"),
        )
    )
    sums = host_stats_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in host_stats_df.columns[1:]),
        "count(*) AS hosts",
        "sum(total * total / n) AS by_host",
        "sum(n * n) AS host_sizes",
        "sum(path_sizes / n) AS nested_sizes",
    ).first()
    if not sums.hosts:
        return VarianceComponents()

    # Sum of squares and degrees of freedom for each level.
    n, mean = sums.n, sums.total / sums.n
    within_paths = sums.squares - sums.by_path, n - sums.paths
    among_paths = sums.by_path - sums.by_host, sums.paths - sums.hosts
    among_hosts = sums.by_host - sums.total * mean, sums.hosts - 1
    levels = within_paths, among_paths, among_hosts
    residual_variance = max(
        _MIN_VARIANCE, next((sum_sq / dof for sum_sq, dof in levels if dof), 1.0)
    )

    def estimate_component(
        sum_sq: float, dof: float, weight: float, explained: float = 0.0
    ) -> float:
        return (
            max(0.0, sum_sq - dof * residual_variance - explained) / weight
            if dof
            else 0.0
        )

    between_paths = estimate_component(*among_paths, n - sums.nested_sizes)
    explained_by_paths = (sums.nested_sizes - sums.path_sizes / n) * between_paths
    between_hosts = estimate_component(
        *among_hosts, n - sums.host_sizes / n, explained_by_paths
    )
    return VarianceComponents(mean, between_hosts, between_paths, residual_variance)


def _aggregate_site_stats(
    path_stats_df: DataFrame, model: VarianceComponents
) -> DataFrame:
    """Return each path's count and total, plus their weighted sums over the host's other paths."""
    n, total = (F.col(name) * model.weight(F.col("n")) for name in ("n", "total"))
    host_stats_df = path_stats_df.groupBy(_host_key().alias("key")).agg(
        F.count("*").alias("n_rows"),
        F.struct(F.sum(n).alias("host_n"), F.sum(total).alias("host_total")).alias(
            "entry"
        ),
    )
    entry = F.struct(
        "n",
        "total",
        (F.col("host_n") - n).alias("others_n"),
        (F.col("host_total") - total).alias("others_total"),
    )
    return join_lookup(path_stats_df, _host_key(), host_stats_df, "key").select(
        "key", "n_rows", entry.alias("entry")
    )


def _host_key() -> Column:
    """Return the host part of the site key as an array, which makes it a null-safe join key."""
    return F.slice("key", 1, 1)


def _shrink_to_prior(
    total: Column, n: Column, prior: Column | float, variance: float
) -> Column:
    """Shrink the mean of ``n`` values towards ``prior`` with a pseudocount of 1 / ``variance``."""
    return (prior + variance * total) / (1 + variance * n)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(prior: Column) -> Column:
    low, high = map(F.lit, _PRIOR_RANGE)
    return -F.log(1 / F.greatest(low, F.least(high, prior)) - 1)

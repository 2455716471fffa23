"""Corpus mixing to target token shares, using iterative proportional fitting (raking).

Shares are specified per attribute, such as source, language and topic, even though the attributes
overlap. Documents are first aggregated into cells, one per combination of values. The cells'
sampling rates are then scaled to meet each attribute's targets in turn until they converge
(Deming and Stephan, 1940). The cells stay in Spark, so this scales to millions of sources.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df
from tallyhouse.llm.columns import let, join_lookup, with_struct_fields
from tallyhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

# Shorter words are mostly stop words, which carry no topic information.
_TOPIC_WORD_BYTES = 6


@dataclass(frozen=True)
class Marginal:
    """The target distribution of the mixture's tokens over the values of one column.

    ``weights`` maps each value, as a string, to a relative weight; omitted values get weight 0.
    Without it, shares are proportional to each value's token count raised to ``exponent``: 1 keeps
    the corpus distribution and 0 makes it uniform. Null is treated as a regular value.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError(f"the weights of {self.column!r} must not be negative")


def with_tokens_and_topic(
    docs: DataFrame, n_topics: int = 8, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` to a corpus that lacks them.

    Tokens are split on whitespace; a null text has none. The topic is the MinHash of the long
    tokens modulo ``n_topics``, so the more vocabulary two documents share, the more likely they
    are to share a topic. It is null for a text with no long words.
    """

    def compute_features(words: Column) -> Column:
        hashes = F.transform(
            words,
            lambda word: F.when(
                F.octet_length(word) >= _TOPIC_WORD_BYTES, F.hash(word)
            ),
        )
        topic = F.pmod(F.array_min(hashes), n_topics)
        return F.struct(
            F.size(words).cast("long").alias("n_tokens"), topic.alias("topic")
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)
    return with_struct_fields(docs, let(words, compute_features))


def calibrate_sampling_rates(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    budget: float,
    *,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
    seed: int = 0,
    tokens: str = "n_tokens",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each document's sampling ``rate`` and the number of ``copies`` sampled at that rate.

    Sampling uses a hash of the id and ``seed``, so it is deterministic across retries, and rows
    with the same id get the same random value. A document with null or zero tokens has rate 0.

    Args:
        docs: The corpus.
        marginals: The target distributions. A value with too few tokens for its share is capped
            at ``max_rate``, and the shortfall is redistributed to the column's other values. If
            targets conflict, the first marginal takes precedence.
        budget: The size of the mixture, as a multiple of the corpus's token count.
        max_rate: The maximum sampling rate per document. At 1, rates are probabilities.
        tolerance: Raking converges when a sweep changes less than this fraction of the mixture.
        max_sweeps: The maximum number of sweeps. Logs a warning if raking has not converged.
        seed: The random seed for sampling.
        tokens: The column with each document's token count.
        id_column: The column that is hashed for sampling.
    """
    if not marginals or budget <= 0 or max_rate <= 0:
        raise ValueError(
            "a mixture needs a marginal, a positive budget and a positive max_rate"
        )
    cell_key = F.array(
        *(F.col(marginal.column).cast("string") for marginal in marginals)
    )
    token_count = F.greatest(F.col(tokens).cast("double"), F.lit(0.0))
    aggregates = F.sum(token_count).alias("tokens"), F.count("*").alias("n_rows")
    cells = materialize(docs.groupBy(cell_key.alias("key")).agg(*aggregates))
    targets = materialize(_compute_token_targets(cells, marginals, budget, max_rate))

    cells = cells.withColumn("rate", F.lit(float(min(budget, max_rate))))
    for _ in range(max_sweeps):
        cells = materialize(_run_raking_sweep(cells, targets, len(marginals), max_rate))
        token_delta, mixture_tokens = cells.selectExpr(
            "sum(tokens * change)", "sum(tokens * rate)"
        ).first()
        if not mixture_tokens or token_delta <= tolerance * mixture_tokens:
            break
    else:
        log.warning("the sampling rates have not settled after %d sweeps", max_sweeps)

    def sample_copies(cell_rate: Column) -> Column:
        rate = F.when(token_count > 0, cell_rate).otherwise(0.0)
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(f"mix {seed}"), id_column), 11)
            / 2**53
        )
        copies = F.floor(rate) + (uniform < rate % 1).cast("long")
        return F.struct(rate.alias("rate"), copies.cast("int").alias("copies"))

    rates = cells.select("key", "n_rows", F.col("rate").alias("entry"))
    return join_lookup(docs, cell_key, rates, id_column, sample_copies)


def sample(calibrated: DataFrame) -> DataFrame:
    """Repeat each row from ``calibrate_sampling_rates`` ``copies`` times, numbered by ``copy``."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return calibrated.withColumn("copy", F.explode(copy_numbers))


def _compute_token_targets(
    cells: DataFrame, marginals: Sequence[Marginal], budget: float, max_rate: float
) -> DataFrame:
    """Compute the ``target`` token count for each ``value`` on each ``axis`` (marginal index).

    Each value gets its weight times its axis's level, capped at its capacity. A water-filling
    algorithm raises the level until the axis's targets sum to the budget.
    """
    weights = materialize(_compute_marginal_weights(cells, marginals))
    capacity = F.col("tokens") * max_rate
    levels, n_capped = [0.0] * len(marginals), None
    while True:
        share = F.col("weight") * F.lit(levels)[F.col("axis")]
        is_capped = share > capacity
        remaining_budget = budget * F.sum("tokens") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        level = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        axis_stats = weights.groupBy("axis").agg(level, F.count_if(is_capped)).collect()
        prev_n_capped = n_capped
        n_capped = sum(count for _, _, count in axis_stats)
        if n_capped == prev_n_capped:
            return weights.select(
                "axis", "value", F.least(share, capacity).alias("target")
            )
        for axis, new_level, _ in axis_stats:
            levels[axis] = max(levels[axis], new_level or 0.0)


def _compute_marginal_weights(
    cells: DataFrame, marginals: Sequence[Marginal]
) -> DataFrame:
    """Compute the ``weight`` of each ``axis`` and ``value`` that has positive ``tokens``."""
    explicit_weights = create_small_df(
        cells.sparkSession,
        [
            (axis, value, float(weight))
            for axis, marginal in enumerate(marginals)
            for value, weight in (marginal.weights or {}).items()
        ],
        "axis int, value string, weight double",
    )
    exponents = F.lit([m.exponent if m.weights is None else None for m in marginals])
    default_weight = F.pow(
        F.sum("tokens"), exponents.cast("array<double>")[F.col("axis")]
    )
    weight = F.coalesce(F.max("weight"), default_weight, F.lit(0.0))
    return (
        cells.select(F.posexplode("key").alias("axis", "value"), "tokens")
        .unionByName(explicit_weights, allowMissingColumns=True)
        .groupBy("axis", "value")
        .agg(F.sum("tokens").alias("tokens"), weight.alias("weight"))
        .where("tokens > 0")
    )


def _run_raking_sweep(
    cells: DataFrame, targets: DataFrame, n_axes: int, max_rate: float
) -> DataFrame:
    """Scale the rates to each axis's targets in turn, and add each rate's absolute ``change``."""
    cells = cells.withColumn("before", F.col("rate"))
    for axis in reversed(range(n_axes)):
        value = F.col("key")[axis]
        factors = (
            cells.select(value.alias("value"), F.expr("tokens * rate AS mixed"))
            .unionByName(targets.where(F.col("axis") == axis), allowMissingColumns=True)
            .groupBy("value")
            .agg(F.expr("coalesce(try_divide(max(target), sum(mixed)), 0) AS factor"))
        )
        rate = F.least(F.expr("rate * factor"), F.lit(float(max_rate))).alias("rate")
        joined = cells.join(factors, value.eqNullSafe(F.col("value")))
        cells = joined.select("key", "tokens", "n_rows", "before", rate)
    return cells.withColumn("change", F.expr("abs(rate - before)")).drop("before")

"""Locality-sensitive hashing for Euclidean distance (Datar, Immorlica, Indyk and Mirrokni, 2004).

The normal distribution is 2-stable: the projections of two vectors onto a random Gaussian direction
differ by their distance times a standard normal variable. Binning a projection therefore tends to
put nearby vectors in the same bin. Each hash table combines the bins of several projections into a
bucket, and multiple tables recover the near pairs that a single table misses.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Ratio of a projection's bin width to the maximum search distance.
_BUCKET_WIDTH_RATIO = 8.0


@dataclass(frozen=True)
class PStableLSH:
    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def for_cosine(
        cls,
        threshold: float,
        miss_rate: float = 1e-4,
        projections: int = 16,
        seed: int = 0,
    ) -> PStableLSH:
        """Configure enough tables for a false negative rate of ``miss_rate`` at ``threshold``.

        More similar pairs are missed far less often. At a threshold of 0.98, each extra projection
        reduces random bucket collisions by 60% and requires about 11% more tables.
        """
        if not (-1 < threshold < 1 and 0 < miss_rate < 1 and projections > 0):
            raise ValueError(
                "expected -1 < threshold < 1, 0 < miss_rate < 1 and projections > 0"
            )
        distance = math.sqrt(2 - 2 * threshold)
        table_collision_prob = collision_probability(_BUCKET_WIDTH_RATIO) ** projections
        n_tables = math.ceil(math.log(miss_rate) / math.log1p(-table_collision_prob))
        return cls(n_tables, projections, _BUCKET_WIDTH_RATIO * distance, seed)

    def hasher(self, dimensions: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps unit vectors, one per row, to their bucket in each table.

        Vectors and directions are quantized so that their dot products are exact, which makes
        bucket assignment deterministic across machines and batches.
        """
        rng = np.random.default_rng([self.seed, dimensions])
        offsets = rng.random(self.tables * self.projections)
        directions = _quantize(rng.standard_normal((dimensions, len(offsets))), 12)
        multipliers = rng.integers(0, 2**62, self.projections) * 2 + 1

        def assign_buckets(unit_vectors: np.ndarray) -> np.ndarray:
            bins = np.floor(
                _quantize(unit_vectors, 24) @ directions / self.width + offsets
            )
            return (
                bins.astype(np.int64).reshape(-1, self.tables, self.projections)
                @ multipliers
            )

        return assign_buckets


def collision_probability(ratio: float) -> float:
    """Return the probability that two vectors share a bin, given the width-to-distance ``ratio``."""
    return (
        math.erf(ratio / 2**0.5)
        + math.expm1(-(ratio**2) / 2) * (2 / math.pi) ** 0.5 / ratio
    )


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.round(values * 2**bits) / 2**bits

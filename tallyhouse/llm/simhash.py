"""Near-duplicate text detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance r have a midpoint within ceil(r / 2) bits of both. Each
fingerprint is exploded into all variants in that Hamming ball, and a self-join on the variant finds
every near-duplicate pair. Fingerprints are deduplicated first, so however often a text repeats, the
number of rows per join key is bounded by the ball size: 65 for a distance of 2.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.columns import quoted, unique_column_name
from tallyhouse.llm.batches import map_values
from tallyhouse.llm.graph import connected_components
from tallyhouse.operators.joins import salt_counts_from_frequencies, salted_join
from tallyhouse.session import sized_shuffles
from tallyhouse.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
# Beyond this distance, a Hamming ball has tens of thousands of variants.
_MAX_SUPPORTED_DISTANCE = 4
_HASH_BATCH_SIZE = 2**15
_VARIANT_BYTES = 16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if over half of the XXH64 shingle hashes set it.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time.
    A text with too few words forms a single shingle. A null text or one with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    return map_values(text_bytes, partial(_simhash, shingle_words), "long")


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return only the id, ``fingerprint`` and ``component_id`` of each input row.

    All fingerprint pairs within ``max_distance`` bits are linked, with no false negatives. Each
    connected component is identified by its smallest non-null id.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words, text, id_column)
    distinct_df = _deduplicate_fingerprints(fingerprints_df)
    salt_counts = salt_counts_from_frequencies(distinct_df, ["fingerprint"], "n_rows")
    joined_df = salted_join(
        fingerprints_df,
        _find_representatives(distinct_df, max_distance),
        ["fingerprint"],
        "left",
        ["row"],
        salt_counts,
    )
    return joined_df.select(
        F.col("row.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep exactly one full row per ``simhash_components`` component: the one with the smallest id.

    Ties on id are broken by the other columns, so the result does not depend on row order.
    Texts with no words, including nulls, form a single component.
    """
    distinct_df = _deduplicate_fingerprints(
        _compute_fingerprints(docs, shingle_words, text, id_column)
    )
    key_col = unique_column_name("row", docs)
    rank_col = unique_column_name("rank", docs)
    representatives_df = _find_representatives(distinct_df, max_distance).where(
        F.col("leader") == F.col("first")
    )
    tiebreak_columns = (quoted(name) for name in docs.columns if name != text)
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*tiebreak_columns))
    )
    return (
        docs.withColumn(key_col, _row_key(text, id_column))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .where(F.col(rank_col) == 1)
        .join(representatives_df.select(F.col("leader").alias(key_col)), key_col)
        .drop(key_col, rank_col)
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all (``low``, ``high``) fingerprint pairs within Hamming distance ``max_distance``.

    The input ``fingerprint`` column should already be deduplicated.
    """
    masks = ", ".join(f"{mask}L" for mask in _hamming_ball_masks(max_distance))
    variants_df = fingerprints_df.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    ).selectExpr("fingerprint", "fingerprint ^ mask AS variant")
    # Force a sort-merge join: Spark's size estimate ignores the explode and would pick a broadcast.
    low_df, high_df = (
        variants_df.toDF(side, "variant").hint("merge") for side in ("low", "high")
    )
    return (
        low_df.join(high_df, "variant")
        .where("low < high")
        .select("low", "high")
        .distinct()
        .where(F.expr("bit_count(low ^ high)") <= max_distance)
    )


def _hamming_ball_masks(max_distance: int) -> list[int]:
    """Return all XOR masks that flip at most ceil(``max_distance`` / 2) bits."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")
    radius = (max_distance + 1) // 2
    bit_flips = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return [_to_int64(sum(1 << bit for bit in bits)) for bits in bit_flips]


def _row_key(text: str, id_column: str) -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to distinguish duplicate ids."""
    doc_id = F.col(id_column)
    digest = F.xxhash64(text).alias("digest")
    return F.struct(doc_id.isNull().alias("is_nameless"), doc_id.alias("id"), digest)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, text: str, id_column: str
) -> DataFrame:
    fingerprint = simhash(F.col(text), shingle_words).alias("fingerprint")
    return materialize(docs.select(_row_key(text, id_column).alias("row"), fingerprint))


def _deduplicate_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    aggregations = F.min("row").alias("first"), F.count("*").alias("n_rows")
    return materialize(fingerprints_df.groupBy("fingerprint").agg(*aggregations))


def _find_representatives(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint``, its minimum row key (``first``) and its component's (``leader``)."""
    n_variants = distinct_df.count() * len(_hamming_ball_masks(max_distance))
    with sized_shuffles(distinct_df.sparkSession, n_variants * _VARIANT_BYTES):
        components_df = connected_components(
            find_near_duplicate_pairs(distinct_df, max_distance)
        ).toDF("fingerprint", "component")
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    joined_df = salted_join(
        members_df, representatives_df, ["component"], "left", ["fingerprint"]
    )
    return distinct_df.join(
        joined_df.select("fingerprint", "leader"), "fingerprint", "left"
    ).select("fingerprint", "first", F.coalesce("leader", "first").alias("leader"))


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _to_int64(bits: int) -> int:
    return bits - 2**64 * (bits >> 63)

"""Near-duplicate detection for embeddings by cosine similarity.

For unit vectors, cosine similarity maps to Euclidean distance, so the LSH in ``stable_hashes`` can
bucket them. Exact cosine similarity is computed only for vectors that share a bucket.

Exact duplicates are collapsed first. Buckets are built from ids alone, and vectors are joined back
only for buckets with multiple members. Large buckets are split into blocks, so each block pair
(tile) is one matrix product of bounded size. A tile emits a link count and a component root per
vector, never the pairs themselves.

A large cluster of near duplicates would still have quadratic cost. To avoid that, ``cliques`` first
finds the vectors guaranteed to link to each other, and only the rest are compared with the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_slices
from tallyhouse.llm.cliques import find_cliques
from tallyhouse.llm.columns import join_lookup
from tallyhouse.llm.graph import connected_components, find_component_roots
from tallyhouse.llm.stable_hashes import PStableLSH
from tallyhouse.operators.joins import salt_counts_from_frequencies, salted_join
from tallyhouse.session import sized_shuffles
from tallyhouse.storage.scratch import materialize

# Size of one (id, table, bucket) row.
_BUCKET_ENTRY_BYTES = 20
_BUCKET_KEYS = ("table", "bucket")


def embedding_components(
    rows: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    *,
    lsh: PStableLSH | None = None,
    block_size: int = 1024,
    vector: str = "embedding",
    id_column: str = "vec_id",
) -> DataFrame:
    """Return one row per id with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors of the same dimension are linked if their double-precision cosine similarity is at
    least ``threshold`` and the ``within`` column, if given, is equal and non-null. Pairs below the
    threshold are never linked; ``lsh`` controls the false negative rate. Each connected component
    is labelled with its minimum id, and that row is marked as kept.

    Null, empty and zero vectors are never linked, nor are vectors with a null id or with null or
    non-finite elements. If several rows share an id, one valid vector is chosen deterministically.
    Other columns are ignored.
    """
    lsh = lsh or PStableLSH.for_cosine(threshold)
    keyed_df = rows.select(
        F.col(id_column).alias("id"),
        (F.col(within) if within else F.lit(0)).alias("scope"),
        F.col(vector).alias("vector"),
    ).withColumn("key", _vector_digest())
    id_keys_df = materialize(keyed_df.groupBy("id").agg(F.max("key").alias("key")))
    key_counts_df = id_keys_df.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n_rows")
    )
    distinct_df = materialize(
        key_counts_df.join(keyed_df.drop("id").dropDuplicates(["key"]), "key")
    )

    id_type = distinct_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, links long, root {id_type}"
    with sized_shuffles(
        rows.sparkSession, distinct_df.count() * lsh.tables * _BUCKET_ENTRY_BYTES
    ):
        bucketed_df = _assign_buckets(distinct_df, lsh)
        cliques_df = find_cliques(
            _group_oversized_buckets(bucketed_df, block_size), threshold
        )
        tiles_df = _tiles(bucketed_df, cliques_df, block_size)
        tile_links_df = tiles_df.mapInArrow(
            _make_tile_comparator(lsh, threshold), schema
        )
        links_df = materialize(
            tile_links_df.unionByName(cliques_df.withColumnRenamed("clique", "root"))
        )

    entry = F.struct(
        (F.col("n_rows") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("lowest", "id").alias("component_id"),
    )
    lookup_df = (
        distinct_df.join(
            links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(
            connected_components(links_df.select("id", "root")).toDF("id", "lowest"),
            "id",
            "left",
        )
        .select("key", entry.alias("entry"))
    )
    component_id = F.coalesce("component_id", "id")
    return join_lookup(id_keys_df, F.col("key"), lookup_df, "id").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit deduplication key of scope and vector, or null if it cannot be linked."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("vector", lambda x: x != 0)
    is_valid = (
        F.col("id").isNotNull() & F.col("scope").isNotNull() & is_finite & is_nonzero
    )
    high = F.xxhash64("scope", "vector")
    low = F.xxhash64(F.lit("low"), "vector", "scope")
    return F.when(is_valid, F.struct(high.alias("high"), low.alias("low")))


def _assign_buckets(distinct_df: DataFrame, lsh: PStableLSH) -> DataFrame:
    """Return the vectors that share an LSH bucket, with their shared buckets in ``seats``.

    Each entry includes the bucket's ``size`` and ``mark``, the minimum hash of its ids.
    """
    bucket_hashes = map_slices(
        F.col("vector"), lambda: _make_bucket_hasher(lsh), "array<long>"
    )
    assignments_df = distinct_df.select(
        "id", "scope", F.posexplode(bucket_hashes).alias("table", "slots")
    ).select("id", "table", F.xxhash64("scope", "slots").alias("bucket"))
    id_hash = F.xxhash64("id")
    fingerprint_aggs = F.min(id_hash).alias("mark"), F.bit_xor(id_hash).alias("digest")
    # A pair counts only in the first table where it collides, so drop later buckets of the same ids.
    shared_buckets_df = materialize(
        assignments_df.groupBy(*_BUCKET_KEYS)
        .agg(F.count("*").alias("size"), *fingerprint_aggs)
        .where("size > 1")
        .groupBy("size", "mark", "digest")
        .agg(F.min("table").alias("table"), F.min_by("bucket", "table").alias("bucket"))
        .drop("digest")
    )
    buckets_by_id_df = (
        salted_join(
            assignments_df,
            shared_buckets_df,
            _BUCKET_KEYS,
            "inner",
            ["id"],
            salt_counts_from_frequencies(shared_buckets_df, _BUCKET_KEYS, "size"),
        )
        .groupBy("id")
        .agg(F.collect_list(F.struct(*_BUCKET_KEYS, "size", "mark")).alias("seats"))
    )
    return materialize(distinct_df.drop("key").join(buckets_by_id_df, "id"))


def _group_oversized_buckets(seated: DataFrame, block_size: int) -> DataFrame:
    """Return the vectors in buckets larger than ``block_size``, with a ``crowd`` grouping key.

    Vectors in the same cluster usually get the same key.
    """
    min_hash = F.array_min(
        F.filter("seats", lambda bucket: bucket["size"] > block_size)["mark"]
    )
    group_key = F.struct(
        "scope", F.size("vector").alias("dimensions"), min_hash.alias("mark")
    )
    return seated.where(min_hash.isNotNull()).select(
        "id", "n_rows", "vector", group_key.alias("crowd")
    )


def _tiles(seated: DataFrame, cliques: DataFrame, block_size: int) -> DataFrame:
    """Return one row per block pair (``low``, ``high``) in each bucket, with its ``members``.

    A bucket's largest clique (``core``) fills the last blocks, which are paired only with non-core
    blocks.
    """
    assignments_df = seated.join(cliques.select("id", "clique"), "id", "left").select(
        "id", "scope", "n_rows", "vector", "clique", F.inline("seats")
    )
    largest_clique = F.max(F.struct("count", "clique"))
    cores_df = materialize(
        assignments_df.where(F.col("clique").isNotNull())
        .groupBy(*_BUCKET_KEYS, "size", "clique")
        .count()
        .groupBy(*_BUCKET_KEYS, "size")
        .agg(
            largest_clique["clique"].alias("core"),
            largest_clique["count"].alias("core_size"),
        )
    )
    salt_counts = salt_counts_from_frequencies(cores_df, _BUCKET_KEYS, "size")
    in_core = F.col("clique") == F.col("core")
    core_size = F.zeroifnull("core_size")
    n_non_core_blocks, n_core_blocks = (
        F.ceil(size / block_size) for size in (F.col("size") - core_size, core_size)
    )
    id_hash = F.xxhash64("id")
    block = F.when(
        in_core, n_non_core_blocks + F.pmod(id_hash, n_core_blocks)
    ).otherwise(F.pmod(id_hash, n_non_core_blocks))
    n_paired_blocks = F.when(in_core, n_non_core_blocks).otherwise(
        n_non_core_blocks + n_core_blocks
    )
    member = F.struct(
        "id", "n_rows", "block", F.coalesce("clique", "id").alias("clique"), "vector"
    )
    return (
        salted_join(
            assignments_df,
            cores_df.drop("size"),
            _BUCKET_KEYS,
            "left",
            ["id"],
            salt_counts,
        )
        .where(n_non_core_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .groupBy(
            *_BUCKET_KEYS,
            "scope",
            F.size("vector").alias("dimensions"),
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .agg(F.collect_list(member).alias("members"))
        .select("table", "low", "high", "members")
    )


def _make_bucket_hasher(lsh: PStableLSH) -> Callable[[pa.ListArray], list[np.ndarray]]:
    get_hasher = lru_cache(4)(lsh.hasher)

    def hash_vectors(vectors: pa.ListArray) -> list[np.ndarray]:
        dims = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), lsh.tables), np.int64)
        for dim in np.unique(dims).tolist():
            buckets[dims == dim] = get_hasher(dim)(
                _l2_normalize(vectors.filter(dims == dim))
            )
        return list(buckets)

    return hash_vectors


def _make_tile_comparator(lsh: PStableLSH, threshold: float) -> Callable:
    """Build a ``mapInArrow`` function that compares the vectors in each tile.

    For each linked vector it emits the link count (``links``) and component ``root`` within the
    tile. Links within a clique are already known and are excluded.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_hasher = lru_cache(4)(lsh.hasher)
        for tiles in filter(len, batches):
            output_batches = []
            for table, low, high, members in zip(*tiles.columns, strict=True):
                ids, row_counts, blocks, cliques, vectors = members.values.flatten()
                unit_vectors = _l2_normalize(vectors)
                row_counts = row_counts.to_numpy()
                left, right = (
                    np.flatnonzero(blocks.to_numpy() == b.as_py()) for b in (low, high)
                )
                cliques = cliques.dictionary_encode().indices.to_numpy()
                is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
                is_match &= cliques[left, None] != cliques[right]
                rows, columns = np.nonzero(
                    np.triu(is_match, 1) if low == high else is_match
                )
                a, b = left[rows], right[columns]
                if len(a):
                    a, b = _filter_non_colliding_pairs(
                        get_hasher(unit_vectors.shape[1])(unit_vectors).T[
                            : table.as_py()
                        ],
                        a,
                        b,
                    )
                link_counts = np.bincount(np.r_[a, b], row_counts[np.r_[b, a]]).astype(
                    np.int64
                )
                linked_indices = np.flatnonzero(link_counts)
                roots = find_component_roots(len(ids), a, b)
                output_columns = [
                    ids.take(linked_indices),
                    link_counts[linked_indices],
                    ids.take(roots[linked_indices]),
                ]
                output_batches.append(
                    pa.record_batch(output_columns, ["id", "links", "root"])
                )
            yield pa.concat_batches(output_batches)

    return compare_tiles


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Normalize same-dimension vectors into unit rows, scaling first so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _filter_non_colliding_pairs(
    tables: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that do not share a bucket in any of the given hash tables."""
    for buckets in tables:
        no_collision = buckets[a] != buckets[b]
        a, b = a[no_collision], b[no_collision]
    return a, b

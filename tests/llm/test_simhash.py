from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df
from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    simhash,
    simhash_components,
)
from tests.llm.corpora import (
    generate_text,
    brute_force_components,
    read_corpus_rows,
    make_texts_df,
)
from tests.support import assert_same_rows, collect_rows


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(texts: dict[int, str | None]) -> dict[int, int]:
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    return brute_force_components(
        list(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [None, "", " \n", "A", "a\x0bB", "É é\xa0x\x1cy z", "a b c d", "a " * 9]
    texts.append(generate_text(1, 70_000))
    actual = collect_rows(make_texts_df(spark, texts).select(simhash(F.col("text"))))
    assert [value % 2**64 for (value,) in actual] == list(map(plain_simhash, texts))


@pytest.mark.parametrize("distance", range(5))
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    bits = [1 << bit for bit in (0, 1, 7, 31, 32, 40, 62)] + [-(1 << 63)]
    values = sorted({sum(rng.sample(bits, rng.randint(0, 8))) for _ in range(60)})
    pairs_df = find_near_duplicate_pairs(
        create_small_df(spark, zip(values), "fingerprint long"), distance
    )
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert_same_rows(collect_rows(pairs_df), expected)


def test_keeps_one_document_per_transitive_or_large_duplicate_group(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    words = generate_text(1, 1500).split()
    sliding_windows = [
        " ".join(words[start : start + 1000]) for start in range(0, 200, 2)
    ]
    texts = (
        [generate_text(n, 50) for n in range(2, 30)]
        + [generate_text(2, 50).upper()] * 100
        + sliding_windows
    )
    random.Random(1).shuffle(texts)
    component_ids = set(reference_components(dict(enumerate(texts))).values())
    actual = collect_rows(drop_near_duplicates(make_texts_df(spark, texts)))
    assert_same_rows(actual, [(doc_id, texts[doc_id]) for doc_id in component_ids])


def test_handles_edge_case_rows(odd_docs):
    singletons = [(doc_id, doc_id) for doc_id in (3, 3, None, 8, 9, 10, -11)]
    duplicates = [(1, 1), (1, 1), (2, 1), (5, 5), (6, 5), (7, 5), (None, 5)]
    components_df = simhash_components(odd_docs)
    assert_same_rows(
        collect_rows(components_df, "doc_id", "component_id"), singletons + duplicates
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_same_rows(
        collect_rows(deduped_df, "doc_id"),
        [(1,), (5,), *((doc_id,) for doc_id, _ in singletons)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash_components(no_docs).collect() == []


def test_sample_corpus_components_match_brute_force(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_corpus_rows(corpus, "documents")
    }
    expected = [
        (doc_id, f"{plain_simhash(texts[doc_id]):016x}", component_id)
        for doc_id, component_id in reference_components(texts).items()
    ]
    assert_same_rows(collect_rows(queries.text_duplicates(spark, corpus)), expected)

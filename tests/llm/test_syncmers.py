from __future__ import annotations

import re
import zlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df
from tallyhouse.llm import syncmers
from tests.llm.corpora import assert_only_adds_columns, generate_text, make_texts_df
from tests.support import get_physical_plan, collect_rows


def compute_pair_metric(spark, pairs, metric=syncmers.likeness) -> list:
    pairs_df = create_small_df(spark, pairs, "a string, b string")
    anchors_df = pairs_df.select(
        *(syncmers.extract_anchors(F.col(side)).alias(side) for side in "ab")
    )
    return [
        value
        for (value,) in anchors_df.select(metric(F.col("a"), F.col("b"))).collect()
    ]


@pytest.mark.parametrize(("k", "s"), [(64, 8), (12, 3), (5, 4)])
def test_anchors_match_brute_force_kmer_scan(spark, k, s):
    texts = [generate_text(n, n) for n in range(1, 40)] + [
        generate_text(0, 25_000),
        "ab" * 99,
        "日本語の😀" * 30,
    ]
    smer_hashes_expr = f"""transform(
        sequence(1, octet_length(text)), at -> hash(substring(binary(text), at, {s}))
    )"""
    fingerprints_df = syncmers.with_fingerprint(make_texts_df(spark, texts), k, s)
    for text, fingerprint, hashes in fingerprints_df.selectExpr(
        "text", "fingerprint", smer_hashes_expr
    ).collect():
        data, expected = text.encode(), {}
        for start in range(len(data) - k + 1):
            window = hashes[start : start + k - s + 1]
            if window.index(min(window)) in (0, k - s):
                expected.setdefault(zlib.crc32(data[start : start + k]), start)
        assert expected or len(data) < 2 * k - s - 1
        anchors = (expected or {zlib.crc32(data): 0}).items()
        assert sorted(fingerprint.split()) == sorted(
            f"{crc:X}:{offset:X}" for crc, offset in anchors
        )


def test_similarity_reflects_fraction_of_shared_text(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    half = len(text) // 2
    expected = {
        (text, text): 1,
        (text, "A new start. " + text[:half] + " an insertion " + text[half:]): 0.99,
        (text, text[half:] + text[:half]): 0.99,
        (text, other[:half] + text[:half]): 0.5,
        (text, other): 0,
    }
    assert compute_pair_metric(spark, expected) == pytest.approx(
        list(expected.values()), abs=0.03
    )
    edge_cases = [
        (None, ""),
        ("", ""),
        ("hi", "hi"),
        ("hi", "ho"),
        ("", text),
        ("a" * 999, "a" * 999),
    ]
    assert compute_pair_metric(spark, edge_cases) == [1, 1, 1, 0, 0, 1]


def test_aligned_anchors_locate_moved_passage(spark):
    passage = generate_text(1, 100)
    prefix_a = generate_text(2, 50)
    prefix_b = generate_text(3, 300)
    pair = prefix_a + passage + generate_text(4, 50), prefix_b + passage
    (aligned,) = compute_pair_metric(spark, [pair], syncmers.aligned_anchors)
    assert {anchor.shift for anchor in aligned} == {len(prefix_b) - len(prefix_a)}
    assert aligned[0].position == pytest.approx(len(prefix_a), abs=64)
    assert aligned[-1].position + 64 == pytest.approx(len(prefix_a + passage), abs=64)


def test_fingerprints_of_edge_case_rows_round_trip(odd_docs, no_docs):
    fingerprints_df = syncmers.with_fingerprint(odd_docs)
    assert_only_adds_columns(odd_docs, fingerprints_df, "fingerprint")
    anchors_match = syncmers.parse_fingerprint(
        F.col("fingerprint")
    ) == syncmers.extract_anchors(F.col("text"))
    assert set(collect_rows(fingerprints_df.select(anchors_match))) == {(True,)}
    assert syncmers.with_fingerprint(no_docs).collect() == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, corpus):
    fingerprints_df = syncmers.with_fingerprint(
        spark.read.parquet(f"{corpus}/documents.parquet")
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprints_df))

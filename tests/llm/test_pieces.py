from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.frames import create_small_df
from tallyhouse.llm import pieces, queries
from tallyhouse.llm.lattice import Segmenter, make_piece
from tests.llm.corpora import assert_only_adds_columns, generate_text, make_texts_df
from tests.support import get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model()


def enumerate_segmentations(
    ids, score, alternatives
) -> list[tuple[float, tuple[int, ...]]]:
    segmentations = [(score, tuple(ids))]
    for alt_score, edits in alternatives:
        alt_ids = list(ids)
        for start, length, replacement in reversed(edits):
            alt_ids[start : start + length] = replacement
        segmentations.append((alt_score, tuple(alt_ids)))
    return segmentations


@settings(max_examples=400)
@given(
    scores=st.dictionaries(st.text("ab ", min_size=1, max_size=3), st.integers(-4, -1)),
    text=st.text("ab c\n", max_size=11),
    n=st.integers(1, 7),
    within_words=st.booleans(),
)
def test_n_best_search_matches_brute_force(scores, text, n, within_words):
    scores = {
        p: s for p, s in scores.items() if not within_words or " " not in p.lstrip()
    }
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores, 1000)}

    def iter_all_segmentations(suffix: str):
        if not suffix:
            yield 0, ()
        for head in (suffix[:end] for end in range(1, len(suffix) + 1)):
            if head in scores or len(head) == 1:
                for score, ids in iter_all_segmentations(suffix[len(head) :]):
                    yield scores.get(head, -9) + score, (
                        piece_ids.get(head) or ord(head),
                        *ids,
                    )

    vocabulary = {
        piece: make_piece(score, [piece_ids[piece]]) for piece, score in scores.items()
    }
    segmenter = Segmenter(vocabulary, lambda char: make_piece(-9, [ord(char)]))
    (actual,) = (
        enumerate_segmentations(*result) for result in segmenter.n_best([text], n)
    )
    assert (
        enumerate_segmentations(*list(segmenter.n_best(["ab ", text, "b" * 40], n))[1])
        == actual
    )
    all_segmentations = sorted(iter_all_segmentations(text), reverse=True)
    assert [score for score, _ in actual] == [
        score for score, _ in all_segmentations[:n]
    ]
    assert len(set(actual)) == len(actual) and set(actual) <= set(all_segmentations)


def test_unigram_segmentation_ranking_matches_sentencepiece(spark, model):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    unigram = model_pb2.ModelProto.FromString(model)
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(unigram.pieces):
        piece.score = -3 - piece_id * 7919 % 1000 / 128
    processor = SentencePieceProcessor(model_proto=unigram.SerializeToString())

    texts = [generate_text(seed, 12) for seed in range(20)] + [
        "Hello  wide\nworld, 日本語"
    ]
    encoded_df = pieces.encode(
        make_texts_df(spark, texts), unigram.SerializeToString(), n_best=6
    )
    for text, actual in collect_rows(encoded_df.select("text", pieces.segmentations())):
        expected = processor.nbest_encode_as_ids(text, 6)
        expected_scores = [sum(processor.get_score(ids)) for ids in expected]
        assert [sum(processor.get_score(seg.ids)) for seg in actual] == pytest.approx(
            expected_scores
        )
        assert {processor.decode(seg.ids) for seg in actual} == {text}


def test_all_segmentations_of_edge_case_texts_round_trip(odd_docs, model):
    encoded_df = pieces.encode(odd_docs, model, n_best=3)
    assert_only_adds_columns(
        odd_docs, encoded_df, "ids", "score", "alternatives", "round_trip"
    )
    segmentations_df = encoded_df.select(
        "doc_id", "text", F.inline_outer(pieces.segmentations())
    )
    is_exact = pieces.decode(F.col("ids"), model).eqNullSafe(F.col("text"))
    actual = collect_rows(
        segmentations_df.select("doc_id", F.array_size("ids"), is_exact)
    )
    assert all(exact for _, _, exact in actual)
    assert [size for doc_id, size, _ in actual if doc_id in (5, 6)] == [None, 0]
    assert sum(doc_id in (8, 9) for doc_id, _, _ in actual) == 6


def test_decode_handles_control_and_invalid_ids(spark, model):
    hello_ids = SentencePieceProcessor(model_proto=model).encode("Hello")
    ids_df = create_small_df(
        spark,
        [([1, *hello_ids, 2],), ([*hello_ids, None, -5, 10**6],)],
        "ids array<int>",
    )
    decoded = collect_rows(ids_df.select(pieces.decode(F.col("ids"), model)))
    assert decoded == [("Hello",), ("Hello ⁇  ⁇  ⁇ ",)]


def test_round_trip_is_false_when_normalization_changes_text(spark, model):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    normalizing_model = model_pb2.ModelProto.FromString(model)
    normalizing_model.normalizer_spec.remove_extra_whitespaces = True
    encoded_df = pieces.encode(
        make_texts_df(spark, ["a b", "a  b", None]),
        normalizing_model.SerializeToString(),
    )
    assert collect_rows(encoded_df, "round_trip") == [(True,), (False,), (None,)]


def test_empty_input_returns_no_rows(no_docs):
    assert queries.segment_with_roundtrip_check(no_docs, "doc_id").collect() == []


def test_sample_corpus_round_trips_without_shuffle(spark, corpus):
    encoded_df = queries.piece_segmentations(spark, corpus)
    assert encoded_df.selectExpr(
        "every(round_trip)", "max(size(alternatives))"
    ).first() == (True, 3)
    assert "Exchange" not in get_physical_plan(encoded_df)

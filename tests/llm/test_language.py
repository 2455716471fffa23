from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.frames import create_small_df
from tallyhouse.llm import queries
from tallyhouse.llm.language import TrigramProfiler, identify_language, train_languages
from tests.llm.corpora import (
    assert_only_adds_columns,
    generate_text,
    read_corpus_rows,
    make_texts_df,
)
from tests.support import get_physical_plan, collect_rows


def test_profile_is_weighted_sum_of_trigram_vectors():
    profiler = TrigramProfiler(256, seed=1)

    def compute_reference_profile(text: str) -> np.ndarray:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        padded = "\0".join(["", *words, ""])
        profile = np.zeros(256)
        for trigram, count in Counter(
            padded[i : i + 3] for i in range(len(padded) - 2)
        ).items():
            a, b, c = (
                1 - 2.0 * profiler.letter_vector(ord(letter)) for letter in trigram
            )
            profile += count.bit_length() * np.roll(a, 2) * np.roll(b, 1) * c
        return profile

    texts = [
        "A",
        "",
        "Ab, ab; 1 Ünï 𐐀日本",
        generate_text(1, 3000, " ".join("abcdefghijklm")),
    ]
    expected = [compute_reference_profile(text) for text in texts]
    assert np.array_equal(profiler(texts, np.arange(4)), expected)
    assert np.array_equal(profiler(texts, np.zeros(4, int)), [sum(expected)])


def test_prototypes_are_independent_of_partitioning(odd_docs):
    baseline_model, partitioned_model = (
        train_languages(odd_docs.repartition(n)) for n in (1, 5)
    )
    assert baseline_model.languages == partitioned_model.languages == ("de", "en", "ja")
    assert np.array_equal(baseline_model.prototypes, partitioned_model.prototypes)
    with pytest.raises(ValueError, match="more than 2 values"):
        train_languages(odd_docs, max_languages=2)


def test_only_texts_without_letters_are_undetermined(odd_docs):
    predictions_df = identify_language(odd_docs, train_languages(odd_docs))
    assert_only_adds_columns(odd_docs, predictions_df, "lang_pred", "score")
    for text, lang, lang_pred, score in collect_rows(
        predictions_df, "text", "lang", "lang_pred", "score"
    ):
        if any(map(str.isalpha, text or "")):
            assert lang_pred == (lang or "en") and 0 < score <= 1
        else:
            assert (lang_pred, score) == ("und", 0)


def test_ties_are_broken_alphabetically(spark):
    train_df = create_small_df(
        spark, [("same", "zz"), ("same", "aa")], "text string, lang string"
    )
    predictions_df = identify_language(
        make_texts_df(spark, ["same"]), train_languages(train_df)
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [("aa", 1)]


def test_model_trained_on_empty_input_predicts_undetermined(spark, no_docs):
    model = train_languages(no_docs)
    assert identify_language(no_docs, model).collect() == []
    predictions_df = identify_language(make_texts_df(spark, ["word"]), model)
    assert collect_rows(predictions_df, "lang_pred") == [("und",)]


def test_identifies_language_of_held_out_sample_documents(spark, corpus):
    langs = {
        row["doc_id"]: row["lang"] for row in read_corpus_rows(corpus, "documents")
    }
    predictions_df = queries.document_languages(spark, corpus)
    held_out = {
        row.doc_id: row.lang_pred for row in predictions_df.collect() if row.held_out
    }
    assert set(held_out) == {n for n in langs if zlib.crc32(str(n).encode()) % 4 == 2}
    assert sum(langs[n] == lang for n, lang in held_out.items()) >= 0.97 * len(held_out)
    assert "Exchange" not in get_physical_plan(predictions_df)

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.frames import create_small_df
from tallyhouse.llm import mixing, queries
from tallyhouse.llm.mixing import Marginal, calibrate_sampling_rates
from tests.llm.corpora import assert_only_adds_columns, make_texts_df
from tests.support import collect_rows

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"


def sum_tokens_by(rows, column: str, weight_column: str = "rate") -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * row[weight_column]
    return totals


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with correlated source and language, so one scaling pass can't meet all targets."""
    rng = random.Random(1)
    sources = rng.choices(["web", "books", None], [6, 3, 1], k=20_000)
    langs = [
        rng.choices(["en", "de"], [4, 1] if s == "web" else [1, 1])[0] for s in sources
    ]
    rows = [
        (doc_id, source, lang, rng.choice([0, 0, 1]), rng.randint(1, 200))
        for doc_id, (source, lang) in enumerate(zip(sources, langs, strict=True))
    ]
    return create_small_df(spark, rows, SCHEMA)


def test_rates_and_sample_match_all_target_marginals(docs):
    shares = {
        "source": {"web": 0.4, "books": 0.3, None: 0.3},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.5, 1: 0.5},
    }
    marginals = [
        Marginal("source", {"web": 4, "books": 3, None: 3, "absent": 9}),
        Marginal("lang", shares["lang"]),
        Marginal("topic", exponent=0),
    ]
    calibrated_df = calibrate_sampling_rates(docs, marginals, 0.8, max_rate=20)
    rows = calibrated_df.collect()
    budget = 0.8 * sum(row.n_tokens for row in rows)
    for column, target_shares in shares.items():
        targets = {value: share * budget for value, share in target_shares.items()}
        assert sum_tokens_by(rows, column) == pytest.approx(targets, rel=1e-3)
        assert sum_tokens_by(rows, column, "copies") == pytest.approx(targets, rel=0.03)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    sample_counts = Counter(
        doc_id for (doc_id,) in collect_rows(mixing.sample(calibrated_df), "doc_id")
    )
    assert sample_counts == {row.doc_id: row.copies for row in rows if row.copies}


def test_small_source_is_fully_sampled_and_unlisted_source_is_excluded(docs):
    rows = calibrate_sampling_rates(
        docs.repartition(5), [Marginal("source", {"web": 1, None: 1})], 0.5
    ).collect()
    small_source_tokens = sum(row.n_tokens for row in rows if row.source is None)
    remaining_budget = 0.5 * sum(row.n_tokens for row in rows) - small_source_tokens
    assert sum_tokens_by(rows, "source") == pytest.approx(
        {None: small_source_tokens, "web": remaining_budget, "books": 0}
    )
    assert max(row.copies for row in rows) == 1


def test_first_marginal_takes_precedence_on_conflict(spark):
    docs_df = create_small_df(
        spark, [(1, "web", "en", 0, 100), (2, "books", "de", 0, 100)], SCHEMA
    )
    marginals = [
        Marginal("source", {"web": 3, "books": 1}),
        Marginal("lang", exponent=0),
    ]
    rows = calibrate_sampling_rates(docs_df, marginals, 0.5).collect()
    assert sum_tokens_by(rows, "source") == pytest.approx({"web": 75, "books": 25})


def test_counts_tokens_and_assigns_topic_by_vocabulary(spark):
    texts = ["granite of marble", " marble\tand\ngranite granite", "a b", "", None]
    actual = collect_rows(
        mixing.with_tokens_and_topic(make_texts_df(spark, texts)), "n_tokens", "topic"
    )
    topic = actual[0][1]
    assert topic in range(8) and actual == [
        (3, topic),
        (4, topic),
        (2, None),
        (0, None),
        (0, None),
    ]


def test_edge_case_rows_get_rates_and_blank_rows_are_never_sampled(odd_docs):
    calibrated_df = calibrate_sampling_rates(
        mixing.with_tokens_and_topic(odd_docs), queries.MIXTURE, 0.5
    )
    assert_only_adds_columns(
        odd_docs, calibrated_df, "n_tokens", "topic", "rate", "copies"
    )
    for n_tokens, rate, copies in collect_rows(
        calibrated_df, "n_tokens", "rate", "copies"
    ):
        assert 0 < rate <= 1 if n_tokens else rate == copies == 0


def test_empty_input_returns_no_rows(no_docs):
    assert (
        calibrate_sampling_rates(
            mixing.with_tokens_and_topic(no_docs), queries.MIXTURE, 0.5
        ).collect()
        == []
    )


def test_sample_corpus_is_rebalanced_to_token_budget(spark, corpus):
    rows = queries.mixture_draws(spark, corpus).selectExpr("*", "1 AS whole").collect()
    budget = queries.MIXTURE_BUDGET * sum(row.n_tokens for row in rows)
    for marginal in queries.MIXTURE:
        available_tokens = sum_tokens_by(rows, marginal.column, "whole")
        weights = {
            value: tokens**marginal.exponent
            for value, tokens in available_tokens.items()
        }
        targets = {
            value: budget * w / sum(weights.values()) for value, w in weights.items()
        }
        actual = sum_tokens_by(rows, marginal.column, "probability")
        assert actual == pytest.approx(targets, abs=0.002 * budget)

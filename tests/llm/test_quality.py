from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df
from tallyhouse.llm import queries
from tallyhouse.llm.quality import estimate_variance_components, score_quality
from tallyhouse.llm.text_classifier import log_odds, train_classifier
from tests.llm.corpora import assert_only_adds_columns, read_corpus_rows
from tests.support import collect_rows

SCHEMA = "doc_id string, host string, path string, evidence double"


def test_classifier_trained_on_capped_sample_predicts_held_out_labels(spark, corpus):
    docs_df, labels_df = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    weights = train_classifier(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_labelled=150
    )
    held_out_df = docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    is_correct = (log_odds(weights) > 0) == (F.col("quality") == 1)
    recall_by_class = dict(
        collect_rows(held_out_df.groupBy("quality").agg(F.avg(is_correct.cast("int"))))
    )
    assert recall_by_class[1] >= 0.98 and recall_by_class[0] >= 0.9


def test_sample_corpus_keep_flags_match_quality_labels(spark, corpus):
    keep_by_id = dict(
        collect_rows(queries.document_quality(spark, corpus), "doc_id", "keep")
    )
    labels = read_corpus_rows(corpus, "labels")
    assert len(keep_by_id) == len(read_corpus_rows(corpus, "documents"))
    assert sum(
        keep_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_recovers_variance_components(spark):
    rng, path_stats = random.Random(2), []
    for host in range(600):
        host_mean = rng.gauss(0.6, 0.1)
        for path in range(rng.randint(1, 6)):
            path_mean = rng.gauss(host_mean, 0.05)
            values = [rng.gauss(path_mean, 0.2) for _ in range(rng.choice([1, 5, 60]))]
            sum_squares = sum(value**2 for value in values)
            path_stats.append(
                ([str(host), str(path)], float(len(values)), sum(values), sum_squares)
            )
    schema = "key array<string>, n double, total double, squares double"
    estimates = estimate_variance_components(create_small_df(spark, path_stats, schema))
    actual = (
        estimates.mean,
        estimates.between_hosts,
        estimates.between_paths,
        estimates.within_paths,
    )
    assert actual == pytest.approx((0.6, 0.1**2, 0.05**2, 0.2**2), rel=0.2)


def test_ambiguous_documents_use_site_prior_weighted_by_sample_size(spark):
    rng = random.Random(3)
    sites = {
        ("good", "/a/"): (200, 3),
        ("good", "/b/"): (200, 3),
        ("mixed", "/news/"): (200, 3),
        ("mixed", "/spam/"): (200, -3),
        ("bad", "/a/"): (200, -3),
        ("bad", "/b/"): (200, -3),
        ("sparse", "/a/"): (1, -3),
        ("bad", "/new/"): (0, 0),
        (None, None): (0, 0),
    }
    rows = [
        (f"{host}{path}{i}", host, path, rng.gauss(mean_log_odds, 3 * (n_docs > 1)))
        for (host, path), (n_docs, mean_log_odds) in sites.items()
        for i in range(n_docs)
    ]
    rows += [("doubtful", *site, 0.0) for site in sites] + [
        ("clear", "bad", "/a/", 8.0)
    ]
    scored_rows = score_quality(create_small_df(spark, rows, SCHEMA)).collect()
    ambiguous = {
        (row.host, row.path): row for row in scored_rows if row.doc_id == "doubtful"
    }
    quality = {site: row.quality for site, row in ambiguous.items()}

    assert quality["good", "/a/"] > 0.7 and quality["mixed", "/news/"] > 0.7
    assert quality["bad", "/a/"] < 0.3 and quality["mixed", "/spam/"] < 0.3
    assert quality["bad", "/a/"] < quality["bad", "/new/"] < 0.5
    assert quality[None, None] == pytest.approx(0.5)
    global_mean = sum(1 / (1 + math.exp(-row.evidence)) for row in scored_rows) / len(
        scored_rows
    )
    assert ambiguous[None, None].path_quality == pytest.approx(global_mean)
    assert 3 / (1 + math.exp(3)) < ambiguous["sparse", "/a/"].path_quality < global_mean
    assert next(row.keep for row in scored_rows if row.doc_id == "clear")


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 1),
        (1, 1),
        (1, 0),
        (3, 1),
        (9, 0),
        (5, 0),
        (8, None),
        (None, 0),
        (404, 0),
    ]
    weights = train_classifier(
        odd_docs, create_small_df(spark, labels, "doc_id long, quality int")
    )
    evidence_df = odd_docs.withColumn("evidence", log_odds(weights))
    scored_df = score_quality(evidence_df, "source", "lang")
    assert_only_adds_columns(
        evidence_df, scored_df, "host_quality", "path_quality", "quality", "keep"
    )
    blank_results = set(
        collect_rows(
            scored_df.where("doc_id IN (5, 6, 7)"), "evidence", "quality", "keep"
        )
    )
    assert blank_results == {(None, 0.0, False)}
    assert all(0 <= quality <= 1 for (quality,) in collect_rows(scored_df, "quality"))


def test_keeps_all_non_blank_texts_without_labels(spark, odd_docs, no_docs):
    weights = train_classifier(
        odd_docs, create_small_df(spark, [], "doc_id long, quality int")
    )
    for docs_df in (odd_docs, no_docs):
        scored_df = score_quality(
            docs_df.withColumn("evidence", log_odds(weights)), "source", "lang"
        )
        actual = collect_rows(scored_df, "text", "keep")
        assert len(actual) == docs_df.count()
        assert all(keep == bool(text and text.strip()) for text, keep in actual)

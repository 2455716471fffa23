"""Queries that run each operator over a full stored corpus with production settings.

A corpus is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df
from tallyhouse.llm import language, mixing, pieces, text_classifier, urls
from tallyhouse.llm.embedding_dedup import embedding_components
from tallyhouse.llm.html_text import extract_text
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import simhash_components
from tallyhouse.session import configure_session
from tallyhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)

# Sample half of the tokens, downweighting large sources, languages and topics.
MIXTURE_BUDGET = 0.5
MIXTURE = (
    mixing.Marginal("source", exponent=0.5),
    mixing.Marginal("lang", exponent=0.7),
    mixing.Marginal("topic", exponent=0.7),
)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tallyhouse.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "for trials only"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{corpus_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's key, or a public default that lets anyone reverse the pseudonyms."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so the pseudonyms protect nothing", PSEUDONYM_KEY_SETTING
    )
    return _INSECURE_DEFAULT_KEY


def quality_log_odds(spark: SparkSession, corpus_dir: str) -> Column:
    """Train on the labelled documents and return the log odds that ``text`` is high quality."""
    training_dfs = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return text_classifier.log_odds(
        text_classifier.train_classifier(*training_dfs)
    ).alias("evidence")


def segment_with_roundtrip_check(docs: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, the top four segmentations and a round-trip flag for the best."""
    encoded_df = pieces.encode(docs, pieces.read_model(), n_best=4)
    n_tokens = F.array_size("ids").alias("n_tokens")
    return encoded_df.select(
        *keep_columns, n_tokens, "ids", "score", "alternatives", "round_trip"
    )


def piece_segmentations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece ids."""
    return segment_with_roundtrip_check(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page and return the verdict and matching rule."""
    rules_df = create_small_df(spark, URL_RULES, urls.RULE_SCHEMA)
    verdicts_df = urls.apply_url_rules(read_table(spark, corpus_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def mixture_draws(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampling probability under ``MIXTURE`` and whether it was sampled."""
    docs = mixing.with_tokens_and_topic(read_table(spark, corpus_dir, "documents"))
    calibrated_df = mixing.calibrate_sampling_rates(docs, MIXTURE, MIXTURE_BUDGET)
    sampling_exprs = "rate AS probability", "copies > 0 AS sampled"
    return calibrated_df.selectExpr(
        "doc_id", "source", "lang", "topic", "n_tokens", *sampling_exprs
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    extracted_df = extract_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "title", "text", n_chars)


def pseudonymized_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and PII spans."""
    pseudonymized_df = pseudonymize(
        read_table(spark, corpus_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("pii").alias("n_pii"), "pii"
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score document quality, using source as host and language as path since there is no URL."""
    evidence = quality_log_odds(spark, corpus_dir)
    scored_df = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "source", "lang", evidence
    )
    return score_quality(materialize(scored_df), host="source", path="lang")


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group embeddings that share a label and are connected by cosine similarity >= 0.98."""
    return embedding_components(
        read_table(spark, corpus_dir, "embeddings"), 0.98, within="label"
    )


def text_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate component."""
    components_df = simhash_components(read_table(spark, corpus_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.train_languages(docs.where("NOT held_out"))
    predictions_df = language.identify_language(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


# Brute-force reference implementations in DuckDB SQL.

URL_VERDICTS_SQL = """
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           CASE WHEN contains(url, '://')
                THEN split_part(split_part(substr(url, strpos(url, '://') + 3), '#', 1), '?', 1)
                ELSE '' END AS address
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(address, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(address, length(split_part(address, '/', 1)) + 1) AS path
    FROM addresses
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT r.vec_id,
       (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(r.other) AS component_id,
       min(r.other) = r.vec_id AS kept
FROM reached r
GROUP BY r.vec_id
"""

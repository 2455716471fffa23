"""Pipeline that turns raw documents into token IDs for a training data mixture.

Each stage takes the Spark session, the full output of the previous stage, and the corpus directory.
All stages except the last return the ``documents`` columns; extra input columns are ignored. Every
stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, queries
from tallyhouse.llm.pseudonyms import pseudonymize
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import sized_shuffles
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those classified as low quality from text, source and language."""
    scored_df = docs.select(*DOCUMENT_COLUMNS, queries.quality_log_odds(spark, sf_dir))
    return (
        score_quality(scored_df, host="source", path="lang")
        .where("keep")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest ID per cluster. Blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII without dropping any rows. Rows with no PII are unchanged."""
    pseudonymized_df = pseudonymize(
        docs.select(DOCUMENT_COLUMNS), queries.get_pseudonym_key(spark)
    )
    n_chars = F.when(F.size("pii") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions, excluding blank texts."""
    annotated_df = mixing.with_tokens_and_topic(docs.select(DOCUMENT_COLUMNS))
    calibrated_df = mixing.calibrate_sampling_rates(
        annotated_df, queries.MIXTURE, queries.MIXTURE_BUDGET
    )
    return mixing.sample(calibrated_df).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's best segmentations (null for null text) with a round-trip decode check."""
    return queries.segment_with_roundtrip_check(docs, "doc_id", "lang", "source")


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("pii", replace_personal_data),
    ("mixing", draw_mixture),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with sized_shuffles(spark, (Folder(spark, sf_dir) / "documents.parquet").size()):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Small synthetic corpora and brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_entry _key _rank _result _rewritten _row _salt bucket component_id copies entry fingerprint "
    "host id ids keep key n n_rows n_tokens path pii quality rate row rule score title token topic "
    "total value vector verdict"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "th er on an re ing st ou ble ed"
) -> str:
    """Generate sentences of pseudo-words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        words = (
            "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


EDGE_CASE_DOCUMENTS = [
    (doc_id, text, lang, source, None if text is None else len(text))
    for doc_id, text, lang, source in [
        (1, generate_text(1, 120), "en", "a"),
        (1, generate_text(1, 120), "en", "a"),
        (2, generate_text(1, 120), "en", "b"),
        (3, generate_text(3, 90), None, None),
        (3, generate_text(33, 90), "en", "a"),
        (None, generate_text(4, 60), "en", "a"),
        (5, None, "en", "a"),
        (6, "", None, "b"),
        (7, " \t\n ", "de", "b"),
        (8, generate_text(8, 60_000), "en", "a"),
        (9, "x" * 100_000, "de", "b"),
        (10, "😀 ▁ \x00 日本語 é İ\r\n", "ja", "c"),
        (-11, "42", "de", "c"),
        (None, None, None, None),
    ]
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_only_adds_columns(
    input_df: DataFrame, output_df: DataFrame, *added_columns: str
) -> None:
    """Assert that ``output_df`` has the same rows as ``input_df``, apart from ``added_columns``."""
    assert sorted(output_df.columns) == sorted({*input_df.columns, *added_columns})
    row_hash = F.xxhash64(
        *(name for name in input_df.columns if name not in added_columns)
    )
    assert sorted(output_df.select(row_hash).collect()) == sorted(
        input_df.select(row_hash).collect()
    )


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def read_corpus_rows(corpus: str, table: str) -> list[dict]:
    return pq.read_table(f"{corpus}/{table}.parquet").to_pylist()


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by checking every pair."""
    components = {node: {node} for node in ids}
    for a, b in combinations(ids, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

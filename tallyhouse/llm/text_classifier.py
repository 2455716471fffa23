"""A vocabulary-free, language-agnostic text classifier based on logistic regression.

The features are character-class bigram frequencies and word and line repetition statistics. These
distinguish prose from all-caps text, symbol noise, keyword lists and filler.
"""

from __future__ import annotations

import math
import operator
import unicodedata
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_valid_utf8, map_slices
from tallyhouse.llm.characters import CharacterMap

_CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "newline",
    "stop",
    "comma",
    "quote",
    "other",
)
_CLASS_BY_CHARACTER = {
    **dict.fromkeys("\n\r", "newline"),
    **dict.fromkeys(" \t", "space"),
    **dict.fromkeys(".?!。？！।", "stop"),
    **dict.fromkeys(",;:、，；：", "comma"),
    **dict.fromkeys("\"'()-‘’“”«»–—", "quote"),
}
_CLASS_BY_UNICODE_CATEGORY = {"L": "letter", "M": "letter", "N": "digit", "Z": "space"}
N_FEATURES = len(_CHAR_CLASSES) ** 2 + 7

_MAX_NEWTON_ITERATIONS = 100


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 20_000,
    penalty: float = 0.1,
    text: str = "text",
    id_column: str = "doc_id",
) -> np.ndarray:
    """Fit and return weights that predict ``label`` (1 for high quality, 0 for low quality).

    Trains on at most ``max_labelled`` labelled ids, sampled by hash. Only those ids are broadcast
    and only their features collected. Null labels and blank texts are skipped, and multiple labels
    for an id are averaged. With no training examples, all weights are 0, which gives even odds.
    """
    sampled_labels_df = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    examples = (
        docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(sampled_labels_df), "id")
        .withColumn(
            "features",
            map_slices(_null_if_blank("text"), _make_feature_extractor, "array<float>"),
        )
        .groupBy("id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .drop_null()
        .sort_by("id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy().astype(float)
    return _fit_logistic_regression(
        features.reshape(-1, N_FEATURES), examples["label"].to_numpy(), penalty
    )


def log_odds(weights: np.ndarray, text: str = "text") -> Column:
    """Return the log odds that the full text is high quality, or null for null or blank text."""

    def make_scorer() -> Callable[[pa.Array], list[float]]:
        extract_features = _make_feature_extractor()
        return lambda texts: [
            math.fsum(features * weights) for features in extract_features(texts)
        ]

    return map_slices(_null_if_blank(text), make_scorer, "double")


def _null_if_blank(text: str) -> Column:
    return to_valid_utf8(F.when(F.col(text).rlike(r"\S"), F.col(text)))


def _classify_character(character: str) -> int:
    default_class = _CLASS_BY_UNICODE_CATEGORY.get(
        unicodedata.category(character)[0], "other"
    )
    char_class = (
        "capital"
        if character.isupper()
        else _CLASS_BY_CHARACTER.get(character, default_class)
    )
    return _CHAR_CLASSES.index(char_class)


def _make_feature_extractor() -> Callable[[pa.Array], list[np.ndarray]]:
    classify_chars = CharacterMap(_classify_character)

    def extract_features(text: str) -> np.ndarray:
        class_ids = classify_chars(f"\n{text}\n")
        bigram_counts = np.bincount(
            class_ids[:-1] * len(_CHAR_CLASSES) + class_ids[1:],
            minlength=len(_CHAR_CLASSES) ** 2,
        )
        words = text.split() or [text]
        lines = [line for line in text.split("\n") if line.strip()] or [text]
        word_counts, n_words = Counter(words), len(words)
        text_stats = {
            "intercept": 1.0,
            "length": math.log(n_words) / 10,
            "word length": math.log(len(text) / n_words) / 10,
            "variety": math.log(len(word_counts) + 1) / math.log(n_words + 1),
            "commonest word": (max(word_counts.values()) - 1) / n_words,
            "stutter": sum(map(operator.eq, words, words[1:])) / n_words,
            "repeated lines": 1 - len(set(lines)) / len(lines),
        }
        return np.append(
            np.sqrt(bigram_counts / bigram_counts.sum()), [*text_stats.values()]
        ).astype(np.float32)

    return lambda texts: list(map(extract_features, texts.to_pylist()))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(N_FEATURES)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + penalty * weights
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(N_FEATURES), gradient)
        if gradient @ step < 1e-8:
            return weights
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise ArithmeticError("the classifier did not converge; raise the penalty")

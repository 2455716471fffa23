"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram vector binds its letter vectors:
each is rotated by its position, and the three are multiplied elementwise. A text profile bundles
(sums) its trigram vectors, and a language prototype sums the profiles of its training examples.
The predicted language is the one whose prototype has the highest cosine similarity to the profile.

All sums are over integers, so they are exact regardless of how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_valid_utf8, map_slices, iter_slices
from tallyhouse.llm.characters import CharacterMap
from tallyhouse.llm.columns import with_struct_fields

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_NGRAM_BATCH_SIZE = 512
# Examples are summed by language, so larger batches recompute fewer trigram vectors.
_TRAINING_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: one row of ``prototypes`` per language, and the letter vector seed."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def train_languages(
    docs: DataFrame,
    dimensions: int = 4096,
    seed: int = 0,
    max_languages: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train one prototype per language on the full text of each row with a letter and a ``lang``.

    Each task shuffles one vector per language. The prototypes are collected to the driver and sent
    to every prediction task, so more than ``max_languages`` languages raises a ValueError.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("the dimensions must be a positive multiple of 8")
    examples = docs.select(
        F.col(lang).cast("string").alias("lang"), to_valid_utf8(text).alias("text")
    )
    if examples.agg(F.count_distinct("lang")).first()[0] > max_languages:
        raise ValueError(f"{lang!r} has more than {max_languages} values")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = TrigramProfiler(dimensions, seed)
        sums = defaultdict(int)
        for batch in batches:
            for rows in iter_slices(batch["text"], _TRAINING_BATCH_BYTES):
                labels = batch["lang"][rows].dictionary_encode()
                texts = batch["text"][rows].to_pylist()
                group_ids = labels.indices.to_numpy()
                for label, vector in zip(
                    labels.dictionary, profiler(texts, group_ids), strict=True
                ):
                    sums[label.as_py()] += vector
        for label, vector in sums.items():
            if vector.any():
                yield pa.record_batch(
                    {"lang": [label], "vector": [vector.astype(np.int64)]}
                )

    components = F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"]
    prototype_table = (
        examples.where(F.col("lang").isNotNull())
        .fillna("")
        .mapInArrow(sum_profiles, "lang string, vector array<long>")
        .select("lang", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(components.alias("vector"))
        .toArrow()
        .sort_by("lang")
    )
    prototypes = (
        prototype_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguageModel(tuple(prototype_table["lang"].to_pylist()), prototypes, seed)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, using only each row's full text, without a shuffle.

    The score is the cosine similarity, clipped at 0. Ties go to the language that sorts first.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    has no languages.
    """

    def build_predictor() -> Callable[[pa.Array], list]:
        profiler = TrigramProfiler(model.prototypes.shape[1], model.seed)
        prototypes = model.prototypes / np.linalg.norm(
            model.prototypes, axis=1, keepdims=True
        )

        def predict(profile: np.ndarray) -> tuple[str, float]:
            if not (model.languages and profile.any()):
                return UNDETERMINED, 0.0
            similarities = np.round(prototypes @ profile / np.linalg.norm(profile), 12)
            return model.languages[similarities.argmax()], min(
                1.0, max(0.0, similarities.max())
            )

        return lambda texts: list(
            map(predict, profiler(texts.to_pylist(), np.arange(len(texts))))
        )

    texts = F.coalesce(to_valid_utf8(text), F.lit(""))
    return with_struct_fields(
        docs, map_slices(texts, build_predictor, "lang_pred string, score double")
    )


class TrigramProfiler:
    """Converts texts to profiles, computing each distinct trigram's vector once per call."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self._dimensions, self._seed = dimensions, seed
        self._letters = CharacterMap(_encode_letter)

    def __call__(self, texts: Sequence[str], group_ids: np.ndarray) -> np.ndarray:
        """Return one row per group id, holding the sum of the profiles of that group's texts."""
        keys, weights = zip(*map(self._grams, texts), strict=True)
        key_groups = np.repeat(group_ids, [len(text_keys) for text_keys in keys])
        keys, weights = np.concatenate(keys), np.concatenate(weights)
        order = np.argsort(keys)
        trigrams, offsets, counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        profiles = np.zeros((group_ids.max() + 1, self._dimensions))
        for start in range(0, len(trigrams), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            columns = np.repeat(np.arange(len(trigrams[batch])), counts[batch])
            indices = order[offsets[start] :][: len(columns)]
            term_matrix = np.zeros((len(profiles), len(trigrams[batch])), np.float32)
            np.add.at(
                term_matrix.ravel(),
                key_groups[indices] * term_matrix.shape[1] + columns,
                weights[indices],
            )
            profiles += term_matrix @ self._bound(trigrams[batch])
        return profiles

    def letter_vector(self, code_point: int) -> np.ndarray:
        """Return the random bit vector for a code point (0 for a separator). A set bit means -1."""
        digest = hashlib.shake_128(f"{self._seed} {code_point}".encode()).digest(
            self._dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def _grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's distinct bit-packed trigrams and their weights, 1 + floor(log2(count)).

        Sublinear weighting prevents a heavily repeated word from dominating the profile.
        """
        letters = self._letters(
            f" {text.lower()} " if any(map(str.isalpha, text)) else " "
        )
        letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)].astype(
            np.int64
        )
        packed = (
            letters[:-2] << _LETTER_BITS | letters[1:-1]
        ) << _LETTER_BITS | letters[2:]
        trigrams, counts = np.unique(packed, return_counts=True)
        return trigrams, np.frexp(counts)[1].astype(np.float32)

    def _bound(self, trigrams: np.ndarray) -> np.ndarray:
        """Bind letter vectors into trigram vectors. In the bit encoding, multiplication is XOR."""
        positions = np.arange(_NGRAM_SIZE)
        code_points = (
            trigrams[:, None] >> (positions * _LETTER_BITS)
        ) % 2**_LETTER_BITS
        letters = np.unique(code_points)
        vectors = np.array([self.letter_vector(letter) for letter in letters.tolist()])
        bits = 0
        for position in positions:
            rotated = np.packbits(np.roll(vectors, position, axis=1), axis=1)
            bits ^= rotated[letters.searchsorted(code_points[:, position])]
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


def _encode_letter(character: str) -> int:
    """Return the code point of a letter or combining mark, or 0 (a word separator) otherwise."""
    return ord(character) if unicodedata.category(character)[0] in "LM" else 0

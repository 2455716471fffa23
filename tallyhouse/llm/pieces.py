"""SentencePiece N-best encoding and decoding.

Both make a single pass over the rows without a shuffle. The search is implemented in ``lattice``.

Unigram model scores are log probabilities and are used directly. BPE model scores are merge ranks,
which are not additive, so they are converted to log probabilities using Zipf's law. The best path
is then a valid segmentation in the model's ids, but may differ from the one BPE merges produce.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import to_valid_utf8, map_slices
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.lattice import Piece, Segmenter, make_piece

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece conventions: the space symbol, the decoded text of an unknown id, and the penalty
# subtracted from the lowest piece score for an out-of-vocabulary character.
_SPACE_SYMBOL = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# Larger slices contain more repeated words, which are only segmented once.
_SLICE_BYTES = 2**21

_ENCODED_SCHEMA = """struct<
    ids: array<int>,
    score: double,
    alternatives: array<struct<
        score: double, edits: array<struct<start: int, length: int, ids: array<int>>>
    >>,
    round_trip: boolean
>"""


def read_model(path: str | None = None) -> bytes:
    """Read a model file on the submitting machine, defaulting to the one in TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(
    docs: DataFrame, model: bytes, n_best: int = 4, text: str = "text"
) -> DataFrame:
    """Add the ``n_best`` highest-scoring segmentations of each row's full text.

    ``ids`` and ``score`` hold the best segmentation. ``alternatives`` lists up to ``n_best - 1``
    others in score order. They differ from the best in only a few words, so each is stored as
    ``edits`` to ``ids``; ``segmentations`` expands them. Tie-breaking depends only on the text.
    ``round_trip`` indicates whether decoding ``ids`` reproduces the text. It is checked during
    encoding to avoid a second Python worker per task. A null text yields nulls, and an empty text
    yields no ids.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def build_encoder() -> Callable[[pa.Array], Iterator]:
        vocabulary = Vocabulary(model)
        decoder = _Decoder(model)
        segmenter = Segmenter(vocabulary.pieces, vocabulary.fallback)

        def encode_slice(text_slice: pa.Array) -> Iterator[tuple]:
            texts = text_slice.to_pylist()
            results = list(
                segmenter.n_best([*map(vocabulary.normalize, texts)], n_best)
            )
            decoded = decoder(
                pa.array([ids for ids, _, _ in results], pa.list_(pa.int32()))
            )
            return (
                (*result, a == b)
                for result, a, b in zip(results, decoded, texts, strict=True)
            )

        return encode_slice

    return with_struct_fields(
        docs,
        map_slices(to_valid_utf8(text), build_encoder, _ENCODED_SCHEMA, _SLICE_BYTES),
    )


def segmentations() -> Column:
    """Return all segmentations that ``encode`` found for a row, best first, as (score, ids)."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = F.aggregate(F.reverse(alternative["edits"]), "ids", apply_edit)
        return F.struct(alternative["score"].alias("score"), ids.alias("ids"))

    return F.array_prepend(
        F.transform("alternatives", expand_alternative), F.struct("score", "ids")
    )


def decode(ids: Column, model: bytes) -> Column:
    """Decode an array of ids to text, returning null for a null array.

    Control ids produce no text, and null or out-of-range ids decode as unknown. With byte fallback
    and a model that does not normalize, every segmentation round-trips exactly.
    """
    return map_slices(ids, lambda: _Decoder(model), "string")


class Vocabulary:
    """A model's scored pieces, with space symbols replaced by spaces, and its text normalizer."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(len(processor)))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        ).tolist()
        scores = _log_probabilities(np.array(processor.get_score(ids))).tolist()
        self.pieces = {
            text.replace(_SPACE_SYMBOL, " "): make_piece(score, [piece_id])
            for text, score, piece_id in zip(
                processor.id_to_piece(ids), scores, ids, strict=True
            )
        }
        self._unknown_score = min(scores) - _UNKNOWN_PENALTY
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )

    def fallback(self, character: str) -> Piece:
        """Encode a character as byte ids, or as the unknown id if the model lacks byte fallback."""
        if not self._processor.is_byte(self._byte_ids[0]):
            return make_piece(self._unknown_score, [self._processor.unk_id()])
        return make_piece(
            self._unknown_score, [self._byte_ids[byte] for byte in character.encode()]
        )

    def normalize(self, text: str) -> str:
        """Apply the model's normalization to ``text``.

        If normalization changes nothing but the leading space, literal space symbols are kept
        distinct from spaces so that they survive decoding.
        """
        normalized = self._processor.normalize(text)
        if _SPACE_SYMBOL in text:
            for candidate in (" " + text, text):
                if candidate.replace(" ", _SPACE_SYMBOL) == normalized:
                    return candidate
        return normalized.replace(_SPACE_SYMBOL, " ")


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities, treating all-integer scores as merge ranks weighted by 1 / rank."""
    if (scores != scores.round()).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


class _Decoder:
    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)

        def decode_piece(piece_id: int, text: str) -> bytes:
            if processor.is_byte(piece_id):
                return bytes([int(text[1:-1], 16)])
            return (
                b""
                if processor.is_control(piece_id)
                else text.replace(_SPACE_SYMBOL, " ").encode()
            )

        texts = processor.id_to_piece(list(range(len(processor))))
        texts[processor.unk_id()] = _UNKNOWN_TEXT
        self._surfaces = pa.array(
            [decode_piece(*entry) for entry in enumerate(texts)], pa.binary()
        )
        self._unknown = processor.unk_id()
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_SYMBOL) else ""

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = np.append(0, id_lists.value_lengths().to_numpy().cumsum())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        return [
            b.decode(errors="replace").removeprefix(self._prefix)
            for b in joined.to_pylist()
        ]

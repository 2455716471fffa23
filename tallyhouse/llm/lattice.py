"""N-best segmentation of text into scored pieces.

A forward Viterbi pass finds the best score up to every position of the piece lattice. A backward
A* search then uses those scores as its heuristic. The heuristic is exact, so paths are produced in
score order with no wasted expansions (Soong and Huang, 1991).

No piece crosses a word boundary, so a text's lattice is the concatenation of its word lattices.
That allows two exact optimizations. The forward pass runs once per distinct word, vectorized over
thousands of words. And only the N - 1 words with the smallest margin between their best and
second-best segmentations can differ among the N best paths, so A* searches only those.
"""

from __future__ import annotations

import heapq
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import count, islice, pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.characters import CharacterMap

# A piece's score and ids. Ids are packed as bytes, which concatenate much faster than lists.
Piece = tuple[float, bytes]
# One word's columns of a lattice's ``edges`` and ``best``.
Word = tuple[np.ndarray, list[float]]

_ID = np.dtype("<i4")
_CHARACTER_BITS = 21
# A lattice of this many characters fits in the CPU cache.
_LATTICE_CHARACTERS = 2**14


def make_piece(score: float, ids: Iterable[int]) -> Piece:
    """Build a piece, rounding its score to 20 fractional bits so that sums and ties are exact."""
    return round(score * 2**20) / 2**20, b"".join(
        i.to_bytes(_ID.itemsize, "little") for i in ids
    )


class Lattice:
    """A batch of lattices for words of similar length, with their forward Viterbi scores.

    ``edges[size - 1, end - 1, word]`` is the index of the piece of that size ending at ``end``.
    ``scores`` maps each index to its score, which is negative infinity if there is no such piece.
    ``best[end, word]`` is the best score up to a position.
    """

    def __init__(
        self, edges: np.ndarray, lengths: np.ndarray, scores: np.ndarray
    ) -> None:
        self.edges = edges
        self._lengths = lengths
        self._scores = scores
        max_size, n_positions, n_words = edges.shape
        self.best = best = np.zeros((n_positions + 1, n_words))
        for end in range(1, n_positions + 1):
            prefix_scores = best[max(0, end - max_size) : end][::-1]
            best[end] = (prefix_scores + scores.take(edges[:end, end - 1])).max(axis=0)

    def word(self, column: int) -> Word:
        return (
            self.edges[:, :, column],
            self.best[: self._lengths[column] + 1, column].tolist(),
        )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened pieces of all best paths, and each word's piece count and margin.

        The second-best path last merges into the best path through an edge that was not selected,
        so the margin is the minimum score loss among unselected edges ending on the best path.
        """
        backpointers = np.zeros(self.edges.shape[1:], np.intp)
        min_loss = np.full(backpointers.shape, inf)
        for size in range(len(self.edges), 0, -1):
            ends = slice(size - 1, None)
            loss = self.best[size:] - self.best[:-size]
            loss -= self._scores.take(self.edges[size - 1, ends])
            is_best = (loss == 0) & (backpointers[ends] == 0)
            backpointers[ends][is_best], loss[is_best] = size, inf
            np.minimum(min_loss[ends], loss, out=min_loss[ends])

        on_path = np.zeros(backpointers.shape, bool)
        words = np.arange(len(self._lengths))
        positions = self._lengths - 1
        while len(words):
            on_path[positions, words] = True
            positions = positions - backpointers[positions, words]
            words = words[positions >= 0]
            positions = positions[positions >= 0]
        words, positions = np.nonzero(on_path.T)
        margins = min_loss.min(axis=0, where=on_path, initial=inf)
        return (
            self.edges[backpointers[positions, words] - 1, positions, words],
            on_path.sum(axis=0),
            margins,
        )


class Segmenter:
    """Segments texts into ``pieces``, using ``fallback`` for out-of-vocabulary characters.

    If any piece crosses a word boundary, each text is treated as a single word.
    """

    def __init__(
        self, pieces: Mapping[str, Piece], fallback: Callable[[str], Piece]
    ) -> None:
        # Build a trie with one node per piece prefix. The root (empty prefix) is node 0.
        prefixes = sorted(
            {"", *(text[:end] for text in pieces for end in range(len(text) + 1))}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = [
            node_ids[text[:-1]] << _CHARACTER_BITS | ord(text[-1])
            for text in prefixes[1:]
        ]
        self._steps = pd.Index(transitions, dtype=np.int64)
        self._pieces = piece_table = [
            pieces.get(prefix, (-inf, b"")) for prefix in prefixes
        ]

        def get_or_add_piece(character: str) -> int:
            if character in pieces:
                return node_ids[character]
            piece_table.append(fallback(character))
            return len(piece_table) - 1

        self._single_characters = CharacterMap(get_or_add_piece)
        self._has_words = len(_split_words(list(pieces), True)[0]) == len(pieces)

    def n_best(
        self, texts: Sequence[str], n: int
    ) -> Iterator[tuple[np.ndarray, float, list]]:
        """Yield each text's best ids and score, and up to ``n - 1`` alternatives as (score, edits).

        An edit (start, length, ids) replaces that span of the best segmentation's ids.
        """
        words, text_offsets = _split_words(texts, self._has_words)
        if not len(words):
            yield from [(_unpack_ids(b""), 0.0, [])] * len(texts)
            return
        word_ids, lattice_offsets, lattices = self._forward(words)
        paths, sizes, margins = map(
            np.concatenate, zip(*map(Lattice.best_paths, lattices))
        )
        offsets = np.append(0, sizes.cumsum())
        scores, ids = zip(*self._pieces, strict=True)
        word_scores = np.add.reduceat(np.take(scores, paths), offsets[:-1])
        encodings = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pa.array(ids).take(paths)), b""
        )
        starts = np.append(
            0, pc.binary_length(encodings).to_numpy()[word_ids].cumsum() // _ID.itemsize
        )
        best_ids = np.frombuffer(encodings.take(word_ids).buffers()[2], _ID, starts[-1])

        def get_word(position: int) -> Word:
            lattice_index = bisect(lattice_offsets, word_ids[position]) - 1
            return lattices[lattice_index].word(
                word_ids[position] - lattice_offsets[lattice_index]
            )

        for first, end in pairwise(text_offsets):
            by_margin = np.argsort(margins[word_ids[first:end]], kind="stable")[: n - 1]
            candidates = sorted((first + by_margin).tolist())
            original_ids = [
                best_ids[starts[position] : starts[position + 1]]
                for position in candidates
            ]
            best_score = word_scores[word_ids[first:end]].sum()
            alternatives = []
            for loss, alternative_ids in islice(
                self._backward([*map(get_word, candidates)]), n
            ):
                edits = [
                    (starts[position] - starts[first], len(old), _unpack_ids(new))
                    for position, old, new in zip(
                        candidates, original_ids, alternative_ids, strict=True
                    )
                    if new != old.tobytes()
                ]
                if edits:
                    alternatives.append((best_score - loss, edits))
            yield best_ids[starts[first] : starts[end]], best_score, alternatives[
                : n - 1
            ]

    def _forward(self, words: pa.Array) -> tuple[np.ndarray, list[int], list[Lattice]]:
        """Deduplicate the words, assign ids in length order, and batch them into lattices.

        Returns each input word's id, the first word id of each lattice, and the lattices.
        """
        encoded = words.dictionary_encode()
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        order = np.argsort(lengths)
        distinct_words, lengths = encoded.dictionary.take(order), lengths[order]
        # Bucket by length so that no word in a lattice is twice as long as another.
        buckets = lengths.cumsum() // _LATTICE_CHARACTERS + np.frexp(lengths)[1]
        offsets = np.unique(buckets, return_index=True)[1].tolist()
        spans = [slice(*span) for span in pairwise([*offsets, len(lengths)])]
        edges = [self._edges(distinct_words[span].to_pylist()) for span in spans]
        scores = np.array([score for score, _ in self._pieces])
        lattices = [
            Lattice(e, lengths[span], scores)
            for e, span in zip(edges, spans, strict=True)
        ]
        return np.argsort(order)[encoded.indices.to_numpy()], offsets, lattices

    def _edges(self, words: Sequence[str]) -> np.ndarray:
        """Build a lattice's ``edges`` by traversing the trie from every position at once."""
        width = len(words[-1])
        padded = "".join([word.ljust(width, "\n") for word in words])
        code_points = (
            np.frombuffer(padded.encode("utf-32-le"), "<i4")
            .reshape(-1, width)
            .T.ravel()
        )
        positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        layers = []
        while len(positions):
            nodes = (
                self._steps.get_indexer(
                    nodes << _CHARACTER_BITS | code_points[positions]
                )
                + 1
            )
            layers.append(np.zeros(len(code_points), np.int32))
            layers[-1][positions] = nodes
            active = np.flatnonzero(
                (nodes > 0) & (positions < len(code_points) - len(words))
            )
            positions = positions[active] + len(words)
            nodes = nodes[active]
        edges = np.reshape(layers, (-1, width, len(words)))
        edges[0] = self._single_characters(padded).reshape(-1, width).T
        return edges

    def _backward(self, words: Sequence[Word]) -> Iterator[tuple[float, list[bytes]]]:
        """Yield all segmentations of a word sequence, best first, as (score loss, ids per word).

        A partial path's priority is the score gap between its best completion and the best path.
        Ties are expanded in LIFO order, so they cause no extra search.
        """
        tiebreaker = count(0, -1)
        heap = [(0.0, next(tiebreaker), len(words), 0, None)]
        while heap:
            loss, _, word, end, tail = heapq.heappop(heap)
            if word == end == 0:
                ids_by_word = [[] for _ in words]
                while tail:
                    word, ids, tail = tail
                    ids_by_word[word].append(ids)
                yield loss, list(map(b"".join, ids_by_word))
                continue
            word -= end == 0
            edges, best = words[word]
            end = end or len(best) - 1
            for size, piece_index in enumerate(edges[:, end - 1].tolist(), 1):
                score, ids = self._pieces[piece_index]
                if ids:
                    new_loss = loss + best[end] - (best[end - size] + score)
                    heapq.heappush(
                        heap,
                        (
                            new_loss,
                            next(tiebreaker),
                            word,
                            end - size,
                            (word, ids, tail),
                        ),
                    )


def _split_words(texts: Sequence[str], split: bool) -> tuple[pa.Array, list[int]]:
    """Return the flattened words of all texts, and each text's start offset plus the final end.

    Leading spaces belong to the following word, and each line break is a separate word.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_starts = np.cumsum([0, *map(len, encoded)])
    is_word_start = np.zeros(len(data) + 1, bool)
    if split:
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        is_word_start[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        )
    is_word_start[text_starts] = True
    starts = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, data))
    )
    return words, starts.searchsorted(text_starts).tolist()


def _unpack_ids(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, _ID)

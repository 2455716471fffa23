"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in expressions only.

A k-mer is k consecutive bytes of the text in UTF-8. It is a closed syncmer if, of all its inner
substrings of s bytes, the one with the lowest hash is its first or its last. That depends on the
k-mer alone, so a passage has the same anchors wherever it stands. About 2 in k - s + 1 of the
k-mers qualify, and two texts that share 2k - s - 1 bytes always share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import let

KMER_BYTES = 64
SMER_BYTES = 8

# Long texts are scanned in overlapping stretches, which bounds the arrays that one row needs.
_CHUNK_BYTES = 2**16

# A hash and a position are packed into one number, which sorts by the hash and then the position.
# The bit between them tells the anchors of two fingerprints apart.
_SIDE_BIT = 2**31
_POSITION_MASK = _SIDE_BIT - 1


def with_fingerprint(
    docs: DataFrame, k: int = KMER_BYTES, s: int = SMER_BYTES, text: str = "text"
) -> DataFrame:
    """Add the ``fingerprint`` of each whole text, in one pass without a shuffle.

    Equal texts have equal fingerprints, and a null text has that of the empty one.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(extract_anchors(F.col(text), k, s))
    )


def extract_anchors(text: Column, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """The text's distinct closed syncmers, each as its CRC-32 and its first position, packed.

    Of equally low inner substrings the leftmost counts. A text without a syncmer, such as a short,
    empty or null one, is its own single anchor.
    """
    if not 0 < s < k:
        raise ValueError(
            "the inner substrings must be shorter than the k-mers, and not empty"
        )

    def of_bytes(data: Column) -> Column:
        def in_stretch(offset: Column) -> Column:
            stretch = F.substring(data, offset + 1, _CHUNK_BYTES + k - 1)
            starts = let(stretch, lambda part: syncmer_starts(part, k, s))
            return F.transform(starts, lambda start: anchor(start + offset))

        def anchor(start: Column) -> Column:
            return _pack_anchor(F.crc32(F.substring(data, start + 1, k)), start)

        def or_itself(found: Column) -> Column:
            itself = F.array(_pack_anchor(F.crc32(data), F.lit(0)))
            return F.when(F.size(found) > 0, _deduplicate_anchors(found)).otherwise(
                itself
            )

        last_start = F.length(data) - k
        offsets = F.when(
            last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_CHUNK_BYTES))
        )
        return let(F.sort_array(F.flatten(F.transform(offsets, in_stretch))), or_itself)

    return let(F.coalesce(text, F.lit("")).cast("binary"), of_bytes)


def syncmer_starts(data: Column, k: int, s: int) -> Column:
    """Where the closed syncmers start in at least ``k`` bytes, from 0 and in no particular order.

    Taking the minimum of every k-mer would cost k - s steps per byte. Instead the inner substrings
    are cut into blocks so short that each k-mer covers one whole. Only a substring no higher than
    the minimum of its own or a neighbouring block can then be any k-mer's lowest. These contenders
    are few, and need only be compared with each other.
    """
    reach = k - s
    block = (reach + 1) // 2
    last_inner = F.length(data) - s

    def hashed_block(first: Column) -> Column:
        positions = F.sequence(first, F.least(first + (block - 1), last_inner))
        return F.transform(
            positions, lambda at: _pack_anchor(F.hash(F.substring(data, at + 1, s)), at)
        )

    def contenders(blocks: Column, lows: Column) -> Column:
        def of_block(inner: Column, number: Column) -> Column:
            bound = F.greatest(*(F.get(lows, number + step) for step in (-1, 0, 1)))
            return let(
                bound, lambda highest: F.filter(inner, lambda one: one <= highest)
            )

        return F.transform(blocks, of_block)

    def edges_of(contender: Column, nearby: Column) -> Column:
        """The k-mers that end or begin with the contender and hold nothing lower."""

        def is_syncmer(start: Column) -> Column:
            is_beaten = F.exists(
                nearby,
                lambda rival: (rival < contender)
                & _unpack_position(rival).between(start, start + reach),
            )
            return ~is_beaten & start.between(0, last_inner - reach)

        return F.filter(
            F.array(_unpack_position(contender) - reach, _unpack_position(contender)),
            is_syncmer,
        )

    def winners(blocks: Column) -> Column:
        def of_block(own: Column, number: Column) -> Column:
            within_reach = F.flatten(
                F.slice(blocks, F.greatest(number - 1, F.lit(1)), 5)
            )
            return let(
                within_reach,
                lambda nearby: F.flatten(
                    F.transform(own, lambda one: edges_of(one, nearby))
                ),
            )

        return F.flatten(F.transform(blocks, of_block))

    def thinned(blocks: Column) -> Column:
        return let(
            F.transform(blocks, F.array_min), lambda lows: contenders(blocks, lows)
        )

    hashed = F.transform(F.sequence(F.lit(0), last_inner, F.lit(block)), hashed_block)
    return let(let(hashed, thinned), winners)


def fingerprint(packed: Column) -> Column:
    """Anchors as text: ``hash:position`` in hexadecimal, separated by spaces."""
    return F.array_join(
        F.transform(
            packed,
            lambda one: F.concat_ws(
                ":", F.hex(_unpack_hash(one)), F.hex(_unpack_position(one))
            ),
        ),
        " ",
    )


def parse_fingerprint(text: Column) -> Column:
    """The anchors of a stored fingerprint."""

    def anchor(written: Column) -> Column:
        parts = (F.substring_index(written, ":", side) for side in (1, -1))
        return _pack_anchor(*(F.conv(part, 16, 10).cast("long") for part in parts))

    return F.transform(F.split(text, " "), anchor)


def aligned_anchors(first: Column, second: Column) -> Column:
    """The anchors that two texts share in the same arrangement, as (shift, position), in order.

    The anchor at ``position`` of the first text stands ``shift`` bytes further on in the second. It
    counts only if it has not moved or another one has moved as far, as within a copied passage.
    That rules out stray matches and equal hashes of different k-mers.
    """

    def matches(merged: Column) -> Column:
        def with_previous(one: Column, index: Column) -> Column:
            previous = F.get(merged, index - 1)
            shift = _unpack_position(one) - _unpack_position(previous)
            position = _unpack_position(previous)
            match = F.struct(shift.alias("shift"), position.alias("position"))
            return F.when(_unpack_hash(one) == _unpack_hash(previous), match)

        return F.sort_array(F.filter(F.transform(merged, with_previous), F.isnotnull))

    def confirmed(found: Column) -> Column:
        def has_company(match: Column, index: Column) -> Column:
            before, after = (F.get(found, index + step)["shift"] for step in (-1, 1))
            return match["shift"].isin(0, before, after)

        return F.filter(found, has_company)

    marked = F.transform(second, lambda one: one.bitwiseOR(_SIDE_BIT))
    return let(let(F.sort_array(F.concat(first, marked)), matches), confirmed)


def likeness(first: Column, second: Column) -> Column:
    """The share of two texts' anchors that are aligned: 1 for equal texts, 0 for unrelated ones."""
    return 2 * F.size(aligned_anchors(first, second)) / (F.size(first) + F.size(second))


def _deduplicate_anchors(ordered: Column) -> Column:
    def is_first(one: Column, index: Column) -> Column:
        return ~_unpack_hash(one).eqNullSafe(_unpack_hash(F.get(ordered, index - 1)))

    return F.filter(ordered, is_first)


def _pack_anchor(hashed: Column, position: Column) -> Column:
    return F.shiftleft(hashed.cast("long"), 32).bitwiseOR(position)


def _unpack_hash(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 32)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)

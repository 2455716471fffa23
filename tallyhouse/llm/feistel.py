"""Format-preserving encryption as a keyed permutation of any finite domain.

A format is a sequence of alphabets, so each value can be encoded as a mixed-radix integer. A Feistel
network permutes that integer, using cycle walking when a result falls outside the domain (Black and
Rogaway, "Ciphers with arbitrary finite domains", 2002).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from math import isqrt, prod

_FEISTEL_ROUNDS = 10


class FormatPreservingCipher:
    """Map each value to its successor in the keyed order, or its predecessor if ``reverse`` is set.

    Using the successor rather than the Feistel output itself avoids fixed points.
    """

    def __init__(self, key: str | bytes, reverse: bool = False) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._step = -1 if reverse else 1

    def permute(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Map ``symbols`` to another sequence over the same alphabets.

        Each ``tweak`` selects an independent permutation. The ``is_valid`` predicate restricts the
        domain and must be true for the input.
        """
        domain_size, rank = prod(map(len, alphabets)), 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        position = self._shuffle(rank, domain_size, tweak, 1)
        while True:
            position = (position + self._step) % domain_size
            rank = self._shuffle(position, domain_size, tweak, -1)
            result = []
            for alphabet in reversed(alphabets):
                rank, index = divmod(rank, len(alphabet))
                result.insert(0, alphabet[index])
            if is_valid(result):
                return result

    def _shuffle(self, value: int, domain_size: int, tweak: str, direction: int) -> int:
        """Permute ``value`` within ``range(domain_size)``: forward for direction 1, inverse for -1."""
        modulus = isqrt(domain_size - 1) + 1
        byte_width = modulus.bit_length() // 8 + 1
        hash_prefix = self._key + f"{tweak}\0{domain_size:x}\0".encode()
        while True:
            halves = list(divmod(value, modulus))
            for round_index in range(_FEISTEL_ROUNDS)[::direction]:
                target_index = round_index % 2
                other_half = halves[1 - round_index % 2]
                round_hash = hashlib.shake_256(
                    hash_prefix + bytes([round_index]) + other_half.to_bytes(byte_width)
                )
                offset = int.from_bytes(round_hash.digest(byte_width + 16))
                halves[target_index] = (
                    halves[target_index] + direction * offset
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < domain_size:
                return value

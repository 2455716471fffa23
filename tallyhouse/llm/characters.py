"""Vectorized mapping of characters to integers."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np


class CharacterMap:
    """Map each character of a string to an integer, caching the result per code point."""

    def __init__(self, char_to_int: Callable[[str], int]) -> None:
        self._number_of = char_to_int
        self._known = np.full(sys.maxunicode + 1, -1, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        values = self._known.take(code_points)
        if values.min(initial=0) >= 0:
            return values
        for code_point in np.unique(code_points[values < 0]).tolist():
            self._known[code_point] = self._number_of(chr(code_point))
        return self._known.take(code_points)

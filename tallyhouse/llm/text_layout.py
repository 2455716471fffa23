"""Plain-text layout for lines, indented blocks and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

# Limit the padding that a malicious page can generate. Exceeding these limits never drops text.
MAX_INDENT = 40
MAX_TABLE_WIDTH = 400

_COLUMN_GAP = 2
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


class TextFlow:
    """An append-only buffer that lays out text line by line."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._indent = 0
        self._marker = ""
        self._wants_space = self._wants_blank_line = False

    def write(self, text: str) -> None:
        """Append text, collapsing whitespace and trimming it at both ends of the line."""
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._wants_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self._wants_space = text.endswith(" ")

    def put(self, text: str) -> None:
        """Append text to the current line verbatim."""
        if not text:
            return
        if not self._line:
            if self._wants_blank_line and self._lines and self._lines[-1]:
                self._lines.append("")
            self._line.append(self._marker.ljust(self._indent))
            self._marker, self._wants_blank_line = "", False
        elif self._wants_space:
            self._line.append(" ")
        self._line.append(text)
        self._wants_space = False

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        line = "".join(self._line).replace("\N{NO-BREAK SPACE}", " ").rstrip(" ")
        if line or self._lines:
            self._lines.append(line)
        self._line = []

    def end_block(self, spaced: bool = False) -> None:
        """Start subsequent text on a new line, preceded by a blank line if ``spaced``."""
        if self._line:
            self.break_line()
        self._wants_blank_line |= spaced

    @contextmanager
    def block(self, spaced: bool, marker: str = "") -> Iterator[None]:
        """Open a block with ``marker`` on its first line and a matching hanging indent."""
        self.end_block(spaced)
        outer_indent = self._indent
        outer_marker = self._marker
        if marker:
            self._marker = outer_marker[:outer_indent].ljust(outer_indent) + marker
            self._indent = min(MAX_INDENT, outer_indent + len(marker))
        yield
        self.end_block(spaced)
        self._indent, self._marker = outer_indent, outer_marker if self._marker else ""

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


@dataclass
class Cell:
    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"
    first_column: int = 0


def format_table_lines(rows: Sequence[Sequence[Cell]]) -> Iterator[str]:
    """Yield the lines of an aligned table, or each cell's lines in order if it is too wide."""
    column_offsets = _compute_column_offsets(rows) if _assign_columns(rows) else None
    if column_offsets is None or column_offsets[-1] > MAX_TABLE_WIDTH:
        yield from (line for row in rows for cell in row for line in cell.lines)
        return
    for row in rows:
        lines = [""] * max((len(cell.lines) for cell in row), default=0)
        for cell in row:
            left = column_offsets[cell.first_column]
            cell_width = (
                column_offsets[cell.first_column + cell.columns] - left - _COLUMN_GAP
            )
            for line_index, text in enumerate(cell.lines):
                padding = cell_width - display_width(text)
                start = left + {"right": padding, "center": padding // 2}.get(
                    cell.align, 0
                )
                lines[line_index] += (
                    " " * (start - display_width(lines[line_index])) + text
                )
        yield from lines


def _assign_columns(rows: Sequence[Sequence[Cell]]) -> bool:
    """Set each cell's ``first_column``, skipping columns occupied by earlier row spans.

    Return False if the table has too many columns.
    """
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            cell.first_column, column = column, column + cell.columns
            if column > MAX_TABLE_WIDTH:
                return False
            next_free_row.update(
                dict.fromkeys(range(cell.first_column, column), row_index + cell.rows)
            )
    return True


def _compute_column_offsets(rows: Sequence[Sequence[Cell]]) -> list[int]:
    """Return each column's start offset. A multi-column cell widens its last column if needed."""
    cells = sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.columns
    )
    widths = [0] * max((cell.first_column + cell.columns for cell in cells), default=0)
    for cell in cells:
        end = cell.first_column + cell.columns
        required_width = (
            max(map(display_width, cell.lines)) + _COLUMN_GAP if cell.lines else 0
        )
        widths[end - 1] += max(0, required_width - sum(widths[cell.first_column : end]))
    return [0, *accumulate(widths)]


def display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        1 + (unicodedata.east_asian_width(character) in "WF")
        for character in base_chars
    )

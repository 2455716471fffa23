"""Extract visible text from HTML, laid out as in a text browser.

No boilerplate is removed: all visible text is kept in reading order. Paragraphs and headings are
separated by blank lines, list items get markers and indentation, and table cells are aligned.
Scripts are not executed and external style sheets are not fetched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase

from pyspark.sql import DataFrame

from tallyhouse.llm.batches import to_valid_utf8, map_values
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.html_styles import StyleResolver
from tallyhouse.llm.html_tree import CELLS, HEADINGS, LISTS, Element, Page, tag_set
from tallyhouse.llm.text_layout import Cell, TextFlow, format_table_lines

_SPACED_TAGS = HEADINGS | tag_set("blockquote dl figure hr listing p pre table xmp")
_INDENTED_TAGS = tag_set("blockquote dd")
_INPUTS_WITHOUT_TEXT = tag_set("checkbox color file hidden image password radio range")
_ROW_GROUP_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
_ROMAN_NUMERALS = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_VALUES = 1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1
# Each nesting level copies its inner tables' lines, so deeper tables render their cells sequentially.
_MAX_TABLE_NESTING = 8

# Each element is rendered by a generator that yields child generators for ``render`` to run first.
# This trampoline avoids the recursion limit on deeply nested pages.
Work = Iterator["Work"]


def extract_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, in one pass without a shuffle.

    Both are null for null HTML. The title is null if the page has none, and the text is empty if
    nothing is visible. Malformed markup is repaired, never rejected.
    """
    return with_struct_fields(
        pages_df,
        map_values(to_valid_utf8(html_column), render, "title string, text string"),
    )


def render(source: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    page, flow = Page(source), TextFlow()
    stack = [
        _render_element(
            page.body, _RenderContext(StyleResolver(page.style_sheets), flow)
        )
    ]
    while stack:
        if (child := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child)
    return page.title, "\n".join(flow.finish())


class _ListMarkers:
    """Generate the bullet or number markers for a list."""

    def __init__(self, element: Element) -> None:
        self._ordered = element.tag == "ol"
        self._type = element.attributes.get("type", "1")
        self._step = -1 if "reversed" in element.attributes else 1
        n_items = sum(child.tag == "li" for child in _child_elements(element))
        self._next = _parse_int_attribute(
            element, "start", n_items if self._step < 0 else 1
        )

    def take(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{self._written(number)}. " if self._ordered else "- "

    def _written(self, number: int) -> str:
        """Format a number as letters or Roman numerals per the list type, falling back to decimal."""
        text = ""
        if self._type in ("a", "A"):
            while number > 0:
                number, letter_index = divmod(number - 1, len(ascii_lowercase))
                text = ascii_lowercase[letter_index] + text
        elif self._type in ("i", "I") and 0 < number < 4000:
            for numeral, value in zip(_ROMAN_NUMERALS, _ROMAN_VALUES, strict=True):
                count, number = divmod(number, value)
                text += numeral * count
        return (text.upper() if self._type.isupper() else text) or str(number)


@dataclass(frozen=True)
class _RenderContext:
    """Rendering state inherited from the parent. ``rows`` collects the current table's cells."""

    styles: StyleResolver
    flow: TextFlow
    visible: bool = True
    white_space: str = "normal"
    markers: _ListMarkers | None = None
    rows: list[list[Cell]] | None = None
    tables: int = 0


def _render_element(element: Element, context: _RenderContext) -> Work:
    style = context.styles.enter(element)
    if style["display"] != "none":
        yield from _render_displayed_element(element, style, context)
    context.styles.leave()


def _render_displayed_element(
    element: Element, style: dict[str, str], context: _RenderContext
) -> Work:
    tag = element.tag
    flow = context.flow
    display = style["display"]
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = replace(context, visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = replace(context, white_space=style["white-space"])
    has_margin = tag in _SPACED_TAGS or (tag in LISTS and context.markers is None)
    if tag in LISTS:
        context = replace(context, markers=_ListMarkers(element))

    if tag == "br":
        flow.break_line()
    elif tag == "table":
        with flow.block(has_margin):
            yield _render_table(element, context)
    elif tag == "tr" and context.rows is not None:
        context.rows.append([])
        yield _render_children(element, context)
    elif tag in CELLS and context.rows is not None:
        yield _render_cell(element, context, style.get("text-align", "left"))
    elif display in ("inline", "contents"):
        yield _render_children(element, context)
    elif display.startswith("inline-") or display == "table-cell":
        flow.write(" ")
        yield _render_children(element, context)
        flow.write(" ")
    else:
        marker = "  " if tag in _INDENTED_TAGS else ""
        if display == "list-item":
            marker = context.markers.take(element) if context.markers else "- "
        with flow.block(has_margin, marker):
            yield _render_children(element, context)


def _render_children(element: Element, context: _RenderContext) -> Work:
    attributes = element.attributes
    children = element.children
    if element.tag == "details" and "open" not in attributes:
        children = [
            child for child in _child_elements(element) if child.tag == "summary"
        ][:1]
    elif (
        element.tag == "input"
        and attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT
    ):
        children = [attributes.get("value", "")]
    for child in children:
        if isinstance(child, Element):
            yield _render_element(child, context)
        elif context.visible:
            _render_text(child, context.flow, context.white_space)


def _render_text(text: str, flow: TextFlow, white_space: str) -> None:
    preserve_spaces = white_space in ("pre", "pre-wrap", "break-spaces")
    write = flow.put if preserve_spaces else flow.write
    first_line, *remaining_lines = (
        text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
    )
    write(first_line)
    for line in remaining_lines:
        flow.break_line()
        write(line)


def _render_table(table: Element, context: _RenderContext) -> Work:
    rows = []
    for section in sorted(
        _child_elements(table), key=lambda section: _ROW_GROUP_ORDER[section.tag]
    ):
        row_group = [] if context.tables < _MAX_TABLE_NESTING else None
        yield _render_element(
            section, replace(context, rows=row_group, tables=context.tables + 1)
        )
        for row_index, row in enumerate(row_group or ()):
            for cell in row:
                cell.rows = min(cell.rows or len(row_group), len(row_group) - row_index)
            rows.append(row)
    for line in format_table_lines(rows):
        context.flow.put(line)
        context.flow.break_line()


def _render_cell(cell: Element, context: _RenderContext, align: str) -> Work:
    cell_flow = TextFlow()
    yield _render_children(
        cell, replace(context, flow=cell_flow, markers=None, rows=None)
    )
    colspan = max(1, _parse_int_attribute(cell, "colspan", 1))
    rowspan = max(0, _parse_int_attribute(cell, "rowspan", 1))
    lines = [line.expandtabs() for line in cell_flow.finish()]
    context.rows[-1].append(Cell(lines, colspan, rowspan, align))


def _child_elements(element: Element) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element)]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    int_match = re.match(
        r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""), re.ASCII
    )
    return int(int_match[0]) if int_match else default

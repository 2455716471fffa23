"""Parse HTML into an element tree, inferring omitted optional tags.

The parser accepts any input, runs in linear time and has no nesting depth limit.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from itertools import pairwise


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories used by the HTML standard's parsing rules.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
BLOCKS = (HEADINGS | LISTS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
    "table xmp"
)
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("thead tbody tfoot")
TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption tr")
_TABLE_CONTAINERS = ROW_GROUPS | tag_set("table tr")
_VOID = tag_set("area base br col embed hr img input link meta param source track wbr")
_ESCAPABLE_TEXT = tag_set("textarea title")
_RAW_TEXT = _ESCAPABLE_TEXT | tag_set(
    "iframe noembed noframes noscript script style xmp"
)
_FORMATTING = tag_set("a b big code em font i nobr s small strike strong tt u")
_FOREIGN = tag_set("math svg")
_HTML_IN_FOREIGN = tag_set("annotation-xml desc foreignobject mi mn mo ms mtext")
_FOREIGN_BREAKOUT_TAGS = (HEADINGS | _FORMATTING) - tag_set("a font") | tag_set(
    "blockquote br center dd div dl dt embed hr img li listing menu meta ol p pre ruby span sub "
    "sup table ul var"
)
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tag_set("button caption marquee object")
_INLINE_SCOPE = _SCOPE | BLOCKS

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _INLINE_SCOPE),
    "li": (tag_set("li"), _SCOPE | LISTS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE | tag_set("dl"))),
    "button": (tag_set("button"), _SCOPE),
    "option": (tag_set("option"), _SCOPE | tag_set("select")),
    "optgroup": (tag_set("optgroup"), _SCOPE | tag_set("select")),
    **dict.fromkeys(("input", "select"), (tag_set("select"), _SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SCOPE | tag_set("ruby"))),
    "table": (tag_set("table"), CELLS | tag_set("caption template")),
}
# Bounds the work per misnested end tag. The tag is ignored if its element is deeper in the stack.
_MAX_MISNESTING = 16

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE) for tag in _RAW_TEXT
}
_SCRIPT_TOKEN = re.compile(
    r"<!(?=--)|-->|</?script(?=[\s/>])", re.ASCII | re.IGNORECASE
)
_CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:]]>|\Z)", re.DOTALL)
# Python's int conversion fails on thousands of digits, and no code point is that large anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class Page:
    """A parsed HTML page with a ``body``, an optional ``title`` and ``style_sheets``."""

    def __init__(self, source: str) -> None:
        self.body = Element("body")
        self.title: str | None = None
        self.style_sheets: list[Element] = []
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        source = source.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
        self._read(source.replace("\r\n", "\n").replace("\r", "\n"))

    def _read(self, source: str) -> None:
        position = 0
        while markup := _MARKUP.search(source, position):
            self._add_text(_unescape(source[position : markup.start()]))
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._end(tag)
            elif tag:
                self._start(tag, markup["attributes"])
                if self._open[-1].tag in _RAW_TEXT:
                    start = position
                    position = _find_raw_text_end(tag, source, position)
                    self._add_raw_text(source[start:position])
            elif self._innermost(_FOREIGN) and (
                cdata := _CDATA.match(source, markup.start())
            ):
                self._add_text(cdata[1])
                position = cdata.end()
        self._add_text(_unescape(source[position:]))

    def _start(self, tag: str, raw_attributes: str = "") -> None:
        attributes = {
            name.lower(): _unescape("".join(value))
            for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        if tag in ("html", "body"):
            self.body.attributes = attributes | self.body.attributes
            return
        # head and colgroup can be skipped because they only wrap non-rendered elements.
        if tag in ("head", "colgroup") or (
            tag in TABLE_PARTS and not self._reach_parent_of(tag)
        ):
            return
        while tag in _FOREIGN_BREAKOUT_TAGS and self._close(_FOREIGN, _HTML_IN_FOREIGN):
            pass
        if tag == "optgroup":
            self._close(*_IMPLIED_END_TAGS["option"])
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(["p"], _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        element = Element(tag, attributes)
        self._insert(element, is_table_part=tag in TABLE_PARTS)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in _FOREIGN or self._innermost(_FOREIGN)
        )
        if tag not in _VOID and not is_self_closing:
            self._enter(element)

    def _enter(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _reach_parent_of(self, tag: str) -> bool:
        """Close or open elements to give a table part a valid parent. Return False outside a table."""
        table_depth = self._innermost(_TABLE_SCOPE)
        if self._open[table_depth].tag != "table":
            return False
        if tag not in CELLS and tag != "tr":
            self._close_from(table_depth + 1)
        elif (
            parent_depth := self._innermost(["tr"] if tag in CELLS else ROW_GROUPS)
        ) > table_depth:
            self._close_from(parent_depth + 1)
        else:
            self._start("tr" if tag in CELLS else "tbody")
        return True

    def _end(self, tag: str) -> None:
        if tag == "template":
            self._close([tag], ())
        elif tag == "table" or tag in TABLE_PARTS:
            self._close([tag], _TABLE_SCOPE)
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE)
        else:
            was_open = self._close(
                [tag], _SCOPE if tag in _INLINE_SCOPE else _INLINE_SCOPE
            )
            if not was_open and tag in ("br", "p"):
                self._insert(Element(tag))
            elif not was_open and tag in _FORMATTING:
                self._end_across_blocks(tag)

    def _end_across_blocks(self, tag: str) -> None:
        """Close a formatting element that still contains open blocks, as in ``<a><p>x</a>y``.

        The blocks are reparented outside it and stay open. Their existing children are wrapped in a
        copy of the formatting element.
        """
        depth = self._innermost([tag])
        if (
            depth <= self._innermost(_SCOPE)
            or len(self._open) - depth > _MAX_MISNESTING
        ):
            return
        path = self._open[depth:]
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(path)
            if child.tag in BLOCKS
        ]
        self._close_from(depth)
        for block in blocks:
            block.children = [Element(tag, path[0].attributes, block.children)]
            self._insert(block)
            self._enter(block)

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag in ("listing", "pre", "textarea") and not parent.children:
            text = text.removeprefix("\n")
        if text and not (parent.tag in _TABLE_CONTAINERS and text.isspace()):
            self._insert(text)

    def _add_raw_text(self, text: str) -> None:
        element = self._open[-1]
        self._add_text(_unescape(text) if element.tag in _ESCAPABLE_TEXT else text)
        if element.tag == "style" and not self._innermost(["template"]):
            self.style_sheets.append(element)
        elif (
            element.tag == "title"
            and self.title is None
            and not self._innermost(_FOREIGN)
        ):
            self.title = " ".join("".join(element.children).split())

    def _insert(self, node: Element | str, is_table_part: bool = False) -> None:
        """Insert a node. Content between table cells moves before the table (foster parenting)."""
        if self._open[-1].tag in _TABLE_CONTAINERS and not is_table_part:
            foster_parent = self._open[self._innermost(["table"]) - 1]
            foster_parent.children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Collection[str], scope_boundaries: Collection[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self._open) - 1 and depth < self._innermost(scope_boundaries)
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _find_raw_text_end(tag: str, source: str, start: int) -> int:
    """Return the end tag's offset. Inside ``<!--``, a script may contain nested script tags."""
    if tag != "script":
        end_match = _RAW_TEXT_END[tag].search(source, start)
        return end_match.start() if end_match else len(source)
    in_comment = in_nested_script = False
    for token in _SCRIPT_TOKEN.finditer(source, start):
        match token[0].lower():
            case "<!":
                in_comment = True
            case "-->":
                in_comment = in_nested_script = False
            case "<script":
                in_nested_script = in_comment
            case _ if in_nested_script:
                in_nested_script = False
            case _:
                return token.start()
    return len(source)


def _unescape(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))

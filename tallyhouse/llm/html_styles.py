"""Resolve element styles from browser defaults, embedded style sheets and inline styles."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import add

from tallyhouse.llm.html_tree import BLOCKS, TABLE_PARTS, Element, tag_set

# Browser defaults for unstyled elements.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_DEFAULT_DISPLAY = {
    **dict.fromkeys(BLOCKS | TABLE_PARTS | tag_set("option textarea"), "block"),
    **dict.fromkeys(_HIDDEN_TAGS, "none"),
    **dict.fromkeys(("button", "input"), "inline-block"),
    "li": "list-item",
    "table": "table",
}
_PREFORMATTED = tag_set("listing pre textarea xmp")

_DECLARATION = re.compile(
    r"(?<![\w-])(display|text-align|visibility|white-space)\s*:\s*([\w-]+)\s*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SCREEN_MEDIA_QUERY = re.compile(
    r"(?:^|,)\s*+(?:only\s++)?(?:all|screen)\s*+(?:,|$)", re.IGNORECASE
)
# A type, class, id, attribute (with optional value) or universal selector.
_SIMPLE_SELECTOR = re.compile(r"""[.#]?[\w-]++|\[[\w-]++(?:=["']?[\w-]++["']?)?\]|\*""")
_SELECTOR_STEP = re.compile(
    rf"\s*+(?P<child>>?)\s*+(?P<marks>(?:{_SIMPLE_SELECTOR.pattern})++)"
)
_INLINE_SPECIFICITY = (1, 0, 0, 0)


@dataclass(eq=False)
class _SelectorNode:
    """A selector trie node. ``declared`` holds the declarations of the selector ending here."""

    specificity: tuple[int, ...] = (0, 0, 0, 0)
    declared: dict[tuple[str, bool], tuple[int, str]] = field(default_factory=dict)


class StyleResolver:
    """Match a page's CSS rules against its elements during tree traversal.

    Supports type, class, id and attribute selectors with child and descendant combinators. Matching
    is incremental as elements are entered and left, which avoids ancestor lookups. Selectors with
    sibling combinators or pseudo-classes such as ``:hover`` never match.
    """

    def __init__(self, sheets: Iterable[Element]) -> None:
        # Trie edges: (simple selector, is child combinator) -> previous node -> compound -> node.
        self._steps = defaultdict(lambda: defaultdict(dict))
        self._start = _SelectorNode()
        # The trie nodes matched by each open element, and a reference count per node.
        self._reached: list[set[_SelectorNode]] = [set()]
        self._open = Counter([self._start])
        screen_sheets = (
            s
            for s in sheets
            if _SCREEN_MEDIA_QUERY.search(s.attributes.get("media") or "all")
        )
        rules = (
            rule
            for sheet in screen_sheets
            for rule in _parse_rules("".join(sheet.children))
        )
        for order, (selectors, body) in enumerate(rules):
            declarations = {
                key: (order, value) for key, value in _parse_declarations(body).items()
            }
            for selector in _split_selector_list(selectors) if declarations else ():
                self._last_step(selector).declared.update(declarations)

    def enter(self, element: Element) -> dict[str, str]:
        """Enter a child of the innermost open element and return its style, including ``display``."""
        tag, attributes = element.tag, element.attributes
        style = {"display": _DEFAULT_DISPLAY.get(tag, "inline")}
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if tag in _PREFORMATTED:
            style["white-space"] = "pre"
        if "align" in attributes:
            style["text-align"] = attributes["align"].lower()
        matched_nodes = self._steps_of(element) if self._steps else set()
        self._reached.append(matched_nodes)
        if matched_nodes or "style" in attributes:
            self._open.update(matched_nodes)
            cascade = sorted(_cascade(matched_nodes, attributes.get("style", "")))
            style.update((name, value) for *_, name, value in cascade)
        return style

    def leave(self) -> None:
        """Close the innermost open element."""
        for node in self._reached.pop():
            self._open[node] -= 1
            if not self._open[node]:
                del self._open[node]

    def _last_step(self, selector: str) -> _SelectorNode:
        """Add a selector to the trie and return its final node, or a detached one if unsupported."""
        node, position = self._start, 0
        while step_match := _SELECTOR_STEP.match(selector, position):
            compound = frozenset(
                map(
                    _normalize_simple_selector,
                    _SIMPLE_SELECTOR.findall(step_match["marks"]),
                )
            )
            kind_counts = Counter(
                part[0] if part[0] in "#.[*" else "tag" for part in compound
            )
            specificity = (
                0,
                kind_counts["#"],
                kind_counts["."] + kind_counts["["],
                kind_counts["tag"],
            )
            transitions = self._steps[min(compound), bool(step_match["child"])][node]
            node = transitions.setdefault(
                compound, _SelectorNode(tuple(map(add, node.specificity, specificity)))
            )
            position = step_match.end()
        return node if 0 < position == len(selector) else _SelectorNode()

    def _steps_of(self, element: Element) -> set[_SelectorNode]:
        selectors = _get_simple_selectors(element)
        matched_nodes = set()
        for is_child_combinator, active_nodes in (
            (False, self._open),
            (True, self._reached[-1]),
        ):
            for selector in selectors:
                transitions = self._steps.get((selector, is_child_combinator), {})
                for prev_node in min(transitions, active_nodes, key=len):
                    if prev_node in transitions and prev_node in active_nodes:
                        matched_nodes.update(
                            node
                            for compound, node in transitions[prev_node].items()
                            if compound <= selectors
                        )
        return matched_nodes


def _get_simple_selectors(element: Element) -> set[str]:
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        selectors.update((f"[{name}]", f"[{name}={value.lower()}]"))
    return selectors


def _normalize_simple_selector(written: str) -> str:
    return written if written[0] in ".#" else re.sub("[\"']", "", written).lower()


def _split_selector_list(selector_list: str) -> Iterator[str]:
    """Split a selector list on commas, skipping parts inside another selector's parentheses."""
    depth = 0
    for selector in selector_list.split(","):
        if depth == 0:
            yield selector.strip()
        depth += selector.count("(") - selector.count(")")


def _cascade(
    matched_nodes: Iterable[_SelectorNode], inline_style: str
) -> Iterator[tuple]:
    """Yield each applicable declaration as ``(important, specificity, order, name, value)``."""
    for node in matched_nodes:
        for (name, important), (order, value) in node.declared.items():
            yield important, node.specificity, order, name, value
    for (name, important), value in _parse_declarations(inline_style).items():
        yield important, _INLINE_SPECIFICITY, 0, name, value


def _parse_declarations(body: str) -> dict[tuple[str, bool], str]:
    matches = _DECLARATION.findall(body.lower())
    return {(name, bool(important)): value for name, value, important in matches}


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each rule that applies to screens of any size."""
    parts = re.split(r"([{}])", _COMMENT.sub("", sheet))
    depth, selectors = 0, ""
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
            if _SCREEN_MEDIA_QUERY.search(selectors.partition("@media")[2]):
                continue
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(0, depth - 1)

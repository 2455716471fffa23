from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.frames import create_small_df
from tallyhouse.llm import queries
from tallyhouse.llm.html_text import extract_text, render
from tests.llm.corpora import (
    assert_only_adds_columns,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

SOUP_TAGS = "p b a div ul ol li dd h1 pre br table caption thead tr td svg".split()
LAYOUT_CASES = {
    "blocks": (
        "<h1>A</h1><p>b <i>c</i>d</p><div>e</div><div>f</div>",
        "A\n\nb cd\n\ne\nf",
    ),
    "white space": (" a \n\t<b> b </b> &nbsp;c<br> d<br><br>e ", "a b  c\nd\n\ne"),
    "preformatted": ("x<pre>\n a  b\n\n\t<b>c</b></pre>y", "x\n\n a  b\n\n\tc\n\ny"),
    "references": ("&lt;b&gt; &amp;amp; &#x41;&copy 1 < 2", "<b> &amp; A© 1 < 2"),
    "implied paragraph ends": (
        "<p><b>a<br><p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "implied head and body": ("<head><title>T</title><meta x>a</html>b", "ab"),
    "nested lists": (
        "x<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><li><ul><li>e</ul></ul>y",
        "x\n\n- a\n  9. b\n     c\n  10. d\n- - e\n\ny",
    ),
    "numbering": ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    "letters and numerals": (
        "<ol type=A start=26><li>a<li>b</ol><ol type=i start=0><li>c<li value=49>d</ol>",
        "Z. a\nAA. b\n\n0. c\nxlix. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>Cap<tr><th>Name<th>Count<tr><td>日本<td align=right>7<tr><td><td>x</table>",
        "Cap\nName  Count\n日本      7\n      x",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>long one<td>z<tr><td>b<td>c<br>d<td>e</table>",
        "a  long one  z\n   b  c      e\n      d",
    ),
    "row groups": (
        "<table><tfoot><td>f<tbody><td rowspan=9>b<thead><td>h</table>",
        "h\nb\nf",
    ),
    "nested table": (
        "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table>",
        "a  b  d\nc",
    ),
    "stray table content": (
        "<table>a<tr><td>b</td><p>c</table><td>d",
        "a\n\nc\n\nb\n\nd",
    ),
    "wide table": (f"<table><td>{'w' * 500}<td>b</table>", "w" * 500 + "\nb"),
    "unseen elements": (
        '<script>a="</p><b>"</script><!-- <p>b --><template><p>c</template><noscript>d</noscript>e',
        "e",
    ),
    "hidden elements": (
        '<p hidden>a<p>b<span style="DISPLAY : none">c</span><input type=hidden value=d>',
        "b",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b>c',
        "b",
    ),
    "style sheets": (
        "<style>.x,i{display:none} #y{display:block} @media print{b{display:none}}</style>"
        '<u class="w x">a</u><u class=x id=y>b</u><i>c</i><b>d</b>',
        "b\nd",
    ),
    "nested selectors": (
        "<style>.menu i, p > b {display:none}</style>"
        "<u class=menu>a<s><i>x</i></s></u><i>b</i><p><b>y</b><u><b>c</b></u>",
        "ab\n\nc",
    ),
    "compound selectors": (
        '<style>.x.y, I[data-state="closed"], [cloak] {display:none}</style><b class=x>a</b>'
        '<b class="y x">x</b><i data-state=closed>y</i><i data-state=open>b</i><u cloak>z</u>',
        "ab",
    ),
    "specificity": (
        "<style>.open .x{display:inline} b.x{display:none}</style>"
        "<u class=open><b class=x>a</b></u><b class=x>x</b>",
        "a",
    ),
    "selectors of states and siblings": (
        "<style>b:hover, i + b, u:is(s, b, q), {display:none}</style><i>a</i><b>b</b>",
        "ab",
    ),
    "media": (
        "<style>@media print, screen{i{display:none}} u{display:none}"
        "@media screen and (max-width:9px){b{display:none}}</style><i>x</i><u>y</u><b>a</b>",
        "a",
    ),
    "formatting that ends in a block": (
        "<a hidden>x<div>y<p><i>z</a>a</p>b</div>c<b hidden><table><td>x</b>y</table></b>d",
        "a\n\nb\ncd",
    ),
    "unclosed controls": (
        "<button hidden>x<button>a</button><select><optgroup hidden><option>y<optgroup><option>b"
        "</select><select hidden><option>z<input value=c>",
        "a\nb\nc",
    ),
    "unclosed drawings": (
        "<svg hidden><foreignObject><p>x</p></foreignObject><svg><defs><p>a",
        "a",
    ),
    "character data": (
        "<![CDATA[x]]><svg><text><![CDATA[a>b &amp;]]></svg>",
        "a>b &amp;",
    ),
    "scripts that write scripts": (
        "<script><!-- w('<script></script>x') --></script>a<script><!-- y</script>b",
        "ab",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open>c</details>",
        "a\nc",
    ),
    "markup in attributes": (
        "<a title='x>y' href=a'b>c</a><svg><title/><text>d</svg><b",
        "cd",
    ),
}


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name):
    source, expected = LAYOUT_CASES[name]
    assert render(source)[1] == expected


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["<", "</"]),
            st.sampled_from(SOUP_TAGS),
            st.sampled_from([">", "/>", " colspan=2>", " rowspan=0>"]),
            st.booleans(),
        ),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(parts):
    source = "".join(
        "".join(tag) + f" w{n} " * has_word for n, (*tag, has_word) in enumerate(parts)
    )
    assert sorted(re.findall(r"w\d+", render(source)[1])) == sorted(
        re.findall(r"w\d+", source)
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b></p>", "<b><div></b>"]
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    _, text = render(f"{opening}w " * 20_000)
    assert text.count("w") == 20_000 and len(text) < 50 * 20_000


def test_many_descendant_selectors_match_at_any_depth():
    stylesheet = "".join(f".c{n} .d{n}{{display:none}}" for n in range(10_000))
    body = "".join(
        f"<b class=d{n}>w</b><div class=c{n}><b class=d{n}>x</b>" for n in range(10_000)
    )
    assert render(f"<style>{stylesheet}</style>{body}")[1].split() == ["w"] * 10_000


@pytest.mark.parametrize("broken", ["<a ", "<!--", "<a b='", "<![x", "<script>"])
def test_unterminated_markup_hides_remaining_content(broken):
    assert render("seen" + broken * 100_000)[1] == "seen"


def test_handles_edge_case_pages(spark):
    sources = [
        None,
        "",
        "<title> A &amp;\nB </title>",
        "plain",
        "plain",
        "&#" + "9" * 9000,
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, [(s,) for s in sources], "html string")
    )
    extracted_df = extract_text(pages_df)
    plain_row = None, "plain"
    expected = [
        (None, None),
        (None, ""),
        ("A & B", ""),
        plain_row,
        plain_row,
        (None, "�"),
    ]
    assert collect_rows(extracted_df, "title", "text") == expected
    assert_only_adds_columns(pages_df, extracted_df, "title", "text")
    assert extract_text(create_small_df(spark, [], "html string")).collect() == []


def test_extracts_exactly_the_visible_words_from_sample_pages(spark, corpus):
    extracted_df = queries.page_texts(spark, corpus)
    texts = dict(collect_rows(extracted_df, "page_id", "text"))
    for page in read_corpus_rows(corpus, "pages"):
        body = html.unescape(
            re.sub("<[^>]*>", " ", page["html"].partition("</head>")[2])
        )
        assert re.sub("(?m)^- ", "", texts[page["page_id"]]).split() == body.split()
    assert "Exchange" not in get_physical_plan(extracted_df)

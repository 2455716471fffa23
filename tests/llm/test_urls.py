from __future__ import annotations

import random
import re
from fnmatch import fnmatchcase

import pytest

from tallyhouse.frames import create_small_df
from tallyhouse.llm import queries, urls
from tests.llm.corpora import assert_only_adds_columns, with_conflicting_columns
from tests.support import assert_matches_sql, get_physical_plan, collect_rows

# Each case is a URL and its expected host, path, rule and verdict under queries.URL_RULES.
CASES = [
    (
        "https://A.Example.NET/en/X?q=1#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://example.net/en", "example.net", "/en", "net/", "block"),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?/en/", "example.net", "", None, "allow"),
    ("ftp://net/", "net", "/", "net/", "block"),
    ("http://example.network/", "example.network", "/", None, "allow"),
    ("http://a.test/example.com/de/", "a.test", "/example.com/de/", None, "allow"),
    (
        "http://É.example.com/de/a\nb",
        "É.example.com",
        "/de/a\nb",
        "example.com/de/",
        "block",
    ),
    ("x?u=://example.org/fr/://net/", "example.org", "/fr/://net/", "org/fr/", "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    (
        "http://example.net/" + "a/" * 50_000,
        "example.net",
        "/" + "a/" * 50_000,
        "net/",
        "block",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, page_urls):
    return create_small_df(spark, enumerate(page_urls), "page_id long, url string")


def make_rules_df(spark, rules):
    return create_small_df(spark, rules, urls.RULE_SCHEMA)


def test_parses_and_classifies_edge_case_and_duplicate_urls(spark):
    unique_df = make_pages_df(spark, [case[0] for case in CASES])
    pages_df = with_conflicting_columns(unique_df.union(unique_df))
    result_df = urls.apply_url_rules(pages_df, make_rules_df(spark, queries.URL_RULES))
    assert set(
        collect_rows(result_df, "url", "host", "path", "rule", "verdict")
    ) == set(CASES)
    assert_only_adds_columns(pages_df, result_df, "host", "path", "rule", "verdict")


@pytest.mark.parametrize("broadcast_below", ["10m", "-1"])
def test_indexed_rule_lookup_matches_brute_force(spark, set_conf, broadcast_below):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_below)
    rng = random.Random(3)

    def join_random(separator, parts, min_parts):
        return separator.join(rng.choices(parts.split(), k=rng.randint(min_parts, 3)))

    host_paths = [
        (join_random(".", "a ab b a-b", 1), "/" + join_random("/", "a ab B+", 0))
        for _ in range(400)
    ]
    rules = [
        (
            join_random(".", "a ab b a* *b", 1),
            "/" + join_random("/", "a ab B+ *b a*", 1),
            verdict,
        )
        for verdict in ["allow", "block"] * 40
    ] + [("", "/B", "block"), ("b.a", "", "allow")]

    def find_best_match(host, path):
        matches = [
            (-len(h + p), verdict == "allow", h + p, verdict)
            for h, p, verdict in rules
            if fnmatchcase(f".{host}", f"*.{h}" if h else "*")
            and fnmatchcase(path, f"{p}*")
        ]
        return min(matches)[2:] if matches else (None, "block")

    pages_df = make_pages_df(
        spark, [f"http://{host}{path}" for host, path in host_paths]
    )
    result_df = urls.apply_url_rules(
        pages_df, make_rules_df(spark, rules), default="block"
    ).orderBy("page_id")
    assert collect_rows(result_df, "rule", "verdict") == [
        find_best_match(*host_path) for host_path in host_paths
    ]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    counts = [("", 99), ("com", 90), ("ads", 5), ("img", 40), ("ban", 1)]
    rules = [
        ("ads.com", "/img/ban", "block"),
        ("ads*.com", "/", "block"),
        (None, "*x", "allow"),
    ]
    frequencies_df = create_small_df(spark, counts, "token string, n_urls long")
    index = dict(
        collect_rows(
            urls.index_rules(make_rules_df(spark, rules), frequencies_df),
            "rule",
            "token",
        )
    )
    assert index == {"ads.com/img/ban": "ads", "ads*.com/": "com", "*x": ""}


def test_block_wins_ties_and_invalid_verdict_raises(spark):
    pages_df = make_pages_df(spark, ["http://a.test/"])
    tied_rules_df = make_rules_df(
        spark, [("test", "/", "allow"), ("TEST", "/", "block")]
    )
    assert collect_rows(urls.apply_url_rules(pages_df, tied_rules_df), "verdict") == [
        ("block",)
    ]
    with pytest.raises(Exception, match="neither allow nor block"):
        urls.apply_url_rules(pages_df, make_rules_df(spark, [("test", "/", None)]))


def test_multiple_wildcards_do_not_hang_on_long_path(spark):
    pages_df = make_pages_df(
        spark, ["http://a.test/" + "a" * 50_000 + suffix for suffix in ("", "b")]
    )
    result_df = urls.apply_url_rules(
        pages_df, make_rules_df(spark, [("test", "/*a*a*a*b", "block")])
    )
    assert dict(collect_rows(result_df, "page_id", "verdict")) == {
        0: "allow",
        1: "block",
    }


def test_handles_empty_pages_or_rules(spark):
    rules_df = make_rules_df(spark, queries.URL_RULES)
    assert urls.apply_url_rules(make_pages_df(spark, []), rules_df).collect() == []
    result_df = urls.apply_url_rules(
        make_pages_df(spark, ["http://example.net/"]), make_rules_df(spark, [])
    )
    assert collect_rows(result_df, "rule", "verdict") == [(None, "allow")]


def test_url_section_is_first_path_directory(spark):
    pages_df = make_pages_df(
        spark, ["http://a.test/news/1/2", "http://a.test/1.html", None]
    )
    assert collect_rows(pages_df.select(urls.url_section("url"))) == [
        ("/news/",),
        ("",),
        ("",),
    ]


def test_sample_url_verdicts_match_sql_without_python_udfs(spark, corpus):
    result_df = queries.url_verdicts(spark, corpus)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|html", get_physical_plan(result_df)
    )
    assert_matches_sql(
        result_df.dtypes, collect_rows(result_df), corpus, queries.URL_VERDICTS_SQL
    )

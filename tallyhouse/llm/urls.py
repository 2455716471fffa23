"""Allowing and blocking URLs by pattern rules, in built-in expressions only.

Trying every rule on every URL would cost their product. Instead each rule is filed under one of
its literal tokens, the one that fewest URLs contain. A URL's own tokens then fetch the few rules
that could fit it, and only those run their regular expression.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import join_lookup
from tallyhouse.operators.joins import salt_counts_from_frequencies, salted_join
from tallyhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A run beside a wildcard may be only part of a URL's token, so it cannot stand for its rule.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Every URL has this token. It files the rules that have no other.
_UNIVERSAL_TOKEN = ""


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def url_section(url: Column | str) -> Column:
    """The first folder of the path, such as ``/news/``; empty if there is none."""
    return F.regexp_extract(url_path(url), "^/[^/]*/", 0)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
    id_column: str = "page_id",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the ``rule`` that decides it and the ``verdict``.

    ``rules`` has the columns of ``RULE_SCHEMA`` and any number of rows. A rule fits its host and
    all subdomains, or every host if it names none, where the path starts with the rule's. ``*``
    stands for any characters within the host or the path. The longest rule wins, then ``block``,
    then the first in code-point order. A URL that no rule fits gets ``default`` and a null rule.

    A URL that is null or has no ``://`` has an empty host and path. A rule whose verdict is
    neither ``allow`` nor ``block`` fails the job.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = url_host(url), url_path(url)
    address = F.concat(host, path)
    addresses = pages.select(F.col(id_column).alias("id"), address.alias("key"))
    tokens = addresses.withColumn("token", _explode_tokens(F.col("key"), _TOKEN))
    frequencies = materialize(tokens.groupBy("token").agg(F.count("*").alias("n_urls")))

    salts = salt_counts_from_frequencies(frequencies, ["token"], "n_urls")
    index = materialize(index_rules(rules, frequencies))
    candidates = salted_join(tokens, index, ["token"], "inner", ["id"], salts)
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict"
    )
    decided = (
        candidates.where(F.regexp_like("key", "regex"))
        .groupBy("key")
        .agg(F.min(precedence).alias("entry"))
    )

    def outcome(winner: Column) -> Column:
        return F.struct(
            host.alias("host"),
            path.alias("path"),
            winner["rule"].alias("rule"),
            F.coalesce(winner["verdict"], F.lit(default)).alias("verdict"),
        )

    return join_lookup(pages, address, decided, id_column, outcome)


def index_rules(rules: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each distinct rule with its ``regex`` and its rarest ``token``.

    ``frequencies`` gives the ``n_urls`` of each ``token``; one that it lacks is the rarest of all.
    """
    host = _ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    refusal = F.concat(
        F.lit("neither allow nor block is the verdict of rule "), host, path
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
    tokens = rules.select(
        F.concat(host, path).alias("rule"),
        verdict.otherwise(F.raise_error(refusal)).alias("verdict"),
        _build_rule_regex(host, path).alias("regex"),
        _explode_tokens(
            F.concat(host, F.lit(" "), path, F.lit("*")), _WHOLE_TOKEN
        ).alias("token"),
    )
    rarity = F.struct(F.coalesce("n_urls", F.lit(0)), -F.length("token"), "token")
    return (
        salted_join(tokens, frequencies, ["token"], "left", ["rule"])
        .groupBy("rule", "verdict", "regex")
        .agg(F.min(rarity)["token"].alias("token"))
    )


def _explode_tokens(text: Column, pattern: str) -> Column:
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))
    return F.explode(F.array_append(found, _UNIVERSAL_TOKEN))


def _build_rule_regex(host: Column, path: Column) -> Column:
    """A rule as a regular expression over a URL's host and path, written one after the other."""

    def translated(pattern: Column, wildcard: str) -> Column:
        escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return F.regexp_replace(escaped, r"\*+([^*]*)", wildcard)

    domain = F.concat(F.lit(r"(?:[^/]*\.)?"), translated(host, "[^/]*$1"))
    hosts = F.when(host == "", "[^/]*").otherwise(domain)
    # A path need not end with the rule's, so the first place where each part fits is never undone.
    return F.concat(
        F.lit(r"(?s)\A"), hosts, F.lit("(?![^/])"), translated(path, "(?>.*?$1)")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)

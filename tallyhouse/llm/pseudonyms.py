"""Format-preserving pseudonymization of personally identifiable information (PII).

Regular expressions find candidates, and format-specific rules, such as a check digit or calendar
check, validate them. Each match is then mapped to another valid value of its format by a keyed
permutation. Pseudonyms are therefore consistent across documents and collision-free, with no lookup
table or shuffle. Anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import unique_column_name
from tallyhouse.llm.batches import to_valid_utf8, map_values
from tallyhouse.llm.feistel import FormatPreservingCipher
from tallyhouse.llm.personal_formats import FORMATS

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
# Every supported format matches this prefilter, so non-matching texts never leave the JVM.
_PII_PREFILTER = re.compile("[0-9@_]|A[KS]IA")
_PATTERNS = [
    (re.compile(pattern, re.ASCII), kind, convert)
    for kind, convert, patterns in FORMATS
    for pattern in patterns
]


def pseudonymize(docs: DataFrame, key: str | bytes, text: str = "text") -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add their spans as a ``pii`` column.

    Supports payment cards (Luhn check), IBANs (mod 97), US social security numbers, phone numbers,
    IPv4 and IPv6 addresses, email addresses, credentials, and dates from 1900 to 2099, either
    numeric or in English, German, French or Spanish. Separators, surrounding text and candidates
    that fail validation are left unchanged.

    Each ``pii`` entry has a ``kind`` and zero-based ``start`` and ``end`` (exclusive) code point
    offsets into the output text. Null and empty texts are returned unchanged, with no entries.
    """
    temp_col = unique_column_name("rewritten", docs)
    rewritten_df = docs.withColumn(
        temp_col, _replace_pii(F.col(text), FormatPreservingCipher(key))
    )
    output_columns = {
        text: F.coalesce(F.col(temp_col)["text"], text),
        "pii": F.coalesce(F.col(temp_col)["spans"], F.array().cast(_SPANS_SCHEMA)),
    }
    return rewritten_df.withColumns(output_columns).drop(temp_col)


def depseudonymize(text: Column, key: str | bytes) -> Column:
    """Reverse ``pseudonymize`` using the same detection patterns.

    An abbreviated month name that was mapped to May is restored as the full name. A card number in
    a longer sequence of four-digit groups is restored incorrectly if its pseudonym happens to pass
    the Luhn check together with the preceding groups.
    """
    return F.coalesce(
        _replace_pii(text, FormatPreservingCipher(key, reverse=True))["text"], text
    )


def _replace_pii(text: Column, cipher: FormatPreservingCipher) -> Column:
    """Return a struct of the rewritten ``text`` and its ``spans``, or null if no PII is found."""
    candidate_text = to_valid_utf8(F.when(text.rlike(_PII_PREFILTER.pattern), text))
    return map_values(
        candidate_text, partial(rewrite, cipher), f"text string, spans {_SPANS_SCHEMA}"
    )


def rewrite(
    cipher: FormatPreservingCipher, text: str
) -> tuple[str, list[tuple[str, int, int]]] | None:
    """Return the text with PII replaced and the replacement spans, or None if no PII is found."""
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    line_start = 0
    for line in text.split("\n"):
        for start, end, kind, pseudonym in (
            _find_pii_spans(cipher, line) if _PII_PREFILTER.search(line) else ()
        ):
            parts += text[input_offset : line_start + start], pseudonym
            output_offset += len(parts[-2]) + len(pseudonym)
            spans.append((kind, output_offset - len(pseudonym), output_offset))
            input_offset = line_start + end
        line_start += len(line) + 1
    return ("".join(parts) + text[input_offset:], spans) if spans else None


def _find_pii_spans(
    cipher: FormatPreservingCipher, line: str
) -> list[tuple[int, int, str, str]]:
    """Return a line's PII spans in order. Each match is masked so that later patterns skip it.

    An invalid candidate may overlap a valid one, so the search resumes just after its start.
    """
    spans = []
    for pattern, kind, convert in _PATTERNS:
        masked_parts = []
        input_offset = 0
        search_offset = 0
        while match := pattern.search(line, search_offset):
            search_offset = match.start() + 1
            if (pseudonym := convert(cipher, match)) is not None:
                spans.append((*match.span(), kind, pseudonym))
                masked_parts += line[input_offset : match.start()], "\n" * len(match[0])
                input_offset = search_offset = match.end()
        line = "".join(masked_parts) + line[input_offset:]
    return sorted(spans)

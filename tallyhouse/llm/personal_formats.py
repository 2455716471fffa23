"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from tallyhouse.llm.feistel import FormatPreservingCipher


class PiiFormat(NamedTuple):
    """A PII format. ``convert`` maps a ``patterns`` match to its pseudonym, or None if invalid."""

    kind: str
    convert: Callable[[FormatPreservingCipher, re.Match], str | None]
    patterns: list[str]


# Month names for each language supported by date detection.
_ENGLISH_MONTHS = "January February March April May June July August September October November December"
_ENGLISH_MONTH_ABBREVIATIONS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
# Countries whose IBAN length is a multiple of four, keyed by length. The exact length is the only
# way to tell a following word from another group of the IBAN.
_EVENLY_GROUPED_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_SIGNIFICANT_HEX = re.compile("[1-9a-f][0-9a-f]*")
# Hex letters have their own alphabets, so that a hexadecimal secret remains hexadecimal.
_SECRET_ALPHABETS = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
)
# Longer values are permuted in chunks of this many symbols to keep the running time linear.
_PERMUTE_CHUNK_SIZE = 128


def _permute_characters(
    cipher: FormatPreservingCipher,
    text: str,
    tweak: str,
    alphabets: Sequence[str] = (digits,),
    accept: Callable[[str], bool] = lambda _: True,
) -> str:
    """Jointly permute the characters of ``text`` in ``alphabets``, each within its own alphabet."""
    alphabet_by_symbol = {
        symbol: alphabet for alphabet in alphabets for symbol in alphabet
    }
    symbols = [symbol for symbol in text if symbol in alphabet_by_symbol]
    permuted = []
    for start in range(0, len(symbols), _PERMUTE_CHUNK_SIZE):
        chunk = symbols[start : start + _PERMUTE_CHUNK_SIZE]
        permuted += cipher.permute(
            chunk,
            [*map(alphabet_by_symbol.get, chunk)],
            tweak,
            lambda c: accept("".join(c)),
        )
    replacements = iter(permuted)
    return "".join(
        next(replacements) if symbol in alphabet_by_symbol else symbol
        for symbol in text
    )


def _pseudonymize_card(cipher: FormatPreservingCipher, match: re.Match) -> str | None:
    """Pseudonymize a card number, keeping the first (network) digit and recomputing the Luhn digit.

    16-digit numbers may start with any digit. Other lengths must be in the major networks' ranges,
    which avoids most false positives on barcodes and timestamps.
    """

    def append_check_digit(payload: str) -> str:
        numbers = [int(symbol) for symbol in reversed(payload) if symbol in digits]
        doubled_sum = sum(sum(divmod(2 * number, 10)) for number in numbers[::2])
        return payload + str(-(doubled_sum + sum(numbers[1::2])) % 10)

    card = match[0]
    has_valid_prefix = card[0] in "23456" or sum(map(str.isdigit, card)) == 16
    if not has_valid_prefix or append_check_digit(card[:-1]) != card:
        return None
    return append_check_digit(
        card[0] + _permute_characters(cipher, card[1:-1], f"card {card[0]}")
    )


def _pseudonymize_iban(cipher: FormatPreservingCipher, match: re.Match) -> str | None:
    country, account = match[0][:2], match[0][4:]

    def build_iban(account: str) -> str:
        number = "".join(
            str(int(symbol, 36)) for symbol in account + country if symbol != " "
        )
        return f"{country}{98 - int(number) * 100 % 97:02d}{account}"

    if build_iban(account) != match[0]:
        return None
    return build_iban(
        _permute_characters(
            cipher, account, f"iban {country}", (digits, ascii_uppercase)
        )
    )


def _pseudonymize_ssn(cipher: FormatPreservingCipher, match: re.Match) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        return bool(re.match(r"(?!000|666|9)...(?!00)..(?!0000)", number))

    if not is_valid_ssn(match[0].replace("-", "")):
        return None
    return _permute_characters(cipher, match[0], "ssn", accept=is_valid_ssn)


def _pseudonymize_phone(cipher: FormatPreservingCipher, match: re.Match) -> str | None:
    """Pseudonymize a phone number, keeping the country code or its first two digits.

    A number without a country code is assumed to be North American. It must have a valid area
    code, and also a valid exchange if its only separators are spaces.
    """

    def check_nanp_codes(number: str) -> tuple[bool, bool]:
        return (
            (number[0] >= "2", number[3] >= "2")
            if len(number) == 10
            else (False, False)
        )

    country = match["country"] or ""
    number = re.sub("[^0-9]", "", match["number"])
    zone, (has_area, has_exchange) = re.sub(
        "[^0-9]", "", country
    ) or "1", check_nanp_codes(number)
    is_punctuated = match["number"].replace(" ", "") != number
    if not (country or has_area and (has_exchange or is_punctuated)):
        return None

    def has_same_format(candidate: str) -> bool:
        same_leading_zero = candidate.startswith("0") == number.startswith("0")
        return same_leading_zero and (
            zone != "1" or check_nanp_codes(candidate) == check_nanp_codes(number)
        )

    return country + _permute_characters(
        cipher, match["number"], f"phone {zone}", accept=has_same_format
    )


def _pseudonymize_ipv4(cipher: FormatPreservingCipher, match: re.Match) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    parts = match[0].split(".")
    octets = [int(octet) for octet in parts]
    if max(octets) > 255:
        return None
    permuted = cipher.permute(
        octets, [_OCTETS_BY_LENGTH[len(str(n))] for n in octets], "ip"
    )
    return ".".join(
        str(new).zfill(len(old)) for new, old in zip(permuted, parts, strict=True)
    )


def _pseudonymize_ipv6(cipher: FormatPreservingCipher, match: re.Match) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group and all leading zeros.

    This maps every abbreviated form of an address to the same pseudonym.
    """
    try:
        IPv6Address(match[0])
    except ValueError:
        return None
    address = match[0].lower()
    alphabets = {
        position: (
            "abcdef"
            if address[position].isalpha()
            else digits[position == group.start() :]
        )
        for group in _SIGNIFICANT_HEX.finditer(address, address.index(":"))
        for position in range(*group.span())
    }
    if not alphabets:
        return None
    permuted = cipher.permute(
        [address[i] for i in alphabets], [*alphabets.values()], "ipv6"
    )
    replacements = dict(zip(alphabets, permuted, strict=True))
    return _match_case(
        match[0], "".join(replacements.get(*entry) for entry in enumerate(address))
    )


def _pseudonymize_date(
    cipher: FormatPreservingCipher, match: re.Match, months: Sequence[str] = ()
) -> str | None:
    """Pseudonymize a date consistently across date formats.

    The pseudonym must fit every format the original does, so day and month keep their digit counts,
    and the day is ambiguous with a month (12 or less) exactly when the original is. The month is
    numeric unless ``months`` provides the month names.
    """

    def get_format_flags(ordinal: int) -> tuple[bool, ...]:
        day = date.fromordinal(ordinal)
        return day.day < 10, day.day <= 12, day.month < 10

    month_group, day_group = "month", "day"
    if match.groupdict().get("either_order") and int(match["month"]) > 12:
        month_group, day_group = day_group, month_group
    month = months.index(match[month_group]) + 1 if months else int(match[month_group])
    try:
        original = date(int(match["year"]), month, int(match[day_group])).toordinal()
    except ValueError:
        return None
    permuted = cipher.permute(
        [original],
        [_DATE_ORDINALS],
        "date",
        lambda c: get_format_flags(*c) == get_format_flags(original),
    )
    new_date = date.fromordinal(*permuted)
    text = match[0]
    date_parts = {
        "year": new_date.year,
        month_group: new_date.month,
        day_group: new_date.day,
    }
    replacements = {
        group: str(number).zfill(len(match[group]))
        for group, number in date_parts.items()
    }
    if months:
        replacements[month_group] = months[new_date.month - 1]
    if match.groupdict().get("ending"):
        replacements["ending"] = _ORDINAL_SUFFIXES.get(new_date.day, "th")
    for group in sorted(replacements, key=match.start, reverse=True):
        start, end = (position - match.start() for position in match.span(group))
        text = text[:start] + replacements[group] + text[end:]
    return text


def _pseudonymize_email(cipher: FormatPreservingCipher, match: re.Match) -> str:
    """Pseudonymize an email case-insensitively, mapping domains consistently and keeping the TLD."""
    mailbox, domain = (
        _permute_characters(
            cipher,
            match[part].lower(),
            part,
            (digits, ascii_lowercase, _ACCENTED_LETTERS),
        )
        for part in ("mailbox", "domain")
    )
    return _match_case(match[0], f"{mailbox}@{domain}{match['ending']}")


def _match_case(original: str, text: str) -> str:
    pairs = zip(original, text, strict=True)
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


def _pseudonymize_credential(cipher: FormatPreservingCipher, match: re.Match) -> str:
    secret = match[0].removeprefix(match["label"])
    return match["label"] + _permute_characters(
        cipher, secret, "credential", _SECRET_ALPHABETS
    )


def _with_boundaries(pattern: str) -> str:
    """Prevent matches inside a word or a longer dotted or dashed number. Allow a time suffix."""
    return rf"(?<![\w+])(?<!\d[.-])(?:{pattern})(?:(?=T\d)|(?!\w|[.-]\d))"


_LATIN_ALPHANUMERIC = "0-9A-Za-zÀ-ÖØ-öø-ÿ"
_YEAR = r"(?P<year>(?:19|20)\d\d)"
_ENGLISH_DATE_TEMPLATES = (
    "{day}{ending}(?: of)? {month}[.,]? {year}",
    r"{month}\.? {day}{ending},? {year}",
)


def _build_month_name_format(month_names: str, *templates: str) -> PiiFormat:
    months = month_names.split()
    parts = {
        "day": r"(?P<day>\d\d?)",
        "ending": "(?P<ending>st|nd|rd|th)?",
        "month": f"(?P<month>{'|'.join(months)})",
        "year": _YEAR,
    }
    patterns = [_with_boundaries(template.format_map(parts)) for template in templates]
    return PiiFormat("date", partial(_pseudonymize_date, months=months), patterns)


# When matches overlap, the format listed first takes precedence.
FORMATS = [
    PiiFormat(
        "credential",
        _pseudonymize_credential,
        [
            r"\b(?P<label>A[KS]IA)[0-9A-Z]{16}\b",
            r"\b(?P<label>gh[opsur]_)[0-9A-Za-z]{36}\b",
            r"(?P<label>(?i:password|passwd|secret|token|api[_-]?key)['\"]? *+[=:] *+['\"]?)"
            r"(?=[^\s'\"\d]{0,64}\d)[^\s'\"]{6,}['\"]?",
        ],
    ),
    PiiFormat(
        "email",
        _pseudonymize_email,
        [
            rf"(?<![{_LATIN_ALPHANUMERIC}_.%+-])(?P<mailbox>[{_LATIN_ALPHANUMERIC}_.%+-]++)@"
            rf"(?P<domain>(?:[{_LATIN_ALPHANUMERIC}-]++\.)+)(?P<ending>[A-Za-z]{{2,}})"
        ],
    ),
    PiiFormat(
        "iban",
        _pseudonymize_iban,
        [
            *(
                rf"\b(?:{countries})\d\d(?: [0-9A-Z]{{4}}){{{length // 4 - 1}}}\b"
                for length, countries in _EVENLY_GROUPED_IBANS.items()
            ),
            r"\b[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)\b",
        ],
    ),
    PiiFormat(
        "phone",
        _pseudonymize_phone,
        [
            _with_boundaries(
                r"(?P<country>\+1[ .-]?|1[.-])?"
                r"(?P<number>(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
            ),
            _with_boundaries(
                r"(?P<country>\+(?:[17]|[2-689]\d))(?P<number>(?:[ .()-]{0,2}\d){7,13})"
            ),
        ],
    ),
    PiiFormat(
        "card",
        _pseudonymize_card,
        [
            _with_boundaries(r"\d{13,19}|\d{4}([ -])\d{6}\1\d{4,5}"),
            # Exclude sequences of four years, since one in ten would pass the Luhn check.
            _with_boundaries(
                r"(?!(?:(?:19|20)\d\d\b.?){4})\d{4}([ -])\d{4}\1\d{4}\1\d{4}"
            ),
        ],
    ),
    PiiFormat("ssn", _pseudonymize_ssn, [_with_boundaries(r"\d{3}-\d\d-\d{4}")]),
    PiiFormat(
        "ip",
        _pseudonymize_ipv4,
        [r"(?<!\w)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"],
    ),
    PiiFormat(
        "ip",
        _pseudonymize_ipv6,
        [r"(?i)\b(?:[23][\da-f]{3}|fe80)(?:::?[\da-f]{1,4}\b){1,7}(?:::)?"],
    ),
    PiiFormat(
        "date",
        _pseudonymize_date,
        [
            _with_boundaries(rf"{_YEAR}([-/])(?P<month>\d\d?)\2(?P<day>\d\d?)"),
            # Require a two-digit month and day to avoid matching version numbers.
            _with_boundaries(rf"{_YEAR}\.(?P<month>\d\d)\.(?P<day>\d\d)"),
            _with_boundaries(
                rf"(?P<month>\d\d?)(?P<either_order>[-/])(?P<day>\d\d?)\2{_YEAR}"
            ),
            _with_boundaries(rf"(?P<day>\d\d?)\.(?P<month>\d\d?)\.{_YEAR}"),
        ],
    ),
    _build_month_name_format(_ENGLISH_MONTHS, *_ENGLISH_DATE_TEMPLATES),
    _build_month_name_format(
        _ENGLISH_MONTH_ABBREVIATIONS, *_ENGLISH_DATE_TEMPLATES, "{day}-{month}-{year}"
    ),
    _build_month_name_format(_GERMAN_MONTHS, r"{day}\. {month} {year}"),
    _build_month_name_format(_FRENCH_MONTHS, "{day} {month} {year}"),
    _build_month_name_format(_SPANISH_MONTHS, "{day} de {month} del? {year}"),
]

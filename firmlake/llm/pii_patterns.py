"""Regex patterns for standard PII formats, and validation rules for each PII kind."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple
from unicodedata import normalize

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGITS = re.compile(r"[0-9]+")
_OBFUSCATED_EMAIL = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?\w.*(?:\.|[\[(]dot[\])]) ?\w", re.IGNORECASE
)
_GROUPED_PHONE = re.compile(
    r"(?:\+?[0-9]{1,4}[ .-]?)?(?:\([0-9]{1,4}\) ?)?[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}"
)


class Span(NamedTuple):
    """A PII span covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``PII_KINDS`` order."""
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Runs in linear time."""
    spans = list(_find_email_spans(text))
    if any(digit in text for digit in digits):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if _is_valid_number(kind, match[0])
            ]
    return sort_spans(spans)


def is_plausible_pii(kind: str, value: str) -> bool:
    """Return whether ``value`` could be PII of the given kind, allowing for obfuscated and localised formats."""
    value = normalize("NFKC", value)
    if kind == "email":
        return len(value) <= 320 and bool(_OBFUSCATED_EMAIL.search(value))
    if kind == "phone" and (
        not _GROUPED_PHONE.fullmatch(value) or _NUMERIC_PATTERNS["ip"].fullmatch(value)
    ):
        return False
    return _is_valid_number(kind, value) and not re.search(
        "[A-Za-z]", value.replace("dot", "")
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each ``@domain`` and scan backwards for the local part, which avoids testing every word."""
    min_start = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < match.start():
            yield Span("email", start, match.end())
        min_start = match.end() if start < match.start() else match.start()


def _is_valid_number(kind: str, value: str) -> bool:
    digit_groups = _DIGITS.findall(value)
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
        )
    number = "".join(digit_groups)
    return (
        9 <= len(number) <= 15
        if kind == "phone"
        else 12 <= len(number) <= 19 and _passes_luhn(number)
    )


def _passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )

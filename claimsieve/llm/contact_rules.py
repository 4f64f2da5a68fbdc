"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. Every search runs in linear time on any text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]{6,}")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A labeled text range with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def well_shaped(text: str) -> list[Span]:
    """Return all spans that match the format of one of the ``PII_KINDS``."""
    numeric_spans = [
        Span(kind, *match.span())
        for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text)
        for kind, pattern in _NUMBER_PATTERNS.items()
        for match in pattern.finditer(text, *numeric_run.span())
        if _is_in_range(kind, match[0])
    ]
    return [*_find_emails(text), *numeric_spans]


def find_rule_spans(text: str) -> list[Span]:
    """Return the ``well_shaped`` spans, excluding card numbers that fail the Luhn check."""
    spans = well_shaped(text)
    return [
        span
        for span in spans
        if span.kind != "card" or _passes_luhn_check(text[span.start : span.end])
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from ``@``; trying each word as a local part is quadratic."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def _is_in_range(kind: str, matched_text: str) -> bool:
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in matched_text.split(".")
        )
    min_digits, max_digits = (12, 19) if kind == "card" else (9, 15)
    return min_digits <= sum(map(str.isdigit, matched_text)) <= max_digits


def _passes_luhn_check(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0

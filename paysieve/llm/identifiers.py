"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped,
and its substrings are not retried. Every search runs in time linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class IdentifierSpan(NamedTuple):
    """An identifier's kind and location. Offsets are measured in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[IdentifierSpan]:
    """Return all identifier spans, sorted by start and then `IDENTIFIER_KINDS` order. Different kinds may overlap."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            IdentifierSpan(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def canonical_form(text: str, span: IdentifierSpan) -> str:
    """Normalize an identifier so that differently formatted occurrences compare equal."""
    written = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(written) if span.kind in ('card', 'phone') else written.lower()}"


def _find_emails(text: str) -> Iterator[IdentifierSpan]:
    """Find emails by scanning backwards from each domain, which avoids testing every word as a local part."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield IdentifierSpan("email", start, domain.end())
            min_start = domain.end()


def _extract_digits(written: str) -> str:
    return _NOT_DIGITS.sub("", written)


def _is_ip(written: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in written.split(".")
    )


def _is_card(written: str) -> bool:
    digits = _extract_digits(written)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(written: str) -> bool:
    return 9 <= len(_extract_digits(written)) <= 15

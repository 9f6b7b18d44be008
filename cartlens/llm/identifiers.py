"""Detect direct identifiers (PII): email and IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without retrying a shorter one. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Cheap prefilter: every identifier either contains an @ or matches this pattern.
NUMBER_PREFILTER_PATTERN = r"[0-9][\x20().0-9-]{6}"

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[\x20-][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    # Scan backwards from each @ to avoid trying every character as a match start.
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP_PATTERN.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield match.span()


_FINDERS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
IDENTIFIER_KINDS = tuple(_FINDERS)


def find_identifiers(text: str) -> list[Span]:
    """Return the identifier spans in a text, ordered by ``IDENTIFIER_KINDS`` and then by start."""
    return [
        Span(kind, *span) for kind, finder in _FINDERS.items() for span in finder(text)
    ]


def normalise_identifier(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` form of an identifier."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"

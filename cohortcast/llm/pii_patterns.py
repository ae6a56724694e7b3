"""Detect structured PII with regular expressions and validation checks. Every search runs in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points, labelled with its kind of PII."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, grouped by kind.

    IP address octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn check, and
    international phone numbers must have 9 to 15 digits. An invalid match is discarded without trying its substrings.
    """
    return [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_valid_card_number(_digits(match[0]))
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(_digits(match[0])) <= 15
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain, then scan back for the local part. A forward search would be quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            yield Span("email", start, cursor := domain.end())


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


def _is_valid_card_number(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0

"""Rule-based PII detection using regex patterns and validation checks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# This order breaks ties between spans with the same start offset.
PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = rb"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_LOCAL_PART + rb"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchor to the start of a run of local-part characters to avoid quadratic search time on long runs.
_EMAIL_AT_START_OF_RUN = re.compile(rb"(?<!" + _LOCAL_PART + rb")" + _EMAIL.pattern)
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATORS = b" ()+-."


class Span(NamedTuple):
    """A PII span from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _find_emails(text: bytes) -> Iterator[re.Match]:
    match = b"@" in text and _EMAIL_AT_START_OF_RUN.search(text)
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_START_OF_RUN.search(
            text, match.end()
        )


def _is_ip(candidate: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in candidate.split(b".")]
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(candidate: bytes) -> bool:
    digits = candidate.translate(None, _SEPARATORS)
    weighted = (
        (digit - ord("0")) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(candidate: bytes) -> bool:
    return 9 <= len(candidate.translate(None, _SEPARATORS)) <= 15


def find_pattern_spans(text: bytes) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Offsets are in bytes.

    IP octets must be at most 255, card numbers must have 12 to 19 digits and pass the Luhn check,
    and phone numbers must have 9 to 15 digits. Substrings of a rejected match are not retried.
    """
    matches_by_kind = (
        _find_emails(text),
        (match for match in _IP.finditer(text) if _is_ip(match[0])),
        (match for match in _CARD.finditer(text) if _is_card(match[0])),
        (match for match in _PHONE.finditer(text) if _is_phone(match[0])),
    )
    return [
        Span(kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind, strict=True)
        for match in matches
    ]

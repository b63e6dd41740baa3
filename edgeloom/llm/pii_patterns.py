"""Rule-based PII detection. A regex match that passes its validator is treated as certain."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``checked`` marks a validated pattern match."""

    kind: str
    start: int
    end: int
    checked: bool


def extract_digits(text: str) -> str:
    """Return the ASCII digits of a text."""
    return regex.sub(r"[^0-9]+", "", text)


def is_address(text: str) -> bool:
    """Return whether every dot-separated octet is at most 255."""
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    values = [int(digit) << index % 2 for index, digit in enumerate(reversed(digits))]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def is_phone(text: str) -> bool:
    """Return whether the text has 10 to 15 digits."""
    return 10 <= len(extract_digits(text)) <= 15


# Pattern and validator for each PII kind. (*SKIP) does not change the matches: it only stops the
# search from restarting inside a run that just failed, which takes quadratic time on long runs.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", is_address),
    "card": (r"[0-9](?:[ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", is_phone),
}


def find_validated_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and return those that pass validation."""
    return [
        Span(kind, *match.span(), checked=True)
        for kind, (pattern, validator) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in regex.finditer(pattern, text)
        if validator(match[0])
    ]

"""Regex-based detection of PII that can be identified by its format alone."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of text. Offsets are in code points, end exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


# Per kind: trigger characters (a match needs at least one), a regex capturing group 1, and a validator. A
# second regex alternative consumes runs that cannot start a match, keeping the search linear in text length.
_PATTERNS = {
    "email": (
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+",
        bool,
    ),
    "ip": ("0123456789", r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+", _is_ip_address),
    "card": ("0123456789", r"([0-9](?:[\x20-]?[0-9])++)", _is_card),
    "phone": ("+", r"(\+[0-9][\x20().0-9-]+[0-9])", _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (trigger_chars, pattern, is_valid) in _PATTERNS.items()
        if any(char in text for char in trigger_chars)
        for match in re.finditer(pattern, text)
        if match[1] and is_valid(match[1])
    ]

"""Regex patterns for personal data (PII) that can be recognised by format alone."""

from typing import NamedTuple

import regex

# The lookbehinds do not affect the matches. They stop the search from restarting at every character of a long run.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

_DIGIT_OR_AT_SIGN = regex.compile("[0-9@]")


class Span(NamedTuple):
    """A labelled range of text, given as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each of ``PATTERNS``, sorted by start, then pattern order.

    IP address octets must be at most 255, a card number must have 14 to 19 digits and pass the Luhn check, and a phone
    number must have 10 to 15 digits. A match that fails validation is dropped, and its substrings are not retried.
    """
    if not _DIGIT_OR_AT_SIGN.search(text):
        return []
    spans = (
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    )
    return sorted(spans, key=lambda span: span.start)


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            octet.lstrip("0")[:4].zfill(4) <= "0255" for octet in value.split(".")
        )
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "card":
        checksum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15

"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Mention(NamedTuple):
    """A detected identifier with its span in code points (end exclusive) and normalised value."""

    kind: str
    start: int
    end: int
    value: str


def _normalise_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(match: str) -> str | None:
    digits = "".join(filter(str.isdigit, match))
    return digits if 12 <= len(digits) <= 19 and _passes_luhn(digits) else None


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def _normalise_phone_number(match: str) -> str | None:
    digits = "".join(filter(str.isdigit, match))
    return digits if 9 <= len(digits) <= 15 else None


# Maps each kind to its pattern and a normaliser that returns None for invalid matches. (*SKIP) does
# not affect results: it avoids retrying at every character of a long run of letters or digits.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], str | None]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        str.lower,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _normalise_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _normalise_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalise_phone_number),
}
KINDS = tuple(_DETECTORS)

_PREFILTER_PATTERN = regex.compile("[0-9@]")


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches that pass validation, for each kind in turn."""
    if _PREFILTER_PATTERN.search(text):
        for kind, (pattern, normalise) in _DETECTORS.items():
            for match in pattern.finditer(text):
                if value := normalise(match[0]):
                    yield Mention(kind, *match.span(), value)

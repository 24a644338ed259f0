"""Rule-based PII detection, using a regex and a validator for each format."""

import ipaddress
import re
from collections.abc import Callable, Iterator

PII_KINDS = ("email", "ip", "card", "phone")

# (start, end, kind). Offsets are in code points, and the end is exclusive.
Span = tuple[int, int, str]


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in a string."""
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


class _PiiPattern:
    """A regex made of ``first`` followed by ``rest``, whose matches are filtered by ``validator``."""

    def __init__(self, first: str, rest: str, validator: Callable[[str], bool]):
        self._here = re.compile(first + rest)
        # If a match fails at the start of a run of ``first`` characters, it also fails inside the run.
        # The negative lookbehind skips those positions, which keeps the search linear.
        self._later = (
            re.compile(f"(?<!{first}){first}{rest}")
            if rest.startswith("+")
            else self._here
        )
        self._valid = validator

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        pos = 0
        while match := self._here.match(text, pos) or self._later.search(text, pos):
            pos = match.end()
            if self._valid(match[0]):
                yield match.span()


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


_PII_PATTERNS = {
    "email": _PiiPattern(
        "[A-Za-z0-9._%+-]", r"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool
    ),
    "ip": _PiiPattern(
        "[0-9]",
        r"+(?:\.[0-9]+){3}",
        lambda value: all(map(_is_octet, value.split("."))),
    ),
    "card": _PiiPattern(
        "[0-9]",
        "(?:[ -]?[0-9])+",
        lambda value: is_plausible("card", value)
        and passes_luhn(extract_digits(value)),
    ),
    "phone": _PiiPattern(
        r"\+", "[0-9][ ().0-9-]+[0-9]", lambda value: is_plausible("phone", value)
    ),
}

# Every pattern requires one of these characters, so texts without any can be skipped.
PII_PREFILTER_PATTERN = "[0-9@]"

_EMAIL_LIKE_PATTERN = re.compile(
    r"\w(@| ?[(\[]at[)\]] ?)[\w-]+(\.| ?[(\[]dot[)\]] ?)\w", re.IGNORECASE
)


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation. Spans of different kinds may overlap."""
    kinds = PII_KINDS if "@" in text else PII_KINDS[1:]
    return sort_spans(
        [
            (start, end, kind)
            for kind in kinds
            for start, end in _PII_PATTERNS[kind].find(text)
        ]
    )


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``PII_KINDS`` order."""
    return sorted(
        spans, key=lambda span: (span[0], (*PII_KINDS, span[2]).index(span[2]), span[1])
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value meets the requirements common to all formats of its kind. Unknown kinds always pass."""
    if kind == "email":
        return bool(_EMAIL_LIKE_PATTERN.search(value))
    if kind == "card":
        return 12 <= len(extract_digits(value)) <= 19
    if kind == "phone":
        return 9 <= len(extract_digits(value)) <= 15
    if kind == "ip":
        try:
            return not ipaddress.ip_address(value).is_unspecified
        except ValueError:
            return False
    return True

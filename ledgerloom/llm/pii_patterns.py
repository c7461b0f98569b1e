"""Regex patterns for PII in standard formats, and validators for each kind.

Matches of each kind are leftmost and non-overlapping, and a match that fails validation is dropped
without a retry. The patterns never rescan a run of characters, so matching takes linear time.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

from ledgerloom.llm.tagger import Span
from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT_SIGN_PATTERN = re.compile(r"(?i)@|[ \[({]at[ \])}]")
_DOT_PATTERN = re.compile(r"(?i)\.[\])}]?\w|[ \[({]dot[ \])}]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid matches of all kinds, sorted by start offset and then in `KINDS` order."""
    candidates = (
        Span(kind, *m.span())
        for kind in _NUMERIC_PATTERNS
        for m in _NUMERIC_PATTERNS[kind].finditer(text)
    )
    valid = [
        span
        for span in candidates
        if is_plausible(span.kind, text[span.start : span.end])
    ]
    return sorted([*_find_emails(text), *valid], key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain, then extending left to include the mailbox."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def is_plausible(kind: str, value: str) -> bool:
    """Return whether `value`, in any format, is plausible for `kind`. Unknown kinds always pass."""
    if kind == "email":
        at_match = _AT_SIGN_PATTERN.search(value, 1)
        return bool(at_match and _DOT_PATTERN.search(value, at_match.end()))
    if kind == "ip":
        return _is_ipv6(value) if ":" in value else _is_ipv4(value)
    digits = "".join(filter(str.isdecimal, value))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the last digit is a valid check digit."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True

"""Regex matchers for structured PII that run in time linear in the text length."""

import re
import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

from roadpulse.llm.spans import Span, find_matching_texts

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP_PATTERN = r"[0-9]+(?:\.[0-9]+){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9]){13,}"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"


def match_patterns(texts: pa.Array) -> dict[int, list[Span]]:
    """Return each PII kind's leftmost non-overlapping matches that pass validation, keyed by row."""
    spans_by_row = defaultdict(list)
    for kind, (pattern, matcher) in _MATCHERS.items():
        for row, text in find_matching_texts(texts, pattern):
            spans_by_row[row] += [
                Span(kind, start, end) for start, end in matcher(text)
            ]
    return spans_by_row


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan back for the local part; a forward scan is quadratic on long words."""
    search_start = 0
    for domain in re.finditer(_DOMAIN_PATTERN, text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start() + 1


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(f"(?<![0-9]){_IP_PATTERN}", text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(_CARD_PATTERN, text):
        digits = _extract_digits(match[0])
        if len(digits) <= 19 and passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        m.span()
        for m in re.finditer(_PHONE_PATTERN, text)
        if 10 <= len(_extract_digits(m[0])) <= 15
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


_MATCHERS = {
    "email": (_DOMAIN_PATTERN, _find_emails),
    "ip": (_IP_PATTERN, _find_ip_addresses),
    "card": (_CARD_PATTERN, _find_card_numbers),
    "phone": (_PHONE_PATTERN, _find_phone_numbers),
}
PATTERN_KINDS = tuple(_MATCHERS)

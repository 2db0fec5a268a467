"""Detect personal identifiers (PII) in known formats, and other candidate identifiers, in linear time."""

import re
import string
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_BYTES = (string.ascii_letters + string.digits + "._%+-").encode()
_AT_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# Matches a word containing a digit or an at sign, plus any digit groups that follow.
_CODE = re.compile(
    rb"(?<![\w@.+/\x80-\xff-])[A-Za-z_.+/-]*+[0-9@][\w@.+/-]*+(?:(?<=[0-9])\)? \(?[0-9][\w.-]*+)*+"
)
_MIN_CODE_BYTES = 6
_NON_DIGIT_BYTES = bytes(byte for byte in range(256) if byte not in b"0123456789")


def find_known_identifiers(text: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, kind) for each identifier, using byte offsets.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded entirely.
    """
    yield from ((start, end, "email") for start, end in _find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_candidate_identifiers(
    text: bytes, known_spans: list[tuple[int, int, str]]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each code-like string outside `known_spans`."""
    masked_text = bytearray(text)
    for start, end, _ in known_spans:
        masked_text[start:end] = bytes(end - start)
    for match in _CODE.finditer(masked_text):
        if (length := len(match[0].rstrip(b".+/-"))) >= _MIN_CODE_BYTES:
            yield match.start(), match.start() + length


def may_contain_identifiers(text: bytes) -> bool:
    """Prefilter cheaply: return False only if the text has neither known nor candidate identifiers."""
    return any(byte in text for byte in b"@0123456789")


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and scanning backwards for its local part.

    A regex starting with the local part would rescan a long word from every position.
    """
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_BYTES)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all((len(octet), octet) <= (3, b"255") for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = match.translate(None, _NON_DIGIT_BYTES).decode()
    if not 12 <= len(digits) <= 19:
        return False
    luhn_terms = (
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(luhn_terms) % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(match.translate(None, _NON_DIGIT_BYTES)) <= 15

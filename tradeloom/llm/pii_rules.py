"""Fixed patterns of personal data: e-mail addresses, IPv4 addresses, card and phone numbers.

A span is (start, end) in characters, the end exclusive.  Matches are leftmost and do not overlap within a kind.
"""

from __future__ import annotations

import re

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A digit run is only tried from its start: if that fails, its later digits fail as well.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses with a dotted domain; each ``@`` takes the longest local part before it."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, last := domain.end()))
        at = text.find("@", max(at + 1, last))
    return found


def ip_addresses(text: str) -> list[tuple[int, int]]:
    """Four dotted numbers of at most 255 each."""
    return [m.span() for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups())]


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def cards(text: str) -> list[tuple[int, int]]:
    """14 to 19 digits, single spaces or hyphens between them, with a right check digit."""
    spans = []
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0]) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(m.span())
    return spans


def phones(text: str) -> list[tuple[int, int]]:
    """International numbers of 10 to 15 digits with a leading plus."""
    return [m.span() for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]


#: The kinds in the order in which spans of one start are listed.
RULES = {"email": emails, "ip": ip_addresses, "card": cards, "phone": phones}


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """All spans of the fixed patterns as (start, kind, end), by start and then kind as listed."""
    order = list(RULES)
    found = [(start, kind, end) for kind, rule in RULES.items() for start, end in rule(text)]
    return sorted(found, key=lambda span: (span[0], order.index(span[1])))

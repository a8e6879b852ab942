"""Rule-based PII detection. Each rule runs in time linear in the text length."""

import re
from collections.abc import Iterator

RULE_KINDS = ("email", "ip", "card", "phone")

# A text that does not match this pattern cannot match any of the four rules.
PREFILTER_PATTERN = r"@|[0-9]"

_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", " ().+-")


def find_rule_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the leftmost, non-overlapping matches of each kind.

    A match that fails validation is discarded entirely: IP octets must be at most 255, a card
    number needs 14 to 19 digits that pass the Luhn check, and a phone number needs 10 to 15 digits.
    """
    yield from _find_emails(text)
    for match in _IP_PATTERN.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 14 <= len(
            digits := match[0].translate(_STRIP_SEPARATORS)
        ) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 10 <= len(match[0].translate(_STRIP_SEPARATORS)) <= 15:
            yield "phone", *match.span()


def passes_luhn(digits: str) -> bool:
    """Return whether a number has a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each email domain, then scan backwards from the '@' for the local part."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        local_part = _LOCAL_PART_PATTERN.match(
            text[search_start : domain.start()][::-1]
        )
        if local_part:
            yield "email", domain.start() - local_part.end(), domain.end()
        search_start = domain.end() if local_part else domain.start()

"""Regex-based detection of PII in standard formats."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.span_tagger import Span

# Regex for each PII kind. Declaration order breaks ties between kinds.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

# If no match starts at the beginning of one of these runs, none starts inside it. Skipping the
# whole run keeps matching linear-time on very long words and numbers.
_SKIP_PATTERNS = {"email": r"|[A-Za-z0-9._%+-]+", "ip": r"|[0-9]+"}
_COMPILED_PATTERNS = {
    kind: re.compile(f"({pattern}){_SKIP_PATTERNS.get(kind, '')}")
    for kind, pattern in PATTERNS.items()
}


def find_pattern_spans(texts: pa.Array, *, checksums: bool = True) -> list[list[Span]]:
    """Return each text's leftmost non-overlapping matches of each kind that pass validation.

    IP octets must be at most 255, and phone numbers must have 9 to 15 digits. Card numbers must
    have 12 to 19 digits and, if ``checksums`` is set, pass the Luhn check. Substrings of an invalid
    match are not retried. Spans are sorted by start, and spans of different kinds may overlap.
    """
    spans_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(PATTERNS.values()))
    ):
        text = texts[row].as_py()
        spans = (
            Span(kind, *match.span())
            for kind, pattern in _COMPILED_PATTERNS.items()
            for match in pattern.finditer(text)
            if match[1] and _is_valid_match(kind, match[1], checksums)
        )
        spans_by_row[row] = sorted(spans, key=lambda span: span.start)
    return spans_by_row


def _is_valid_match(kind: str, match: str, checksums: bool) -> bool:
    if kind == "ip":
        return all(
            re.fullmatch(r"0*(1?\d?\d|2[0-4]\d|25[0-5])", octet)
            for octet in match.split(".")
        )
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "card":
        return 12 <= len(digits) <= 19 and not (checksums and _luhn_sum(digits) % 10)
    return kind == "email" or 9 <= len(digits) <= 15


def _luhn_sum(digits: list[int]) -> int:
    return sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )

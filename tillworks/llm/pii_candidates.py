"""Strict pattern matching, candidate generation and feature extraction for PII detection.

All patterns run in time linear in the text, and none matches across a line break.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    chars = regex.sub("[^0-9A-Z]", "", iban)
    return int("0" + "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return "".join(_DIGIT_RUN.findall(value))


def _is_ip_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return 12 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


_DIGIT_RUN = regex.compile("[0-9]+")
# Prefilter: a line without any of these characters has no useful match for the patterns below.
_TRIGGER = regex.compile(r"[0-9@=:(\[{]")

# Formats flagged as PII regardless of context, each with a validator that a match must pass. The
# lookbehinds only stop the search from restarting inside a run that has already failed.
_STRICT_FORMATS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

# High-recall candidate patterns. They produce many false positives, and their spans may overlap.
_AT = r"(?: ?@ ?| ?[(\[{](?i:at)[)\]}] ?| at (?=[\w-]{1,63} dot ))"
_DOT = r"(?:\.| ?[(\[{](?i:dot)[)\]}] ?| dot )"
_DOMAIN = rf"[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,8}}"
_AREA_CODE = r"(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in [
        ("email", rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}{_DOMAIN}"),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        ("card", r"\b[0-9]{12,19}\b"),
        (
            "card",
            r"\b[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\b",
        ),
        ("phone", rf"(?<![\w+]){_AREA_CODE}[0-9]{{3}}[ .-][0-9]{{4}}\b"),
        (
            "phone",
            r"(?<![\w+])\+?(?:\([0-9]{1,5}\) ?)?[0-9]{1,12}(?:[ ./-][0-9]{1,8}){0,5}\b",
        ),
        ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        ("national_id", r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z_+/-]{0,64}[0-9])[A-Za-z0-9_+/-]{16,512}+(?!\w)",
        ),
        ("secret", r"\w[\"']? ?[=:] ?[\"']?\K[^\s\"']{5,511}[^\s\"'.,;]"),
    ]
]
_MIN_CANDIDATE_LENGTH = 6

# Context keywords that indicate a value's type when they appear just before it.
_CONTEXT_PATTERNS = [
    regex.compile(rf"(?i)(?<![a-z])(?:{keywords})")
    for keywords in [
        "phone|tel\\b|call|mobile|cell|fax",
        "card|visa|amex",
        "ssn|social security|tax id",
        "pass|pwd|secret|token|key|bearer",
        "order|invoice|isbn|ref\\b|serial|track|part|total|price|version|date|time",
        "commit|sha|md5|checksum|hash|file|url|http|uuid|mac\\b",
    ]
]
_CONTEXT_CHARS = 24
_DATE = regex.compile(r"(?:19|20)\d\d([./-])\d\d?\1|\d\d?([./-])\d\d?\2(?:19|20)")
_ASSIGNMENT = regex.compile(r"[=:] ?[\"']?$")
_NUMBER_BEFORE = regex.compile(r"[0-9][ .,/-]$")
_NUMBER_AFTER = regex.compile(r"[ .,/-][0-9]")


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that may contain PII."""
    offset = 0
    for line in text.split("\n"):
        if _TRIGGER.search(line) or " dot " in line:
            yield offset, line
        offset += len(line) + 1


def find_strict_spans(line: str) -> list[Span]:
    """Find each strict format's leftmost non-overlapping matches and return the valid ones."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_FORMATS.items()
        for match in pattern.finditer(line)
        if is_valid(match[0])
    ]


def find_candidate_spans(line: str) -> list[Span]:
    """Return the sorted, distinct candidate pattern matches that meet the minimum length."""
    spans = {
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    }
    return sorted(
        span for span in spans if span.end - span.start >= _MIN_CANDIDATE_LENGTH
    )


def extract_features(line: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and context."""
    value = line[span.start : span.end]
    left_context = line[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    digit_run_lengths = [len(run) for run in _DIGIT_RUN.findall(value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        len(value),
        sum(digit_run_lengths),
        sum(digit_run_lengths) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        min(digit_run_lengths),
        max(digit_run_lengths),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", ":", "::", "/", "(", "_", "@", "dot")
        ),
        value.startswith("+"),
        value.lstrip("(").startswith("0"),
        value[-1].isalpha(),
        _is_card(value),
        span.kind == "iban" and iban_remainder(value) == 1,
        bool(_DATE.match(value)),
        *(bool(pattern.search(left_context)) for pattern in _CONTEXT_PATTERNS),
        bool(_ASSIGNMENT.search(left_context)),
        bool(_NUMBER_BEFORE.search(left_context)),
        bool(_NUMBER_AFTER.match(line, span.end)),
    ]

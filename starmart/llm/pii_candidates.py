"""Candidate span generation and feature extraction for PII detection."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip(value: str) -> bool:
    if ":" not in value:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    try:
        IPv6Address(value)
    except AddressValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# Base rules: a match that passes validation is PII regardless of context. A match starting inside a run
# of its leading characters would also match from the start of that run, so the lookbehinds do not change
# the results; they keep the search linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
NUMBER_RULES = {
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

# Candidate patterns: high-recall regexes tried at the start of every word, so matches may overlap.
AT_SIGN_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| ?@ ?| (?i:at) (?=[\w-]+ (?i:dot) ))"
DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) |\.)"
FORMATS = (
    (
        "email",
        rf"(?<![.%+-])\w[\w.%+-]{{0,63}}{AT_SIGN_PATTERN}[\w-]{{1,63}}(?:{DOT}[\w-]{{1,63}}){{1,4}}",
    ),
    ("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    ("ip", r"(?<!:)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
    (
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}",
    ),
    (
        "phone",
        r"(?:\+?[0-9]{1,3}[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}",
    ),
    ("phone", r"(?:\+[0-9]{1,3}|0[0-9]{1,4}|\(0[0-9]{1,4}\))(?:[ ./-][0-9]{2,8}){1,4}"),
    (
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
    ),
    ("ssn", r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[0-9]{9}"),
    (
        "secret",
        r"(?<![+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{20,}",
    ),
)
CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?=({pattern})(?!\w))")) for kind, pattern in FORMATS
]
# A line must contain one of these markers for any base rule or candidate pattern to match.
PREFILTER_MARKERS = (*"0123456789@[({", " dot ", " DOT ", " Dot ")

VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": re.compile(r"[^\W\d_]{2,}$").search,
    "ip": _is_ip,
    "card": lambda value: passes_luhn(extract_digits(value)),
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    "iban": lambda value: iban_remainder(value) == 1,
    "ssn": lambda value: re.match(
        r"(?!000|666|9)...(?!00)..(?!0000)", extract_digits(value)
    ),
    "secret": re.compile(r"AKIA|gh[pos]_|sk[-_]|xox[abp]-").match,
}
# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "secret": ("token", "key", "secret", "password", "apikey", "bearer", "auth"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "ticket",
        "part",
        "sku",
        "serial",
        "isbn",
        "ref",
        "tracking",
        "item",
        "id",
    ),
    *(
        "version",
        "build",
        "commit",
        "sha",
        "checksum",
        "hash",
        "total",
        "price",
        "date",
        "time",
        "page",
    ),
)
CONTEXT_CHARS = 40
CURRENCY_BEFORE = re.compile(r"(?<!\S)[$€£] ?$")
UNIT_AFTER = re.compile(r" ?(?:[$€£%](?![$%])|(?:EUR|USD|kg|km|ms|MB)\b)")
DATE = re.compile(
    r"(?:19|20)\d\d[./-][01]\d[./-][0-3]\d|[0-3]\d[./-][0-3]\d[./-](?:19|20)\d\d"
)


def find_base_spans(line: str) -> Iterator[Span]:
    """Yield each base rule's leftmost non-overlapping matches that pass validation."""
    position = 0 if "@" in line else len(line)
    while match := EMAIL.match(line, position) or NEXT_EMAIL.search(line, position):
        yield Span("email", *match.span())
        position = match.end()
    for kind, (pattern, is_valid) in NUMBER_RULES.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid(match[0])
        )


def find_candidate_spans(line: str) -> list[Span]:
    matches = (
        (kind, match)
        for kind, pattern in CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    )
    return list(dict.fromkeys(Span(kind, *match.span(1)) for kind, match in matches))


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that could contain PII. Spans never cross a line break."""
    markers = [marker for marker in PREFILTER_MARKERS if marker in text]
    offset = 0
    for line in text.split("\n") if markers else ():
        if any(marker in line for marker in markers):
            yield offset, line
        offset += len(line) + 1


def span_features(line: str, span: Span) -> list[float]:
    before = line[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = line[span.end : span.end + CONTEXT_CHARS]
    value = line[span.start : span.end]
    return [
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        *(kind == other for other in KINDS),
        bool(VALIDATORS[kind](value)),
        bool(DATE.search(value)),
        len(value),
        sum(digit_run_lengths),
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        value[0] == "0",
        value != value.lower(),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *map(value.count, " -./:(+@"),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    reversed_tokens = re.findall(r"[^\W\d_]+|\d+", before.lower())[::-1]

    def get_keyword_distance(keywords: tuple[str, ...]) -> int:
        return next(
            (
                distance
                for distance, token in enumerate(reversed_tokens[:4])
                if token in keywords
            ),
            4,
        )

    return [
        get_keyword_distance(CONTEXT_KEYWORDS[kind]),
        get_keyword_distance(NON_PII_KEYWORDS),
        bool(re.search(r"[=:] ?[\"']?$", before)),
        bool(re.search(r"\w[.,:/-]$|[+(]$", before)),
        bool(re.match(r"[.,:/-]\w", after)),
        bool(re.search(r"\+\d+[ .-]$", before)),
        bool(CURRENCY_BEFORE.search(before) or UNIT_AFTER.match(after)),
        len(match[1]) if (match := re.search(r"(\d+)\)? $", before)) else 0,
        len(match[1]) if (match := re.match(r" (\d+)", after)) else 0,
    ]

"""Synthetic training lines with PII and hard negatives, for teams without their own labelled data.

Every value is generated at random from a template, not taken from a real person. In a template, ``#`` is a
digit, ``N`` a digit from 2 to 9, ``x`` a hexadecimal digit, ``U`` an uppercase letter or digit, ``?`` a
letter or digit and ``w`` a word.
"""

import random
import string
from collections.abc import Iterator

from starmart.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    NON_PII_KEYWORDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

Example = tuple[str, list[Span]]

ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "x": "0123456789abcdef",
    "U": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
}
# Formats that are recognizable as PII without context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "w.w@w.org",
        "wé@w.fr",
        "w [at] w [dot] com",
        "w(at)w.de",
        "w at w dot org",
        "w## @ w.w.net",
    ),
    "ip": (
        "1##.1##.N#.N",
        "N#.N.1##.N#",
        "2001:xxx:xxxx::xxxx:xxx",
        "2xxx:xxxx:xxx:xxxx:x:xxxx:xxxx:xxxx",
    ),
    "card": (
        "N" + "#" * 15,
        "4" + "#" * 12,
        "N### #### #### ####",
        "N###.####.####.####",
    ),
    "phone": (
        *("(N##) N##-####", "N##-N##-####", "N##.N##.####", "1-N##-N##-####"),
        *("+1 (###) N##-####", "+1 N## N## ####", "+N# N# #### ####"),
        *("0N ## ## ## ##", "0N# #### ####", "(0N#) #######", "0N##/#######"),
    ),
    "iban": (
        "DE00##################",
        "FR00 #### #### #### #### #### ###",
        "ES00 #### #### #### #### ####",
    ),
    "ssn": ("1##-N#-N###", "4##-#N-##N#", "5##-N#-###N"),
    "secret": ("AKIA#" + "U" * 15, "ghp_#" + "?" * 35, "sk-#" + "?" * 40),
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "phone": ("N##N######", "N## N## ####"),
    "ssn": ("1##N#N###", "4## N# N###"),
    "secret": ("x" * 32, "x" * 40, "x" * 64, "U" * 40, "?" * 23 + "#", "?" * 43 + "#"),
}
# Hard negatives: dates, times, amounts, versions, ISBNs, identifiers, table rows, etc.
NON_PII_FORMATS = (
    *(
        "20##-0N-1#",
        "0N.0N.20##",
        "0N/1#/19##",
        "0N-1#-20## 1#",
        "1#:N#:0#",
        "0N.##",
        "0N ##",
    ),
    *(
        "N ### ### ###",
        "N.###.###.N##",
        "N##.N##.N##.N##",
        "+N.##",
        "+N# ###",
        "0.########",
        "N# @ #.##",
    ),
    *("#.##.#.###.#", "w@#.#.##", "978-#-###-#####-#", "978##########"),
    *(
        "1#########",
        "1############",
        "#####-####",
        "###-###-####-###",
        "AB##############",
    ),
    *("xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx", "xx:xx:xx:xx:xx:xx"),
    *("w-w-w-20##-w-w", "w_w_w_##_w_w", "w/w/20##/w/w", "wwww###"),
    *("19## 19## 20## 20##", "### ### #### ### ## ####", "0# 0# ## ## ## ## 0# ##"),
)
KEYWORD_SEPARATORS = (" ", ": ", " is ", " number ", "=", ' = "', " me at ")
VALUE_SUFFIXES = ("", "", "", ".", ",", '"', ")", "!!", "%%%", "$$$")


def synthetic_examples(count: int = 6_000, seed: int = 0) -> Iterator[Example]:
    """Yield lines of filler words with up to four values each, along with the spans of the PII values."""
    rng = random.Random(seed)
    for _ in range(count):
        line, spans = _generate_filler(rng), []
        is_list = rng.random() < 0.3
        for _ in range(4 if is_list else rng.randint(1, 2)):
            kind, keyword, value = (
                _generate_pii_value(rng)
                if rng.random() < 0.5
                else _generate_non_pii_value(rng)
            )
            if keyword:
                line += rng.choice(
                    (keyword, keyword.capitalize(), keyword.upper())
                ) + rng.choice(KEYWORD_SEPARATORS)
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(value)))
            line += (
                f"{value} "
                if is_list
                else f"{value}{rng.choice(VALUE_SUFFIXES)} {_generate_filler(rng)}"
            )
        yield line, spans


def _generate_pii_value(rng: random.Random) -> tuple[str, str, str]:
    kind = rng.choice(KINDS)
    keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    if kind in AMBIGUOUS_FORMATS and rng.random() < 0.4:
        return kind, keyword, _fill_template(rng, AMBIGUOUS_FORMATS[kind])
    value = _fill_template(rng, UNAMBIGUOUS_FORMATS[kind])
    if kind == "card":
        value = _with_check_digit(value, valid=True)
    if kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return kind, rng.choice((keyword, "")), value


def _generate_non_pii_value(rng: random.Random) -> tuple[None, str, str]:
    keyword = rng.choice(NON_PII_KEYWORDS)
    sample = rng.random()
    if sample < 0.1:
        return (
            None,
            keyword,
            _fill_template(rng, ("N##-N##-####", *UNAMBIGUOUS_FORMATS["ssn"])),
        )
    if sample < 0.2:
        value = _with_check_digit(
            _fill_template(rng, UNAMBIGUOUS_FORMATS["card"]), valid=False
        )
    elif sample < 0.45:
        value = _fill_template(rng, rng.choice(list(AMBIGUOUS_FORMATS.values())))
    else:
        value = _fill_template(rng, NON_PII_FORMATS)
    return None, rng.choice((keyword, "")), value


def _with_check_digit(number: str, valid: bool) -> str:
    candidates = (number[:-1] + digit for digit in string.digits)
    return next(
        candidate
        for candidate in candidates
        if passes_luhn(extract_digits(candidate)) == valid
    )


def _fill_template(rng: random.Random, templates: tuple[str, ...]) -> str:
    template = rng.choice(templates)
    return "".join(
        _word(rng) if char == "w" else rng.choice(ALPHABETS.get(char, char))
        for char in template
    )


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _generate_filler(rng: random.Random) -> str:
    return "".join(f"{_word(rng)} " for _ in range(rng.choice((0, 1, 3, 5, 8))))

"""Synthetic labelled texts for training the span model when no annotated corpus is available."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from castmill.llm.pii_candidates import PII_KEYWORDS, NON_PII_KEYWORDS, KEY_PREFIXES
from castmill.operators.frames import create_literal_df

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)

# Character set for each format wildcard. A card's ? and an IBAN's ?? are check digits.
_WILDCARDS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

# Formats labelled as PII unless preceded by a non-PII keyword.
_DISTINCTIVE_FORMATS = {
    "email": [
        "~~~~~ [at] ~~~~ [dot] com",
        "~~~.~~~~#(at)~~~~~.org",
        "~~~~~~~ {AT} ~~~.~~~~.net",
    ],
    "ip": ["1##.##.1##.#", "##.#.##.1##", "2%%%:%%%::%%%%:%%", "2%%%" + ":%%%%" * 7],
    "card": [
        "4##############?",
        "5### #### #### ###?",
        "4###.####.####.###?",
        "37## ###### ####?",
    ],
    "phone": [
        *("+1 (###) ###-####", "+## ## #### ####"),
        *("(###) ###-####", "###-###-####", "###.###.####"),
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE??" + "#" * 18,
        "FR??" + " ####" * 5 + " ###",
        "GB?? WEST #### #### #### ##",
    ],
    "secret": [
        prefix + ("^" * 16 if prefix.isupper() else "*" * 30 + "#")
        for prefix in KEY_PREFIXES
    ],
}

# Formats labelled as PII only when preceded by a keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "card": [
        "#" * 15 + "!",
        "#### #### #### ###!",
        "####-####-####-###!",
        "#" * 12 + "!",
    ],
    "phone": ["#" * 10, "### ### ####", "0### #######", "0##/#### ####"],
    "national_id": ["#" * 9, "### ## ####"],
    "birth_date": ["19##-0#-1#", "1#/0#/19##", "2#.#.200#"],
    "secret": [
        *("%" * 39 + "#", "%" * 31 + "#", "%" * 17 + "#"),
        *("~~~~~~~##", "*" * 23 + "#", "^" * 39 + "#"),
    ],
}

# Hard negatives: formats that resemble PII but are never labelled as PII.
_NON_PII_FORMATS = [
    *(
        "#.#.##.#.##",
        "3##.##.4##.#",
        "#.#.#.9##",
        "1#:3#:4#",
        "%%:%%:%%:%%:%%:%%",
        "0.##########",
    ),
    *("978-#-###-#####-#", "##-###-###-####-##", "XX00" + "#" * 16, "~~~~~.##@~~~~#"),
]


def generate_synthetic_texts(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate short texts of random words and values, labelled with their PII ``spans``."""
    rng = random.Random(seed)
    return create_literal_df(
        spark,
        (_generate_labelled_text(rng) for _ in range(count)),
        LABELLED_TEXT_SCHEMA,
    )


def _generate_labelled_text(rng: random.Random) -> dict:
    text, spans = "", []
    for fragment, kind in _generate_fragments(rng):
        if kind:
            spans.append(
                {"start": len(text), "end": len(text) + len(fragment), "kind": kind}
            )
        text += fragment
    return {"text": text, "spans": spans}


def _generate_fragments(rng: random.Random) -> Iterator[tuple[str, str | None]]:
    """Yield the fragments of one text, each with its PII kind or None."""
    for _ in range(rng.randrange(3)):
        yield _fill_format("~" * rng.randint(2, 8), rng) + " ", None
    for _ in range(rng.choice([1, 1, 2])):
        formats = rng.choice([_DISTINCTIVE_FORMATS, _AMBIGUOUS_FORMATS])
        kind = rng.choice(list(formats))
        keywords = rng.choice(
            [PII_KEYWORDS[kind], PII_KEYWORDS[kind], NON_PII_KEYWORDS, (), ()]
        )
        is_pii = keywords == PII_KEYWORDS[kind] or (
            formats is _DISTINCTIVE_FORMATS and not keywords
        )
        template = rng.choice(formats[kind])
        if keywords != PII_KEYWORDS[kind] and rng.random() < 0.25:
            template = rng.choice(_NON_PII_FORMATS)
            is_pii = False
        if keywords:
            yield rng.choice(keywords) + rng.choice(
                [" ", ": ", "=", ' = "', " is ", " no. "]
            ), None
        yield _fill_format(template, rng), kind if is_pii else None
        yield rng.choice([" ", " ", ". ", ", ", "\n", '" ']), None


def _fill_format(template: str, rng: random.Random) -> str:
    """Generate a random value from a template. A trailing ! becomes an invalid Luhn check digit."""
    value = "".join(rng.choice(_WILDCARDS.get(char, char)) for char in template)
    if "??" in value:
        rotated = (value[4:] + value[:2] + "00").replace(" ", "")
        number = int("".join(str(int(char, 36)) for char in rotated))
        return value.replace("??", f"{98 - number % 97:02}")
    if value[-1] in "?!":
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        check_digit_offset = rng.randint(1, 9) if value[-1] == "!" else 0
        return value[:-1] + str((check_digit_offset - luhn_sum) % 10)
    return value

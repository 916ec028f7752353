"""Candidate span generation and format and context feature extraction for PII detection.

Every pattern runs in linear time and without recursion on any input: quantifiers are possessive or
bounded, and a match is attempted only at the start of a run of matching characters.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from castmill.functions.logic import let
from castmill.llm.spans import cut, running_sum

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date", "secret")

# Strict patterns. A match that passes `_is_well_formed` is treated as PII regardless of context.
_BASE_PATTERNS = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Loose patterns. These overlap and produce many false positives.
_LOOSE_PATTERNS = {
    "email": (
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[({]at[\])}] ?[a-z0-9-]++"
        r"(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
    ),
    "ip": (
        r"(?<!\d)\d{1,3}(?:\.\d{1,3}){3}(?!\d)"
        r"|(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)"
    ),
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": (
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)\d{3,4}[ .-]?\d{4}(?!\w)"
    ),
    "national_id": r"(?<!\w)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\w)",
    "iban": (
        r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d{4}){2,6}(?: \d{1,3})?)(?!\w)"
    ),
    "birth_date": r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+\d|[A-Z]{20})[\w-]{8,}+",
}

# Every strict or loose match contains this pattern, so texts without it can be skipped.
_PREFILTER_PATTERN = r"[0-9@:\[({]|[A-Z]{20}"

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "client", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "credit"),
    "phone": ("phone", "telephone", "tel", "mobile", "cell", "call", "fax"),
    "national_id": ("ssn", "social security", "tax id", "passport"),
    "iban": ("iban", "account", "bank"),
    "birth_date": ("born", "birth", "birthday", "dob"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
}
NON_PII_KEYWORDS = (
    *("order", "invoice", "serial", "isbn", "tracking", "ticket", "part", "model"),
    *("version", "build", "commit", "checksum", "sha", "published", "updated"),
)

# Access key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "AIza")

_CONTEXT_CHARS = 32
_OCTET_PATTERN = r"0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})"


def may_have_spans(text: Column) -> Column:
    """Return false only if neither `find_base_spans` nor `find_candidate_spans` can match."""
    return text.rlike(_PREFILTER_PATTERN)


def find_base_spans(text: Column) -> Column:
    """Return the ``start``, ``end`` and ``kind`` of each well-formed strict match.

    Spans are ordered by kind, then by start.
    """
    valid_matches = F.filter(_find_matches(text, _BASE_PATTERNS), _is_well_formed)
    return F.transform(valid_matches, lambda span: span.dropFields("value"))


def find_candidate_spans(text: Column) -> Column:
    """Return the ``start``, ``end``, ``kind`` and ``features`` of each loose pattern match."""

    def featurize(spans: Column) -> Column:
        def get_context_spans(span: Column) -> Column:
            before = _make_span(
                F.greatest(span.start - _CONTEXT_CHARS, F.lit(0)), span.start
            )
            return F.array(before, _make_span(span.end, span.end + 2))

        def add_features(contexts: Column) -> Column:
            return F.transform(
                spans,
                lambda span, i: span.withField(
                    "features",
                    _extract_features(
                        span, F.lower(contexts[2 * i]), contexts[2 * i + 1]
                    ),
                ).dropFields("value"),
            )

        contexts = cut(text, F.flatten(F.transform(spans, get_context_spans)))
        return F.when(F.size(spans) > 0, let(contexts, add_features)).otherwise(
            F.array()
        )

    return let(_find_matches(text, _LOOSE_PATTERNS), featurize)


def _make_span(start: Column, end: Column, *extra_fields: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), *extra_fields)


def _find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return each pattern's leftmost non-overlapping matches as spans with their ``value``."""

    def locate_matches(kind: str, values: Column) -> Column:
        gaps = F.slice(F.split(text, patterns[kind]), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values,
            running_sum(offset_deltas),
            lambda value, end: _make_span(
                end - F.length(value),
                end,
                F.lit(kind).alias("kind"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    def find_spans_for_kind(kind: str) -> Column:
        values = F.regexp_extract_all(text, F.lit(patterns[kind]), 0)
        return let(values, lambda matches: locate_matches(kind, matches))

    return F.concat(*map(find_spans_for_kind, patterns))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _passes_luhn(digits: Column) -> Column:
    doubled_digit_sums = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.split(F.reverse(digits), "").cast("array<int>"),
        lambda digit, i: F.when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return remainder == 1


def _is_well_formed(span: Column) -> Column:
    """Check that a match has valid ranges, length and check digits for its kind."""
    kind = span.kind
    value = span.value
    digits = _extract_digits(span.value)
    return (
        F.when(
            kind == "ip",
            value.rlike(
                rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$|::|(?::\w+){{7}}"
            ),
        )
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "iban", _passes_mod_97(value))
        .when(kind == "secret", value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)}).{{16}}"))
        .otherwise(kind == "email")
    )


def _extract_features(span: Column, before: Column, after: Column) -> Column:
    """Return a candidate's format and context features as an array of small integers."""

    def count_chars(characters: str) -> Column:
        return F.length(span.value) - F.length(F.translate(span.value, characters, ""))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\W++[a-z]++){{0,2}}\W*+$"
        )

    has_pii_keyword = F.lit(False)
    for kind, keywords in PII_KEYWORDS.items():
        has_pii_keyword = F.when(span.kind == kind, is_preceded_by(keywords)).otherwise(
            has_pii_keyword
        )
    format_features = [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span),
        F.length(span.value),
        *map(
            count_chars,
            (string.digits, string.ascii_lowercase, string.ascii_uppercase, *"-. /(+"),
        ),
    ]
    context_features = [
        has_pii_keyword,
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"\d[.,:/-]$") | after.rlike(r"^(?:[.,/-]\d|@)"),
        before.rlike(r"\d $"),
        after.rlike(r"^ \d"),
    ]
    return F.array(
        *(
            F.least(value.cast("int"), F.lit(63))
            for value in format_features + context_features
        )
    )

"""String cleaning and comparison expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from castmill.model import Categories

# An episode code such as S17E09; the first number is the season.
_EPISODE_CODE_PATTERN = r"^[Ss]([0-9]{1,4})[Ee][0-9]{1,4}\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV does not distinguish between them."""
    return F.nullif(text, F.lit(""))


def with_default(text: Column, default: str | None) -> Column:
    """Replace nulls with the default, leaving empty strings unchanged."""
    return text if default is None else F.coalesce(text, F.lit(default))


def clean_text(text: Column, default: str | None = None) -> Column:
    """Replace nulls with the default, then trim spaces, so blank strings become empty."""
    return F.trim(with_default(text, default))


def is_one_of(text: Column, values: Iterable[str]) -> Column:
    """Check whether a string equals any of the ASCII values, ignoring ASCII case. Propagates null."""
    is_ascii = F.octet_length(text) == F.length(text)
    return is_ascii & F.lower(text).isin([value.lower() for value in values])


def normalize_category(
    text: Column, categories: Categories, default: str | None = None
) -> Column:
    """Map an untrimmed string to its canonical category, or to the default if none matches."""
    matches = (
        F.when(is_one_of(text, aliases), category) for category, aliases in categories
    )
    return F.coalesce(*matches, F.lit(default))


def exceeds_length(text: Column, max_length: int) -> Column:
    """Check whether a string overflows ``VARCHAR(max_length)``, which trims excess trailing spaces."""
    return F.length(F.rtrim(text)) > max_length


def name_key(name: Column) -> Column:
    """Normalize ASCII case and whitespace to build a key for matching duplicate names."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\n\r\xa0]+", " "))


def season_number(episode_code: Column) -> Column:
    """Extract the season number from a code such as ``S17E09``; null for any other format."""
    return empty_to_null(F.regexp_extract(episode_code, _EPISODE_CODE_PATTERN, 1)).cast(
        "int"
    )

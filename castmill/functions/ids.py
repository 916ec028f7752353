"""Parse IDs from strings and URLs, and encode and decode ID lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, with optional surrounding ASCII whitespace.
_INTEGER_PATTERN = r"^\s*+[+-]?[0-9]++\s*+\z"

# In https://host/api/character/7 the ID is the sixth slash-delimited segment.
_ID_SEGMENT_INDEX = 6

_LIST_SYNTAX = "[]'"


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null if it is invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def link_piece(url: Column) -> Column:
    """Return the ID segment of a URL, or null if the URL has too few segments."""
    return F.get(F.split(url, "/", _ID_SEGMENT_INDEX + 1), _ID_SEGMENT_INDEX - 1)


def extract_link_id(url: Column) -> Column:
    """Return the integer ID in a URL, or null if there is none."""
    return parse_integer(link_piece(url))


def extract_id_segments(urls: Column) -> Column:
    """Extract the ID segment of each URL, preserving order and duplicates."""
    return F.transform(urls, link_piece)


def has_missing_segments(pieces: Column) -> Column:
    """Check whether `extract_id_segments` received a null array, or a null or too-short URL."""
    return pieces.isNull() | F.exists(pieces, F.isnull)


def linked_ids(urls: Column) -> Column:
    """Extract the distinct IDs from an array of URLs, skipping URLs without a valid ID."""
    return F.array_distinct(
        F.array_compact(F.transform(extract_id_segments(urls), parse_integer))
    )


def encode_id_list(pieces: Column) -> Column:
    """Serialize an array of non-null strings as ``['1', '2']``, or ``[]`` if it is empty."""
    quoted = F.concat(F.lit("['"), F.array_join(pieces, "', '"), F.lit("']"))
    return F.when(F.array_size(pieces) == 0, "[]").otherwise(quoted)


def strip_list_syntax(text: Column) -> Column:
    """Remove every square bracket and single quote."""
    for char in _LIST_SYNTAX:
        text = F.replace(text, F.lit(char))
    return text


def decode_id_list(text: Column) -> Column:
    """Split a serialized list into untrimmed elements. Empty text gives ``[]``; null stays null."""
    is_empty = text.rlike(rf"^[{re.escape(_LIST_SYNTAX)}]*+\z")
    return F.when(is_empty, F.array()).otherwise(F.split(strip_list_syntax(text), ","))

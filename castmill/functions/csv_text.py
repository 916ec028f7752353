"""Parse CSV text with comma delimiters, quotes escaped by doubling, and literal backslashes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# These options let any string round-trip through Spark's CSV writer and parser. A fixed lineSep
# preserves line breaks inside values, and setting charToEscapeQuoteEscaping preserves U+0000.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# At about 20,000 fields, Spark's parser fails the whole job rather than just the record.
_MAX_FIELDS = 1_000


def starts_with_header(body: Column, columns: Sequence[str]) -> Column:
    """Check whether the first line is a header with exactly these columns, in order."""
    return body.rlike(rf"\A{re.escape(','.join(columns))}(?:[\r\n]|\z)")


def split_records(body: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0)


def parse_record(record: Column, schema: str) -> Column:
    """Parse a CSV record into a struct, setting ``malformed`` if the field count is wrong.

    An empty field is prepended so the parser does not treat a leading U+FEFF as a byte order mark.
    A record with more than ``_MAX_FIELDS`` fields is blanked first, so it parses as having too few.
    """
    exceeds_max_fields = (F.octet_length(record) >= _MAX_FIELDS) & record.rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{_MAX_FIELDS}}}+"
    )
    return F.from_csv(
        F.concat(F.lit(","), F.when(exceeds_max_fields, "").otherwise(record)),
        F.lit(f"margin string, {schema}, malformed string"),
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": "malformed"},
    )

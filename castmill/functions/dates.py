"""Date and timestamp expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Air dates are formatted like "March 4, 2011". The calendar has no year 0.
_LONG_DATE_FORMAT = "MMMM d, yyyy"
_LONG_DATE_PATTERN = r"^ *[A-Za-z]+ +[0-9]{1,2}, +(?!0000)[0-9]{4} *\z"


def parse_long_date(text: Column) -> Column:
    """Parse a date like ``March 4, 2011``, ignoring case and extra spaces; null if invalid."""
    normalized = F.regexp_replace(F.trim(text), "  +", " ")
    return F.when(
        text.rlike(_LONG_DATE_PATTERN), F.try_to_date(normalized, _LONG_DATE_FORMAT)
    )


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, regardless of the session time zone."""
    parts = (F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))
    return F.make_timestamp_ntz(*parts)

"""Column expressions for arrays of text spans, all subquadratic in the number of spans."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from castmill.functions.logic import let


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (sum or maximum) over an array of non-negative integers.

    Each step combines the array with a shifted copy of itself, doubling the shift every time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        zeros = F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int"))
        shifted = F.slice(F.concat(zeros, acc), 1, F.size(acc))
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def running_sum(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return prefix_scan(numbers, lambda current, previous: current + previous)


def cut(text: Column, spans: Column) -> Column:
    """Extract each span's substring by zero-based code point ``start`` and exclusive ``end``.

    UTF-32 is fixed-width, so a span can be located without scanning from the start of the text.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = utf32.substr(4 * span.start + 1, 4 * (span.end - span.start))
        # The decoder strips one leading BOM, so prepend one to preserve a BOM in the text itself.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )

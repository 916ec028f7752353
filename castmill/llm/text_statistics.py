"""Per-text counts of words, symbols and repetitions."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from castmill.llm.words import (
    NOT_SPACE,
    Spans,
    TextBuffer,
    byte_class,
    salt_hashes,
    iter_text_slices,
    window_hashes,
)

_UTF8_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))
_NOT_NEWLINE = ~byte_class(b"\n")

_CHARACTER_COUNTS = {
    "word_chars": NOT_SPACE & ~_UTF8_CONTINUATION,
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_punctuation": byte_class(string.punctuation.encode()),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
}

COUNT_FIELDS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)


def text_statistics(text: Column, ngram_size: int = 8) -> Column:
    """Return a struct of `COUNT_FIELDS`, all 0 for a null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Only
    non-blank lines are counted; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an n-gram of ``ngram_size`` words that occurs more
    than once in the text, and ``n_echoes`` counts words equal to the previous word.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_FIELDS))
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                words = texts.runs(NOT_SPACE)
                counts = [
                    np.diff(words.bounds),
                    *map(texts.tally, _CHARACTER_COUNTS.values()),
                    *_count_lines(texts, words),
                    *_count_repetitions(texts, words, ngram_size),
                ]
                yield pa.StructArray.from_arrays(counts, list(COUNT_FIELDS))

    return compute_statistics(text)


def _count_lines(texts: TextBuffer, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = texts.runs(_NOT_NEWLINE)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    text_ids = lines.owners()[has_word]
    _, first_indices = np.unique(
        salt_hashes(texts.hashes(lines)[has_word], text_ids), return_index=True
    )
    line_counts = np.bincount(text_ids, minlength=len(texts.offsets) - 1)
    return line_counts, line_counts - np.bincount(
        text_ids[first_indices], minlength=len(line_counts)
    )


def _count_repetitions(
    texts: TextBuffer, words: Spans, ngram_size: int
) -> list[np.ndarray]:
    """Count each text's words in repeated n-grams and its consecutive duplicate words."""
    text_ids = words.owners()
    word_hashes = texts.hashes(words)
    ngram_hashes = window_hashes(word_hashes, ngram_size)
    starts = np.flatnonzero(text_ids[: len(ngram_hashes)] == text_ids[ngram_size - 1 :])
    keys = salt_hashes(ngram_hashes[starts], text_ids[starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(text_ids), bool)
    for shift in range(ngram_size):
        covered[repeated_starts + shift] = True
    adjacent_repeats = np.flatnonzero(np.diff(salt_hashes(word_hashes, text_ids)) == 0)
    return [
        np.bincount(text_ids[selector], minlength=len(texts.offsets) - 1)
        for selector in (covered, adjacent_repeats)
    ]

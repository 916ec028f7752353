"""Language identification using rank-order character n-gram profiles.

A profile lists the most frequent n-grams of a text or language. Each text is assigned the language
whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle, "N-gram-based
text categorization", 1994).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castmill.llm.words import iter_text_slices

UNDETERMINED = "und"

# An n-gram packs up to three 21-bit code points into an integer. A space marks a word boundary.
_POINT_BITS, _EDGE = 21, ord(" ")

# Chunk size in characters. Long texts are counted in chunks to bound memory usage.
_STRETCH = 1 << 18


class LanguageProfiles(NamedTuple):
    """Sorted n-grams and their rank in each language profile (-1 if absent from the profile)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: Column, text_size: int = 300) -> Column:
        """Return a struct with the closest language, ``lang_pred``, and a ``score`` from 0 to 1.

        Compares the ``text_size`` most frequent n-grams of the full text. The score is
        1 - distance / maximum possible distance, and ties are broken by language name. Returns
        ``und`` with score 0 if the text is null or contains no letters, or if no language profiles
        were fitted.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            letter_table = _build_letter_table()
            result_type = pa.struct(
                [("lang_pred", pa.string()), ("score", pa.float64())]
            )
            for batch in batches:
                ngram_counts = (
                    _count_ngrams(value.as_py() or "", letter_table) for value in batch
                )
                yield pa.array(
                    [self._nearest(*counts, text_size) for counts in ngram_counts],
                    result_type,
                )

        return predict_language(F.make_valid_utf8(text))

    def _nearest(
        self, ngrams: np.ndarray, counts: np.ndarray, text_size: int
    ) -> tuple[str, float]:
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:text_size]]
        indices = np.searchsorted(self.grams, profile) % len(self.grams)
        ranks = self.ranks[:, indices]
        displacement = np.minimum(np.abs(ranks - np.arange(len(profile))), self.size)
        in_profile = (ranks >= 0) & (self.grams[indices] == profile)
        distances = np.where(in_profile, displacement, self.size).sum(axis=1)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )


def fit_profiles(
    documents: DataFrame, size: int = 1000, most_languages: int = 1000
) -> LanguageProfiles:
    """Fit a profile of the ``size`` most frequent n-grams per ``lang``, using each full ``text``.

    N-grams consist of one to three lowercase letters or word boundaries. Shorter n-grams rank first
    on ties. Rows with no language or no letters are skipped, duplicate rows are counted each time,
    and other columns are ignored. Raises ValueError if there are more than ``most_languages``
    labels, which suggests that the wrong column was supplied.
    """
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    rows = (
        documents.filter(F.col("lang").isNotNull())
        .select(
            F.col("lang").cast("string").alias("lang"), F.concat("text", F.lit(" "))
        )
        .mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).gram.alias("grams"))
        .orderBy("lang")
        .take(most_languages + 1)
    )
    if len(rows) > most_languages:
        raise ValueError(f"The documents name more than {most_languages} languages.")
    ngrams = np.unique(
        np.array([ngram for row in rows for ngram in row.grams], np.int64)
    )
    ranks = np.full((len(rows), len(ngrams)), -1, np.int32)
    for language_ranks, row in zip(ranks, rows):
        language_ranks[np.searchsorted(ngrams, row.grams)] = np.arange(len(row.grams))
    return LanguageProfiles([row.lang for row in rows], ngrams, ranks, size)


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to themselves and the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(code_points.view("U1")), code_points, _EDGE).astype(
        np.int64
    )


def _count_ngrams(text: str, letter_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts. N-grams never span two words."""
    padded = f" {text.lower()} "
    ngrams, counts = _count_chunk_ngrams(padded[: _STRETCH + 2], letter_table)
    for start in range(_STRETCH, len(padded) - 1, _STRETCH):
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(
            padded[start : start + _STRETCH + 2], letter_table
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_chunk_ngrams(
    text: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within one chunk, in the same format as `_count_ngrams`."""
    code_points = letter_table.take(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    is_letter = code_points != _EDGE
    bigrams = code_points[:-1] << _POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _POINT_BITS | code_points[2:]
    in_word = is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]
    ngrams = [
        values[:_STRETCH][mask[:_STRETCH]]
        for values, mask in zip([code_points, bigrams, trigrams], in_word)
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language and text slice. Each text must end in a space."""
    letter_table = _build_letter_table()
    for batch in batches:
        languages, text_column = batch.columns
        for language in languages.unique():
            for texts in iter_text_slices(
                text_column.filter(pc.equal(languages, language))
            ):
                ngrams, counts = _count_ngrams(
                    texts.data.tobytes().decode(errors="replace"), letter_table
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

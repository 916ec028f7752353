"""Text signatures for near-duplicate detection: shingles, MinHash half keys and parity sketches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from castmill.llm.words import (
    NOT_SPACE,
    distinct,
    to_list_column,
    iter_text_slices,
    window_hashes,
)

_SHINGLE_BATCH_SIZE = 2048


class Banding(NamedTuple):
    """Tensored LSH banding (Andoni and Indyk, "Near-optimal hashing algorithms", 2006).

    Each text has ``halves`` half keys of ``rows`` minhashes each, and every pair of half keys forms
    the key of one hash table. For example, 80 minhashes give 190 tables, which would require 1,520
    minhashes with standard banding.
    """

    halves: int
    rows: int

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-5, rows: int = 4
    ) -> Banding:
        """Return the banding with the fewest halves meeting ``max_miss_rate`` at ``similarity``."""
        for halves in range(2, 64):
            if cls(halves, rows).miss_rate(similarity) <= max_miss_rate:
                return cls(halves, rows)
        if rows == 1:
            raise ValueError(f"A similarity of {similarity} is too low for banding.")
        return cls.for_similarity(similarity, max_miss_rate, rows - 1)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two texts at ``similarity`` share at most one half key."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)


def hash_shingles(text: Column, width: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles."""

    @F.arrow_udf("array<bigint>")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        return to_list_column(list(_iter_shingle_sets(texts, width)))

    return compute_shingle_sets(text)


def signature(text: Column, width: int, banding: Banding, seed: int = 0) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``set_hash``, ``halves`` and ``sketch``."""
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(
        1 << 32, size=(banding.halves * banding.rows, 1), dtype=np.uint32
    )
    multipliers |= 1
    key_multipliers = rng.integers(1 << 64, size=banding, dtype=np.uint64) | 1

    def compute_half_keys(hashes: np.ndarray) -> np.ndarray:
        minhashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            minhashes = np.minimum(minhashes, permuted.min(axis=1))
        return (minhashes.reshape(key_multipliers.shape) * key_multipliers).sum(axis=1)

    @F.arrow_udf(
        "n_shingles long, set_hash binary, halves array<long>, sketch array<long>"
    )
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sizes, digests, halves, sketches = [], [], [], []
        for hashes in _iter_shingle_sets(texts, width):
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes))
            halves.append(compute_half_keys(hashes))
            sketches.append(_build_parity_sketch(hashes))
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
        columns += [to_list_column(halves), to_list_column(sketches)]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_hash", "halves", "sketch"]
        )

    return compute_signatures(text)


def may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """Return false only if ``n_shingles`` and ``sketch`` prove the similarity is below ``percent``.

    A sketch stores the parity of the shingle count in each bucket, so every bit that differs
    between two sketches implies a shingle present in only one text. There are no false negatives.
    """
    max_distance = (
        (left.n_shingles + right.n_shingles) * (100 - percent) / (100 + percent)
    )
    diff_bit_counts = F.zip_with(
        _fold_sketch(left.sketch, F.size(right.sketch)),
        _fold_sketch(right.sketch, F.size(left.sketch)),
        lambda a, b: F.bit_count(a.bitwiseXOR(b)),
    )
    # Sketches whose lengths differ by more than 2x give null, which cannot rule out the pair.
    hamming_distance = F.zeroifnull(
        F.aggregate(diff_bit_counts, F.lit(0), lambda acc, x: acc + x)
    )
    sizes_compatible = F.abs(left.n_shingles - right.n_shingles) <= max_distance
    return sizes_compatible & (hamming_distance <= max_distance)


def _fold_sketch(sketch: Column, size: Column) -> Column:
    """XOR the sketch's two halves if its length is twice ``size``; otherwise leave it unchanged."""
    folded = F.zip_with(
        F.slice(sketch, 1, size),
        F.slice(sketch, size + 1, size),
        lambda a, b: a.bitwiseXOR(b),
    )
    return F.when(F.size(sketch) == 2 * size, folded).otherwise(sketch)


def _build_parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build a sketch with 2-4 bits per shingle, so the bound is equally tight at any length."""
    num_buckets = max(64, 2 << len(hashes).bit_length())
    counts = np.bincount(
        (hashes & np.uint64(num_buckets - 1)).view(np.int64), minlength=num_buckets
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _iter_shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for texts in iter_text_slices(pc.ascii_lower(column)):
        words = texts.runs(NOT_SPACE)
        word_hashes = texts.hashes(words)
        shingle_hashes = window_hashes(word_hashes, width)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= width:
                yield distinct(shingle_hashes[start : end - width + 1])
            else:
                yield window_hashes(word_hashes[start:end], max(end - start, 1))

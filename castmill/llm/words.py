"""Vectorized tokenization and n-gram hashing of Arrow batches, with no per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. Spans ``bounds[i]:bounds[i + 1]`` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class TextBuffer(NamedTuple):
    """Texts in a contiguous UTF-8 buffer. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def runs(self, byte_lookup: np.ndarray) -> Spans:
        """Find the maximal runs of bytes in a byte class, splitting at text boundaries."""
        is_match = byte_lookup.take(self.data)
        is_boundary = np.ones(len(is_match) + 1, bool)
        is_boundary[1:-1] = is_match[1:] != is_match[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_match)
        ends = np.flatnonzero(is_boundary[1:] & is_match) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def tally(self, byte_lookup: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that belong to a byte class."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_lookup.take(self.data)), self.offsets)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span in 8-byte chunks. Spans must be non-empty."""
        lengths = spans.ends - spans.starts
        chunk_counts = (lengths + 7) // 8
        chunk_offsets = np.cumsum(chunk_counts) - chunk_counts
        chunk_indices = np.arange(chunk_counts.sum()) - np.repeat(
            chunk_offsets, chunk_counts
        )
        byte_offsets = np.repeat(spans.starts, chunk_counts) + 8 * chunk_indices
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))[byte_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(spans.ends, chunk_counts) - byte_offsets, 8)
        ]
        sums = np.add.reduceat(salt_hashes(chunks, chunk_indices), chunk_offsets)
        return salt_hashes(sums, lengths)


def iter_text_slices(
    column: pa.Array, target_bytes: int = 1 << 20
) -> Iterator[TextBuffer]:
    """Yield a batch of texts in slices of about ``target_bytes`` to bound memory usage.

    A text is never split across slices. Nulls are treated as empty strings.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + target_bytes, "right") - 1,
        )
        slice_offsets = offsets[start : end + 1]
        yield TextBuffer(
            data[slice_offsets[0] : slice_offsets[-1]], slice_offsets - slice_offsets[0]
        )
        start = end


def salt_hashes(hashes: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Mix each hash with a small integer salt using the SplitMix64 finalizer."""
    mixed = hashes + (salt + 1).astype(np.uint64) * _GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute one hash per sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        windows *= _GOLDEN_GAMMA
        windows += hashes[shift : shift + num_windows]
    return windows


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def to_list_column(arrays: list[np.ndarray]) -> pa.Array:
    """Convert arrays of 64-bit values to an Arrow column of Spark type ``array<bigint>``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, np.int64), *(array.view(np.int64) for array in arrays)]
    )
    return pa.ListArray.from_arrays(offsets, values)

"""Training sequence packing using the minimum bin slack heuristic.

Each document is split into full windows and one remainder. Planning runs on the driver and needs
only the histogram of remainder lengths, which has fewer entries than the window capacity. The plan
specifies how often each multiset of lengths is used (Gupta and Ho, "A new heuristic algorithm for
the one-dimensional bin-packing problem", 1999). Each remainder is assigned a slot based on its rank
among remainders of the same length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.llm.tables import with_rank
from castmill.llm.tokens import ID_BYTES, encode_text
from castmill.operators.frames import create_literal_df
from castmill.runtime import materialize

_RUNS_SCHEMA = (
    "length long, skip long, from_rank long, rows long, "
    "part long, copies long, first long, place long, taken long"
)

# Minimum hash bucket count and target rows per bucket for ranking remainders of the same length.
_LANES, _LANE_ROWS = 64, 50_000


class PackingPattern(NamedTuple):
    """A window's piece ``lengths``, optional ``donor`` length to fill the gap, and repeat count."""

    lengths: Counter
    donor: int | None
    times: int


class _RemainderBatch(NamedTuple):
    """Equal-length remainders with consecutive ranks whose first ``skip`` tokens are assigned."""

    length: int
    skip: int
    from_rank: int
    rows: int


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    eos_id: int = 0,
    most_padding: float = 0.02,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and assign its pieces to sequences.

    Returns one row per piece with ``doc_id``, ``start`` within the document, ``length``, ``ids``
    (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. A
    remainder is split only if a sequence's padding ratio would otherwise exceed ``most_padding``;
    a value of 1 disables splitting. Which pieces share a sequence is independent of input
    partitioning. Sequences of remainders are numbered from 0. Full-window sequences need no shuffle
    and get higher, non-consecutive IDs.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and
    rows with a null ID. Other columns are ignored, and empty input produces empty output.
    """
    eos = F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    encoded = documents.select(
        "doc_id", F.concat(encode_text(F.col("text"), vocabulary), eos).alias("ids")
    )
    tokens = materialize(
        encoded.withColumn("doc_tokens", F.expr(f"length(ids) div {ID_BYTES}"))
    )

    remainder_len = F.col("doc_tokens") % capacity
    remainders = _slice_tokens(
        tokens.filter(remainder_len > 0),
        F.col("doc_tokens") - remainder_len,
        remainder_len,
    )
    histogram = dict(remainders.groupBy("length").count().collect())
    patterns = list(plan_windows(histogram, capacity, int(most_padding * capacity)))
    num_buckets = max(_LANES, max(histogram.values(), default=0) // _LANE_ROWS)
    packed_remainders = _assign_remainders(
        remainders, _plan_runs(histogram, patterns, capacity), num_buckets
    )

    starts = F.sequence(F.lit(0), F.col("doc_tokens") - capacity, F.lit(capacity))
    windows = tokens.filter(F.col("doc_tokens") >= capacity).withColumn(
        "at", F.explode(starts)
    )
    next_sequence_id = sum(pattern.times for pattern in patterns)
    full_windows = _slice_tokens(windows, F.col("at"), F.lit(capacity)).withColumns(
        {
            "sequence_id": next_sequence_id + F.monotonically_increasing_id(),
            "offset": F.lit(0),
        }
    )
    return packed_remainders.unionByName(full_windows)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces by ``sequence_id``, returning padded ``ids`` and the piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, capacity * ID_BYTES, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def plan_windows(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover every piece in a length histogram.

    Each window starts with the longest remaining piece, since short pieces are easier to fit later.
    If the best fill still leaves more than ``max_slack``, a donor piece is split: its head fills
    the gap and its tail returns to the histogram.
    """
    remaining = Counter(histogram)
    while remaining:
        longest = Counter([max(remaining)])
        available = dict(sorted((remaining - longest).items(), reverse=True))
        lengths = longest + find_closest_fill(available, capacity - max(longest))
        slack = capacity - sum(lengths.elements())
        donor = max(remaining - lengths, default=None) if slack > max_slack else None
        required = lengths + Counter([donor] if donor else [])
        repeats = min(
            remaining[length] // copies for length, copies in required.items()
        )
        remaining -= Counter(
            {length: copies * repeats for length, copies in required.items()}
        )
        if donor:
            remaining[donor - slack] += repeats
        yield PackingPattern(lengths, donor, repeats)


def find_closest_fill(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Solves subset sum with a bitset: bit s of ``sums`` is set if the lengths processed so far can
    sum to s. Ties favor the multiset that uses the fewest of the lengths listed last.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if sums >> capacity:
            break
        if length <= capacity:
            history.append((length, sums))
            for _ in range(min(count, capacity // length)):
                sums |= (sums << length) & capacity_mask

    selected = Counter()
    target = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not previous_sums >> target & 1:
            selected[length] += 1
            target -= length
    return selected


def _slice_tokens(tokens: DataFrame, start: Column, length: Column) -> DataFrame:
    ids = F.col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return tokens.select(
        "doc_id",
        start.cast("long").alias("start"),
        length.cast("long").alias("length"),
        ids.alias("ids"),
        "doc_tokens",
    )


def _plan_runs(
    histogram: Mapping[int, int], patterns: list[PackingPattern], capacity: int
) -> Iterator[dict]:
    """Yield the remainder rank ranges and token slices that fill each slot of each pattern."""
    unassigned = defaultdict(
        list,
        {
            size: [_RemainderBatch(size, 0, 0, count)]
            for size, count in histogram.items()
        },
    )
    first_sequence_id = 0
    for lengths, donor, repeats in patterns:
        parts = [
            (size, size, copies)
            for size, copies in sorted(lengths.items(), reverse=True)
        ]
        if donor:
            parts.append((donor, capacity - sum(lengths.elements()), 1))
        offset = 0
        for size, part_size, copies in parts:
            slot = {
                "part": part_size,
                "copies": copies,
                "first": first_sequence_id,
                "place": offset,
            }
            assigned_rows = 0
            for batch in _take_rows(unassigned[size], copies * repeats):
                yield {**batch._asdict(), **slot, "taken": assigned_rows}
                assigned_rows += batch.rows
                if part_size < size:
                    unassigned[size - part_size].append(
                        batch._replace(skip=batch.skip + part_size)
                    )
            offset += copies * part_size
        first_sequence_id += repeats


def _take_rows(batches: list[_RemainderBatch], count: int) -> Iterator[_RemainderBatch]:
    """Pop and yield batches totaling ``count`` rows, splitting the last batch if necessary."""
    while count:
        batch = batches.pop()
        if batch.rows > count:
            batches.append(
                batch._replace(
                    from_rank=batch.from_rank + count, rows=batch.rows - count
                )
            )
            batch = batch._replace(rows=count)
        count -= batch.rows
        yield batch


def _assign_remainders(
    remainders: DataFrame, runs: Iterator[dict], num_buckets: int
) -> DataFrame:
    # Each pattern nearly exhausts one length, so plan size scales with capacity, not data volume.
    plan = F.broadcast(create_literal_df(remainders.sparkSession, runs, _RUNS_SCHEMA))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))
    sort_keys = [F.col("doc_id"), F.col("doc_tokens"), F.col("ids")]
    return (
        with_rank(remainders, "peer", F.col("length"), bucket, sort_keys)
        .join(plan, "length")
        .filter("peer.rank >= from_rank AND peer.rank < from_rank + rows")
        .withColumn("nth", F.expr("taken + peer.rank - from_rank"))
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "part AS length",
            f"substring(ids, int(skip) * {ID_BYTES} + 1, int(part) * {ID_BYTES}) AS ids",
            "doc_tokens",
            "first + nth div copies AS sequence_id",
            "place + nth % copies * part AS offset",
        )
    )

"""Tests that sequence packing emits every token exactly once, with little padding."""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from castmill.llm import queries
from castmill.llm.corpus import read_table
from castmill.llm.packing import (
    assemble_sequences,
    find_closest_fill,
    pack_documents,
    plan_windows,
)
from castmill.llm.tokens import Encoder, get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    prose,
    with_conflicting_columns,
)

TOKENIZERS = {
    name: Tokenizer.from_file(get_vocabulary_path(name))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
}
ENCODERS = {
    name: Encoder(Path(get_vocabulary_path(name)).read_text("utf-8"))
    for name in TOKENIZERS
}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\xa0\u0085\u2028\u3000\x1caé.1'😀語",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def reference_token_ids(
    text: str | None, tokenizer_name: str = "byte_bpe_50k.json"
) -> list[int]:
    return TOKENIZERS[tokenizer_name].encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces: list, capacity: int) -> dict[int, int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(num_tokens <= capacity for num_tokens in sequence_lengths.values())
    return sequence_lengths


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 20), st.integers(0, 3), max_size=5),
    st.integers(0, 40),
)
def test_closest_fill_matches_brute_force_optimum(histogram, capacity):
    choices = product(*(range(count + 1) for count in histogram.values()))
    totals = (
        sum(n * length for n, length in zip(choice, histogram)) for choice in choices
    )
    selected = find_closest_fill(histogram, capacity)
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_plan_finds_optimal_packing_missed_by_first_fit():
    assert (
        sum(pattern.times for pattern in plan_windows({5: 1, 4: 1, 3: 3, 2: 1}, 10, 10))
        == 2
    )


@pytest.mark.parametrize("lengths", [range(1, 1024), range(513, 1024), [600]])
def test_plan_size_and_padding_are_bounded_for_trillions_of_pieces(rng, lengths):
    histogram = {length: rng.randrange(1, 10**12) for length in lengths}
    plan = list(plan_windows(histogram, 1024, 20))
    total_tokens = sum(length * count for length, count in histogram.items())
    assert 1004 <= total_tokens / sum(pattern.times for pattern in plan) <= 1024
    assert len(plan) < 16 * 1024


@pytest.mark.parametrize(("most_padding", "sequences"), [(0, 58), (1, 100)])
def test_splits_identical_documents_only_when_padding_exceeds_limit(
    spark, most_padding, sequences
):
    docs_df = corpus(spark, [" one two three" * 12] * 100)
    pieces = pack_documents(
        docs_df, get_vocabulary_path(), 64, most_padding=most_padding
    ).collect()
    assert len(get_sequence_lengths(pieces, 64)) == sequences
    token_bytes = b"".join(piece.ids for piece in sorted(pieces))
    assert (
        array("I", token_bytes).tolist()
        == [*reference_token_ids(" one two three" * 12), 0] * 100
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
@example(texts=[" " * 1_100_000 + "a", " ".join(map(chr, range(0xD800)))])
def test_fast_encoder_matches_reference_tokenizer(name, texts):
    actual = [array("I", ENCODERS[name].encode(text)).tolist() for text in texts]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_token_ids_round_trip_through_packed_sequences(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randint(1, 90)) for _ in range(150)),
        *["same text"] * 80,
    ]
    texts.append(" the" * 63)
    pieces_df = pack_documents(
        with_conflicting_columns(corpus(spark, texts)), get_vocabulary_path(), 64
    )
    pieces = pieces_df.collect()
    sequence_lengths = get_sequence_lengths(pieces, 64)
    assert sum(sequence_lengths.values()) > 0.99 * 64 * len(sequence_lengths)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df, 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {4 * 64}
    restored_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(restored_ids[piece.doc_id])
        token_ids = array("I", sequences[piece.sequence_id])
        restored_ids[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert restored_ids == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in enumerate(texts)
    }


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_df(
        spark, [(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string"
    )
    pieces = pack_documents(docs_df, get_vocabulary_path(), 8).collect()
    assert sorted(get_sequence_lengths(pieces, 8).values()) == [1, 8]
    assert pack_documents(corpus(spark, []), get_vocabulary_path()).count() == 0


def test_packs_entire_sample_corpus_with_little_padding(spark, usual_folder):
    documents = read_table(spark, usual_folder, "documents").collect()
    tokens_by_doc = {
        row.doc_id: array("I", [*reference_token_ids(row.text), 0]) for row in documents
    }
    pieces = queries.packed_pieces(spark, usual_folder).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
    sequence_lengths = get_sequence_lengths(pieces, 1024)
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 1024 * len(sequence_lengths)
    )

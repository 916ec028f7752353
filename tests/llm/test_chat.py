"""Tests for chat layout normalization and lossless round trips of formatted conversations.

All conversations here are synthetic.
"""

from __future__ import annotations

import hashlib
import json
from itertools import groupby

from castmill.llm import chat, queries
from castmill.llm.corpus import SCHEMAS, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)

RECORD_SCHEMA = "conv_id long, position long, record string"
SPECIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<role>",
    "</role>",
    "turn>",
    "<",
    "/",
    "\\",
    "\n",
    '"',
    "é😀",
    "$1",
]


def records(spark, values):
    texts = [
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    ]
    return create_df(
        spark, [(n, 0, text) for n, text in enumerate(texts)], RECORD_SCHEMA
    )


def reference_digests(rows) -> dict:
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ordered = sorted(
        (row[0], row[1] is None, row[1], row[2] or "", row[3] or "") for row in rows
    )
    digests = {}
    for conv_id, group in groupby(ordered, key=lambda row: row[0]):
        turns = [row[3:] for row in group]
        responses = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests[conv_id] = (
            conv_id,
            len(turns),
            sha256_hex(transcript),
            len(responses),
            sha256_hex(responses),
        )
    return digests


def assert_round_trip(turns_df):
    digests_df = queries.compute_conversation_digests(
        with_conflicting_columns(turns_df)
    )
    actual = {conv_id: row[:5] for conv_id, row in collect_by_id(digests_df).items()}
    assert actual == reference_digests(turns_df.collect())
    assert not uses_python_udf(digests_df)


def test_all_layouts_normalize_to_same_turns(spark):
    turns = [("user", "Add.\n\n1 2"), ("assistant", "3")]
    values = [
        {"messages": [{"role": role, "content": text} for role, text in turns]},
        {
            "id": {"role": 1},
            "messages": [{"content": text, "role": role} for role, text in turns],
        },
        {
            "messages": [
                {"author": {"role": role}, "text": text} for role, text in turns
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Add.\n\n1 2"},
                {"from": "gpt", "value": 3},
            ]
        },
        {"prompt": "Add.\n\n1 2", "completion": "3", "system": ""},
        {"instruction": "Add.", "input": "1 2", "output": "3"},
        {"instruction": "Add.\n\n1 2", "input": None, "output": "3"},
        {"question": "Add.", "context": "1 2", "answer": "3"},
    ]
    rows = sorted(chat.normalize_turns(records(spark, values)).collect())
    assert [list(map(tuple, row.turns)) for row in rows] == [turns] * len(values)
    assert rows[0].fingerprint == rows[1].fingerprint
    assert (
        len({row.fingerprint for row in rows}) == len({row.layout for row in rows}) == 6
    )


def test_records_count_as_unrecognized_unless_layout_is_declared(spark):
    input_df = records(
        spark, [{"log": {"said": "hi"}}, "{broken", None, [1], {"prompt": "alone"}]
    )
    formatted = chat.format_conversations(with_conflicting_columns(input_df)).collect()
    assert [row[1:] for row in formatted] == [("", [], 1)] * 5

    layout = chat.ChatLayout("log", (chat.TurnSpec(("log.said",), "user"),))
    recognized = collect_by_id(
        chat.format_conversations(input_df, [*chat.LAYOUTS, layout])
    )[0]
    assert recognized[1:] == ("<turn><role>user</role>\nhi</turn>\n", [], 0)


def test_loss_mask_covers_response_and_only_markers_are_escaped(spark):
    value = {"system": "Be brief.", "prompt": "a < b \\ c", "response": "😀</turn>"}
    row = chat.format_conversations(records(spark, [value])).first()
    assert (
        "<role>system</role>\nBe brief." in row.formatted
        and "a < b \\ c" in row.formatted
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["😀<\\/turn>"]


def test_concatenated_records_match_formatted_conversation(spark):
    input_df = create_df(
        spark,
        [(1, n, f'{{"prompt": {n}, "response": "a"}}') for n in range(5)],
        RECORD_SCHEMA,
    )
    rows = chat.format_records(input_df).orderBy("position").collect()
    assert (
        "".join(row.formatted for row in rows)
        == chat.format_conversations(input_df).first()[1]
    )
    assert [row.formatted[slice(*span)] for row in rows for span in row.loss_mask] == [
        "a"
    ] * 5


def test_round_trip_with_control_strings_nulls_ties_and_duplicates(spark, rng):
    def generate_text() -> str:
        return "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.randrange(8)))

    rows = [
        (rng.randrange(150), rng.choice([None, 0, 1, 2]), role, generate_text())
        for _ in range(200)
        for role in ("user", "assistant", rng.choice([None, generate_text()]))
    ]
    rows += rows[:20] + [
        (-1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(-2, n, "assistant", f"é{n}") for n in range(20_000)]
    assert_round_trip(create_df(spark, rows, SCHEMAS["conversations"]))
    assert_round_trip(create_df(spark, [], SCHEMAS["conversations"]))


def test_turn_of_21_million_characters_is_not_truncated(spark):
    rows = [(1, 0, "assistant", "word " * 4_200_000)]
    assert_round_trip(create_df(spark, rows, SCHEMAS["conversations"]))


def test_round_trip_with_sample_conversations(spark, usual_folder):
    assert_round_trip(read_table(spark, usual_folder, "conversations"))

"""Tests comparing column expressions with plain Python. The malformed inputs are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castmill.functions import documents, ids, text
from castmill.functions.dates import parse_long_date
from castmill.model import GENDERS
from tests.support import create_df, link

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children),
    max_leaves=6,
)


def batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=30, max_size=60)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", column_fn(df.value)).collect())
    ]


def assert_outputs_equal(spark, column_fn, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def state_of(body):
    return documents.classify_document(body, documents.parse_document(body))


@given(
    texts=batches(
        st.text("019+- .e\t\n\x0b\x01\xa0٣", max_size=4) | st.integers().map(str)
    )
)
@example(
    texts=[
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "7",
        "7L",
        "7\x7f",
        "7\x85",
    ]
)
def test_parse_integer_accepts_optional_sign_and_ascii_digits_in_bigint_range(
    spark, texts
):
    def parse_with_python(value: str) -> int | None:
        match = re.fullmatch(r"\s*[+-]?\d+\s*", value, re.ASCII)
        return int(value) if match and -(2**63) <= int(value) < 2**63 else None

    assert evaluate(spark, ids.parse_integer, texts) == list(
        map(parse_with_python, texts)
    )


@given(lists=batches(st.lists(st.integers(0, 999).map(str), max_size=4)))
def test_id_lists_round_trip_as_python_list_literals(spark, lists):
    encoded = evaluate(spark, ids.encode_id_list, lists, "array<string>")
    assert encoded == list(map(str, lists))
    decoded = evaluate(spark, ids.decode_id_list, encoded)
    assert [[token.strip() for token in tokens] for tokens in decoded] == lists


def test_decode_id_list_handles_empty_and_null_input(spark):
    expected = {
        "[]": [],
        "": [],
        None: None,
        "[ ]": [" "],
        "['1', '']": ["1", " "],
        ",": ["", ""],
    }
    assert_outputs_equal(spark, ids.decode_id_list, expected)


def test_extracts_id_from_sixth_url_segment(spark):
    expected = {
        link(7): "7",
        link("7/"): "7",
        link("7/8"): "7",
        link(""): "",
        "/////x": "x",
    }
    assert_outputs_equal(
        spark, ids.link_piece, expected | {"https://host/api/7": None, None: None}
    )


def test_linked_ids_drops_invalid_and_duplicate_ids(spark):
    urls = [link(7), None, link("07/"), "a/b", link("x"), link(" 8")]
    assert evaluate(spark, ids.linked_ids, [urls, [], None], "array<string>") == [
        [7, 8],
        [],
        None,
    ]


@given(days=batches(st.dates()))
def test_parse_long_date_accepts_any_valid_date(spark, days):
    texts = [f"{day:%B} {day.day}, {day.year:04d}" for day in days]
    assert evaluate(spark, parse_long_date, texts) == days


def test_parse_long_date_allows_only_case_and_spacing_variations(spark):
    valid = ["march 04, 2011", "  MARCH   4,  2011 "]
    invalid = [
        "Mar 4, 2011",
        "March 4 2011",
        "March 4 , 2011",
        "March 4, 11",
        "March\t4, 2011",
    ]
    invalid += [
        "March 4, 2011\n",
        "February 29, 2011",
        "March 0, 2011",
        "",
        "soon",
        None,
    ]
    expected = dict.fromkeys(valid, date(2011, 3, 4)) | dict.fromkeys(invalid)
    assert_outputs_equal(spark, parse_long_date, expected)


@given(values=batches(JSON_VALUES), indent=st.sampled_from([None, 2]))
def test_valid_document_is_empty_iff_falsy_in_python(spark, values, indent):
    bodies = [json.dumps(value, indent=indent) for value in values]
    assert evaluate(spark, state_of, bodies) == [
        "ready" if value else "empty" for value in values
    ]


def test_document_is_corrupt_unless_single_valid_json_value(spark):
    corrupt = [
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "1,2",
        "1]",
        "1, 0] [",
        "[1,]",
        "{'a': 1}",
    ]
    corrupt += [
        "NaN",
        "01",
        '"a\tb"',
        "{} // note",
        "<html>",
        '{}], "parts": [{}',
        '1, "a": 2',
    ]
    corrupt += [
        "1} x",
        "1]} x",
        '{"results": [NaN]}',
        '{"results": ["\\q"]}',
        '{"results": 1, }',
    ]
    expected = dict.fromkeys(corrupt, "corrupt") | {"": "missing", None: "missing"}
    assert_outputs_equal(
        spark, state_of, expected | {'{"a": 1, "a": 2}': "ready", " 0.0e5\n": "empty"}
    )


def test_clean_text_fills_nulls_and_trims_only_spaces(spark):
    expected = {None: "none", "": "", "  ": "", " a b ": "a b", "\ta\xa0": "\ta\xa0"}
    assert_outputs_equal(spark, lambda value: text.clean_text(value, "none"), expected)


def test_normalize_category_ignores_case_but_not_padding(spark):
    expected = {"m": "male", "mAlE": "male", "F": "female", "Female": "female"}
    expected |= dict.fromkeys([" male", "male\n", "Genderless", "", None], "other")
    assert_outputs_equal(
        spark, lambda value: text.normalize_category(value, GENDERS, "other"), expected
    )


def test_exceeds_length_ignores_only_trailing_spaces(spark):
    expected = {"abc": False, "🛰🛰🛰": False, "abc  ": False, "abcd": True, " abc": True}
    assert_outputs_equal(
        spark, lambda value: text.exceeds_length(value, 3), expected | {"abc\t": True}
    )


def test_name_key_normalizes_ascii_case_and_whitespace(spark):
    assert_outputs_equal(
        spark, text.name_key, {"\tAna \xa0\r\nBELL ": "ana bell", "ÁNA": "Ána", " ": ""}
    )


def test_season_number_requires_full_episode_code_match(spark):
    expected = {"S01E02": 1, "s17e9": 17} | dict.fromkeys(
        ["S1E", "S12345E1", " S1E1", "S1E1\n"]
    )
    assert_outputs_equal(spark, text.season_number, expected)


def test_json_type_matches_literal_type(spark):
    expected = {'"7"': "string", "7": "number", "7.5e0": "number", "null": "null"}
    expected |= {"true": "boolean", "[{}]": "array", '{"a": []}': "object"}
    assert_outputs_equal(
        spark, lambda body: documents.json_type(F.parse_json(body)), expected
    )

"""Tests for JSON to CSV to bronze conversion. Inputs are synthetic, some intentionally malformed."""

from __future__ import annotations

import csv
import json
import random
from pathlib import Path

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castmill.jobs.load import load_bronze_files, load_csv_folder, stage_pages
from castmill.model import CHARACTER, EPISODE, LOCATION
from castmill.operators.bronze import parse_csv_files
from castmill.operators.pages import flatten, inspect_pages, unnest_records
from castmill.plans.steps import id_list_encode, unnest_results
from castmill.sources.files import read_whole_files
from castmill.sources.warehouse import Warehouse
from tests.odd_inputs import (
    EDGE_CASE_TEXT,
    DST_START_DATE,
    TABLES,
    character,
    to_csv_text,
    episode,
    location,
    page,
)
from tests.support import assert_rows_equal, create_df, link, settings, write_inputs

VALUES = st.none() | st.text("a \"',\\\r\n\t#\x00\ufeffé🛰", max_size=5)
RECORDS = st.lists(st.tuples(*[VALUES] * 6), min_size=20, max_size=40)
HEADER = tuple(CHARACTER.bronze.columns)


def pages(spark, entity, *bodies):
    rows = [(str(index), entity.name, body) for index, body in enumerate(bodies)]
    return create_df(spark, rows, "url string, endpoint string, body string")


def to_staged_rows(records):
    return [[value or None for value in record] for record in records]


@given(records=RECORDS)
@example(
    records=[
        HEADER,
        (None,) * 6,
        (EDGE_CASE_TEXT,) * 6,
        ("\\N", "null", '""', "\r", "\n", " "),
    ]
)
def test_staging_round_trips_arbitrary_text(spark, records):
    pages_df = pages(
        spark, CHARACTER, page(*(character(*record) for record in records))
    )
    assert_rows_equal(
        stage_pages(Warehouse.scratch(spark), CHARACTER, pages_df),
        to_staged_rows(records),
    )


@given(records=RECORDS)
def test_parses_python_csv_writer_output(spark, records):
    files_df = create_df(spark, [(to_csv_text(HEADER, *records),)], "body string")
    assert_rows_equal(
        parse_csv_files(files_df, CHARACTER.bronze).select(*HEADER),
        to_staged_rows(records),
    )


def test_staged_files_are_readable_by_python_csv_reader(spark, warehouse):
    stage_pages(
        warehouse,
        EPISODE,
        pages(spark, EPISODE, page(episode(1, [1, 2], EDGE_CASE_TEXT, None))),
    )
    staging_dir = Path(
        warehouse.staging(EPISODE).folder.latest_path().removeprefix("file:")
    )
    [csv_path] = staging_dir.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        rows = list(csv.reader(csv_file))
    assert rows == [
        EPISODE.bronze.columns,
        ["1", EDGE_CASE_TEXT, "", "S01E01", "['1', '2']"],
    ]


def test_restaging_overwrites_rows_and_rejects(spark, warehouse):
    stage_pages(warehouse, CHARACTER, pages(spark, CHARACTER, page(character(1)), "{"))
    staged_df = stage_pages(
        warehouse, CHARACTER, pages(spark, CHARACTER, page(character(2)))
    )
    assert_rows_equal(staged_df.select("id"), [("2",)])
    assert warehouse.quarantined(CHARACTER.staging_name).isEmpty()


def test_integers_convert_to_strings_without_precision_loss(spark):
    numbers = [0, -7, 2**31, 2**63, 10**20, 10**37, 10**39 + 1, -(10**1100)]
    pages_df = pages(spark, CHARACTER, page(*map(character, numbers)))
    assert_rows_equal(
        flatten(pages_df, CHARACTER).select("id"),
        [(str(number),) for number in numbers],
    )


def test_parses_all_records_from_150_mb_page(spark):
    record = json.dumps(character(7, "x" * 1000))
    records = F.concat(
        F.repeat(F.lit(f"{record},"), F.col("id").cast("int")), F.lit(record)
    )
    body = F.concat(F.lit('{"results": ['), records, F.lit("]}"))
    pages_df = spark.range(149_999, 150_000, numPartitions=1).select(body.alias("body"))
    inspected_df = inspect_pages(pages_df).select(
        F.length("body") > 150e6, "state", "record_count"
    )
    assert_rows_equal(inspected_df, [(True, "ready", 150_000)])
    assert_rows_equal(
        flatten(pages_df, CHARACTER).groupBy("id", "reason").count(),
        [("7", None, 150_000)],
    )


def test_ignores_large_unused_fields_and_reports_parser_limits_as_too_complex(spark):
    record = json.dumps(character(1, status=None))
    nested_array = "[" * 1100 + "]" * 1100

    def with_page_field(field: str) -> str:
        return f'{{{field}, "results": [{record}]}}'

    def with_record_field(field: str) -> str:
        return f'{{"results": [{{{field}, {record[1:]}]}}'

    large_fields = [f'"extra": "{"x" * 21_000_000}"', f'"extra": {"9" * 1100}']
    parseable = [
        *map(with_page_field, large_fields),
        *map(with_record_field, large_fields),
        with_page_field(f'"extra": {nested_array}'),
    ]
    too_complex = [
        with_record_field(f'"extra": {nested_array}'),
        with_page_field(f'"{"k" * 60_000}": 1'),
    ]
    pages_df = pages(spark, CHARACTER, *parseable, *too_complex)
    assert_rows_equal(inspect_pages(pages_df).select("state"), [("ready",)] * 7)
    expected = [("1", None)] * 5 + [(None, "too_complex")] * 2
    assert_rows_equal(flatten(pages_df, CHARACTER).select("id", "reason"), expected)


def test_invalid_link_rejects_entire_id_list(spark, tmp_path):
    link_lists = [[link(1), link("2/")], [], None, [link(1), "a/b"], [None]]
    updates = [
        (n, DST_START_DATE, DST_START_DATE, 1, None, None, None, links)
        for n, links in enumerate(link_lists)
    ]
    encoded_df = id_list_encode(
        spark, write_inputs(tmp_path, {"location_updates": updates})
    )
    expected_rejects = [(n, None, "bad_links") for n in (2, 3, 4)]
    assert_rows_equal(
        encoded_df, [(0, "['1', '2']", None), (1, "[]", None), *expected_rejects]
    )


def test_quarantines_invalid_pages_and_records_with_json_and_reason(spark, warehouse):
    nested_record = {**episode(3), "characters": [{"url": link(1)}]}
    bracket_record = {**episode(4), "characters": ["[/////9"]}
    pages_df = pages(
        spark,
        EPISODE,
        page(episode(1), 7, {"id": 2}, nested_record, bracket_record),
        "{",
        "[]",
    )
    staged_df = stage_pages(warehouse, EPISODE, pages_df)
    assert_rows_equal(staged_df.select("id", "char_ids"), [("1", "[]"), ("4", "['9']")])
    assert_rows_equal(
        warehouse.quarantined(EPISODE.staging_name).select(
            "url", "record_no", "reason", "body"
        ),
        [
            ("0", 2, "not_an_object", "7"),
            ("0", 3, "missing_key", '{"id":2}'),
            ("0", 4, "bad_links", json.dumps(nested_record, separators=(",", ":"))),
            ("1", None, "invalid_json", "{"),
            ("2", None, "no_results", "[]"),
        ],
    )


def test_long_id_list_is_not_truncated(spark, warehouse):
    resident_ids = range(200_000)
    expected = str(list(map(str, resident_ids)))
    staged_df = stage_pages(
        warehouse, LOCATION, pages(spark, LOCATION, page(location(1, resident_ids)))
    )
    body = to_csv_text(LOCATION.bronze.columns, staged_df.first())
    files_df = pages(spark, LOCATION, body).withColumnRenamed("url", "file_name")
    assert load_bronze_files(warehouse, LOCATION, files_df).first().char_ids == expected


def test_long_list_with_missing_quotes_rejects_only_its_record(spark):
    long_list = str(list(map(str, range(30_000))))
    lines = [
        ",".join(HEADER),
        f"1,a,b,c,d,{long_list}",
        "2,a,b,c,d,e",
        f'3,a,b,c,d,"{long_list}',
    ]
    records_df = parse_csv_files(
        create_df(spark, [("\n".join(lines),)], "body string"), CHARACTER.bronze
    )
    expected = [(1, "field_count"), (2, None), (3, "field_count")]
    assert_rows_equal(records_df.select("record_no", "reason"), expected)


def test_csv_load_quarantines_rejects_with_reasons(spark, warehouse, tmp_path):
    header = EPISODE.bronze.columns
    records = [
        (" 07", "n" * 50 + "  ", *"abc"),
        ("x", *"abcd"),
        (8, "n" * 51, *"abc"),
        (9, "n"),
    ]
    (tmp_path / "episode-1.csv").write_text(to_csv_text(header, *records), newline="")
    (tmp_path / "episode-2.csv").write_text("id,title\r\n", newline="")
    (tmp_path / "character.csv").write_text(to_csv_text(HEADER, "123456"), newline="")
    files_df = read_whole_files(spark, tmp_path, ".csv")
    assert_rows_equal(
        load_bronze_files(warehouse, EPISODE, files_df), [(7, "n" * 50, *"abc")]
    )
    assert_rows_equal(
        warehouse.quarantined(EPISODE.bronze.name).select(
            "file_name", "record_no", "reason"
        ),
        [
            ("episode-1.csv", 2, "bad_id"),
            ("episode-1.csv", 3, "too_long"),
            ("episode-1.csv", 4, "field_count"),
            ("episode-2.csv", None, "bad_header"),
        ],
    )


def test_load_csv_folder_reports_counts_and_gate_results(warehouse, tmp_path):
    files = {
        "character-1.csv": to_csv_text(HEADER, "123456", "23456", "23456"),
        "character-2.csv": to_csv_text(HEADER, "123456"),
        "character é #3.csv": "",
        "episode/a b.csv": to_csv_text(EPISODE.bronze.columns, "12345"),
        "episode/header.csv": to_csv_text(EPISODE.bronze.columns),
        "episode/other.csv": "id,title\r\n",
        "locations.csv": "",
        "location.txt": "",
    }
    (tmp_path / "episode").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    expected = [
        ("bronze_character", 2, 1, 2, 2, 1, 0, "duplicate_keys"),
        ("bronze_episode", 2, 1, 0, 1, 0, 0, "passed"),
        ("bronze_location", 0, 0, 0, 0, 0, 0, "empty"),
    ]
    for _ in range(2):
        assert_rows_equal(load_csv_folder(warehouse, tmp_path), expected)


def test_small_files_are_combined_into_few_partitions(spark, warehouse, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_count = 20 * parallelism
    for index in range(file_count):
        text = to_csv_text(EPISODE.bronze.columns, (index, *"abcd"))
        (tmp_path / f"episode é #{index}.csv").write_text(text, newline="")
    (tmp_path / "episode-empty.csv").touch()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        report_df = load_csv_folder(warehouse, tmp_path).filter(
            "table_name = 'bronze_episode'"
        )
    assert_rows_equal(
        report_df, [("bronze_episode", file_count, 1, 0, file_count, 0, 0, "passed")]
    )
    assert len(warehouse.read(EPISODE.bronze).inputFiles()) <= 2 * parallelism


def test_unnested_records_match_python_json_parser(spark, odd_folder):
    expected = {}
    for url, _, _, body in TABLES["landing_files"]:
        try:
            records = json.loads(body)["results"]
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(records, list):
            expected |= {
                (url, record_no): record for record_no, record in enumerate(records, 1)
            }
    rows = unnest_results(spark, odd_folder).collect()
    assert len(rows) == len(expected)
    assert {
        (row.url, row.record_no): json.loads(row.record) for row in rows
    } == expected


def test_fuzzed_pages_match_python_json_parser(spark):
    rng = random.Random(1)
    valid_body = json.dumps(
        {"a": {"b": [1.5, None]}, "results": [{"c": 'd"'}, "{}", 7, None, [True]]}
    )

    def fuzz_body() -> str:
        chars = list(valid_body)
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(["", *'{}[]",: \\0e-\n'])
        return "".join(chars)

    def parse_with_python(body: str) -> list[tuple]:
        try:
            records = json.loads(body)["results"]
        except ValueError:
            return [("invalid_json", None, None)]
        except (KeyError, TypeError):
            return [("missing", None, None)]
        return [
            (None, record_no, json.dumps(record))
            for record_no, record in enumerate(records, 1)
        ]

    bodies = [fuzz_body() for _ in range(5000)]
    rows = (
        unnest_records(pages(spark, CHARACTER, *bodies))
        .drop("endpoint", "body")
        .collect()
    )
    actual = [
        (*row[:3], row.record and json.dumps(json.loads(row.record))) for row in rows
    ]
    expected = [
        (str(n), *row)
        for n, body in enumerate(bodies)
        for row in parse_with_python(body)
    ]
    assert_rows_equal(actual, expected)

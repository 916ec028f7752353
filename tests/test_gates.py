"""Tests for reporting and enforcing data quality gates and constraints."""

from __future__ import annotations

import pytest

from castmill.jobs.load import load_silver, load_silver_strict, validate_and_publish
from castmill.model import CHARACTER, EPISODE, LOCATION
from castmill.operators.gates import GateResult, QualityGateError, run_gate
from castmill.plans.quality import bronze_quality_gate
from tests.support import assert_rows_equal, create_df, write_inputs


def create_id_df(spark, ids):
    return create_df(spark, [(id,) for id in ids], "id string")


def episodes(spark, *rows):
    return create_df(
        spark,
        [(id, "Pilot", None, None, char_ids) for id, char_ids in rows],
        EPISODE.bronze.schema,
    )


@pytest.mark.parametrize(
    ("ids", "report"),
    [
        ([], (0, 0, 0, "empty")),
        (["1", "01"], (2, 0, 0, "passed")),
        (["1", "1", "1", "2"], (4, 1, 0, "duplicate_keys")),
        (["1", None], (2, 0, 1, "null_keys")),
        (["1", None, None], (3, 1, 2, "duplicate_keys")),
    ],
)
def test_gate_returns_first_matching_verdict(spark, ids, report):
    assert run_gate(create_id_df(spark, ids), "people") == GateResult("people", *report)


def test_enforced_gate_raises_with_table_name_and_verdict(spark):
    assert run_gate(create_id_df(spark, ["1"]), "people").enforce().passed
    with pytest.raises(QualityGateError, match="people .* null_keys"):
        run_gate(create_id_df(spark, ["1", None]), "people").enforce()


def test_bronze_quality_gate_enforces_all_tables(spark, odd_folder, tmp_path):
    with pytest.raises(QualityGateError, match="bronze_character .* duplicate_keys"):
        bronze_quality_gate(spark, odd_folder, enforce=True)
    tables = {entity.bronze.name: [(1, *"abcd")] for entity in (EPISODE, LOCATION)}
    valid_input_dir = write_inputs(
        tmp_path, tables | {CHARACTER.bronze.name: ["1abcde"]}
    )
    report_df = bronze_quality_gate(spark, valid_input_dir, enforce=True)
    assert_rows_equal(report_df.drop("table_name"), [(1, 0, 0, "passed")] * 3)


def test_dimension_is_not_published_when_gate_fails(spark, warehouse):
    table = LOCATION.dimension
    valid_rows = [(1, "Harbor", "Planet", "D-1")]
    warehouse.recreate(table, create_df(spark, valid_rows, table.schema))
    with pytest.raises(QualityGateError):
        validate_and_publish(
            warehouse,
            warehouse.draft(table, create_df(spark, valid_rows * 2, table.schema)),
        )
    assert_rows_equal(warehouse.read(table), valid_rows)


def test_dimension_load_quarantines_rejected_rows_with_all_columns(spark, warehouse):
    rows = [
        (id, name, None, None, None, "a.png")
        for id, name in ("1a", "1b", "xc", "2d", "2d")
    ]
    table = CHARACTER.dimension
    dimension_df = load_silver(
        warehouse, table, create_df(spark, rows, CHARACTER.bronze.schema)
    )
    assert_rows_equal(dimension_df, [(2, "d", "unknown", "unkown", "unkown")])
    reasons = ["conflicting_id", "conflicting_id", "bad_id"]
    assert_rows_equal(
        warehouse.quarantined(table.name),
        [(*row, reason) for row, reason in zip(rows, reasons)],
    )


def test_bridge_load_quarantines_invalid_ids_and_duplicate_pairs(spark, warehouse):
    bronze_df = episodes(spark, (1, "['1', '01', 'x', '2']"), (None, "['3']"))
    assert_rows_equal(
        load_silver(warehouse, EPISODE.bridge, bronze_df), [(1, 1), (1, 2)]
    )
    assert_rows_equal(
        warehouse.quarantined(EPISODE.bridge.name),
        [
            (1, 1, None, 2, "repeated_pair"),
            (1, None, " x", 1, "bad_piece"),
            (None, 3, None, 1, "null_id"),
        ],
    )


def test_strict_load_writes_all_rows_of_valid_table(spark, warehouse):
    bronze_df = episodes(spark, (1, "['1', '2']"), (2, "[]"))
    result = load_silver_strict(warehouse, EPISODE.bridge, bronze_df)
    assert result.accepted
    assert_rows_equal(warehouse.read(EPISODE.bridge), [(1, 1), (1, 2)])


@pytest.mark.parametrize(
    "faulty", [(2, "['1', '1']"), (2, "['1', '']"), (None, "['1']")]
)
def test_strict_load_writes_nothing_if_any_row_is_invalid(spark, warehouse, faulty):
    result = load_silver_strict(
        warehouse, EPISODE.bridge, episodes(spark, (1, "['1']"), faulty)
    )
    assert not result.accepted
    with pytest.raises(FileNotFoundError):
        warehouse.read(EPISODE.bridge)

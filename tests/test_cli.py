"""Tests for the CLI, using a small synthetic dataset."""

from __future__ import annotations

import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from castmill.cli import main
from castmill.plans.registry import PLANS
from castmill.sources.service import SERVICE_URL
from tests.odd_inputs import DST_START_DATE
from tests.small_serial import PAGES
from tests.support import assert_rows_equal, write_inputs


@pytest.fixture
def run(spark, warehouse, capsys):
    """Provide a CLI runner for the test warehouse that returns the exit code and tokenized lines."""

    def run_command(name: str, *args: object) -> tuple[int, list[list[str]]]:
        warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        exit_code = main([name, *warehouse_args, *map(str, args)], spark)
        return exit_code, [
            line.split() for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.fixture
def json_files(tmp_path) -> Path:
    for endpoint, body in PAGES.items():
        (tmp_path / f"{endpoint}.json").write_text(body)
    return tmp_path


def test_failed_gate_exits_nonzero_and_reports_reason(run, json_files):
    assert run("rejects") == (0, [])
    (json_files / "character.json").write_text("{}")
    exit_code, lines = run(
        "refresh", "--json-files", json_files, "--entity", "character"
    )
    assert exit_code == 1
    assert lines == [["bronze_character", "empty", "0"], ["dim_character", "blocked"]]
    assert run("rejects") == (0, [["staging_character", "no_results", "1"]])
    assert run("gate", "bronze_character") == (1, [["bronze_character", "empty", "0"]])


def test_gate_validates_any_table_or_view_on_custom_keys(
    spark, run, warehouse, json_files
):
    run("refresh", "--json-files", json_files)
    view = "character_episode_view"
    key_args = ["--key", "episode_id"]
    assert run("gate", view, *key_args) == (1, [[view, "duplicate_keys", "3"]])
    assert run("gate", view, *key_args, "--key", "character_id") == (
        0,
        [[view, "passed", "3"]],
    )

    schema = f"{warehouse.prefix}gold"
    spark.sql(
        f"CREATE VIEW {schema}.own AS SELECT 1 AS copies, int(NULL) AS `a.b`, 2 AS verdict"
    )
    args = ["own", "--schema", schema, "--key", "copies"]
    assert run("gate", *args) == (0, [["own", "passed", "1"]])
    assert run("gate", *args, "--key", "a.b") == (1, [["own", "null_keys", "1"]])


def test_crawl_refresh_publish_and_reload_end_to_end(run, tmp_path):
    responses = [
        (n, f"{SERVICE_URL}/{name}?page=1", name, DST_START_DATE, 200, 1, body)
        for n, (name, body) in enumerate(PAGES.items())
    ]
    input_dir = write_inputs(tmp_path, {"api_responses": responses})
    assert run("crawl", "--inputs", input_dir) == (
        0,
        [[name, "landed", "1"] for name in PAGES],
    )
    assert run("refresh", "--landed")[0] == 0
    assert ["episode.csv", "published", "3"] in run(
        "publish", "--output", tmp_path / "out"
    )[1]

    for name in PAGES:
        [[staging_path]] = run("path", "staging", name)[1]
        shutil.copytree(
            staging_path.removeprefix("file:"), tmp_path / "handed-over" / name
        )
    exit_code, lines = run("load", "--csv-files", tmp_path / "handed-over")
    assert (exit_code, lines[0]) == (0, ["bronze_character", "passed", "4"])


def test_list_prints_all_plans(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(PLANS)


def test_subprocess_writes_output_and_removes_only_its_own_temp_files(
    spark, odd_folder, tmp_path, monkeypatch
):
    checkpoint_dir = tmp_path / "shared"
    output_dir = tmp_path / "output"
    (checkpoint_dir / "someone-elses").mkdir(parents=True)
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS",
        f"--conf spark.checkpoint.dir={checkpoint_dir} pyspark-shell",
    )
    args = ["--master", "local[2]", "run", "scan_table", "--inputs", odd_folder]
    subprocess.run(
        [sys.executable, "-m", "castmill", *args, "--output", output_dir],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir)), PLANS["scan_table"](spark, odd_folder)
    )
    assert (checkpoint_dir / "someone-elses").exists()
    assert not list(checkpoint_dir.glob("castmill*"))

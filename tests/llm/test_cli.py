"""Tests for the CLI, which writes a job's output to a new folder. All chat turns are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from castmill.llm.cli import OPERATOR_JOBS, main
from castmill.llm.corpus import SCHEMAS
from castmill.runtime import get_shared_folder
from tests.llm.support import EDGE_CASE_TEXTS, corpus, create_df


def run(spark, job: str, folder: Path) -> list:
    main(
        argv=[job, "--corpus", str(folder), "--output", str(folder / "out")],
        spark=spark,
    )
    return spark.read.parquet(str(folder / "out")).collect()


def test_writes_conversations_with_loss_masks_and_refuses_to_overwrite(spark, tmp_path):
    turns = [(1, 1, "assistant", "Hello."), (1, 0, "user", "Hi?")]
    conversations_df = create_df(spark, turns, SCHEMAS["conversations"])
    conversations_df.write.parquet(str(tmp_path / "conversations.parquet"))
    [row] = run(spark, "conversation_texts", tmp_path)
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["Hello."]

    output_files = set((tmp_path / "out").iterdir())
    with pytest.raises(SystemExit):
        run(spark, "conversation_texts", tmp_path)
    assert set((tmp_path / "out").iterdir()) == output_files


def test_job_cleans_up_temporary_files(spark, tmp_path):
    corpus(spark, EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    scratch_dir = Path(get_shared_folder(spark))
    files_before = set(scratch_dir.rglob("*.parquet"))
    assert len(run(spark, "document_shards", tmp_path)) == len(EDGE_CASE_TEXTS)
    assert set(scratch_dir.rglob("*.parquet")) == files_before


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(argv=["--help"])
    assert {job.__name__ for job in OPERATOR_JOBS} <= set(
        capsys.readouterr().out.split()
    )

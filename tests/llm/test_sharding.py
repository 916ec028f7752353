"""Tests that shards are balanced, deterministic and stratified by source, with contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from castmill.llm import queries
from castmill.llm.corpus import read_table
from castmill.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    with_conflicting_columns,
)

DOC_SOURCE_SCHEMA = "doc_id long, source string"


def collect_shards(sharded_df, num_shards: int) -> list[list]:
    """Return each shard's rows in slot order, asserting balanced sizes and contiguous slots."""
    rows_by_shard = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: row.slot):
        assert row.slot == len(rows_by_shard[row.shard]) and 0 <= row.shard < num_shards
        rows_by_shard[row.shard].append(row)
    sizes = [len(rows_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    return [rows_by_shard[shard] for shard in range(num_shards)]


def test_each_shard_and_its_first_half_match_source_distribution(
    spark, without_broadcasts
):
    source_counts = Counter({"hot": 2000, "books": 700, None: 290, "rare": 13})
    docs_df = create_df(
        spark, list(enumerate(source_counts.elements())), DOC_SOURCE_SCHEMA
    )
    for rows in collect_shards(assign_shards(docs_df, 8), 8):
        for subset in (rows, rows[: len(rows) // 2]):
            actual = Counter(row.source for row in subset)
            assert all(
                abs(actual[source] - n * len(subset) / 3003) <= 2
                for source, n in source_counts.items()
            )


def test_distributes_single_row_sources_across_shards(spark):
    docs_df = create_df(
        spark,
        [(i, f"site{i}" if i % 2 else "big") for i in range(2000)],
        DOC_SOURCE_SCHEMA,
    )
    for rows in collect_shards(assign_shards(docs_df, 4), 4):
        assert 220 < sum(row.source == "big" for row in rows) < 280


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_df(spark, [(i, str(i % 3)) for i in range(300)], DOC_SOURCE_SCHEMA)
    baseline = collect_shards(assign_shards(docs_df, 4), 4)
    assert collect_shards(assign_shards(docs_df.repartition(7), 4), 4) == baseline
    assert collect_shards(assign_shards(docs_df, 4, seed=1), 4) != baseline


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, "a")] * 11 + [(None, "a")] * 2]
)
def test_assigns_one_slot_per_edge_case_row_and_preserves_columns(spark, rows):
    docs_df = with_conflicting_columns(create_df(spark, rows, DOC_SOURCE_SCHEMA))
    sharded_df = assign_shards(docs_df, 8)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    actual = Counter(
        row[:-2] for shard in collect_shards(sharded_df, 8) for row in shard
    )
    assert actual == Counter(map(tuple, docs_df.collect()))


def test_written_shards_contain_all_texts_in_slot_order(spark, tmp_path):
    write_shards(corpus(spark, EDGE_CASE_TEXTS * 4), str(tmp_path / "out"), 2)
    partitions = [
        pq.read_table(tmp_path / "out" / f"shard={shard}").to_pydict()
        for shard in (0, 1)
    ]
    assert all(partition["slot"] == list(range(14)) for partition in partitions)
    assert Counter(partitions[0]["text"] + partitions[1]["text"]) == Counter(
        EDGE_CASE_TEXTS * 4
    )


def test_shards_contain_entire_sample_corpus(spark, usual_folder):
    documents = read_table(spark, usual_folder, "documents").collect()
    shards = collect_shards(queries.document_shards(spark, usual_folder), 8)
    assert sorted(row[:3] for rows in shards for row in rows) == sorted(
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()))
        for row in documents
    )

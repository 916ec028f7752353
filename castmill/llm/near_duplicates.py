"""Near-duplicate detection using MinHash LSH with tensored banding and exact pair verification.

Documents with identical shingle sets are collapsed first. Banding then generates candidate pairs in
two passes. After each pass, pairs verified against the full shingle sets are merged into connected
components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.llm.components import find_connected_components
from castmill.llm.duplicate_pairs import (
    verify_pairs,
    generate_pivot_pairs,
    generate_remaining_pairs,
)
from castmill.llm.minhash import Banding, hash_shingles, signature
from castmill.llm.tables import materialize_lookup
from castmill.runtime import materialize, materialize_with_count


def group_near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    width: int = 5,
    banding: Banding | None = None,
    tile_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds
    its distinct sequences of ``width`` consecutive words; a shorter text forms a single shingle.
    Two texts match if their Jaccard similarity is at least ``percent`` percent. Each component is
    identified by its smallest ID, and that document is kept. The default banding misses one in
    100,000 pairs exactly at the threshold, and far fewer above it.

    Null texts and texts with no words never match. Rows that share an ID are treated as one
    document with multiple texts. Rows with a null ID are kept and have no component. Other columns
    are ignored.
    """
    banding = banding or Banding.for_similarity(percent / 100)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with_signature = texts.select(
        "doc_id", signature(F.col("text"), width, banding).alias("signature")
    )
    signatures = materialize(with_signature.select("doc_id", "signature.*"))
    distinct_sets = materialize(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_hash", "n_shingles", "halves", "sketch")
        .agg(F.min("doc_id").alias("id"))
    )

    candidates = materialize(_filter_shared_half_keys(distinct_sets))
    candidate_texts = texts.toDF("id", "text").join(
        materialize_lookup(candidates.select("id")), "id", "semi"
    )
    shingle_sets = materialize(
        candidate_texts.select("id", hash_shingles(F.col("text"), width).alias("set"))
    )
    groups = _find_components(candidates, shingle_sets, percent, tile_rows)

    components = distinct_sets.join(groups, "id", "left").select(
        "set_hash", F.coalesce("component_id", "id").alias("component_id")
    )
    doc_id = F.col("doc_id")
    component_id = F.when(doc_id.isNotNull(), F.coalesce("component_id", doc_id))
    return signatures.join(materialize(components), "set_hash", "left").select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, unchanged, with one row per repeated ID."""
    groups = group_near_duplicates(documents, percent, width).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates, repeated_id_count = materialize_with_count(
        id_stats.filter("NOT kept OR rows > 1"), F.col("kept")
    )
    deduplicated = documents.join(
        materialize_lookup(duplicates.select("doc_id")), "doc_id", "anti"
    )
    if repeated_id_count:
        repeated_rows = documents.join(
            duplicates.filter("kept").select("doc_id"), "doc_id", "semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["doc_id"]))
    return deduplicated.to(documents.schema)


def _filter_shared_half_keys(distinct_sets: DataFrame) -> DataFrame:
    """Keep sets that share at least two half keys with others, dropping their unshared ``halves``.

    A table key containing a unique half key would produce a singleton bucket. Filtering these out
    means most of the corpus is shuffled once per half key rather than once per table.
    """
    unique_halves = (
        distinct_sets.select(F.col("id"), F.explode("halves").alias("half"))
        .groupBy("half")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.collect_list("half").alias("own"))
    )
    shared_halves = F.array_except("halves", F.coalesce("own", F.array()))
    return (
        distinct_sets.join(unique_halves, "id", "left")
        .select("id", "n_shingles", "sketch", shared_halves.alias("halves"))
        .filter(F.size("halves") >= 2)
    )


def _find_components(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int, tile_rows: int
) -> DataFrame:
    """Map each candidate ``id`` to the smallest ID reachable through verified pairs."""
    pivot_edges = verify_pairs(
        generate_pivot_pairs(candidates, percent), shingle_sets, percent
    )
    pivot_groups = materialize(
        _merge_groups(candidates.withColumn("group", F.col("id")), pivot_edges)
    )
    remaining_pairs = generate_remaining_pairs(
        pivot_groups, shingle_sets, percent, tile_rows
    )
    group_edges = verify_pairs(remaining_pairs, shingle_sets, percent).select(
        "group_a", "group_b"
    )
    groups = materialize(_merge_groups(pivot_groups.select("id", "group"), group_edges))
    component_ids = materialize_lookup(
        groups.groupBy("group").agg(F.min("id").alias("component_id"))
    )
    return groups.join(component_ids, "group").drop("group")


def _merge_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``group`` to all members of groups connected by ``edges``."""
    roots = materialize_lookup(find_connected_components(edges).toDF("group", "root"))
    merged = members.join(roots, "group", "left")
    return merged.withColumn("group", F.coalesce("root", "group")).drop("root")

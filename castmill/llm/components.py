"""Connected components of an edge list, computed by recursively contracting bounded partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.runtime import materialize, materialize_with_count


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the ``root`` of its component.

    Edges are partitioned round-robin, so high-degree nodes cause no skew. Each partition is
    contracted to its roots, and roots that share a node form the next, smaller graph. Roots are
    chosen by hash, so even a long chain shrinks by a constant factor in each round.
    """
    edges, num_edges = materialize_with_count(edges.toDF("a", "b"))
    num_partitions = max(1, math.ceil(num_edges / edges_per_task))
    ranked = edges.withColumns({"rank_a": F.xxhash64("a"), "rank_b": F.xxhash64("b")})
    forest = materialize(
        ranked.repartition(num_partitions).mapInArrow(
            _contract_block, "node long, root long"
        )
    )
    if num_partitions == 1:
        return forest

    leader = F.min_by("root", F.xxhash64("root")).alias("leader")
    leaders = materialize(forest.groupBy("node").agg(leader))
    root_edges = (
        forest.join(leaders, "node").filter("root != leader").select("root", "leader")
    )
    leader_roots = find_connected_components(
        root_edges.distinct(), edges_per_task
    ).toDF("leader", "root")
    return leaders.join(leader_roots, "leader", "left").select(
        "node", F.coalesce("root", "leader").alias("root")
    )


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-ranked node of its local component."""
    batch_list = list(batches)
    if not batch_list:
        return
    a, b, *ranks = (
        column.to_numpy() for column in pa.Table.from_batches(batch_list).columns
    )
    _, first_indices, edges = np.unique(
        np.concatenate(ranks), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b]).astype(np.int64)[first_indices]
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})

"""Graph algorithms over an edge list of distinct ``character_id``, ``episode_id`` pairs.

The graph is kept bipartite, so an episode's cast is never expanded into all character pairs. Each
step is a join followed by an aggregation. Iteration state is materialized to shared storage, which
truncates lineage and lets the loops survive executor loss.
"""

from __future__ import annotations

from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.operators.frames import prepare_skew_join, with_tags, union_all
from castmill.runtime import ScratchTable, materialize, materialize_with_count

_CHARACTER = "character_id"
_EPISODE = "episode_id"
_OPPOSITE_SIDE = {_CHARACTER: _EPISODE, _EPISODE: _CHARACTER}

# Steps in the same plan reuse the edge shuffles, but all are recomputed if an executor is lost.
_STEPS_PER_WRITE = 7

# Prune and rewrite the edge list once this fraction of it is no longer needed.
_STALE_FRACTION = 0.25


def compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    """Compute the ``degree`` of each node on one side of the bipartite graph."""
    return prepare_skew_join(edges.groupBy(side).agg(F.count("*").alias("degree")))


def find_character_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component (``group``) to each character sharing an episode with another.

    Contracts neighboring nodes into leaders chosen by hash until no edges remain. Each pass shrinks
    even a long path by a constant factor, so the number of passes is logarithmic in its length.
    """
    star_centers = prepare_skew_join(
        edges.groupBy(_EPISODE).agg(F.min(_CHARACTER).alias("b"))
    )
    star_edges = edges.join(star_centers, _EPISODE).withColumnRenamed(_CHARACTER, "a")
    active_edges, edge_count = materialize_with_count(_normalize_edges(star_edges))
    leader_maps = [materialize(_assign_leaders(active_edges, salt=0))]
    while edge_count:
        for end in ("a", "b"):
            active_edges = active_edges.join(
                leader_maps[-1].withColumnRenamed("node", end), end
            )
            active_edges = active_edges.withColumn(end, F.col("leader")).drop("leader")
        active_edges, edge_count = materialize_with_count(
            _normalize_edges(active_edges)
        )
        if edge_count:
            leader_maps.append(
                materialize(_assign_leaders(active_edges, salt=len(leader_maps)))
            )

    components = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        final_leaders = components.toDF("leader", "final_leader")
        components = leader_map.join(final_leaders, "leader", "left").select(
            "node", F.coalesce("final_leader", "leader").alias("leader")
        )
    return components.toDF(_CHARACTER, "group")


def compute_hop_distances(
    edges: DataFrame, sources: DataFrame, stale_share: float = _STALE_FRACTION
) -> DataFrame:
    """Compute the minimum ``hops`` (shared episodes) from ``sources`` to each reachable character.

    Uses breadth-first search. Each episode only needs to be traversed once, so its edges are pruned
    after a large frontier is expanded, which makes a long tail of small frontiers cheap. A node's
    neighbors lie in the previous, current or next level, so two levels suffice as the visited set.
    """
    distances = ScratchTable(edges.sparkSession, f"{_CHARACTER} bigint, hops int")
    frontier = prev_frontier = sources.select(_CHARACTER)
    edge_count, stale_count = edges.count(), 0
    for hops in count():
        distances.append(frontier.withColumn("hops", F.lit(hops)))
        frontier_edges = edges.join(frontier, _CHARACTER, "left_semi")
        episodes = materialize(frontier_edges.select(_EPISODE).distinct())
        traversed = edges.join(episodes, _EPISODE, "left_semi")
        unvisited = compute_degrees(traversed, _CHARACTER).join(
            frontier.union(prev_frontier), _CHARACTER, "left_anti"
        )
        unvisited, degree_sum = materialize_with_count(unvisited, weight="degree")
        if not degree_sum:
            return distances.read()
        prev_frontier = frontier
        frontier = unvisited.select(_CHARACTER)
        stale_count = stale_count + degree_sum
        if stale_count >= stale_share * edge_count:
            edges, edge_count = materialize_with_count(
                edges.join(episodes, _EPISODE, "left_anti")
            )
            stale_count = 0


def compute_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run fixed-iteration PageRank, returning ``entity``, ``id``, ``degree`` and ``score``.

    Each side's scores depend only on the other side's, so each step propagates two consecutive
    iterations in a single direction, which halves the work. Scores are initialized to 1 and
    normalized to sum to 1 at the end.
    """
    score_aggs = [
        (1 - damping + damping * F.sum(name)).alias(name)
        for name in ("earlier", "later")
    ]

    def propagate_scores(scores: DataFrame, side: str) -> DataFrame:
        contribs = scores.selectExpr(
            side, "earlier / degree AS earlier", "later / degree AS later"
        )
        messages = edges.join(prepare_skew_join(contribs), side)
        return messages.groupBy(_OPPOSITE_SIDE[side]).agg(
            F.count("*").alias("degree"), *score_aggs
        )

    init_score = F.lit(1.0)
    side = _CHARACTER
    scores = compute_degrees(edges, side).withColumns(
        {"earlier": init_score, "later": init_score}
    )
    for step in range(1, iterations + 1):
        scores, side = propagate_scores(scores, side), _OPPOSITE_SIDE[side]
        if step == 1:
            scores = scores.withColumn("earlier", init_score)
        if step % _STEPS_PER_WRITE == 0 and step < iterations:
            scores = materialize(scores)

    side_scores, side_count = materialize_with_count(scores)
    opposite_scores, opposite_count = materialize_with_count(
        propagate_scores(side_scores, side)
    )
    node_count = max(side_count + opposite_count, 1)
    return _union_sides(
        {
            side: side_scores.select(
                side, "degree", (F.col("later") / node_count).alias("score")
            ),
            _OPPOSITE_SIDE[side]: opposite_scores.select(
                _OPPOSITE_SIDE[side],
                "degree",
                (F.col("earlier") / node_count).alias("score"),
            ),
        }
    )


def find_k_core_characters(
    edges: DataFrame, k: int, stale_share: float = _STALE_FRACTION
) -> DataFrame:
    """Find the characters in the k-core, the largest subgraph with every degree at least ``k``.

    Returns each character with its ``degree`` in the core. Nodes with degree below ``k`` are peeled
    from alternating sides. Degrees are computed once, then decremented only for neighbors of
    removed nodes. Edges of removed nodes are pruned periodically.
    """
    is_below_k = F.col("degree") < k
    nodes, pending_edge_counts = {}, {}

    def materialize_degrees(side: str, degrees: DataFrame) -> None:
        peeled_degree = F.when(is_below_k, F.col("degree"))
        nodes[side], pending_edge_counts[side] = materialize_with_count(
            degrees, weight=peeled_degree
        )

    for side in _OPPOSITE_SIDE:
        materialize_degrees(side, compute_degrees(edges, side))
    edge_count, stale_count = edges.count(), 0
    for side, opposite in cycle(_OPPOSITE_SIDE.items()):
        if not any(pending_edge_counts.values()):
            return nodes[_CHARACTER].filter(~is_below_k)
        removed_edges = edges.join(nodes[side].filter(is_below_k), side, "left_semi")
        decrements = compute_degrees(removed_edges, opposite).withColumnRenamed(
            "degree", "lost"
        )
        joined = nodes[opposite].join(decrements, opposite, "left")
        materialize_degrees(
            opposite, joined.selectExpr(opposite, "degree - zeroifnull(lost) AS degree")
        )
        stale_count += pending_edge_counts[side]
        nodes[side], pending_edge_counts[side] = nodes[side].filter(~is_below_k), 0
        if stale_count >= stale_share * edge_count:
            for join_key, remaining_nodes in nodes.items():
                edges = edges.join(remaining_nodes, join_key, "left_semi")
            edges, edge_count = materialize_with_count(edges)
            stale_count = 0


def detect_communities(
    edges: DataFrame, refinements: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return character and episode DataFrames with each node's ``degree`` and ``community_id``.

    Uses weighted label propagation. A character's vote weight decays smoothly as its degree exceeds
    the typical degree, since a main character who appears everywhere carries no signal about story
    arcs. Each episode is initially labeled with its character of highest total vote weight. The two
    sides then alternate adopting a neighbor's label. Nodes on the same side are independent of each
    other, so they are updated in parallel.

    The first pass assigns labels by weighted vote, breaking ties toward the larger community to
    reduce fragmentation. Each refinement assigns the label with the highest modularity gain
    (Barber, "Modularity and community detection in bipartite networks", 2007).
    """
    degree_edges = edges
    for side in _OPPOSITE_SIDE:
        degrees = compute_degrees(edges, side).withColumnRenamed(
            "degree", f"{side}_degree"
        )
        degree_edges = degree_edges.join(degrees, side)
    degree_edges, edge_count = materialize_with_count(degree_edges)
    character_degree = F.col(f"{_CHARACTER}_degree")
    weight = _vote_weight(degree_edges)

    def propagate_labels(
        labels: DataFrame, side: str, use_modularity: bool
    ) -> DataFrame:
        opposite = _OPPOSITE_SIDE[side]
        degree_col = f"{side}_degree"
        if use_modularity:
            votes = F.count("*")
            community_size = F.sum(f"{opposite}_degree")
            gain = F.expr(f"votes - {degree_col} * (mass / {max(edge_count, 1)})")
        else:
            votes = F.sum(weight)
            community_size = F.count("*")
            gain = F.struct("votes", "mass")
        community_sizes = labels.groupBy("community_id").agg(
            community_size.alias("mass")
        )
        return materialize(
            degree_edges.join(labels.select(opposite, "community_id"), opposite)
            .groupBy(side, degree_col, "community_id")
            .agg(votes.alias("votes"))
            .join(prepare_skew_join(community_sizes), "community_id")
            .groupBy(side, degree_col)
            .agg(
                F.max_by("community_id", F.struct(gain, "community_id")).alias(
                    "community_id"
                )
            )
        )

    episodes = degree_edges.groupBy(_EPISODE, f"{_EPISODE}_degree").agg(
        F.max_by(_CHARACTER, F.struct(weight * character_degree, _CHARACTER)).alias(
            "community_id"
        )
    )
    for iteration in range(1 + refinements):
        characters = propagate_labels(
            episodes, _CHARACTER, use_modularity=iteration > 0
        )
        episodes = propagate_labels(characters, _EPISODE, use_modularity=iteration > 0)
    columns = ("degree", "community_id")
    return characters.toDF(_CHARACTER, *columns), episodes.toDF(_EPISODE, *columns)


def assign_node_communities(edges: DataFrame) -> DataFrame:
    """Union the `detect_communities` results into ``entity``, ``id`` and ``community_id`` rows."""
    return _union_sides(dict(zip(_OPPOSITE_SIDE, detect_communities(edges)))).drop(
        "degree"
    )


def _vote_weight(degree_edges: DataFrame) -> Column:
    """Compute a character's vote weight from its degree.

    The weight is halved at six times the geometric mean of character degree over all edges, and is
    zero for a character in every episode. It is an integer so that sums don't depend on row order.
    """
    degree = F.col(f"{_CHARACTER}_degree")
    geomean_degree, episode_count = degree_edges.agg(
        F.round(F.exp(F.avg(F.log(degree))), 3),
        F.round(F.sum(1 / F.col(f"{_EPISODE}_degree"))),
    ).first()
    absence_rate = 1 - degree / (episode_count or 1)
    return F.floor(
        1e6 * absence_rate / (1 + (degree / (6 * (geomean_degree or 1))) ** 4)
    )


def _union_sides(nodes_by_side: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        with_tags(nodes.withColumnRenamed(side, "id"), entity=side.removesuffix("_id"))
        for side, nodes in nodes_by_side.items()
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Canonicalize undirected edges to ``a < b``, removing self-loops and duplicates."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a < b").distinct()


def _assign_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to the ``leader`` it is contracted into.

    The leader is the node's lowest-hash neighbor, or that neighbor's own lowest-hash neighbor if it
    hashes lower. The second hop lets a hub and all its spokes converge on one leader in one pass.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(salt), node_col)

    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_neighbors = symmetric_edges.groupBy("node").agg(
        F.min_by("other", hash_node("other")).alias("favourite")
    )
    second_hops = prepare_skew_join(min_neighbors).toDF("favourite", "onward")
    use_second_hop = hash_node("onward") < hash_node("favourite")
    leader = F.when(use_second_hop, F.col("onward")).otherwise(F.col("favourite"))
    return min_neighbors.join(second_hops, "favourite").select(
        "node", leader.alias("leader")
    )

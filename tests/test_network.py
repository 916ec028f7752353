"""Tests comparing graph metrics and overlap searches with brute force on small synthetic data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from castmill.operators import graph
from castmill.operators.overlaps import (
    find_candidate_cast_pairs,
    find_repeated_co_appearances,
    find_similar_casts,
)
from castmill.plans import analytics
from castmill.plans.warehouse_sql import CHARACTER_EPISODE_VIEW
from tests.odd_inputs import MAX_BIGINT, DST_START_DATE
from tests.support import assert_rows_equal, create_df, run_duckdb_query, write_inputs

EDGE_SCHEMA = "character_id bigint, episode_id bigint"


def build_mixed_topology_casts() -> dict[int, set[int]]:
    """Build four components: a dense cluster with a hub and a tail, a single-character episode,
    a chain that k-core pruning removes over several rounds, and a three-character clique.
    """
    rng = random.Random(7)
    casts = {
        episode: {1, *rng.sample(range(2, 30), rng.randint(1, 4))}
        for episode in range(30)
    }
    casts |= {100: {2, -5}, 101: {-5, MAX_BIGINT}, 102: {MAX_BIGINT, 40}, 103: {41}}
    casts |= {110 + step: {70 + step, 71 + step, 72 + step} for step in range(9)}
    return casts | {episode: {50, 51, 52} for episode in (200, 201, MAX_BIGINT)}


CASTS = build_mixed_topology_casts()
EDGES = [(character, episode) for episode, cast in CASTS.items() for character in cast]
CHARACTER_IDS = {60, *(character for character, _ in EDGES)}


@pytest.fixture(scope="module")
def serial(spark, tmp_path_factory) -> str:
    """Write `CASTS` as bronze tables and return the input folder.

    Includes an unknown character and a rejected episode, neither of which should produce edges.
    """
    episodes = [
        (id, "Name", None, None, str([*cast, *cast, 999])) for id, cast in CASTS.items()
    ]
    tables = {
        "bronze_character": [(str(id), *[None] * 5) for id in CHARACTER_IDS],
        "bronze_episode": [
            *episodes,
            episodes[0],
            (300, "Name", "soon", None, "[1, 50]"),
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("serial"), tables)


def reference_distances(source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for character in queue:
        for cast in CASTS.values():
            for neighbour in cast - set(distances) if character in cast else ():
                distances[neighbour] = distances[character] + 1
                queue.append(neighbour)
    return distances


def reference_modularity(edges: list[tuple], nodes: list[tuple]) -> float:
    labels = {(entity, id): community for entity, id, community in nodes}
    edge_labels = [
        (labels["character", src], labels["episode", dst]) for src, dst in edges
    ]
    src_degrees, dst_degrees = (Counter(side) for side in zip(*edge_labels))
    degree_product_sum = sum(
        src_degrees[community] * dst_degrees[community] for community in src_degrees
    )
    return (
        sum(a == b for a, b in edge_labels) / len(edge_labels)
        - degree_product_sum / len(edge_labels) ** 2
    )


def test_components_are_labelled_by_min_character_id(spark, serial):
    expected = [
        (id, min(reference_distances(id)), len(reference_distances(id)))
        for id in CHARACTER_IDS
    ]
    assert_rows_equal(analytics.character_components(spark, serial), expected)


def test_long_chain_forms_one_connected_component(spark):
    chain = [(episode + offset, episode) for episode in range(300) for offset in (0, 1)]
    components = graph.find_character_components(create_df(spark, chain, EDGE_SCHEMA))
    assert_rows_equal(components.groupBy("group").count().select("count"), [(301,)])


def test_separation_counts_hops_from_lead_character(spark, serial):
    distances = reference_distances(1)
    expected = [(id, 1, distances.get(id)) for id in CHARACTER_IDS]
    assert_rows_equal(analytics.character_separation(spark, serial), expected)


@pytest.mark.parametrize("stale_share", [0, 100])
def test_pruning_visited_episodes_preserves_distances(spark, stale_share):
    source_df = create_df(spark, [(40,)], "character_id bigint")
    result_df = graph.compute_hop_distances(
        create_df(spark, EDGES, EDGE_SCHEMA), source_df, stale_share
    )
    assert_rows_equal(result_df, reference_distances(40).items())


def reference_page_rank(iterations: int) -> list[tuple]:
    neighbours = defaultdict(list)
    for character, episode in EDGES:
        neighbours["character", character].append(("episode", episode))
        neighbours["episode", episode].append(("character", character))
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(neighbours)
            + 0.85 * sum(map(contributions.get, adjacent_nodes))
            for node, adjacent_nodes in neighbours.items()
        }
    return [
        (*node, len(neighbours[node]), pytest.approx(scores[node], rel=1e-12))
        for node in sorted(neighbours)
    ]


def test_pagerank_matches_reference_after_twenty_iterations(spark, serial):
    assert sorted(
        analytics.character_rank(spark, serial).collect()
    ) == reference_page_rank(20)


def test_pagerank_matches_reference_for_odd_iteration_count(spark):
    result_df = graph.compute_pagerank(
        create_df(spark, EDGES, EDGE_SCHEMA), iterations=3
    )
    assert sorted(result_df.collect()) == reference_page_rank(3)


def test_k_core_matches_iterative_pruning(spark, serial):
    core_edges, pruning_rounds = EDGES, 0
    while True:
        episode_counts, cast_sizes = (Counter(side) for side in zip(*core_edges))
        remaining_edges = [
            edge
            for edge in core_edges
            if episode_counts[edge[0]] >= 3 and cast_sizes[edge[1]] >= 3
        ]
        if remaining_edges == core_edges:
            break
        core_edges, pruning_rounds = remaining_edges, pruning_rounds + 1
    assert pruning_rounds > 2
    total_counts = Counter(character for character, _ in EDGES)
    expected = [(id, count, total_counts[id]) for id, count in episode_counts.items()]
    assert_rows_equal(analytics.core_cast(spark, serial), expected)
    eagerly_pruned_df = graph.find_k_core_characters(
        create_df(spark, EDGES, EDGE_SCHEMA), 3, stale_share=0
    )
    assert_rows_equal(eagerly_pruned_df, episode_counts.items())


def test_recovers_planted_communities_despite_hub_node(spark):
    rng = random.Random(3)
    edges = [
        (character, episode)
        for episode in range(80)
        for character in (
            0,
            *(1 + episode % 8 * 4 + n for n in rng.sample(range(4), 3)),
        )
    ]
    nodes = graph.assign_node_communities(
        create_df(spark, edges, EDGE_SCHEMA)
    ).collect()
    label_pairs = {
        (id % 8, community) for entity, id, community in nodes if entity == "episode"
    }
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 8


def test_communities_have_high_modularity_and_are_deterministic(spark, usual_folder):
    edges = [row[:2] for row in run_duckdb_query(CHARACTER_EPISODE_VIEW, usual_folder)]
    nodes = analytics.cast_communities(spark, usual_folder).collect()
    assert len(nodes) == sum(len(set(side)) for side in zip(*edges))
    assert reference_modularity(edges, nodes) >= 0.5
    assert_rows_equal(
        graph.assign_node_communities(create_df(spark, edges[::-1], EDGE_SCHEMA)), nodes
    )


def build_overlapping_casts() -> dict[int, set[int]]:
    """Build variants of a few different-sized casts, many identical or at 0.7 Jaccard similarity."""
    rng = random.Random(11)
    casts = {}
    for episode in range(120):
        base_cast = range(episode % 4 * 3, episode % 4 * 7 + 6)
        casts[episode] = {
            -1,
            *rng.sample(base_cast, len(base_cast) - rng.randint(0, 3)),
        }
    return casts | {
        200: set(range(100, 107)),
        201: set(range(100, 110)),
        202: set(range(-1, 150)),
    }


@pytest.mark.parametrize("tile_rows", [3, 256])
def test_co_appearances_are_exact_for_any_tile_size(spark, tile_rows):
    def get_air_date(episode):
        return (
            DST_START_DATE.date().replace(year=2300 - episode) if episode % 3 else None
        )

    rows = [
        (id, episode, get_air_date(episode))
        for episode, cast in build_overlapping_casts().items()
        for id in cast
    ]
    episode_sets = defaultdict(set)
    for character, episode, _ in rows:
        episode_sets[character].add(episode)
    expected = []
    for a, b in combinations(sorted(episode_sets), 2):
        shared = episode_sets[a] & episode_sets[b]
        if len(shared) >= 2:
            first_date = min(filter(None, map(get_air_date, shared)), default=None)
            expected.append(
                (
                    a,
                    b,
                    len(shared),
                    len(shared) / len(episode_sets[a] | episode_sets[b]),
                    first_date,
                )
            )
    appearances_df = create_df(spark, rows, f"{EDGE_SCHEMA}, air_date date")
    assert_rows_equal(find_repeated_co_appearances(appearances_df, tile_rows), expected)


@pytest.mark.parametrize("largest_array", [9, 13, 1000])
def test_similar_casts_are_exact_for_any_array_size_limit(spark, largest_array):
    casts = build_overlapping_casts()
    expected = [
        (a, b, len(cast_a & cast_b), len(cast_a & cast_b) / len(cast_a | cast_b))
        for (a, cast_a), (b, cast_b) in combinations(casts.items(), 2)
        if min(len(cast_a), len(cast_b)) >= 5
        and 10 * len(cast_a & cast_b) >= 7 * len(cast_a | cast_b)
    ]
    assert (200, 201, 7, 0.7) in expected
    edges_df = create_df(
        spark,
        [(id, episode) for episode, cast in casts.items() for id in cast],
        EDGE_SCHEMA,
    )
    assert_rows_equal(
        find_similar_casts(edges_df, largest_array=largest_array, tile_rows=3), expected
    )


def test_similar_casts_of_all_sizes_are_found_at_any_threshold(spark):
    rng = random.Random(5)
    sizes = [*range(1, 75), *range(1, 25)]
    casts = {
        n: set(rng.sample(range(size + size // 6 + 1), size))
        for n, size in enumerate(sizes)
    }
    edges_df = create_df(
        spark,
        [(id, episode) for episode, cast in casts.items() for id in cast],
        EDGE_SCHEMA,
    )
    for threshold in (Fraction(7, 10), Fraction(1, 3)):
        expected = [
            (a, b)
            for (a, cast_a), (b, cast_b) in combinations(casts.items(), 2)
            if len(cast_a & cast_b) >= threshold * len(cast_a | cast_b)
        ]
        result_df = find_similar_casts(edges_df, threshold, smallest_cast=1)
        assert_rows_equal(result_df.select("episode_a", "episode_b"), expected)


def test_recurring_casts_produce_few_candidate_pairs(spark):
    rng = random.Random(1)
    rows = [(episode, sorted(rng.sample(range(60), 8))) for episode in range(8000)]
    casts_df = create_df(spark, rows, "digest bigint, members array<bigint>")
    assert find_candidate_cast_pairs(casts_df, Fraction(7, 10)).count() < 250_000

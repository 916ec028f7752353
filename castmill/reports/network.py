"""Graph analytics on the bipartite graph of characters and episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.model import EPISODE
from castmill.operators import graph
from castmill.operators.frames import create_literal_df, prepare_skew_join
from castmill.operators.overlaps import find_repeated_co_appearances, find_similar_casts
from castmill.operators.silver import Silver
from castmill.runtime import materialize


def materialize_edges(silver: Silver, *extra_columns: str) -> DataFrame:
    """Materialize appearances as a character-episode edge list for reuse by graph algorithms."""
    return materialize(
        silver.appearances.select("character_id", "episode_id", *extra_columns)
    )


def story_worlds(silver: Silver) -> DataFrame:
    """Return each character's connected component id (the minimum character id) and size."""
    members = (
        silver.characters.select("character_id")
        .join(
            graph.find_character_components(materialize_edges(silver)),
            "character_id",
            "left",
        )
        .withColumn("group", F.coalesce("group", "character_id"))
    )
    components = members.groupBy("group").agg(
        F.min("character_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return members.join(prepare_skew_join(components), "group").drop("group")


def separation_from_lead(silver: Silver) -> DataFrame:
    """Return each character's ``hops`` from the one with the most episodes; null if unreachable."""
    edges = materialize_edges(silver)
    lead_row = (
        graph.compute_degrees(edges, "character_id")
        .orderBy(F.desc("degree"), "character_id")
        .first()
    )
    lead_id = lead_row.character_id if lead_row else None
    source_df = create_literal_df(
        edges.sparkSession, [{"character_id": lead_id}], "character_id bigint"
    )
    lead_id_column = F.lit(lead_id).cast("bigint").alias("lead_id")
    characters = silver.characters.select("character_id", lead_id_column)
    return characters.join(
        graph.compute_hop_distances(edges, source_df), "character_id", "left"
    )


def central_nodes(silver: Silver) -> DataFrame:
    """Return the PageRank of each character and episode after 20 iterations."""
    return graph.compute_pagerank(materialize_edges(silver))


def recurring_core(silver: Silver, least: int = 3) -> DataFrame:
    """Return the characters in the k-core (k = ``least``), with core and total episode counts."""
    edges = materialize_edges(silver)
    core_degrees = graph.find_k_core_characters(edges, least).withColumnRenamed(
        "degree", "core_episodes"
    )
    total_degrees = graph.compute_degrees(edges, "character_id").withColumnRenamed(
        "degree", "all_episodes"
    )
    return core_degrees.join(total_degrees, "character_id")


def story_arcs(silver: Silver) -> DataFrame:
    """Run community detection to assign a ``community_id`` to each character and episode."""
    return graph.assign_node_communities(materialize_edges(silver))


def frequent_partners(silver: Silver) -> DataFrame:
    """Return pairs of characters that appear together in at least two episodes."""
    return find_repeated_co_appearances(materialize_edges(silver, "air_date"))


def lookalike_episodes(silver: Silver) -> DataFrame:
    """Return episode pairs whose casts have five or more characters and overlap by at least 70%."""
    return find_similar_casts(materialize(silver.table(EPISODE.bridge)))

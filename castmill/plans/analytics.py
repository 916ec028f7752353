"""Reports, graph metrics, data profiles and models for the cast data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castmill.learning.casting import suggest_and_evaluate
from castmill.learning.quality import ModelMetric, write_metric
from castmill.learning.segments import segment_characters
from castmill.learning.status import predict_status
from castmill.model import ENTITIES, EPISODE
from castmill.operators.frames import with_tags, union_all
from castmill.reports import cast, network, profiles
from castmill.sources.inputs import Inputs
from castmill.sources.warehouse import Warehouse


def character_appearance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each character's episodes, debut, last appearance and residences.

    Returns one row per character, including those with no appearances.
    """
    return cast.character_summaries(Inputs(spark, folder).silver())


def episode_cast_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each episode's cast by size, gender and status.

    Returns one row per episode, counting only characters present in the character dimension.
    """
    return cast.cast_profiles(Inputs(spark, folder).silver())


def location_population(spark: SparkSession, folder: str) -> DataFrame:
    """Count each location's residents and rank the locations within their dimension.

    Returns one row per location. Ties share a rank. "Dimension" here means a fictional world in the
    series, not a dimension table.
    """
    return cast.populations(Inputs(spark, folder).silver())


def top_characters_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten characters with the most appearances in each season.

    The season is parsed from a code such as S01E02; episodes with other formats are excluded.
    """
    return cast.season_leaders(Inputs(spark, folder).silver())


def appearance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up appearances by residence dimension, residence type and air year, with subtotals.

    Character and episode counts are exact distinct counts at each level, so unlike row counts they
    are not additive.
    """
    return cast.home_year_rollup(Inputs(spark, folder).silver())


def character_comebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find characters that reappear after a gap of more than a year.

    Returns one row per character and return date. Episodes without an air date are ignored.
    """
    return cast.comebacks(Inputs(spark, folder).silver())


def debut_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute character retention by debut-year cohort.

    Returns one row per debut year and later year. Characters count as retained whether or not they
    appeared in between.
    """
    return cast.cohort_retention(Inputs(spark, folder).silver())


def episode_main_residence(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most common residence of each episode's cast.

    A character with several residences counts toward each. Episodes whose cast has no known
    residence are omitted.
    """
    return cast.main_residences(Inputs(spark, folder).silver())


def co_appearance_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find character pairs that repeatedly appear together, with their Jaccard similarity.

    Returns one row per pair with two or more shared episodes. ``jaccard`` is the number of shared
    episodes divided by the number featuring either character.
    """
    return network.frequent_partners(Inputs(spark, folder).silver())


def similar_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episode pairs with near-duplicate casts.

    These are sequels or duplicate entries. Returns every pair of casts with five or more members
    and a ``jaccard`` of at least 0.7.
    """
    return network.lookalike_episodes(Inputs(spark, folder).silver())


def character_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of characters linked by shared episodes.

    Each component is labelled with its minimum ID. A character with no episodes is a singleton.
    """
    return network.story_worlds(Inputs(spark, folder).silver())


def character_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each character's shortest-path distance from the lead via shared episodes.

    The lead is the character with the most episodes. ``hops`` is null for unreachable characters.
    """
    return network.separation_from_lead(Inputs(spark, folder).silver())


def character_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centrality of each character and episode in the appearance graph.

    Uses PageRank with 20 iterations and a damping factor of 0.85. Scores sum to 1.
    """
    return network.central_nodes(Inputs(spark, folder).silver())


def core_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 3-core of the appearance graph, pruning guests and episodes that depend on them.

    Within the core, each character has at least three episodes and each episode has at least three
    characters.
    """
    return network.recurring_core(Inputs(spark, folder).silver())


def cast_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities (story arcs) of densely connected characters and episodes.

    Returns one row for each character or episode with an appearance. Labels are arbitrary but
    deterministic.
    """
    return network.story_arcs(Inputs(spark, folder).silver())


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every bronze column: nulls, lengths and approximate distinct count.

    Scans each table once. The distinct count has a standard error below 1%; all else is exact.
    """
    inputs = Inputs(spark, folder)
    return union_all(
        with_tags(
            profiles.profile_columns(inputs.bronze(entity)),
            table_name=entity.bronze.name,
        )
        for entity in ENTITIES
    )


def approx_season_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct character count per season and cumulatively across seasons.

    Per-season sketches are merged, so the cumulative count needs no second pass.
    """
    return profiles.season_cast_estimates(Inputs(spark, folder).silver())


def approx_link_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Measure bridge table skew with quantiles of cast size, appearance count and resident count.

    Returns one row per measure and percentile (50, 90 and 99). IDs without links are excluded.
    """
    return profiles.link_quantiles(Inputs(spark, folder).silver())


def frequent_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Find characters that account for at least 0.5% of the links in episode updates.

    These are the hot keys in every join on character. Duplicate links and redelivered updates are
    counted each time.
    """
    return profiles.find_frequent_characters(
        Inputs(spark, folder).updates(EPISODE), EPISODE
    )


def predict_character_status(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a dead-or-alive classifier, score all characters, and store the test AUC.

    Predicts a status where the source has none. Labelled characters whose ID is divisible by 5 are
    held out for testing. See `write_metric` for where the ``status_model`` metric is stored.
    """
    result = predict_status(Inputs(spark, folder).silver())
    metric = ModelMetric("area_under_roc", result.test_auc, result.test_rows)
    write_metric(warehouse or Warehouse.scratch(spark), "status_model", metric)
    return result.rows


def suggest_episode_cast(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recommend ten additional characters per episode, and store the recall on held-out pairs.

    Identifies characters likely missing from a cast. Pairs whose IDs sum to a multiple of 5 are
    held out for testing. See `write_metric` for where the ``cast_model`` metric is stored.
    """
    result = suggest_and_evaluate(
        network.materialize_edges(Inputs(spark, folder).silver())
    )
    metric = ModelMetric("recovered_share", result.recovered_share, result.hidden_pairs)
    write_metric(warehouse or Warehouse.scratch(spark), "cast_model", metric)
    return result.rows


def character_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster characters into five segments by episode count, years on air and residence count.

    Separates leads and regulars from guests and characters with no appearances. Segments are
    numbered by ascending episode count.
    """
    return segment_characters(Inputs(spark, folder).silver())

"""Registry of reports that depend only on the silver tables, keyed by plan name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from castmill.operators.silver import Silver
from castmill.reports import audits, cast, network, profiles

SILVER_REPORTS: dict[str, Callable[[Silver], DataFrame]] = {
    "unlinked_dimension_rows": audits.unlinked_rows,
    "location_view_fix_impact": audits.location_view_difference,
    "namesake_characters": audits.namesakes,
    "character_appearance_summary": cast.character_summaries,
    "episode_cast_profile": cast.cast_profiles,
    "location_population": cast.populations,
    "top_characters_per_season": cast.season_leaders,
    "appearance_rollup": cast.home_year_rollup,
    "character_comebacks": cast.comebacks,
    "debut_cohort_retention": cast.cohort_retention,
    "episode_main_residence": cast.main_residences,
    "co_appearance_pairs": network.frequent_partners,
    "similar_episodes": network.lookalike_episodes,
    "character_components": network.story_worlds,
    "character_separation": network.separation_from_lead,
    "character_rank": network.central_nodes,
    "core_cast": network.recurring_core,
    "cast_communities": network.story_arcs,
    "approx_season_cast": profiles.season_cast_estimates,
    "approx_link_quantiles": profiles.link_quantiles,
}

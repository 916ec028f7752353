"""Recommend characters that are likely missing from an episode's cast.

Episodes are clustered into story arcs by their known casts. A character's score for an episode is
its appearance rate in that episode's arc, smoothed towards its global appearance rate.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castmill.operators.frames import prepare_skew_join, union_all
from castmill.operators.graph import detect_communities, compute_degrees
from castmill.operators.ranking import add_row_numbers
from castmill.runtime import materialize, materialize_with_count
from castmill.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# Smoothing strength: the global prior has the same weight as this many episodes of the arc.
_PRIOR_EPISODES = 5

# A pair is held out for testing if the sum of its ids is divisible by this value.
_HIDE_ONE_IN = 5

# Number of ranking positions per lookup block.
_BLOCK = 8

# Approximate number of episodes that share one replica of a block.
_EPISODES_PER_COPY = 1_000

# Approximate maximum lookups per task, even if the session has few shuffle partitions.
_LOOKUPS_PER_TASK = 100_000

_PAIR = ["episode_id", "character_id"]


@dataclass(frozen=True)
class CastSuggestions:
    """Cast suggestions from the training pairs, with counts of held-out and recovered pairs."""

    rows: DataFrame
    hidden_pairs: int
    recovered_pairs: int

    @property
    def recovered_share(self) -> float | None:
        return self.recovered_pairs / self.hidden_pairs if self.hidden_pairs else None


def suggest_cast(appearances: DataFrame, top: int = 10) -> DataFrame:
    """Return the top characters not in each episode's cast, with ``rank_no`` and ``score``."""
    _, arcs_df = detect_communities(appearances)
    return rank_cast_candidates(
        appearances, arcs_df.withColumnRenamed("community_id", "arc"), top
    )


def rank_cast_candidates(
    appearances: DataFrame, arcs_df: DataFrame, top: int
) -> DataFrame:
    """Rank candidates for `suggest_cast`, given each episode's ``arc`` and cast size (``degree``).

    Returns the exact top-k while scoring only a few characters. Characters seen in the arc follow
    the arc's ranking and all others the global ranking. Only the episode's own cast is excluded,
    so it is enough to read the first ``degree + top`` positions of each ranking.

    Every episode reads the same leading blocks, so the join is salted and each block is replicated
    in proportion to its demand. This keeps one task from scoring a whole arc or the whole series.
    """
    episode_count = arcs_df.count()
    arc_sizes_df = prepare_skew_join(
        arcs_df.groupBy("arc").agg(F.count("*").alias("arc_size"))
    )
    max_position = F.col("degree") + top
    episodes_per_ranking = F.when(F.isnull("arc"), episode_count).otherwise(
        F.col("arc_size")
    )
    salt = F.pmod(
        F.xxhash64("episode_id"), F.ceil(episodes_per_ranking / _EPISODES_PER_COPY)
    )
    lookups_df, lookup_count = materialize_with_count(
        arcs_df.join(arc_sizes_df, "arc")
        .withColumn("arc", F.explode(F.array("arc", F.lit(None))))
        .withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.ceil(max_position / _BLOCK)))
        )
        .withColumns({"block": F.struct("arc", "number"), "copy": salt})
        .drop("arc", "number")
    )
    num_partitions = max(
        get_shuffle_partitions(appearances.sparkSession),
        math.ceil(lookup_count / _LOOKUPS_PER_TASK),
    )
    join_keys = ["block", "copy"]
    lookup_keys_df = prepare_skew_join(lookups_df.select(join_keys).distinct())
    replicated_df = lookup_keys_df.join(
        _rank_characters_by_arc(appearances, arcs_df, episode_count), "block"
    )
    scored_df = (
        lookups_df.repartition(num_partitions, *join_keys)
        .join(replicated_df.repartition(num_partitions, *join_keys), join_keys)
        .filter(F.col("position") <= max_position)
        .select(
            *_PAIR,
            (F.col("weight") / (F.col("arc_size") + _PRIOR_EPISODES)).alias("score"),
        )
    )
    # Known pairs get a null score in the union, which marks them for exclusion.
    candidates_df = (
        union_all([scored_df, appearances])
        .repartition(num_partitions, "episode_id")
        .groupBy(*_PAIR)
        .agg(
            F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("in_cast")
        )
        .filter("NOT in_cast")
    )
    window = Window.partitionBy("episode_id").orderBy(F.desc("score"), "character_id")
    return candidates_df.select(
        "episode_id",
        F.row_number().over(window).alias("rank_no"),
        "character_id",
        "score",
    ).filter(F.col("rank_no") <= top)


def suggest_and_evaluate(appearances: DataFrame, top: int = 10) -> CastSuggestions:
    """Hold out a fifth of the pairs, run `suggest_cast` on the rest and measure holdout recall."""
    is_holdout = sum(F.col(name) % _HIDE_ONE_IN for name in _PAIR) % _HIDE_ONE_IN == 0
    suggestions_df = materialize(suggest_cast(appearances.filter(~is_holdout), top))
    holdout_count, recovered_count = (
        appearances.filter(is_holdout)
        .join(suggestions_df, _PAIR, "left")
        .agg(F.count("*"), F.count("rank_no"))
        .first()
    )
    result = CastSuggestions(suggestions_df, holdout_count, recovered_count)
    log.info(
        "Cast model: share %s of %d hidden pairs recovered",
        result.recovered_share,
        holdout_count,
    )
    return result


def _rank_characters_by_arc(
    appearances: DataFrame, arcs_df: DataFrame, episode_count: int
) -> DataFrame:
    """Rank each arc's characters by ``weight``, in blocks. The global ranking has a null arc."""
    prior = F.col("degree") * (_PRIOR_EPISODES / max(episode_count, 1))
    global_weights_df = compute_degrees(appearances, "character_id").select(
        "character_id", prior.alias("weight")
    )
    arc_weights_df = (
        appearances.join(arcs_df, "episode_id")
        .groupBy("arc", "character_id")
        .count()
        .join(global_weights_df, "character_id")
        .selectExpr("arc", "character_id", "count + weight AS weight")
    )
    order_by = [F.desc("weight"), F.asc("character_id")]
    block = F.struct("arc", F.ceil(F.col("position") / _BLOCK).alias("number"))
    return add_row_numbers(
        union_all([arc_weights_df, global_weights_df]), "arc", order_by
    ).select(block.alias("block"), "position", "character_id", "weight")

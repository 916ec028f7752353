"""Exact set similarity joins that prune candidate pairs before comparing them.

Both use prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008): two sets with enough overlap must share one of their least frequent members.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.operators.frames import prepare_skew_join
from castmill.operators.graph import compute_degrees
from castmill.operators.tiles import TILE_ROWS, generate_pairs_within_key, tiled_join
from castmill.runtime import materialize, materialize_with_count

# Maximum cast size to collect into a single array.
MAX_ARRAY_SIZE = 20_000

# Casts up to the first size join on two-member signatures, those up to the second on three-member.
_MEETING_SIZES = (48, 16)


def find_repeated_co_appearances(
    appearances: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find character pairs sharing two or more episodes, with ``jaccard`` and ``first_air_date``.

    Pair generation excludes each character's largest episode by cast size. This drops at most one
    shared episode per pair, which a lookup adds back, so no qualifying pair is missed. A large
    episode only pairs characters that are also in a larger one, and the largest generates no pairs.
    """
    with_cast_size = appearances.join(_get_cast_sizes(appearances), "episode_id")
    character_stats = with_cast_size.groupBy("character_id").agg(
        F.count("*").alias("episodes"),
        F.max(F.struct("size", "episode_id")).alias("largest"),
    )
    members = materialize(
        with_cast_size.join(prepare_skew_join(character_stats), "character_id")
        .filter("episode_id != largest.episode_id")
        .select(
            "episode_id",
            "size",
            "air_date",
            F.struct("character_id", "episodes", "largest").alias("who"),
        )
    )
    co_appearances = generate_pairs_within_key(
        members, "episode_id", "who", F.col("size"), tile_rows
    )

    # Only the smaller of the two excluded episodes can be shared. One character is known to be in
    # it, so look up the other.
    pairs = co_appearances.groupBy(
        F.col("a.character_id").alias("character_a"),
        F.col("b.character_id").alias("character_b"),
        F.expr("a.episodes + b.episodes AS episodes"),
        F.expr("least(a.largest, b.largest).episode_id AS episode_id"),
        F.expr(
            "if(a.largest < b.largest, b.character_id, a.character_id) AS character_id"
        ),
    ).agg(F.count("*").alias("seen"), F.min("air_date").alias("first_seen"))
    appearance_lookup = appearances.withColumn("hidden", F.lit(1))
    shared_count = F.col("seen") + F.zeroifnull("hidden")
    return (
        pairs.join(appearance_lookup, ["character_id", "episode_id"], "left")
        .filter(shared_count >= 2)
        .select(
            "character_a",
            "character_b",
            shared_count.alias("shared_episodes"),
            (shared_count / (F.col("episodes") - shared_count)).alias("jaccard"),
            F.least("first_seen", "air_date").alias("first_air_date"),
        )
    )


def find_similar_casts(
    links: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    smallest_cast: int = 5,
    largest_array: int = MAX_ARRAY_SIZE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find all episode pairs whose casts have a ``jaccard`` similarity of at least ``threshold``.

    Casts are compared as arrays. The few that exceed ``largest_array`` can only match each other
    or the largest arrays, so their overlap is counted with a join instead.
    """
    size = F.col("size")
    cast_sizes, oversized_count = materialize_with_count(
        _get_cast_sizes(links).filter(size >= smallest_cast),
        weight=size > largest_array,
    )
    array_cast_links = links.join(
        cast_sizes.filter(size <= largest_array), "episode_id", "left_semi"
    )
    overlaps = _compute_overlaps_by_array(array_cast_links, threshold, tile_rows)
    if oversized_count:
        large_cast_links = links.join(
            cast_sizes.filter(size > int(largest_array * threshold)), "episode_id"
        )
        large_overlaps = _compute_overlaps_by_count(
            large_cast_links.filter(size > largest_array),
            large_cast_links,
            threshold,
            tile_rows,
        )
        overlaps = overlaps.unionByName(large_overlaps)
    return overlaps.select(
        F.least("one", "other").alias("episode_a"),
        F.greatest("one", "other").alias("episode_b"),
        F.col("shared").alias("shared_characters"),
        F.expr("shared / (sizes - shared) AS jaccard"),
    )


def _get_cast_sizes(links: DataFrame) -> DataFrame:
    return compute_degrees(links, "episode_id").withColumnRenamed("degree", "size")


def _compute_overlaps_by_array(
    links: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Deduplicate casts by digest, intersect their arrays, and expand matches to episode pairs."""
    members_by_frequency = F.sort_array(
        F.collect_list(F.struct("degree", "character_id"))
    )["character_id"]
    episodes = materialize(
        links.join(compute_degrees(links, "character_id"), "character_id")
        .groupBy("episode_id")
        .agg(members_by_frequency.alias("members"))
        .withColumn("digest", F.unhex(F.sha2(F.col("members").cast("string"), 256)))
    )
    casts = materialize(
        episodes.groupBy("digest").agg(
            F.first("members").alias("members"), F.count("*").alias("copies")
        )
    )
    matches = (
        find_candidate_cast_pairs(casts, threshold, tile_rows)
        .union(casts.filter("copies > 1").select("digest", "digest"))
        .join(
            casts.selectExpr("digest AS larger", "members AS larger_members"), "larger"
        )
        .join(
            casts.selectExpr("digest AS smaller", "members AS smaller_members"),
            "smaller",
        )
        .selectExpr(
            "larger",
            "smaller",
            "bigint(array_size(array_intersect(larger_members, smaller_members))) AS shared",
            "bigint(array_size(larger_members) + array_size(smaller_members)) AS sizes",
        )
        .filter(_meets_similarity_threshold(F.col("shared"), F.col("sizes"), threshold))
    )
    left = materialize(
        matches.join(
            episodes.selectExpr("digest AS larger", "episode_id AS one"), "larger"
        )
    )
    right = episodes.selectExpr("digest AS smaller", "episode_id AS other")
    return (
        tiled_join(left, right, "smaller", tile_rows)
        .filter("larger != smaller OR one < other")
        .select("one", "other", "shared", "sizes")
    )


def find_candidate_cast_pairs(
    casts: DataFrame, threshold: Fraction, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the digest pairs (``larger``, ``smaller``) that pass prefix and positional filtering.

    A single shared member is not selective when casts recur, so small casts join on a signature of
    their first two or three shared members, with the prefix extended accordingly (Wang, Li and
    Feng, "Can we beat the prefix filtering?", 2012). The smaller cast determines the signature
    depth. It also needs a higher overlap ratio, so its prefix is shorter. There are no false
    negatives.
    """
    length = F.array_size("members")
    depth = F.col("depth")
    position = F.col("at")
    smaller_overlap_ratio = 2 * threshold / (1 + threshold)

    def get_min_overlap(size: Column, ratio: Fraction) -> Column:
        return F.ceil(size * ratio.numerator / ratio.denominator).cast("int")

    def get_signature_depth(size: Column) -> Column:
        target_depth = 1 + sum((size <= limit).cast("int") for limit in _MEETING_SIZES)
        return F.least(target_depth, get_min_overlap(size, smaller_overlap_ratio))

    def generate_signatures(side: str, ratio: Fraction, depths: Column) -> DataFrame:
        df = casts.withColumn("depth", F.explode(depths))
        df = df.withColumns({"at": F.lit(-1), "subset": F.xxhash64(depth)})
        for num_selected in range(len(_MEETING_SIZES) + 1):
            next_positions = F.sequence(
                position + 1, length - get_min_overlap(length, ratio) + num_selected
            )
            candidate_positions = F.when(
                depth > num_selected, next_positions
            ).otherwise(F.array(position))
            df = df.withColumn("at", F.explode(candidate_positions)).filter(
                position < length
            )
            df = df.withColumn(
                "subset", F.xxhash64("subset", F.col("members")[position])
            )
        return df.select(
            "subset",
            F.col("digest").alias(side),
            length.alias(f"{side}_length"),
            (length - position + depth - 1).alias(f"{side}_room"),
        )

    candidate_sizes = F.sequence(get_min_overlap(length, threshold), length)
    larger_signatures = generate_signatures(
        "larger",
        threshold,
        F.array_distinct(F.transform(candidate_sizes, get_signature_depth)),
    )
    smaller_signatures = generate_signatures(
        "smaller", smaller_overlap_ratio, F.array(get_signature_depth(length))
    )
    max_overlap = F.least("larger_room", "smaller_room")
    return (
        tiled_join(larger_signatures, smaller_signatures, "subset", tile_rows)
        .filter("(smaller_length, smaller) < (larger_length, larger)")
        .filter(
            _meets_similarity_threshold(
                max_overlap, F.expr("larger_length + smaller_length"), threshold
            )
        )
        .select("larger", "smaller")
        .distinct()
    )


def _compute_overlaps_by_count(
    left: DataFrame, right: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    size_sum = F.expr("size + other_size")
    left = left.selectExpr("character_id", "episode_id AS one", "size")
    right = right.withColumnsRenamed({"episode_id": "other", "size": "other_size"})
    return (
        tiled_join(left, right, "character_id", tile_rows)
        .filter("(other_size, other) < (size, one)")
        .filter(_meets_similarity_threshold(F.col("other_size"), size_sum, threshold))
        .groupBy("one", "other", size_sum.alias("sizes"))
        .agg(F.count("*").alias("shared"))
        .filter(_meets_similarity_threshold(F.col("shared"), F.col("sizes"), threshold))
    )


def _meets_similarity_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold in integer arithmetic, so rounding never drops a boundary pair."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator

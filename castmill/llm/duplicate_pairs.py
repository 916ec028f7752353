"""Generate near-duplicate candidate pairs without enumerating all pairs in each LSH bucket.

Members are rows of ``id``, ``n_shingles``, ``sketch`` and ``halves``. Two members are candidates if
they share a bucket in any hash table. `generate_pivot_pairs` connects a group of close duplicates
in linear time; `generate_remaining_pairs` then finds every other candidate that could merge two
groups. Bucket sizes are not capped, and a pair is pruned only if it is provably too dissimilar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castmill.llm.minhash import may_be_similar
from castmill.llm.tables import materialize_lookup
from castmill.runtime import materialize
from castmill.session import get_shuffle_partitions

# The members of a bucket up to this size are compared directly.
_SMALL_BUCKET_SIZE = 16

_MEMBER_COLUMNS = ["id", "group", "n_shingles", "sketch"]


def generate_pivot_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each id ``a`` with the smallest id ``b`` in each of its buckets, pruning by sketch."""
    entries = _explode_buckets(members.select("id", "halves"))
    pivots = entries.groupBy("bucket").agg(
        F.min("id").alias("b"), F.max("id").alias("last")
    )
    pairs = (
        entries.join(
            materialize_lookup(pivots.filter("b < last").drop("last")), "bucket"
        )
        .select(F.col("id").alias("a"), "b")
        .filter("a != b")
        .distinct()
    )
    sketches = members.select("id", F.struct("n_shingles", "sketch"))
    sketch_pairs = _join_pair_values(pairs, sketches)
    return sketch_pairs.filter(
        may_be_similar(F.col("of_a"), F.col("of_b"), threshold_pct)
    ).select("a", "b")


def generate_remaining_pairs(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int, tile_size: int
) -> DataFrame:
    """Return candidates ``a`` and ``b`` that are not yet in the same ``group``, with their groups.

    Loosely similar variants of a text produce large buckets in many hash tables, though few are
    duplicates. Pairs of large-bucket members are therefore found by prefix filtering on their
    rarest shingles instead, which is exact.
    """
    entries = _explode_buckets(members.select("id", "group", "halves"))
    is_large = (F.count("*") > _SMALL_BUCKET_SIZE) & (F.min("group") < F.max("group"))
    bucket_flags = entries.groupBy("bucket").agg(is_large.alias("is_crowded"))
    large_buckets = materialize_lookup(bucket_flags.filter("is_crowded"))
    large_bucket_members = materialize_lookup(
        entries.join(large_buckets, "bucket").select("id", "is_crowded").distinct()
    )

    small_bucket_entries = (
        _explode_buckets(members.join(large_bucket_members, "id", "left"))
        .join(large_buckets, "bucket", "anti")
        .selectExpr(
            *_MEMBER_COLUMNS,
            "bucket",
            "n_shingles AS room",
            "if(is_crowded, NULL, group) AS side",
        )
    )
    prefix_entries = (
        _build_prefix_index(
            shingle_sets.join(large_bucket_members, "id", "semi"), threshold_pct
        )
        .join(members, "id")
        .selectExpr(*_MEMBER_COLUMNS, "bucket", "room", "group AS side")
    )
    return _generate_cross_side_pairs(
        small_bucket_entries.union(prefix_entries), threshold_pct, tile_size
    )


def verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("of_a") + F.size("of_b"), threshold_pct
    )
    return (
        _join_pair_values(pairs, shingle_sets).filter(is_similar).select(*pairs.columns)
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``of_a`` and ``of_b`` from a table of ids and values.

    The skewed key ``b`` is joined last, when rows are wide enough for adaptive query execution to
    detect and split the skewed partitions.
    """
    return pairs.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")


def _explode_buckets(members: DataFrame) -> DataFrame:
    """Emit one row per pair of a member's half keys, with the pair's hash as its ``bucket``."""
    other_columns = [name for name in members.columns if name != "halves"]
    remaining_halves = F.slice("halves", F.col("position") + 2, F.size("halves"))
    return (
        members.select("*", F.posexplode("halves").alias("position", "first"))
        .select(*other_columns, "first", F.explode(remaining_halves).alias("second"))
        .select(*other_columns, F.xxhash64("first", "second").alias("bucket"))
    )


def _build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each set by the shingles (``bucket``) that could be its rarest shared with a duplicate.

    ``room`` bounds the overlap of two sets whose rarest shared shingle is ``bucket`` (Xiao, Wang,
    Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
    """
    hashed_sets = shingle_sets.select(
        "*", F.xxhash64("set").alias("text"), F.size("set").alias("size")
    )
    shingles = hashed_sets.select(
        "id", "text", "size", F.explode("set").alias("bucket")
    )
    shingle_counts = shingles.groupBy("bucket").count().filter("count > 1")
    by_frequency_desc = Window.partitionBy("id", "text").orderBy(
        F.desc("count"), "bucket"
    )
    prefixes = materialize(
        shingles.join(materialize_lookup(shingle_counts), "bucket")
        .withColumn("room", F.dense_rank().over(by_frequency_desc).cast("long"))
        .filter(100 * F.col("room") >= threshold_pct * F.col("size").cast("long"))
    )
    min_sizes = materialize_lookup(
        prefixes.groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    can_meet_threshold = _meets_jaccard_threshold(
        F.col("room"), F.col("size") + F.col("smallest"), threshold_pct
    )
    return (
        prefixes.join(min_sizes, "bucket")
        .filter(can_meet_threshold)
        .select("id", "bucket", "room")
    )


def _generate_cross_side_pairs(
    entries: DataFrame, threshold_pct: int, tile_size: int
) -> DataFrame:
    """Generate candidate pairs that share a ``bucket`` but not a ``side``, in bounded tiles.

    Members of a bucket's largest side are never compared with each other.
    """
    buckets = (
        entries.groupBy("bucket", "side")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("side", "count").alias("main"),
            F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("rows"),
            F.ceil(F.sum("count") / tile_size).alias("columns"),
        )
        .filter("rows > 0")
    )
    multi_side_entries = entries.join(materialize_lookup(buckets), "bucket")
    is_main = F.col("side").eqNullSafe(F.col("main"))
    member = F.struct(*_MEMBER_COLUMNS, "room", "side", is_main.alias("is_main"))

    def assign_salt(count_column: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count_column))

    def explode_salts(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    minority_entries = multi_side_entries.filter(~is_main).select(
        "bucket",
        assign_salt("rows").alias("row"),
        explode_salts("columns").alias("column"),
        member.alias("x"),
    )
    all_entries = multi_side_entries.select(
        "bucket",
        explode_salts("rows").alias("row"),
        assign_salt("columns").alias("column"),
        member.alias("y"),
    )
    tile_keys = ["bucket", "row", "column"]
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    total_size = F.col("x.n_shingles") + F.col("y.n_shingles")
    return (
        minority_entries.repartition(num_partitions, *tile_keys)
        .join(all_entries.repartition(num_partitions, *tile_keys), tile_keys)
        .filter(
            "x.group != y.group AND NOT x.side <=> y.side AND (y.is_main OR x.id < y.id)"
        )
        .filter(
            _meets_jaccard_threshold(
                F.least("x.room", "y.room"), total_size, threshold_pct
            )
        )
        .filter(may_be_similar(F.col("x"), F.col("y"), threshold_pct))
        .selectExpr(
            "x.id AS a", "y.id AS b", "x.group AS group_a", "y.group AS group_b"
        )
        .distinct()
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold_pct: int
) -> Column:
    return (100 + threshold_pct) * overlap >= threshold_pct * total_size.cast("long")

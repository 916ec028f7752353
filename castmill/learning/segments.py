"""Segment characters by their number of episodes, active years and homes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.operators.silver import Silver
from castmill.runtime import materialize, persisted

_FEATURE_COLUMNS = ["episode_count", "year_count", "home_count"]

# K-means initialization samples per partition, so reproducible results need fixed partitioning.
_TRAINING_PARTITIONS = 8


def segment_characters(silver: Silver, num_segments: int = 5) -> DataFrame:
    """Return each character's three counts and its ``segment``, using k-means on the log counts.

    Even billions of characters have few distinct count combinations, so the model is trained on
    those, each weighted by its number of characters. The result is deterministic.
    """
    appearance_stats_df = silver.appearances.groupBy("character_id").agg(
        F.count("*").alias("episode_count"),
        F.count_distinct(F.year("air_date")).alias("year_count"),
    )
    characters_df = materialize(
        silver.characters.select("character_id")
        .join(appearance_stats_df, "character_id", "left")
        .join(silver.home_counts, "character_id", "left")
        .fillna(0, _FEATURE_COLUMNS)
    )
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    train_df = (
        characters_df.groupBy(*_FEATURE_COLUMNS)
        .count()
        .repartition(_TRAINING_PARTITIONS, *_FEATURE_COLUMNS)
        .sortWithinPartitions(*_FEATURE_COLUMNS)
        .select(array_to_vector(F.array(*log_features)).alias("features"), "count")
    )
    with persisted(train_df):
        if train_df.isEmpty():
            return characters_df.withColumn("segment", F.lit(0))
        centroids = (
            KMeans(k=num_segments, weightCol="count", seed=1)
            .fit(train_df)
            .clusterCenters()
        )

    distances = (
        F.struct(
            sum(
                (value - mean) ** 2 for value, mean in zip(log_features, centroid)
            ).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(
            sorted(centroid.tolist() for centroid in centroids)
        )
    )
    return characters_df.withColumn(
        "segment", F.array_min(F.array(*distances))["segment"]
    )

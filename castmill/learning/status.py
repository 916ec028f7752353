"""Classify characters as dead or alive to impute statuses missing from the source."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.operators.silver import Silver
from castmill.reports.cast import has_status
from castmill.runtime import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Number of hash buckets for text features. Bounds the size of the model and of each feature row.
_NUM_HASH_BUCKETS = 1 << 13

# A labelled character is held out for testing if its id is divisible by this value.
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class StatusPrediction:
    """Per-character predictions with ``data_split``, ``p_dead`` and ``predicted_status``.

    Attributes:
        test_auc: Area under the ROC curve on the test set; None unless it contains both classes.
    """

    rows: DataFrame
    test_rows: int
    test_auc: float | None


def predict_status(silver: Silver) -> StatusPrediction:
    """Fit a logistic regression on type, gender, homes and episodes, and score all characters.

    If the training set is missing a class, every character is scored with the smoothed proportion
    of dead characters instead.
    """
    examples_df = materialize(_build_examples(silver))
    count_rows = examples_df.groupBy("data_split", "dead").count().collect()
    class_counts = {(split, label): count for split, label, count in count_rows}
    train_counts = [class_counts.get(("train", label), 0) for label in (0, 1)]
    test_counts = [class_counts.get(("test", label), 0) for label in (0, 1)]

    if all(train_counts):
        model = _fit_classifier(
            examples_df.filter("data_split = 'train'"), sum(train_counts)
        )
        p_dead = vector_to_array("probability")[1]
        scored_df = model.transform(_vectorize(examples_df)).withColumn(
            "p_dead", p_dead
        )
    else:
        scored_df = examples_df.withColumn(
            "p_dead", F.lit((train_counts[1] + 1) / (sum(train_counts) + 2))
        )

    auc = None
    if all(test_counts):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="p_dead", labelCol="dead"
        )
        auc = evaluator.evaluate(scored_df.filter("data_split = 'test'"))
    log.info(
        "Status model: area under the ROC curve %s on %d test rows",
        auc,
        sum(test_counts),
    )

    status = F.when(F.col("p_dead") >= 0.5, "dead").otherwise("alive")
    predictions_df = scored_df.select(
        "character_id", "data_split", "p_dead", status.alias("predicted_status")
    )
    return StatusPrediction(predictions_df, sum(test_counts), auc)


def _fit_classifier(train_df: DataFrame, row_count: int) -> LogisticRegressionModel:
    """Fit on distinct examples weighted by frequency, so each iteration reads far fewer rows."""
    weighted_df = train_df.groupBy("dead", "traits", "homes", "episodes").count()
    estimator = LogisticRegression(
        labelCol="dead",
        weightCol="count",
        regParam=1 / row_count,
        standardization=False,
        maxIter=30,
        tol=1e-3,
    )
    # Save and reload: a newly fitted model references its session, which can't be sent to executors.
    path = new_scratch_path(train_df.sparkSession, "model")
    estimator.fit(_vectorize(weighted_df)).save(path)
    return LogisticRegressionModel.load(path)


def _build_examples(silver: Silver) -> DataFrame:
    homes_df = silver.residences.groupBy("character_id").agg(
        F.count("*").alias("home_count"),
        F.sort_array(F.collect_set(_bucket("location_type"))).alias("home_types"),
    )
    label = F.when(has_status("dead"), 1).when(has_status("alive"), 0)
    is_holdout = F.col("character_id") % _HOLDOUT_MODULUS == 0
    split = (
        F.when(label.isNull(), "unlabelled").when(is_holdout, "test").otherwise("train")
    )
    traits = F.array(_bucket("character_type"), _bucket("gender"))
    return (
        silver.characters.join(homes_df, "character_id", "left")
        .join(silver.episode_counts, "character_id", "left")
        .select(
            "character_id",
            split.alias("data_split"),
            label.alias("dead"),
            F.concat(traits, F.coalesce("home_types", F.array())).alias("traits"),
            F.log1p(F.zeroifnull("home_count")).alias("homes"),
            F.log1p(F.zeroifnull("episode_count")).alias("episodes"),
        )
    )


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(column), column), F.lit(_NUM_HASH_BUCKETS))


def _vectorize(examples_df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="hashed",
        numFeatures=_NUM_HASH_BUCKETS,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["hashed", "homes", "episodes"], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(examples_df))

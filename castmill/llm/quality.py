"""Flags documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.llm.robust import chi_square_quantile, fit_estimates, squared_distance
from castmill.llm.tables import materialize_lookup
from castmill.llm.text_statistics import COUNT_FIELDS, text_statistics
from castmill.runtime import materialize

# Maps each feature, transformed to be roughly normal, to a minimum standard deviation that
# represents ordinary variation in any corpus.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_digits / word_chars))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_echoes / n_words))": 0.1,
}

_BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def score_quality(
    documents: DataFrame, false_positive_rate: float = 1e-5, min_stratum_size: int = 50
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it is null or empty, has fewer than 20 words, or is more than
    30% repetition. Other texts are kept unless their Mahalanobis ``distance`` from the robust
    estimate for their ``lang`` and ``source`` exceeds a threshold, chosen to reject
    ``false_positive_rate`` of multivariate normal data. A language-source pair with fewer than
    ``min_stratum_size`` passing texts falls back to its language, then to the whole corpus. If the
    corpus is also too small, all passing texts are kept, with null distances.

    A null language or source is treated as a regular value. Duplicate rows are counted separately
    and get identical results. Other columns are ignored.
    """
    counts_df = documents.select(
        "doc_id", "lang", "source", text_statistics(F.col("text")).alias("counts")
    )
    stats_df = (
        materialize(counts_df.select("doc_id", "lang", "source", "counts.*"))
        .withColumn("base_failed", F.expr(_BASE_FAILURE_CONDITION))
        .withColumn(
            "vector",
            F.when(~F.col("base_failed"), F.array(*map(F.expr, QUALITY_FEATURES))),
        )
    )
    passed_df = stats_df.filter("NOT base_failed")

    pair_strata = materialize(_select_peer_strata(passed_df, min_stratum_size))
    used_strata = materialize_lookup(
        pair_strata.select("stratum").distinct(), F.length("stratum")
    )
    vectors = passed_df.select("vector", F.explode(_stratum_keys()).alias("stratum"))
    estimates = fit_estimates(
        vectors.join(used_strata, "stratum"), list(QUALITY_FEATURES.values())
    )

    max_distance = (
        chi_square_quantile(1 - false_positive_rate, len(QUALITY_FEATURES)) ** 0.5
    )
    is_kept = ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
    return (
        stats_df.withColumn("pair", _stratum_keys()[0])
        .join(materialize_lookup(pair_strata, F.length("pair")), "pair", "left")
        .join(estimates, "stratum", "left")
        .withColumn("distance", F.sqrt(squared_distance(len(QUALITY_FEATURES))))
        .select(
            "doc_id", *COUNT_FIELDS, "base_failed", is_kept.alias("kept"), "distance"
        )
    )


def _stratum_keys() -> Column:
    """Return a row's stratum keys: language-source pair, language, and whole corpus."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.array(
        F.to_json(F.array(lang, source)), F.to_json(F.array(lang)), F.lit("[]")
    )


def _select_peer_strata(passed_df: DataFrame, min_stratum_size: int) -> DataFrame:
    """Map each language-source ``pair`` to its most specific ``stratum`` with enough rows."""
    candidates = materialize(
        passed_df.groupBy("lang", "source")
        .count()
        .select(
            _stratum_keys()[0].alias("pair"),
            "count",
            F.posexplode(_stratum_keys()).alias("breadth", "stratum"),
        )
    )
    sizes = candidates.groupBy("stratum").agg(F.sum("count").alias("rows"))
    eligible_strata = materialize_lookup(
        sizes.filter(F.col("rows") >= min_stratum_size), F.length("stratum")
    )
    most_specific = F.min_by("stratum", "breadth").alias("stratum")
    return (
        candidates.join(eligible_strata, "stratum").groupBy("pair").agg(most_specific)
    )

"""Scores texts for toxicity with a factorization machine over hashed terms.

Each term has a weight and a short vector of latent factors, and every pair of terms in a text adds
the dot product of their vectors to its score (Rendle, "Factorization machines", 2010). The model
can therefore learn that an insult and a group mention are toxic together, though neither is alone.

Features indicate term presence and scores are not length-normalized, so abuse in a long text is
not diluted.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castmill.llm.boosting import sigmoid
from castmill.llm.words import byte_class, distinct, to_list_column, iter_text_slices
from castmill.runtime import materialize

_TERM_BYTE_CLASS = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

# Each word's prefix is also a term, so the model generalizes to unseen forms of the word.
_STEM_BYTES = 4

_LEAST_STRENGTH = 0.15
_LONGEST_GRADIENT = 0.3
_MOMENTUM = 0.9


class TrainingConfig(NamedTuple):
    """Training hyperparameters for the factorization machine.

    At most ``examples_per_class`` labelled texts are sampled per class, by a hash of their id.
    Every term found in at least three of them gets a weight and factors, since a term that is
    uninformative alone may matter in an interaction. Two to four bytes are collected to the driver
    per distinct term of each text.
    """

    examples_per_class: int = 25_000
    rank: int = 8
    steps: int = 800
    batch_size: int = 256
    learning_rate: float = 16.0
    shrinkage: float = 0.002
    seed: int = 0


class FactorizationMachine(NamedTuple):
    """A fitted model: sorted term hashes, and a weight and a row of factors for each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, text_terms: np.ndarray) -> float:
        """Return the probability that a text with these distinct terms is toxic."""
        term_indices = _lookup_term_indices(self.terms, text_terms)
        factors = self.factors[term_indices]
        interactions = (
            np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        ) / 2
        return sigmoid(
            float(self.bias + self.weights[term_indices].sum() + interactions)
        )

    def score(self, text: Column) -> Column:
        """Return each text's toxicity probability. Null and empty texts use only the bias."""

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(map(self.probability, _iter_term_sets(texts)), pa.float64())

        return predict_toxicity(F.make_valid_utf8(text))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model to the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label.

    Both classes are weighted equally regardless of imbalance. Null labels and ids are skipped, an
    id with conflicting labels is treated as toxic, and examples are deduplicated by terms and
    label. Other columns are ignored. With no examples, the model classifies nothing as toxic.
    """
    examples = _sample_examples(documents, labels, config)
    terms, strengths = _build_vocabulary(examples)
    index_dtype = np.min_scalar_type(len(terms))

    @F.arrow_udf("binary")
    def pack_term_indices(term_lists: pa.Array) -> pa.Array:
        term_indices = (
            _lookup_term_indices(terms, term_list.values.to_numpy())
            for term_list in term_lists
        )
        return pa.array(
            (indices.astype(index_dtype).tobytes() for indices in term_indices),
            pa.binary(),
        )

    packed_df = examples.select(pack_term_indices("terms").alias("places"), "toxic")
    rows = sorted(materialize(packed_df).toLocalIterator())
    term_indices = [np.frombuffer(row.places, index_dtype) for row in rows]
    targets = np.array([row.toxic for row in rows], np.float32)
    return FactorizationMachine(
        terms, *_run_gradient_descent(term_indices, targets, strengths, config)
    )


def drop_toxic(
    documents: DataFrame, model: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, unchanged."""
    return documents.filter(model.score(F.col("text")) < threshold)


def _iter_term_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's lowercased words and their stems."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    for texts in iter_text_slices(normalized):
        words = texts.runs(_TERM_BYTE_CLASS)
        stems = words._replace(ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
        terms = np.column_stack([texts.hashes(words), ~texts.hashes(stems)]).view(
            np.int64
        )
        yield from map(distinct, np.split(terms.ravel(), 2 * words.bounds[1:-1]))


def _lookup_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the terms' indices in a sorted vocabulary, skipping out-of-vocabulary terms."""
    if not len(vocabulary):
        return np.empty(0, np.intp)
    indices = np.searchsorted(vocabulary, terms) % len(vocabulary)
    return indices[vocabulary[indices] == terms]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample a capped number of texts per class and return their ``terms`` and ``toxic`` label."""
    labelled_df = materialize(
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    max_per_class = config.examples_per_class
    shuffled_df = labelled_df.orderBy(
        F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"
    )
    sample = (
        shuffled_df.filter("toxic")
        .limit(max_per_class)
        .union(shuffled_df.filter("NOT toxic").limit(max_per_class))
    )

    @F.arrow_udf("array<bigint>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return to_list_column(list(_iter_term_sets(texts)))

    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = (
        texts.select(hash_terms(F.make_valid_utf8("text")).alias("terms"), "toxic")
        .withColumn("content", F.xxhash64("terms", "toxic"))
        .dropDuplicates(["content"])
    )
    return materialize(examples)


def _build_vocabulary(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and the strength of each term's association with toxicity."""
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    smoothed_total = n_toxic + n_clean + 2
    prior = (n_toxic + 1) / smoothed_total
    doc_freq = F.col("texts")
    excess = F.greatest(F.col("toxic_texts") - prior * doc_freq, F.lit(0))
    # Smooth with 20 pseudo-counts at the class prior so that rare terms are not overweighted.
    strength = F.greatest(
        2 * excess / ((doc_freq + 20) * (1 - prior)), F.lit(_LEAST_STRENGTH)
    )
    term_strengths = materialize(
        examples.select(F.explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic_texts"))
        .filter(doc_freq >= 3)
        .select("term", strength.cast("float").alias("strength"))
    ).toArrow()
    vocabulary = term_strengths.sort_by("term")
    return vocabulary["term"].to_numpy(), vocabulary["strength"].to_numpy()


def _compute_gradients(
    rows: list[np.ndarray],
    targets: np.ndarray,
    strengths: np.ndarray,
    bias: np.ndarray,
    weights: np.ndarray,
    factors: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradients of the mean logistic loss with respect to bias, weights and factors.

    Each element of ``rows`` holds the term indices of one text.
    """
    term_indices = np.concatenate(rows).astype(np.intp)
    sizes = np.array([len(row) for row in rows])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]

    def sum_per_text(term_values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(rows))
        totals[sizes > 0] = np.add.reduceat(term_values.take(term_indices), starts)
        return totals

    def sum_per_term(text_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(term_indices, np.repeat(text_values, sizes), len(strengths))
            * strengths
        )

    scaled_factors = factors.T * strengths
    factor_sums = [sum_per_text(factor) for factor in scaled_factors]
    unary_scores = sum_per_text(
        weights * strengths - np.square(scaled_factors).sum(axis=0) / 2
    )
    error = (
        sigmoid(bias + unary_scores + np.square(factor_sums).sum(axis=0) / 2) - targets
    ) / len(rows)
    weight_grad = sum_per_term(error)
    factor_grad = np.empty_like(scaled_factors)
    for i, factor_sum in enumerate(factor_sums):
        factor_grad[i] = (
            sum_per_term(error * factor_sum) - scaled_factors[i] * weight_grad
        )
    return [error.sum(keepdims=True), weight_grad, factor_grad.T]


def _run_gradient_descent(
    term_indices: list[np.ndarray],
    targets: np.ndarray,
    strengths: np.ndarray,
    config: TrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit bias, weights and factors by clipped mini-batch gradient descent with momentum.

    Each term's strength is its feature value, and weights (L1) and factors (L2) are regularized
    after each step, so the many harmless terms in a text add almost no noise to its score.
    """
    rng = np.random.default_rng(config.seed)
    n_examples, n_terms = len(targets), len(strengths)
    bias = np.log((targets.sum(keepdims=True) + 0.5) / (n_examples - targets.sum() + 1))
    weights = np.zeros(n_terms, np.float32)
    if not 0 < targets.sum() < n_examples:
        return float(bias[0]), weights, np.zeros((n_terms, config.rank), np.float32)

    factors = rng.normal(0, 0.05, (n_terms, config.rank)).astype(np.float32, order="F")
    rows_by_class = np.flatnonzero(targets), np.flatnonzero(1 - targets)
    parameters = [bias, weights, factors]
    velocities = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(config.steps):
        batch = np.concatenate(
            [rng.choice(rows, config.batch_size // 2) for rows in rows_by_class]
        )
        gradients = _compute_gradients(
            [term_indices[i] for i in batch], targets[batch], strengths, *parameters
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            clipped = gradient / max(1, np.linalg.norm(gradient) / _LONGEST_GRADIENT)
            velocity += (1 - _MOMENTUM) * (clipped - velocity)
            parameter -= learning_rate * velocity
        shrinkage = learning_rate * config.shrinkage / n_examples**0.5
        weights -= np.clip(weights, -shrinkage, shrinkage)
        factors *= 1 - 3 * shrinkage
    return float(bias[0]), weights * strengths, factors * strengths[:, None]

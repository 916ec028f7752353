"""Minimum covariance determinant (MCD) estimates for many strata at once, without sampling.

A concentration step (C-step) recomputes the mean and covariance from the fraction of rows nearest
to the current estimate, which lowers the determinant (Rousseeuw and Van Driessen, "A fast algorithm
for the minimum covariance determinant estimator", 1999). Here each step is one aggregation of
moments by stratum and narrow distance bin, so a stratum's rows are never sorted or collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from castmill.llm.tables import materialize_lookup

# A shell is a log-scale distance bin. Squared distances within one differ by about 6%.
_SHELLS_PER_E_FOLD = 16
_ESTIMATE_SCHEMA = (
    "centre array<double>, whitening array<double>, log_determinant double"
)


def fit_estimates(
    vectors: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    tolerance: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """Fit a robust estimate of ``vector`` for each ``stratum``, for use by `squared_distance`.

    Each estimate uses ``support_fraction`` of the stratum's rows. Iteration starts from medians and
    quartiles and stops once no log-determinant changes by more than ``tolerance``. The squares of
    ``min_stddevs`` are added to the variances as regularization, so a feature that is constant in
    most rows still tolerates small deviations.
    """
    n_features = len(min_stddevs)
    values_per_row = F.lit(n_features * (n_features + 1) + 16)
    estimates = materialize_lookup(
        _estimate_from_quartiles(vectors, min_stddevs), values_per_row
    )

    @F.arrow_udf(_ESTIMATE_SCHEMA)
    def run_c_step(strata: pa.Array) -> pa.Array:
        shells_by_stratum = (np.array(stratum.as_py()) for stratum in strata)
        return pa.array(
            [
                _estimate_from_shells(shells, min_stddevs, support_fraction)
                for shells in shells_by_stratum
            ]
        )

    augmented = ["1D", *(f"vector[{i}]" for i in range(n_features))]
    products = (
        f"sum({augmented[i]} * {augmented[j]})"
        for i, j in zip(*_upper_triangle_indices(n_features))
    )
    moments = F.expr(f"array({', '.join(products)})")
    shell = F.floor(F.log(squared_distance(n_features) + 1e-3) * _SHELLS_PER_E_FOLD)
    for _ in range(max_iterations):
        observation = Observation()
        converged = F.abs(F.col("before") - F.col("after.log_determinant")) <= tolerance
        updated_df = (
            vectors.join(estimates, "stratum")
            .groupBy(
                "stratum",
                F.col("log_determinant").alias("before"),
                shell.alias("shell"),
            )
            .agg(moments.alias("moments"))
            .groupBy("stratum", "before")
            .agg(
                F.sort_array(F.collect_list(F.struct("shell", "moments"))).alias(
                    "shells"
                )
            )
            .select("stratum", "before", run_c_step("shells.moments").alias("after"))
            .observe(observation, F.count_if(~converged).alias("moving"))
        )
        estimates = materialize_lookup(
            updated_df.select("stratum", "after.*"), values_per_row
        )
        if not observation.get["moving"]:
            break
    return estimates


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` from the estimate in the same row."""

    def whiten_component(i: int) -> str:
        terms = (
            f"whitening[{i * n_features + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        return " + ".join(terms)

    return F.expr(
        " + ".join(f"pow({whiten_component(i)}, 2)" for i in range(n_features))
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _upper_triangle_indices(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n_features + 1)


def _estimate_from_quartiles(
    vectors: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Compute an initial estimate with diagonal covariance that is robust to outliers."""
    axes = range(len(min_stddevs))
    quartiles = (
        F.percentile_approx(F.col("vector")[i], [0.25, 0.5, 0.75], 200) for i in axes
    )

    def build_whitening_entry(i: int, j: int) -> str:
        stddev = f"(quartiles[{i}][2] - quartiles[{i}][0]) / 1.349"
        return f"1 / hypot({stddev}, {min_stddevs[i]})" if i == j else "0D"

    return (
        vectors.groupBy("stratum")
        .agg(F.array(*quartiles).alias("quartiles"))
        .selectExpr(
            "stratum",
            "transform(quartiles, own -> own[1]) AS centre",
            f"array({', '.join(build_whitening_entry(i, j) for i in axes for j in axes)}) AS whitening",
            "double('infinity') AS log_determinant",
        )
    )


def _estimate_from_shells(
    shells: np.ndarray, min_stddevs: Sequence[float], support_fraction: float
) -> dict:
    """Compute an estimate from the innermost shells, giving the boundary shell partial weight."""
    n_features = len(min_stddevs)
    counts = shells[:, 0]
    remaining_support = support_fraction * counts.sum() - (np.cumsum(counts) - counts)
    sums = np.clip(remaining_support / counts, 0, 1) @ shells
    moments = np.zeros((n_features + 1, n_features + 1))
    moments[_upper_triangle_indices(n_features)] = moments.T[
        _upper_triangle_indices(n_features)
    ] = (sums / sums[0])
    mean = moments[0, 1:]
    # Consistency correction: truncating a multivariate normal scales its covariance by this factor.
    cutoff = chi_square_quantile(support_fraction, n_features) / (n_features + 2)
    truncation_factor = (
        _wilson_hilferty_distribution(n_features + 2).cdf(cutoff ** (1 / 3))
        / support_fraction
    )
    covariance = (moments[1:, 1:] - np.outer(mean, mean)) / truncation_factor
    cholesky_factor = np.linalg.cholesky(covariance + np.diag(np.square(min_stddevs)))
    return {
        "centre": mean.tolist(),
        "whitening": np.linalg.inv(cholesky_factor).ravel().tolist(),
        "log_determinant": 2 * float(np.log(cholesky_factor.diagonal()).sum()),
    }

"""Least-squares regression for many groups at once.

Spark sums the cross products, using map-side aggregation regardless of group size. This leaves one linear
system per group, sized by the number of features, and each batch of systems is solved in one NumPy call.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance below which a feature is treated as constant or collinear with the others.
_TOLERANCE = 1e-10


def moments(
    features: Sequence[Column], target: Column, weight: Column | None = None
) -> Column:
    """Aggregate the cross products of a constant term, the features and the target into an array of sums."""
    terms = [F.lit(1.0), *(term.cast("double") for term in (*features, target))]
    weighted = terms if weight is None else [weight * term for term in terms]
    upper_triangle = combinations_with_replacement(range(len(terms)), 2)
    return F.array(*(F.sum(weighted[i] * terms[j]) for i, j in upper_triangle))


def moment_count(feature_count: int) -> int:
    return (feature_count + 2) * (feature_count + 3) // 2


def _solve_systems(
    sums: np.ndarray, feature_count: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    gram = np.zeros((len(sums), feature_count + 2, feature_count + 2))
    row_idx, col_idx = np.triu_indices(feature_count + 2)
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = np.nan_to_num(sums)
    total_weight = gram[:, 0, 0]
    means = gram[:, 0, 1:] / np.where(total_weight > 0, total_weight, 1)[:, None]
    centred = gram[:, 1:, 1:] - gram[:, 0, 1:, None] * means[:, None, :]
    scatter_matrix = centred[:, :feature_count, :feature_count] + ridge * np.eye(
        feature_count
    )

    sum_of_squares = np.diagonal(scatter_matrix, axis1=1, axis2=2)
    has_variance = (
        sum_of_squares > _TOLERANCE * np.diagonal(gram, axis1=1, axis2=2)[:, 1:-1]
    )
    scale = np.sqrt(np.where(has_variance, sum_of_squares, 1))
    correlation = scatter_matrix / (scale[:, :, None] * scale[:, None, :])
    is_full_rank = (
        (total_weight > 0)
        & has_variance.all(axis=1)
        & (np.linalg.eigvalsh(correlation)[:, 0] > _TOLERANCE)
    )
    correlation[~is_full_rank] = np.eye(feature_count)

    slopes = (
        np.linalg.solve(
            correlation, (centred[:, :feature_count, feature_count] / scale)[..., None]
        )[..., 0]
        / scale
    )
    intercepts = means[:, feature_count] - (slopes * means[:, :feature_count]).sum(
        axis=1
    )
    return np.column_stack([intercepts, slopes]), is_full_rank


def solve_coefficients(
    moment_sums: Column, feature_count: int, ridge: float = 0.0
) -> Column:
    """Solve for the intercept and slopes from an array of ``moments``; null if there is no unique solution."""

    def solve_batch(batch: pa.Array) -> pa.Array:
        sums = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        solutions, is_full_rank = _solve_systems(sums, feature_count, ridge)
        rows = [
            row if is_valid else None
            for row, is_valid in zip(solutions, is_full_rank, strict=True)
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return F.arrow_udf(solve_batch, "array<double>")(moment_sums)


def fit(
    features: Sequence[Column],
    target: Column,
    weight: Column | None = None,
    ridge: float = 0.0,
) -> Column:
    """Aggregate each group into its intercept and slopes. ``ridge`` shrinks weakly supported slopes towards 0."""
    return solve_coefficients(moments(features, target, weight), len(features), ridge)


def predict(
    coefficients: Column | Sequence[float], features: Sequence[Column]
) -> Column:
    return sum(
        (coefficients[i] * feature for i, feature in enumerate(features, 1)),
        F.lit(coefficients[0]),
    )

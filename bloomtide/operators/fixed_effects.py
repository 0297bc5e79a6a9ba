"""Exact two-way fixed effects for any number of units and periods.

Eliminating the unit effects from the normal equations leaves one equation per period, in which two
periods are coupled through the units they share. Tasks accumulate these couplings as matrix products,
and the sparse system is solved by the conjugate gradient method: on the driver if the couplings fit in
memory, and otherwise with one distributed pass over them per iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomtide.functions.keys import fingerprint_columns
from bloomtide.operators.components import connected_components
from bloomtide.operators.joins import MeasuredFrame, checkpoint_and_measure
from bloomtide.operators.series import partition_and_sort_series, rebatch_by_series

_MAX_MATRIX_CELLS = 1 << 22
_RELATIVE_TOLERANCE = 1e-13

# Matrix-vector product that maps the period effects to the left-hand side of the reduced system.
MatVec = Callable[[np.ndarray], np.ndarray]


def _compute_period_couplings(
    unit_ids: np.ndarray, period_ids: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the given units' contributions to the pairwise period couplings, one block of periods at a time."""
    periods, column_indices = np.unique(period_ids, return_inverse=True)
    incidence = np.zeros((unit_ids[-1] - unit_ids[0] + 1, len(periods)))
    incidence[unit_ids - unit_ids[0], column_indices] = weights
    block_size = _MAX_MATRIX_CELLS // len(periods) + 1
    for start in range(0, len(periods), block_size):
        couplings = np.triu(
            incidence[:, start : start + block_size].T @ incidence, start + 1
        )
        rows, cols = np.nonzero(couplings)
        yield pa.record_batch(
            {
                "source": periods[start + rows],
                "target": periods[cols],
                "value": couplings[rows, cols],
            }
        )


def _compute_equation_terms(
    cells: pa.Table, periods: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the couplings and right-hand side terms contributed by a batch of complete units.

    A row with ``source == target`` holds a right-hand side term: the period's total deviation from the unit means.
    """
    is_unit_start = cells["step"].to_numpy() == 0
    # A unit observed in only one period is fitted exactly by its own effect and contributes nothing.
    is_multi_period = ~(is_unit_start & np.append(is_unit_start[1:], True))
    if not is_multi_period.any():
        return
    cell_periods, counts, totals = (
        cells[name].to_numpy()[is_multi_period] for name in ("period", "rows", "total")
    )
    unit_ids = np.cumsum(is_unit_start[is_multi_period]) - 1
    period_ids = np.searchsorted(periods, cell_periods)
    unit_counts = np.bincount(unit_ids, counts)
    observed_periods, column_indices = np.unique(period_ids, return_inverse=True)
    rhs = np.bincount(
        column_indices,
        totals - counts * (np.bincount(unit_ids, totals) / unit_counts)[unit_ids],
    )
    yield pa.record_batch(
        {"source": observed_periods, "target": observed_periods, "value": rhs}
    )

    weights = counts / np.sqrt(unit_counts[unit_ids])
    chunk_starts = np.searchsorted(
        unit_ids,
        np.arange(0, len(unit_counts), _MAX_MATRIX_CELLS // len(observed_periods) + 1),
    )
    for start, end in pairwise([*chunk_starts, len(unit_ids)]):
        yield from _compute_period_couplings(
            unit_ids[start:end], period_ids[start:end], weights[start:end]
        )


def _apply_laplacian(
    couplings: pa.Table | pa.RecordBatch, effects: np.ndarray
) -> np.ndarray:
    source, target, weights = (
        couplings[name].to_numpy() for name in ("source", "target", "value")
    )
    weighted_diffs = weights * (effects[source] - effects[target])
    return np.bincount(source, weighted_diffs, len(effects)) - np.bincount(
        target, weighted_diffs, len(effects)
    )


def _sum_by_period(terms: DataFrame, n_periods: int) -> np.ndarray:
    """Sum ``value`` by ``source`` period into a dense vector."""
    sums = terms.groupBy("source").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        sums["source"].to_numpy(), sums["value"].to_numpy(), n_periods
    ).astype(float)


def _make_matvec(system: MeasuredFrame) -> MatVec:
    if system.fits_memory():
        couplings = system.rows.toArrow()
        return lambda effects: _apply_laplacian(couplings, effects)

    def multiply_distributed(effects: np.ndarray) -> np.ndarray:
        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_product = sum(
                (_apply_laplacian(batch, effects) for batch in batches),
                np.zeros(len(effects)),
            )
            yield pa.record_batch(
                {"source": np.arange(len(effects)), "value": partial_product}
            )

        return _sum_by_period(
            system.rows.mapInArrow(multiply_partition, "source bigint, value double"),
            len(effects),
        )

    return multiply_distributed


def _solve_conjugate_gradient(
    matvec: MatVec, rhs: np.ndarray, preconditioner: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(effects) = rhs`` for the effects whose Jacobi ``preconditioner`` (inverse diagonal) is nonzero."""
    effects = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = preconditioner * rhs
    norm_sq = residual @ direction
    tolerance_sq = norm_sq * _RELATIVE_TOLERANCE**2
    while norm_sq > tolerance_sq:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        effects += step_size * direction
        residual -= step_size * product
        norm_sq, prev_norm_sq = residual @ (preconditioner * residual), norm_sq
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    return effects


def fit_period_effects(
    df: DataFrame, unit_columns: Sequence[str], periods: Sequence[int]
) -> list[float | None]:
    """Fit ``value = unit effect + period effect`` by least squares and return the period effects.

    ``periods`` lists all distinct integers in the ``period`` column in ascending order. The first is the reference
    period, with effect 0. A period that is not connected to it through shared units gets None.
    """
    if not periods:
        return []
    unit_key = fingerprint_columns(unit_columns)
    sorted_periods = np.array(periods)
    unit_periods = df.withColumns(unit_key).groupBy(*unit_key, "period")
    cells = unit_periods.agg(
        F.count("value").alias("rows"), F.sum("value").alias("total")
    )

    def compute_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for unit_batch in rebatch_by_series(batches):
            yield from _compute_equation_terms(unit_batch, sorted_periods)

    series = partition_and_sort_series(cells, list(unit_key), "period").drop(*unit_key)
    terms = series.mapInArrow(
        compute_partition_terms, "source bigint, target bigint, value double"
    )
    system = checkpoint_and_measure(
        terms.groupBy("source", "target").agg(F.sum("value").alias("value"))
    )
    is_coupling = F.col("source") != F.col("target")
    couplings = system.rows.filter(is_coupling)

    connected_periods = (
        connected_components(couplings)
        .filter(F.col("root") == 0)
        .toArrow()["node"]
        .to_numpy()
    )
    diagonal = _sum_by_period(
        couplings.withColumn("source", F.explode(F.array("source", "target"))),
        len(periods),
    )
    preconditioner = np.zeros(len(periods))
    preconditioner[connected_periods] = 1 / diagonal[connected_periods]
    effects = _solve_conjugate_gradient(
        _make_matvec(system),
        _sum_by_period(system.rows.filter(~is_coupling), len(periods)),
        preconditioner,
    )
    return [
        effect if i == 0 or preconditioner[i] else None
        for i, effect in enumerate(effects.tolist())
    ]

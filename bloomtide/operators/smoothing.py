"""Holt's linear exponential smoothing of many daily time series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bloomtide.operators.series import partition_and_sort_series, rebatch_by_series


def _smooth_batch(
    series: pa.Table, value_col: str, level_gain: float, trend_gain: float
) -> pa.Table:
    """Smooth all series in a batch with a vectorised prefix scan.

    Holt's update is linear: ``state = transition @ previous state + gains * value``. A row's state is therefore
    the sum of each earlier day's contribution, propagated forward, and each pass doubles the days covered.
    """
    values = series[value_col].to_numpy()
    steps = series["step"].to_numpy()
    gains = np.array([level_gain, level_gain * trend_gain])
    transition = np.array([[1.0, 1.0], [0.0, 1.0]]) - gains[:, None]
    state = np.where(steps == 0, [[1.0], [0.0]], gains[:, None]) * values
    offset = 1
    while offset <= steps.max():
        state[:, offset:] += np.where(
            steps[offset:] >= offset, transition @ state[:, :-offset], 0.0
        )
        transition = transition @ transition
        offset = 2 * offset
    return (
        series.drop_columns("step")
        .append_column("level", [state[0]])
        .append_column("trend", [state[1]])
    )


def holt_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    level_gain: float,
    trend_gain: float,
) -> DataFrame:
    """Add each day's smoothed ``level`` and ``trend``. A series starts at its first value with zero trend.

    ``df`` must have one row per key and day. No window function expresses the recurrence, so it runs in NumPy.
    """

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series in rebatch_by_series(batches):
            yield from _smooth_batch(
                series, value_col, level_gain, trend_gain
            ).to_batches()

    schema = StructType(list(df.schema)).add("level", "double").add("trend", "double")
    return partition_and_sort_series(df, keys, date_col).mapInArrow(
        smooth_partition, schema
    )

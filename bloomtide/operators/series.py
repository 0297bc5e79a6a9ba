"""Batch sorted time series for vectorised NumPy processing, avoiding a Python call per series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def partition_and_sort_series(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Partition and sort so that each series is contiguous, with a 0-based row index in ``step``.

    ``df`` must have one row per key and day (or coarser period), so the date range bounds the series length.
    """
    step = F.row_number().over(Window.partitionBy(*keys).orderBy(time_col)) - 1
    return df.withColumn("step", step).sortWithinPartitions(*keys, time_col)


def rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the output of ``partition_and_sort_series`` so that no series is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        series_starts = np.flatnonzero(batch["step"].to_numpy() == 0)
        split_idx = series_starts.max(initial=0)
        if series_starts.size and (split_idx or buffer):
            yield pa.Table.from_batches([*buffer, batch.slice(0, split_idx)])
            buffer = []
        buffer.append(batch.slice(split_idx))
    if buffer:
        yield pa.Table.from_batches(buffer)

"""Find highly correlated pairs among many series without materializing all pairs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_PER_BLOCK = 1000

_TOLERANCE = 1e-12


def _correlation_mask(
    left: np.ndarray, right: np.ndarray, threshold: float, min_periods: int
) -> np.ndarray:
    """Return a mask of the (left, right) pairs whose correlation over shared non-NaN periods meets ``threshold``."""
    has_x, has_y = (np.isfinite(matrix).astype(float) for matrix in (left, right))
    x, y = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    n_periods = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    scaled_sum_sq_x = n_periods * (x**2 @ has_y.T)
    scaled_sum_sq_y = n_periods * (has_x @ y.T**2)
    scaled_var_x = scaled_sum_sq_x - sum_x**2
    scaled_var_y = scaled_sum_sq_y - sum_y**2
    has_variance = (scaled_var_x > _TOLERANCE * scaled_sum_sq_x) & (
        scaled_var_y > _TOLERANCE * scaled_sum_sq_y
    )
    scaled_cov = n_periods * (x @ y.T) - sum_x * sum_y
    return (
        (n_periods >= min_periods)
        & has_variance
        & (scaled_cov >= threshold * np.sqrt(abs(scaled_var_x * scaled_var_y)))
    )


def find_correlated_pairs(
    series: DataFrame,
    series_count: int,
    threshold: float,
    min_periods: int,
    series_per_block: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return the (``source``, ``target``) name pairs whose Pearson correlation is at least ``threshold``.

    ``series`` has one ``value`` row per ``name`` and ``period``; a pair needs at least ``min_periods``
    shared periods. Names are hash-partitioned into blocks of bounded size. Each task compares two blocks
    with a few matrix products and emits only the qualifying pairs, without duplicates.
    """
    n_blocks = max(1, math.ceil(series_count / series_per_block))
    replicated_series = (
        series.withColumn("block", F.pmod(F.hash("name"), F.lit(n_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def correlate_blocks(
        block_pair: tuple[int, int], pdf: pd.DataFrame
    ) -> pd.DataFrame:
        pivoted = pdf.pivot(index="name", columns="period", values="value")
        left, right = (
            pivoted.loc[pdf.loc[pdf["block"] == block, "name"].unique()]
            for block in block_pair
        )
        is_correlated = _correlation_mask(
            left.to_numpy(), right.to_numpy(), threshold, min_periods
        )
        sources, targets = np.nonzero(
            np.triu(is_correlated, 1)
            if block_pair[0] == block_pair[1]
            else is_correlated
        )
        return pd.DataFrame(
            {"source": left.index[sources], "target": right.index[targets]}
        )

    return replicated_series.groupBy("low", "high").applyInPandas(
        correlate_blocks, "source string, target string"
    )

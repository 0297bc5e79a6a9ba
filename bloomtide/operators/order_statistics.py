"""Exact medians and other order statistics for groups too large for one task.

Spark's exact ``percentile`` holds all of a group's values in one buffer. This module instead uses a
histogram to find the bin containing the target rank, then refines only that bin.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomtide.operators.joins import join_lookup, checkpoint_and_measure

MAX_RANGE_ROWS = 1_000_000

# The initial histogram uses log-scale bins 1% wide; a bin with too many rows is split into equal-width bins.
_CELLS_PER_LOG_UNIT = 100
_PARTS = 1024

Position = Callable[[Column], Column]


def lower_middle(count: Column) -> Column:
    return F.shiftright(count + 1, 1)


def upper_middle(count: Column) -> Column:
    return F.shiftright(count, 1) + 1


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    bins = values.groupBy(*keys, bin_expr.alias("_cell")).agg(
        F.count("_value").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_cell"))
    return bins.withColumn("_before", cumulative_count - F.col("_rows"))


def _find_bin_at_rank(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_relative_rank = bins.withColumn("_rank", F.col("_rank") - F.col("_before"))
    target_bins = with_relative_rank.filter(F.col("_rank").between(1, F.col("_rows")))
    return target_bins.select(*keys, "_statistic", "_rank", "_rows", "_low", "_high")


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    max_range_rows: int = MAX_RANGE_ROWS,
) -> DataFrame:
    """Return each key's values at the given positions in ascending order, one column per position.

    A position maps the group size to a 1-based rank. Keys must be non-null and values finite. ``df`` is
    scanned twice, and again while a target bin has more than ``max_range_rows`` values that are not all equal.
    """
    values = df.select(*keys, F.col(value_col).alias("_value"))
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bins = _build_histogram(
        values,
        keys,
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _CELLS_PER_LOG_UNIT),
    )
    target_ranks = [
        F.struct(
            F.lit(name).alias("_statistic"), position(F.col("_total")).alias("_rank")
        )
        for name, position in positions.items()
    ]
    bins_with_total = bins.withColumn(
        "_total", F.sum("_rows").over(Window.partitionBy(*keys))
    )
    target_bins = _find_bin_at_rank(
        bins_with_total.select("*", F.inline(F.array(*target_ranks))), keys
    )

    is_final_pass = False
    while not is_final_pass:
        measured = checkpoint_and_measure(
            target_bins, crowd=F.max(F.when(low < high, F.col("_rows")))
        )
        is_final_pass = (measured.figures["crowd"] or 0) <= max_range_rows
        candidates = join_lookup(values, measured, keys).filter(
            value.between(low, high)
        )
        bin_expr = (
            value
            if is_final_pass
            else F.floor(F.try_divide(value - low, high - low) * _PARTS)
        )
        target_bins = _find_bin_at_rank(
            _build_histogram(candidates, [*keys, "_statistic", "_rank"], bin_expr), keys
        )
    return target_bins.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_statistic") == name, low)).alias(name)
            for name in positions
        )
    )

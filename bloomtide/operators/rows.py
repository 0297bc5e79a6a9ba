"""Small DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each input task before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, regardless of input order or partitioning."""
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def evaluate_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Predicate pushdown inlines a projected expression into every pushed filter, but does not inline
    the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(costly)))


def explode_literals(values: Iterable[object]) -> Column:
    """Return a generator expression that emits one row per literal in a small collection."""
    return F.explode(F.array(*map(F.lit, values)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters, such as run periods, whose size is known to the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

"""Joins between a large, possibly skewed table and a smaller derived table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from bloomtide.session import checkpoint_reliably

BROADCAST_LIMIT_SETTING = "spark.bloomtide.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 200


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame and the metrics observed while computing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    figures: dict[str, Any]

    def fits_memory(self, num_partitions: int = 1) -> bool:
        """Return whether each of ``num_partitions`` equal partitions fits in an in-memory hash table."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= num_partitions * int(limit)


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in a row: a fixed 8-byte slot plus any variable-length data."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        variable_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        return F.lit(8)
    elif isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        variable_bytes = 8 * F.array_size(field.name)
    else:
        variable_bytes = F.octet_length(F.to_json(field.name))
    return F.zeroifnull(variable_bytes).cast("bigint") + 8


def checkpoint_and_measure(rows: DataFrame, **aggregates: Column) -> MeasuredFrame:
    """Checkpoint ``rows`` and collect the row count, size and any extra ``aggregates`` in the same pass."""
    exprs = {
        "_count": F.count(F.lit(1)),
        "_bytes": F.sum(sum(map(_estimate_field_bytes, rows.schema))),
        **aggregates,
    }
    observation = Observation()
    checkpointed = checkpoint_reliably(
        rows.observe(observation, *(expr.alias(name) for name, expr in exprs.items()))
    )
    metrics = dict(observation.get)
    return MeasuredFrame(
        checkpointed, metrics.pop("_count"), metrics.pop("_bytes") or 0, metrics
    )


class HotKeys:
    """The hot values of one or more join keys of ``rows``, detected lazily in a single pass.

    Create it before a chain of joins; otherwise each join recomputes all upstream joins to detect its hot keys.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._keys = list(map(tuple, keys))

    def _hashed(self, key: Sequence[str]) -> Column:
        return F.xxhash64(
            *(
                F.col(name).cast(self._rows.schema[name].dataType.simpleString())
                for name in key
            )
        )

    @cached_property
    def _hashes(self) -> dict[tuple[str, ...], list[int]]:
        sketches = [
            F.call_function("approx_top_k", self._hashed(key), F.lit(MAX_HOT_KEYS))
            for key in self._keys
        ]
        total, *top_ks = self._rows.agg(F.count(F.lit(1)), *sketches).first()
        hot_hashes = (
            [hashed for hashed, count in top_k or () if count * MAX_HOT_KEYS >= total]
            for top_k in top_ks
        )
        return dict(zip(self._keys, hot_hashes, strict=True))

    def include(self, key: Sequence[str]) -> Column:
        return self._hashed(key).isin(self._hashes[tuple(key)])


def _join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Shuffle join with salting: spread the hot keys over all cores and replicate only their lookup rows."""
    num_salts = F.when(
        is_hot, 4 * rows.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    atomic_columns = [
        rows[i]
        for i, field in enumerate(rows.schema)
        if isinstance(field.dataType, AtomicType)
    ]
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *atomic_columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: bool | HotKeys = True,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, handling any skew in ``rows``.

    Spark's size estimate for a derived table can be far off, so the lookup is measured and broadcast only
    if it is within the limit. Otherwise, an extra pass over ``rows`` detects the hot keys, which are salted;
    set ``hot_keys`` to False if ``rows`` is already aggregated and cannot have any. The salt is a hash of a
    row's values and its input partition ID. This spreads a hot key regardless of input partitioning, even
    for duplicate rows, and is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"a lookup join is inner, left or left_anti, not {how}")
    measured = (
        lookup if isinstance(lookup, MeasuredFrame) else checkpoint_and_measure(lookup)
    )
    if measured.fits_memory():
        return rows.join(F.broadcast(measured.rows), list(keys), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hinted_lookup = measured.rows.hint(
        "shuffle_hash" if measured.fits_memory(num_partitions) else "merge"
    )
    if not hot_keys:
        return rows.join(hinted_lookup, list(keys), how)
    resolved_hot_keys = (
        hot_keys if isinstance(hot_keys, HotKeys) else HotKeys(rows, keys)
    )
    return _join_salted(rows, hinted_lookup, keys, how, resolved_hot_keys.include(keys))


def broadcast_join_by_day(
    rows: DataFrame, daily_metrics: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a table of numeric aggregates grouped only by ``date_col``.

    The table has at most 366 fixed-width rows per year regardless of source size, so it is safe to
    broadcast. This avoids shuffling ``rows`` on a low-cardinality date key.
    """
    return rows.join(F.broadcast(daily_metrics), date_col, how)

"""Group small per-word records across a corpus without the overhead of one Spark row per word.

Each task packs its records into one binary value (a packet) per hash bucket, and Spark groups the packets
by bucket. With very many buckets, each packet would hold only a single record, so records are first
shuffled by bucket range and then repacked together with records from many other tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RECORDS_PER_BUCKET = 1_000_000
FAN_OUT = 4096

# A packet's slot is its target bucket or, in an intermediate shuffle, any bucket in its target range.
_PACKET_SCHEMA = "slot int, records binary, buckets binary"

# (hashes, records), with one uniformly distributed 64-bit hash per record.
HashedRecords = tuple[np.ndarray, np.ndarray]
Emitter = Callable[[Iterator[pa.RecordBatch]], Iterator[HashedRecords]]


def make_records(
    dtype: np.dtype, count: int, /, **fields: np.ndarray | float
) -> np.ndarray:
    """Create a structured array of ``count`` records. Unspecified fields default to zero."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_records(packets: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packets.to_pylist()), dtype)


class HashBuckets(NamedTuple):
    """Hash buckets for records of dtype ``layout``, each small enough to fit in a task's memory.

    Emitters must pre-aggregate or locally resolve records that share a key within their slice of the
    corpus, so that a hot key cannot overflow its bucket.
    """

    layout: np.dtype
    total: int
    fan_out: int = FAN_OUT

    @classmethod
    def sized(
        cls, spark: SparkSession, layout: np.dtype, expected_records: int
    ) -> HashBuckets:
        num_partitions = _get_shuffle_partitions(spark)
        return cls(
            layout,
            num_partitions
            * (expected_records // (num_partitions * RECORDS_PER_BUCKET) + 1),
        )

    def _spans(self) -> list[int]:
        """Return the number of buckets a packet covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.total:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(
        self, records: np.ndarray, buckets: np.ndarray, span: int, relay: int
    ) -> pa.RecordBatch:
        order = np.argsort(
            (buckets // span % self.fan_out).astype(np.uint16), kind="stable"
        )
        buckets = buckets[order]
        offsets = np.append(
            np.flatnonzero(np.diff(buckets // span, prepend=-1)), len(order)
        )
        return pa.record_batch(
            {
                "slot": (buckets[offsets[:-1]] // span * span + relay % span).astype(
                    np.int32
                ),
                "records": _to_binary_array(records.take(order), offsets),
                "buckets": _to_binary_array(buckets, offsets * (span > 1)),
            }
        )

    def _repack(self, span: int, packets: pa.Table) -> pa.Table:
        records = _unpack_records(packets["records"], self.layout)
        buckets = _unpack_records(packets["buckets"], np.dtype(np.int64))
        return pa.Table.from_batches(
            [self._pack(records, buckets, span, packets["slot"][0].as_py())]
        )

    def _address(self, hashes: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        buckets = (hashes % np.uint64(self.total)).view(np.int64)
        return self._pack(records, buckets, self._spans()[0], relay=int(hashes.sum()))

    def send(self, df: DataFrame, emit: Emitter) -> DataFrame:
        """Apply ``emit`` to ``df`` and pack the resulting records into packets."""
        return df.mapInArrow(
            lambda batches: filter(len, starmap(self._address, emit(batches))),
            _PACKET_SCHEMA,
        )

    def forward(
        self, packets: DataFrame, transform: Callable[[np.ndarray], HashedRecords]
    ) -> DataFrame:
        """Apply ``transform`` to each bucket's records and pack the results for grouping by another key."""

        def transform_and_pack(records: np.ndarray) -> pa.Table:
            return pa.Table.from_batches([self._address(*transform(records))])

        return self.reduce(packets, transform_and_pack, _PACKET_SCHEMA)

    def reduce(
        self, packets: DataFrame, combine: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle packets to their buckets and apply ``combine`` to all records in each bucket."""
        for span in self._spans()[1:]:
            packets = apply_per_slot(
                packets, partial(self._repack, span), _PACKET_SCHEMA
            )
        return apply_per_slot(
            packets,
            lambda group: combine(_unpack_records(group["records"], self.layout)),
            schema,
        )


def apply_per_slot(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, *keys: str
) -> DataFrame:
    """Group by the integer ``slot`` column and any additional ``keys``, then apply ``func`` to each group.

    Consecutive slots map to consecutive partitions, because hash partitioning so few groups would cause skew.
    """

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    partitioned = df.repartitionById(_get_shuffle_partitions(df.sparkSession), "slot")
    return partitioned.groupBy("slot", *keys).applyInArrow(apply_to_group, schema)

"""A Bloom filter over a table's keys, used to drop non-matching records before a shuffle.

It has no false negatives, so results are unchanged as long as an exact check follows. Its size is
bounded: exceeding its capacity only increases the false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from bloomtide.llm.packets import RECORDS_PER_BUCKET, HashedRecords, HashBuckets
from bloomtide.llm.words import mix64
from bloomtide.session import materialize

# Each key sets four bits in one 64-bit cell. At four keys per cell, the false positive rate is under 1%.
KEYS_PER_CELL = 4
MAX_CELLS = 8 << 20

_PATTERN_BITS = 12
_BIT_MASKS = np.bitwise_or.reduce(
    (np.uint64(1) << mix64(np.arange(4 << _PATTERN_BITS)) % np.uint64(64)).reshape(
        4, -1
    )
)


def _get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return _BIT_MASKS.take((hashes >> np.uint64(64 - _PATTERN_BITS)).view(np.int64))


def _emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[HashedRecords]:
    for batch in batches:
        hashes = mix64(batch["key"].to_numpy())
        yield hashes, hashes


def broadcast_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter over the 64-bit ``key`` column. Each hash bucket builds one shard."""
    key_count = df.count()
    buckets = HashBuckets(np.dtype(np.uint64), key_count // RECORDS_PER_BUCKET + 1)
    cells_per_bucket = max(
        min(key_count // KEYS_PER_CELL, MAX_CELLS) // buckets.total, 1
    )

    def build_shard(hashes: np.ndarray) -> pa.Table:
        shard = np.zeros(cells_per_bucket, np.uint64)
        cell_indices = hashes // np.uint64(buckets.total) % np.uint64(cells_per_bucket)
        np.bitwise_or.at(shard, cell_indices.view(np.int64), _get_bit_masks(hashes))
        return pa.table(
            {"bucket": [int(hashes[0]) % buckets.total], "share": [shard.tobytes()]}
        )

    shards_df = buckets.reduce(
        buckets.send(df.select("key"), _emit_hashes),
        build_shard,
        "bucket bigint, share binary",
    )
    cells = np.zeros((cells_per_bucket, buckets.total), np.uint64)
    for bucket, shard in materialize(shards_df).collect():
        cells[:, bucket] = np.frombuffer(shard, np.uint64)
    return df.sparkSession.sparkContext.broadcast(cells.ravel())


def might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each of ``keys`` for membership in the filter. May return false positives, but never false negatives."""
    hashes = mix64(keys)
    masks = _get_bit_masks(hashes)
    return cells.take((hashes % np.uint64(len(cells))).view(np.int64)) & masks == masks

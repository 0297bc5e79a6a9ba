"""Hash and bitmap encodings of keys that reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns`` as two 64-bit columns, treating null as a distinct value."""
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return {
        f"fingerprint_{salt}": F.xxhash64(F.lit(salt), *hash_inputs) for salt in (1, 2)
    }


def market_bitmap_bucket() -> Column:
    """Return the market's bitmap bucket, where each bucket covers 64 consecutive ids.

    A bucket's markets fit in one 64-bit ``market_bitmap_agg`` value. Bitmaps merge map-side with a bitwise
    OR, so an exact distinct count shuffles one row per bucket, whereas ``count_distinct`` shuffles one per id.
    """
    return F.shiftright("market_id", 6).alias("market_block")


def market_bitmap_agg() -> Column:
    """Aggregate the market ids in one ``market_bitmap_bucket`` into a bitmap."""
    return F.bit_or(F.expr("shiftleft(1L, int(market_id & 63))")).alias("market_bits")


def count_distinct_markets() -> Column:
    """Count distinct markets by summing the set bits in ``market_bits``. Expects one row per bucket."""
    return F.sum(F.bit_count("market_bits")).alias("market_count")

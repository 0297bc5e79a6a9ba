"""Vectorised word splitting, word hashing and sliding-window hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"

# Per-word arrays use about 30 times the memory of their text, so tasks process text in slices of this size.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The SplitMix64 finaliser multipliers. The SplitMix64 increment serves as the rolling hash base.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_HASH_BASE = 0x9E3779B97F4A7C15

_VECTORISED_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    strings: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class HashedWindows(NamedTuple):
    """The hash, text index and starting word offset within that text of each sliding window of words."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    return pairwise([0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)])


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in filter(len, batches):
        yield from (batch[start:end] for start, end in _slice_bounds(batch["text"]))


def _ensure_arrow_batch_limit() -> None:
    """Default the Arrow batch limit to ``SLICE_BYTES``, as the JVM and the worker each hold several copies of a batch."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts, with nulls replaced by empty strings.

    Each slice's result is yielded immediately, and unused Arrow memory is released to the OS after each batch.
    """
    _ensure_arrow_batch_limit()

    @F.arrow_udf(result_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            yield from (
                func(texts[start:end].fill_null(""))
                for start, end in _slice_bounds(texts)
            )
            pa.default_memory_pool().release_unused()

    return apply_to_slices


def make_text_array_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Like ``make_text_udf``, but applied element-wise to an array of texts. A null array yields an empty array."""
    _ensure_arrow_batch_limit()

    @F.arrow_udf(f"array<{result_type}>")
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            joined_texts = pc.binary_join(batch.cast(pa.list_(pa.string())), "")
            for text_arrays in (
                batch[start:end] for start, end in _slice_bounds(joined_texts)
            ):
                offsets = lengths_to_offsets(
                    text_arrays.value_lengths().fill_null(0).to_numpy()
                )
                yield pa.ListArray.from_arrays(
                    offsets, func(text_arrays.flatten().fill_null(""))
                )
            pa.default_memory_pool().release_unused()

    return apply_to_slices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the byte offsets that delimit each string."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offset_buffer, data_buffer = strings.buffers()
    start = np.frombuffer(
        offset_buffer, np.int64 if pa.types.is_large_string(strings.type) else np.int32
    )[strings.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        TokenizedTexts(words, offsets)
        if non_empty.all()
        else TokenizedTexts(
            words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(words: TokenizedTexts, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each word in eight-byte chunks, vectorised across words."""
    data, offsets = utf8_bytes(words.strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    byte_masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
    starts, sizes = offsets[:-1], np.diff(offsets)

    seed_by_size = mix64(np.arange(_VECTORISED_WORD_BYTES + 1) + (seed << 32))
    hashes = mix64(
        seed_by_size.take(sizes, mode="clip")
        ^ (uint64_view[starts] & byte_masks.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero(sizes > 8)
    for chunk_offset in range(8, _VECTORISED_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - chunk_offset
        chunk = uint64_view[starts[pending] + chunk_offset] & byte_masks.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]], seed)
        for i in pending
    ]
    return hashes


def hash_windows(
    words: TokenizedTexts, window_size: int, seed: int = 0
) -> HashedWindows:
    """Compute a rolling hash of every window of ``window_size`` consecutive words within each text."""
    window_counts = np.maximum(words.counts - window_size + 1, 0)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = np.arange(len(text_indices)) - np.repeat(
        lengths_to_offsets(window_counts)[:-1], window_counts
    )
    flat_starts = starts + np.repeat(words.bounds[:-1], window_counts)

    hashes = hash_words(words, seed)
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return HashedWindows(
        mix64(
            (prefix_sums[flat_starts + window_size] - prefix_sums[flat_starts])
            * inverses[flat_starts]
        ),
        text_indices,
        starts,
    )

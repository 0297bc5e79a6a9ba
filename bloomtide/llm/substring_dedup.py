"""Substring deduplication: remove passages that appear in an earlier document, using fixed-block anchors.

Each document is split into blocks of half the minimum passage length, so any duplicate passage contains a
full block of its earliest source. These anchors are indexed and probed with a rolling hash at every word
position, which narrows the search to a few candidate positions.

Each hit is then extended in both directions to the passage-length windows around it. Pairwise extension
would be quadratic for a passage shared by many documents, so windows are grouped by a 128-bit fingerprint
instead, and those outside the earliest document are merged into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomtide.llm.documents import (
    ROW_KEY,
    join_on_row_key,
    estimate_word_count,
    add_row_keys,
)
from bloomtide.llm.packets import HashedRecords, HashBuckets, make_records
from bloomtide.llm.spans import bind_once, gaps_between
from bloomtide.llm.words import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    hash_windows,
    mix64,
    split_words,
    iter_text_slices,
)
from bloomtide.operators.joins import join_lookup
from bloomtide.session import materialize

_PROBE, _ANCHOR, _HIT = range(3)

# The bucket and ``mark`` use different bits of the same hash. A false positive only costs an extra extension.
_MARK_DTYPE = np.dtype(
    [("mark", "u4"), ("block", "i4"), ("id_key", "i8"), ("role", "u1")]
)
_WINDOW_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("start", "i4"),
        ("id_key", "i8"),
        ("text_key", "i8"),
        ("repeats", "?"),
    ]
)


def _emit_marks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[HashedRecords]:
    """Emit anchors and probes, deduplicated per batch slice. Duplicates within a slice are also emitted as hits."""
    for batch in iter_text_slices(batches):
        hashes, text_indices, starts = hash_windows(
            split_words(batch["text"]), block_words
        )
        blocks = starts // block_words
        is_anchor = starts % block_words == 0
        ids = batch["id_key"].to_numpy()[text_indices]
        marks = make_records(
            _MARK_DTYPE,
            len(ids),
            mark=hashes >> np.uint64(32),
            block=blocks,
            id_key=ids,
            role=is_anchor,
        )

        duplicate_indices = np.flatnonzero(pd.Index(hashes).duplicated(keep=False))
        emit_mask = np.ones(len(ids), bool)
        emit_mask[duplicate_indices] = ~pd.Index(
            hashes[duplicate_indices] + is_anchor[duplicate_indices]
        ).duplicated()
        yield hashes[emit_mask], marks.compress(emit_mask)

        block_keys, first_indices = np.unique(
            text_indices[duplicate_indices] << 32 | blocks[duplicate_indices],
            return_index=True,
        )
        hits = marks.take(duplicate_indices[first_indices])
        hits["mark"], hits["role"] = 0, _HIT
        yield mix64(hits["id_key"]) + mix64(block_keys), hits


def _probe_anchors(marks: np.ndarray) -> pa.Table:
    """Return the blocks of matched anchors, the blocks where their probes start, and any hits already found."""
    roles = marks["role"]
    hashes = pd.Index(marks["mark"])
    candidate_indices = np.flatnonzero(hashes.isin(hashes[roles == _ANCHOR]))
    hits = marks[
        np.concatenate(
            [
                candidate_indices[hashes[candidate_indices].duplicated(keep=False)],
                np.flatnonzero(roles == _HIT),
            ]
        )
    ]
    return pa.table({"id_key": hits["id_key"].copy(), "block": hits["block"].copy()})


def _has_earlier_duplicate(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs in a document with a smaller id."""
    order = np.lexsort([windows["low"], windows["high"]])
    high, low, ids = (windows[name][order] for name in ("high", "low", "id_key"))
    is_group_start, is_duplicate = np.ones((2, len(windows)), bool)
    is_group_start[1:] = (np.diff(high) | np.diff(low)) != 0
    is_duplicate[order] = (
        ids
        > np.minimum.reduceat(ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return is_duplicate


def _is_run_interior(positions: np.ndarray, is_selected: np.ndarray) -> np.ndarray:
    """Return a mask of the ascending ``positions`` p for which p - 1, p and p + 1 are all selected."""
    continues_run = (np.diff(positions) == 1) & is_selected[:-1] & is_selected[1:]
    is_interior = np.zeros(len(positions), bool)
    is_interior[1:-1] = continues_run[:-1] & continues_run[1:]
    return is_interior


def _emit_windows(
    passage_words: int, block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[HashedRecords]:
    """Emit the passage-length windows that contain a hit.

    Duplicates within a batch slice are resolved locally; each run of them emits just enough windows to cover its words.
    """
    for batch in iter_text_slices(batches):
        words = split_words(batch["text"])
        high, text_indices, starts = hash_windows(words, passage_words)
        hit_text_indices = batch["blocks"].value_parent_indices().to_numpy()
        hit_blocks = batch["blocks"].flatten().to_numpy()
        block_starts = np.sort(
            hit_text_indices.astype(np.int64) << 32 | hit_blocks * block_words
        )
        positions = text_indices << 32 | starts
        last_hit_indices = (
            np.searchsorted(
                block_starts, positions + passage_words - block_words, side="right"
            )
            - 1
        )
        candidates = np.flatnonzero(
            (last_hit_indices >= 0)
            & (block_starts[last_hit_indices] + block_words > positions)
        )

        keys = {
            name: batch[name].to_numpy()[text_indices[candidates]] for name in ROW_KEY
        }
        low = hash_windows(words, passage_words, seed=1).hashes
        windows = make_records(
            _WINDOW_DTYPE,
            len(candidates),
            high=high[candidates],
            low=low[candidates],
            start=starts[candidates],
            **keys,
        )
        windows["repeats"] = _has_earlier_duplicate(windows)
        emit_mask = ~_is_run_interior(positions[candidates], windows["repeats"]) | (
            windows["start"] % passage_words == 0
        )
        windows = windows.compress(emit_mask)
        yield np.where(
            windows["repeats"], mix64(windows["id_key"]), windows["high"]
        ), windows


def _find_repeated_windows(windows: np.ndarray) -> pa.Table:
    unresolved = windows.compress(~windows["repeats"])
    duplicates = np.concatenate(
        [
            unresolved.compress(_has_earlier_duplicate(unresolved)),
            windows.compress(windows["repeats"]),
        ]
    )
    return pa.table({name: duplicates[name].copy() for name in (*ROW_KEY, "start")})


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted."""
    first_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start > F.get(starts, i - 1) + width, F.lit(True)),
    )
    last_starts = F.filter(
        starts,
        lambda start, i: F.coalesce(start + width < F.get(starts, i + 1), F.lit(True)),
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(first.alias("start"), (last + width).alias("end")),
    )


def _find_repeated_spans(keyed_df: DataFrame, passage_words: int) -> DataFrame:
    spark = keyed_df.sparkSession
    block_words = (passage_words + 1) // 2
    texts_df = keyed_df.where(F.col("doc_id").isNotNull()).select(*ROW_KEY, "text")

    mark_buckets = HashBuckets.sized(spark, _MARK_DTYPE, estimate_word_count(texts_df))
    # Sort first so that a retried task resolves the same hits within its batch slices.
    marks_df = mark_buckets.send(
        texts_df.sortWithinPartitions(*ROW_KEY), partial(_emit_marks, block_words)
    )
    hits_df = mark_buckets.reduce(marks_df, _probe_anchors, "id_key bigint, block int")
    hit_blocks_df = materialize(
        hits_df.distinct()
        .groupBy("id_key")
        .agg(F.collect_list("block").alias("blocks"))
    )

    n_hit_blocks = hit_blocks_df.agg(F.sum(F.size("blocks"))).first()[0] or 0
    window_buckets = HashBuckets.sized(
        spark, _WINDOW_DTYPE, n_hit_blocks * passage_words
    )
    candidates_df = join_lookup(
        texts_df, hit_blocks_df, ["id_key"], hot_keys=False
    ).dropDuplicates(ROW_KEY)
    windows_df = window_buckets.send(
        candidates_df.sortWithinPartitions(*ROW_KEY),
        partial(_emit_windows, passage_words, block_words),
    )
    duplicates_df = window_buckets.reduce(
        windows_df, _find_repeated_windows, "id_key bigint, text_key bigint, start int"
    )
    starts_df = duplicates_df.groupBy(*ROW_KEY).agg(
        F.collect_list("start").alias("starts")
    )
    spans = bind_once(
        F.sort_array("starts"),
        lambda sorted_starts: _merge_windows(sorted_starts, passage_words),
    )
    return materialize(starts_df.select(*ROW_KEY, spans.alias("repeats")))


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        gaps = gaps_between(spans, F.size(words))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    return F.array_join(
        bind_once(
            F.regexp_extract_all(
                text, F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
            ),
            get_remaining_words,
        ),
        "",
    )


def remove_repeated_passages(
    documents: DataFrame, passage_words: int = 50
) -> DataFrame:
    """Remove every sequence of ``passage_words`` words that also appears in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and matching uses the original input.
    Returns ``repeats``, the maximal removed spans (start, end) as word offsets, ``n_removed``, and
    ``remaining``: the text without the removed words and their trailing whitespace.

    Duplicates within one document, or between rows that share an id, are kept because neither id is
    smaller. Rows with a null id are left unchanged and excluded from matching. A null text stays null.
    """
    keyed_df = add_row_keys(documents)
    joined_df = join_on_row_key(keyed_df, _find_repeated_spans(keyed_df, passage_words))
    text = F.col("text")
    spans = F.coalesce("repeats", F.array())
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    remaining_text = F.when(F.size(spans) > 0, _remove_spans(text, spans)).otherwise(
        text
    )
    return joined_df.select(
        "doc_id",
        spans.alias("repeats"),
        n_removed.alias("n_removed"),
        remaining_text.alias("remaining"),
        "document",
    )

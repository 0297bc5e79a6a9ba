"""Quality rules that remove per-host boilerplate lines and flag low-quality documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomtide.llm.documents import add_row_keys
from bloomtide.llm.spans import bind_once, gaps_between
from bloomtide.llm.words import (
    WHITESPACE_CHARS,
    TokenizedTexts,
    hash_windows,
    mix64,
    make_text_udf,
    lengths_to_offsets,
    split_words,
    utf8_bytes,
)
from bloomtide.operators.joins import join_lookup
from bloomtide.operators.rows import evaluate_once
from bloomtide.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityLimits(NamedTuple):
    """Quality thresholds. A line is boilerplate if it appears in more than ``line_documents`` of a host's
    documents and in more than ``line_percent`` percent of them. The other limits apply to a document's words.
    """

    line_documents: int = 10
    line_percent: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30
    min_remaining_percent: int = 25


DEFAULT_LIMITS = QualityLimits()


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    hashes, text_indices, starts = hash_windows(words, REPEAT_WINDOW_WORDS)
    is_repeated = pd.Index(
        hashes + mix64(np.arange(len(words.counts)))[text_indices]
    ).duplicated(keep=False)
    repeat_starts = words.bounds[text_indices[is_repeated]] + starts[is_repeated]
    is_covered = np.zeros(len(words.strings), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return np.diff(lengths_to_offsets(is_covered)[words.bounds])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words, (data, offsets) = split_words(texts), utf8_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    counts = [
        words.counts,
        np.diff(
            lengths_to_offsets(pc.utf8_length(words.strings).to_numpy())[words.bounds]
        ),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), offsets)),
        np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), np.int64
        ),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(counts, _COUNTS)


def normalise_line(line: Column) -> Column:
    """Lowercase, collapse whitespace and replace numbers with 0, so that footers differing only by date match."""
    collapsed = F.trim(
        F.regexp_replace(line, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    return F.lower(F.regexp_replace(collapsed, "[0-9]+", "0"))


def _find_boilerplate_lines(keyed_df: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return boilerplate line numbers (``removed_lines``) and their total word count per ``host`` and ``content``.

    Hashes are shuffled instead of text, and each count first deduplicates on a key that includes the document.
    """
    raw_lines_df = keyed_df.select(
        "host", "content", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    normalised = F.col("normal")
    n_spaces = F.octet_length(normalised) - F.octet_length(
        F.replace(normalised, F.lit(" "))
    )
    n_words = F.when(normalised == "", 0).otherwise(n_spaces + 1)
    hashed_df = raw_lines_df.withColumn("normal", normalise_line(F.col("raw"))).select(
        "host",
        "content",
        "number",
        F.xxhash64(normalised).alias("line"),
        n_words.alias("n_words"),
    )
    all_lines_df = materialize(hashed_df)
    nonblank_lines_df = all_lines_df.where(F.col("n_words") > 0)

    n_documents = F.count_distinct("content")
    line_counts_df = nonblank_lines_df.groupBy("host", "line").agg(
        n_documents.alias("having")
    )
    host_counts_df = (
        all_lines_df.where(F.col("number") == 0)
        .groupBy("host")
        .agg(n_documents.alias("documents"))
    )
    candidates_df = join_lookup(
        materialize(line_counts_df.where(F.col("having") > limits.line_documents)),
        host_counts_df,
        ["host"],
    )
    boilerplate_df = candidates_df.where(
        100 * F.col("having") > limits.line_percent * F.col("documents")
    ).select("host", "line")

    removed_lines_df = join_lookup(
        nonblank_lines_df, boilerplate_df, ["host", "line"]
    ).distinct()
    return removed_lines_df.groupBy("host", "content").agg(
        F.collect_list("number").alias("removed_lines"),
        F.sum("n_words").alias("n_removed_words"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        spans = F.transform(
            line_numbers,
            lambda number: F.struct(number.alias("start"), (number + 1).alias("end")),
        )
        gaps = gaps_between(spans, F.size(lines))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        F.array_join(bind_once(F.split(text, "\n"), get_remaining_lines), "\n")
    )


def apply_quality_rules(
    documents: DataFrame, host: str = "source", limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute metrics on each full text, remove its host's boilerplate lines, and set the ``kept`` flag.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one) and ``n_repeat_words`` (words in 8-grams repeated within the text). ``base_failed``
    flags a text with too few words or too many repeated words.

    ``cleaned`` is the text without boilerplate; ``n_removed_lines`` and ``n_removed_words`` count what was
    removed. A document is ``depleted`` if the removal leaves too few words or too small a share of them, and
    ``kept`` if it is neither ``depleted`` nor ``base_failed``. Identical texts count as one document, so exact
    duplicates do not turn their own lines into boilerplate and deduplication can still keep one copy.

    Rows with a null ``host`` are grouped as one host. A null text has no words and stays null. Document ids
    do not affect the result.
    """
    keyed_df = add_row_keys(documents).withColumns(
        {"host": F.xxhash64(F.col("document")[host]), "content": F.xxhash64("text")}
    )
    counts = make_text_udf(
        _compute_text_metrics, ", ".join(f"{name} bigint" for name in _COUNTS)
    )("text")
    metrics_df = evaluate_once(keyed_df, "counts", counts).select("*", "counts.*")
    joined_df = join_lookup(
        metrics_df,
        _find_boilerplate_lines(keyed_df, limits),
        ["host", "content"],
        "left",
    )

    n_words = F.col("n_words")
    n_removed = F.zeroifnull("n_removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    n_remaining = n_words - n_removed
    is_depleted = (n_removed > 0) & (
        (n_remaining < limits.min_words)
        | (100 * n_remaining < limits.min_remaining_percent * n_words)
    )
    return joined_df.select(
        "doc_id",
        *_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        F.zeroifnull(F.array_size("removed_lines"))
        .cast("bigint")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        _remove_lines(F.col("text"), F.col("removed_lines")).alias("cleaned"),
        "document",
    )

"""Detect benchmark contamination in documents using word shingles. No Python runs on the executors.

An item's anchors are its rarest shingles, chosen so that its remaining shingles cannot reach the similarity
threshold on their own. Every passage that meets the threshold therefore contains an anchor, regardless of
edits (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).

Document shingles are hashed at every word offset and joined to the anchors. Each candidate passage is then
scored exactly against the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomtide.llm.documents import ROW_KEY, join_on_row_key, add_row_keys
from bloomtide.llm.spans import bind_once
from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.operators.rows import evaluate_once
from bloomtide.session import materialize

# Passages are sliding windows longer than the item, so every item-length span is fully contained in one.
_PASSAGE_STEP, _SLACK_WORDS = 8, 24


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens so matching ignores case, punctuation and spacing."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column, shingle_words: int) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(0))
    )
    return F.array_distinct(
        F.transform(
            start_words,
            lambda _, i: F.array_join(F.slice(words, i + 1, shingle_words), " "),
        )
    )


def _compute_shingle_weights(
    items_df: DataFrame, item_count: int, shingle_words: int
) -> DataFrame:
    """Return each item's ``length`` and IDF shingle ``weights``, which downweight shingles common to many items."""
    shingles_df = items_df.select(
        "item",
        F.size("words").alias("length"),
        F.explode(_build_shingles(F.col("words"), shingle_words)),
    )
    idf_df = shingles_df.groupBy("col").agg(
        F.ceil(1000 * F.log1p(item_count / F.count(F.lit(1)))).alias("weight")
    )
    weights = F.collect_list(F.struct(F.col("col").alias("shingle"), "weight")).alias(
        "weights"
    )
    return (
        join_lookup(shingles_df, idf_df, ["col"]).groupBy("item", "length").agg(weights)
    )


def _select_anchor_shingles(weights_df: DataFrame, min_similarity: float) -> DataFrame:
    """Select and hash each item's top-weighted shingles until the remaining weight share is below ``min_similarity``."""
    item_window = Window.partitionBy("item")
    cumulative_window = item_window.orderBy("weight", "fingerprint").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        weights_df.select("item", "length", F.inline("weights"))
        .withColumn("fingerprint", F.xxhash64(F.split("shingle", " ")))
        .withColumn(
            "share",
            F.sum("weight").over(cumulative_window) / F.sum("weight").over(item_window),
        )
        .filter(F.col("share") >= min_similarity)
        .select("fingerprint", "item", "length")
    )


def _hash_document_shingles(keyed_df: DataFrame, shingle_words: int) -> DataFrame:
    """Hash the shingle at every word ``position``. Words hash the same as separate columns or as an array."""
    tokenized_df = evaluate_once(keyed_df, "words", tokenize_words(F.col("text")))
    shingle_count = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    field_names = [f"word_{offset}" for offset in range(shingle_words)]
    shifted_words = [
        F.slice("words", offset + 1, shingle_count).alias(name)
        for offset, name in enumerate(field_names)
    ]
    shingles_df = tokenized_df.select(
        *ROW_KEY, F.posexplode(F.arrays_zip(*shifted_words)).alias("position", "run")
    )
    return shingles_df.select(
        *ROW_KEY,
        "position",
        F.xxhash64(*(F.col("run")[name] for name in field_names)).alias("fingerprint"),
    )


def _find_candidate_passages(
    keyed_df: DataFrame, anchors_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``start`` of every passage containing an anchor, with the matching ``item`` and its ``length``."""
    matches_df = join_lookup(
        _hash_document_shingles(keyed_df, shingle_words), anchors_df, ["fingerprint"]
    )
    min_start = F.greatest(
        F.col("position") + shingle_words - F.col("length") - _SLACK_WORDS, F.lit(0)
    )
    aligned_start = F.ceil(min_start / _PASSAGE_STEP).cast("int") * _PASSAGE_STEP
    start = F.explode(
        F.sequence(aligned_start, F.col("position"), F.lit(_PASSAGE_STEP))
    ).alias("start")
    return matches_df.select(*ROW_KEY, "item", "length", start).distinct()


def _score_candidates(
    keyed_df: DataFrame,
    candidates_df: DataFrame,
    weights_df: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Compute each candidate passage's ``similarity``: the weighted fraction of the item's shingles it contains."""

    def extract_passages(words: Column) -> Column:
        def slice_passage(candidate: Column) -> Column:
            passage = F.slice(
                words, candidate["start"] + 1, candidate["length"] + _SLACK_WORDS
            )
            return F.struct(
                candidate["item"].alias("item"),
                candidate["start"].alias("start"),
                passage.alias("passage"),
            )

        return F.transform("places", slice_passage)

    doc_candidates_df = candidates_df.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("item", "start", "length")).alias("places")
    )
    passages_df = join_on_row_key(keyed_df, doc_candidates_df, "inner").select(
        *ROW_KEY, F.inline(bind_once(tokenize_words(F.col("text")), extract_passages))
    )
    joined_df = join_lookup(materialize(passages_df), weights_df, ["item"])

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(
            weights, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["weight"]
        )

    def sum_matched_weights(shingles: Column) -> Column:
        return sum_weights(
            F.filter(
                "weights", lambda entry: F.array_contains(shingles, entry["shingle"])
            )
        )

    similarity = bind_once(
        _build_shingles(F.col("passage"), shingle_words), sum_matched_weights
    ) / sum_weights(F.col("weights"))
    return joined_df.select(*ROW_KEY, "item", "start", similarity.alias("similarity"))


def find_benchmark_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Search the full text of each document for the items (``item_id``, ``text``) in ``benchmark_df``.

    An item has leaked if a passage of similar length contains at least ``min_similarity`` of its word shingles
    by weight. All such copies are found, verbatim or edited, ignoring case and punctuation. Returns
    ``contaminated`` and ``leaks``: the item_id, best similarity and approximate start_word of each matched item.
    Only the few passages containing an anchor are shuffled, provided the anchors are small enough to broadcast.

    Items with identical tokens are deduplicated, keeping the smallest id. Items that are null or shorter than
    one shingle are ignored. Documents with null text are not contaminated. Ids may be null or duplicated.
    """
    if shingle_words < 2:
        raise ValueError("a shingle needs at least two words")
    keyed_df = add_row_keys(documents_df)
    tokenized_df = benchmark_df.select(
        F.col("item_id").cast("bigint"),
        tokenize_words(F.col("text").cast("string")).alias("words"),
    )
    deduplicated_df = (
        tokenized_df.filter(F.size("words") >= shingle_words)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = checkpoint_and_measure(
        deduplicated_df.select(
            F.struct("item_id", F.xxhash64("words").alias("wording")).alias("item"),
            "words",
        )
    )
    weights_df = materialize(
        _compute_shingle_weights(items.rows, items.count, shingle_words)
    )
    candidates_df = materialize(
        _find_candidate_passages(
            keyed_df, _select_anchor_shingles(weights_df, min_similarity), shingle_words
        )
    )
    scored_df = _score_candidates(keyed_df, candidates_df, weights_df, shingle_words)

    best_match = F.max(
        F.struct("similarity", F.col("start").alias("start_word"))
    ).alias("best")
    leaks_df = (
        scored_df.groupBy(*ROW_KEY, "item")
        .agg(best_match)
        .filter(F.col("best.similarity") >= min_similarity)
    )
    leak = F.struct("item.item_id", "best.similarity", "best.start_word")
    results_df = join_on_row_key(
        keyed_df,
        leaks_df.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_list(leak)).alias("leaks")
        ),
    )
    leaks = F.coalesce("leaks", F.array()).alias("leaks")
    return results_df.select(
        "doc_id", F.col("leaks").isNotNull().alias("contaminated"), leaks, "document"
    )

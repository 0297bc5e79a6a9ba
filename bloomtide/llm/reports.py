"""Reports that run each operator on a directory's full ``documents`` table and return one row per document.

Rewritten texts are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.llm import pii
from bloomtide.llm.decontamination import find_benchmark_leaks
from bloomtide.llm.documents import assign_fold, read_text_table
from bloomtide.llm.language_id import fit_language_model, identify_languages
from bloomtide.llm.near_duplicates import group_near_duplicates
from bloomtide.llm.quality_rules import apply_quality_rules
from bloomtide.llm.secret_scan import scan_secrets
from bloomtide.llm.sentence_pieces import encode_documents, load_piece_model
from bloomtide.llm.substring_dedup import remove_repeated_passages
from bloomtide.llm.suffix_tree import fit_suffix_tree, score_documents
from bloomtide.llm.words import WORD_PATTERN


def _is_held_out(folds: int, fold: int) -> Column:
    return assign_fold(F.col("doc_id"), folds).eqNullSafe(fold).alias("held_out")


def _build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], is_base_span: Callable[[Column], Column]
) -> DataFrame:
    """Return counts and a digest of the spans matching ``is_base_span``, plus all spans as ``kind:start:end`` text."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", is_base_span)
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is ``held_out`` from training to measure accuracy."""
    documents = read_text_table(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_byte"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans. The counts and the digest exclude obfuscated matches."""
    pii_df = pii.find_personal_data(read_text_table(spark, data_dir))
    return _build_span_report(pii_df, pii.PII_KINDS, lambda span: ~span["disguised"])


def piece_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids, and check that they decode to the original text."""
    return encode_documents(
        read_text_table(spark, data_dir), load_piece_model(model_path)
    ).drop("document")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials. The counts and the digest cover assignments, access keys and hex strings."""
    kinds = ("assign", "access", "hex")
    return _build_span_report(
        scan_secrets(read_text_table(spark, data_dir)),
        kinds,
        lambda span: span["kind"].isin(*kinds),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document, and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(read_text_table(spark, data_dir))
    tokenized_df = deduplicated_df.withColumn(
        "words",
        F.regexp_extract_all(
            F.coalesce("remaining", F.lit("")), F.lit(WORD_PATTERN), 0
        ),
    )
    n_words = (F.size("words") + F.col("n_removed")).alias("n_words")
    digest = F.sha2(F.array_join("words", " "), 256).alias("kept_sha256")
    return tokenized_df.select("doc_id", n_words, "n_removed", digest, "repeats")


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree model. A tenth of the corpus is ``held_out`` from training."""
    documents = read_text_table(spark, data_dir)
    held_out = _is_held_out(folds=10, fold=0)
    tree = fit_suffix_tree(documents.filter(~held_out))
    train_tokens = F.lit(tree.train_tokens).cast("bigint").alias("train_tokens")
    scores_df = score_documents(documents, tree)
    return scores_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items from the ``benchmark`` table that appear in each document."""
    benchmark_df = read_text_table(spark, data_dir, "benchmark")
    return find_benchmark_leaks(read_text_table(spark, data_dir), benchmark_df).drop(
        "document"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, counts of its source's boilerplate, and ``kept`` flag."""
    return apply_quality_rules(read_text_table(spark, data_dir)).drop(
        "cleaned", "document"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_text_table(spark, data_dir))
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")

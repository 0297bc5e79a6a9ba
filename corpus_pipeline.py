"""Clean and tokenize raw documents for training: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

``DATA_DIR`` contains the ``documents`` and ``benchmark`` tables. Every stage except the last preserves
its input schema. See each operator's docstring for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.llm.decontamination import find_benchmark_leaks
from bloomtide.llm.documents import restore_document_schema, read_text_table
from bloomtide.llm.near_duplicates import group_near_duplicates, deduplicate_groups
from bloomtide.llm.quality_rules import apply_quality_rules
from bloomtide.llm.secret_scan import scan_secrets
from bloomtide.llm.sentence_pieces import encode_documents, load_piece_model
from bloomtide.session import build_session, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or fail the quality rules, and strip boilerplate from the rest."""
    return restore_document_schema(
        apply_quality_rules(docs).filter("kept"), F.col("cleaned")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, even if it is duplicated."""
    return restore_document_schema(deduplicate_groups(group_near_duplicates(docs)))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. All other rows are unchanged."""
    flagged_df = find_benchmark_leaks(docs, read_text_table(spark, sf_dir, "benchmark"))
    return restore_document_schema(flagged_df.filter(~F.col("contaminated")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every part of a credential with a redaction marker. No rows are dropped."""
    return restore_document_schema(scan_secrets(docs), F.col("redacted"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``."""
    return encode_documents(docs, load_piece_model()).drop("document")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output in the shared scratch directory for the next stage."""
    docs = read_text_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)

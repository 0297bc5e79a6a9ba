"""Helpers for reading text tables and building join keys that tolerate null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.operators.joins import join_lookup
from bloomtide.sources.files import Folder

# Non-null composite join key. Rows share a key only if they have the same id and the same text.
ROW_KEY = ["id_key", "text_key"]

_BYTES_PER_WORD = 6


def read_text_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(Folder(spark, data_dir).pattern(f"{table_name}.parquet"))


def add_row_keys(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the row key, with the original row nested in a ``document`` struct."""
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    return documents_df.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.zeroifnull(doc_id).alias("id_key"),
        F.xxhash64(doc_id.isNull(), text.isNull(), text).alias("text_key"),
        F.struct("*").alias("document"),
    )


def join_on_row_key(
    keyed_df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` (one row per row key), broadcasting it if small enough to avoid shuffling the text."""
    return join_lookup(keyed_df, lookup_df, ROW_KEY, how, hot_keys=False)


def restore_document_schema(
    results_df: DataFrame, text: Column | None = None
) -> DataFrame:
    """Restore an operator's output to the input schema, optionally replacing ``text``.

    If the input has an ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    document = F.col("document")
    if text is not None:
        updated_document = document.withField("text", text)
        for field in results_df.schema["document"].dataType:
            if field.name == "n_chars":
                updated_document = updated_document.withField(
                    "n_chars", F.length(text).cast(field.dataType)
                )
        document = F.when(text.eqNullSafe(document["text"]), document).otherwise(
            updated_document
        )
    return results_df.select(F.inline(F.array(document)))


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Deterministically assign each document to one of ``num_folds`` folds. A null id yields null."""
    return F.crc32(doc_id.cast("string")) % num_folds


def estimate_word_count(df: DataFrame) -> int:
    """Estimate the total number of words in the ``text`` column, for sizing a shuffle."""
    return (df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD

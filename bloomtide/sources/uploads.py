"""Parse uploaded CSV files, stored as one binary row per upload, into lines and fields in the JVM.

Spark's CSV reader maps columns by position and assumes one header for all files. Uploads may reorder or
omit columns from file to file, and loads must report the file and line number of each invalid record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.parsing import parse_as
from bloomtide.functions.text import CP949, UTF8, enable_legacy_charsets
from bloomtide.operators.rows import evaluate_once, deduplicate_by_key
from bloomtide.schemas import Field
from bloomtide.session import materialize, scoped_settings
from bloomtide.sources.formats import bounded_listing
from bloomtide.sources.tables import read_table

CP949_DATASETS = ("roster",)
UPLOAD_KEYS = ("file_id", "object_name")

# Spark's default open cost of 4 MB per file limits each task to 32 files, however small they are.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def read_uploads(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files").filter(F.col("dataset") == dataset)


def read_files_as_uploads(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read the CSV files at ``path`` (a file, directory or glob) into the ``csv_files`` table schema."""
    return spark.read.load(str(path), "binaryFile", recursiveFileLookup=True).select(
        F.xxhash64("path").alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("path").alias("object_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
    )


def materialize_uploads(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Materialize ``read_files_as_uploads`` to temporary Parquet so later load steps do not reopen every file."""
    with bounded_listing(spark), scoped_settings(spark, _SMALL_FILE_SETTINGS):
        return materialize(read_files_as_uploads(spark, path, dataset))


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each dataset and path."""
    return deduplicate_by_key(
        uploads_df,
        ["dataset", "object_name"],
        [F.desc("uploaded_at"), F.desc("file_id")],
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quotes that do not enclose a whole field are treated as literal text."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), inner
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def with_lines(uploads_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded ``lines``, stripping any byte-order mark.

    Invalid bytes decode to U+FFFD, so one corrupt file does not fail the entire load.
    """
    is_cp949 = F.col("dataset").isin(*CP949_DATASETS)
    text = F.when(is_cp949, F.decode("file_bytes", CP949)).otherwise(
        F.decode("file_bytes", UTF8)
    )
    lines = F.split(F.regexp_replace(text, "^\ufeff", ""), r"\r?\n")
    with enable_legacy_charsets(uploads_df.sparkSession):
        return evaluate_once(uploads_df, "lines", lines).drop("file_bytes")


def with_header(uploads_df: DataFrame) -> DataFrame:
    """Apply ``with_lines`` and add the first non-empty line's fields (``header``) and line number (``header_no``)."""
    header_line = F.get(F.array_remove("lines", ""), 0)
    files_df = with_lines(uploads_df).withColumn(
        "header_no", F.array_position("lines", header_line).cast("int")
    )
    return evaluate_once(
        files_df, "header", split_fields(F.get("lines", F.col("header_no") - 1))
    )


def explode_data_lines(files_df: DataFrame, header_no: Column) -> DataFrame:
    """Return one row per non-empty line after the header, with its ``line_no``, ``line`` and ``fields``."""
    other_columns = [name for name in files_df.columns if name != "lines"]
    lines_df = files_df.select(
        *other_columns, F.posexplode("lines").alias("position", "line")
    )
    numbered_df = lines_df.select(
        *other_columns, (F.col("position").cast("bigint") + 1).alias("line_no"), "line"
    )
    data_lines_df = numbered_df.filter(
        (F.col("line_no") > header_no) & (F.col("line") != "")
    )
    return evaluate_once(data_lines_df, "fields", split_fields(F.col("line")))


def explode_lines_with_header(uploads_df: DataFrame) -> DataFrame:
    """Return one row per data line, along with the ``header`` of its source file."""
    return explode_data_lines(with_header(uploads_df), F.col("header_no"))


def matches_header_width() -> Column:
    return F.size("fields") == F.size("header")


def get_field_by_name(column_name: str) -> Column:
    """Return a line's raw value for ``column_name``, or null if its file's header has no such column."""
    return F.get("fields", F.array_position("header", column_name).cast("int") - 1)


def bind_by_header(fields: Sequence[Field]) -> list[Column]:
    return [
        parse_as(get_field_by_name(field.key), field.dtype).alias(field.column)
        for field in fields
    ]

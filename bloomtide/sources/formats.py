"""Read and write directories of Parquet or CSV files, using CSV options that round-trip values losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bloomtide.functions.text import CP949, UTF8, enable_legacy_charsets
from bloomtide.session import scoped_settings


class FileFormat(NamedTuple):
    name: str
    encoding: str = UTF8


PARQUET = FileFormat("parquet")
CSV = FileFormat("csv")
CP949_CSV = FileFormat("csv", CP949)

_LATIN1 = "ISO-8859-1"
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Values may contain line breaks, so files are not splittable; the row limit keeps each read task small.
_CSV_WRITING = {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": "250000"}
_CSV_READING = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    # Fail if the header does not match the schema instead of silently swapping columns.
    "enforceSchema": "false",
    # Use a null marker that never occurs in text, so an unquoted empty field is null and "" stays an empty string.
    "nullValue": "\uffff\ufffe",
}


def bounded_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core; Spark defaults to one task per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return scoped_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def write_files(
    df: DataFrame, path: str, file_format: FileFormat, partition_by: str | None = None
) -> None:
    """Write ``df`` to ``path``, which must not already exist."""
    writer = df.write.format(file_format.name)
    settings = {"spark.sql.adaptive.enabled": "true"}
    if file_format.name == "csv":
        writer = writer.options(**_CSV_WRITING, encoding=file_format.encoding)
        # Spark splits skewed partitions by compressed size, and the CSV output is many times larger.
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "16m"
    if file_format.encoding != UTF8:
        settings["spark.sql.legacy.javaCharsets"] = "true"
    if partition_by:
        writer = writer.partitionBy(partition_by)
        # File open overhead dominates small writes to many partitions, so keep all cores in use.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1b"
    with scoped_settings(df.sparkSession, settings):
        writer.save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: FileFormat,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Read files with an explicit schema, which includes the ``partition_by`` partition column."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if file_format.name == "csv":
        options = {**_CSV_READING, **options, "encoding": file_format.encoding}
    if file_format.encoding == CP949:
        return _read_cp949_csv(spark, paths, schema, partition_by, options)
    with bounded_listing(spark):
        return spark.read.load(list(paths), file_format.name, schema, **options)


def _read_cp949_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    partition_by: str | None,
    options: dict[str, str],
) -> DataFrame:
    """Parse the CSV files as Latin-1, then decode each string field as CP949.

    Reading CP949 directly would require a legacy setting to stay enabled while the DataFrame is in use. The
    second byte of a CP949 character is never a comma, quote or line break, so parsing first is safe.
    """

    def to_raw_name(name: str) -> str:
        return name if name == partition_by else name.encode("cp949").decode("latin-1")

    raw_schema = StructType(
        [StructField(to_raw_name(field.name), field.dataType) for field in schema]
    )
    raw_df = read_files(spark, paths, raw_schema, FileFormat("csv", _LATIN1), **options)
    columns = []
    for field in schema:
        column = raw_df[to_raw_name(field.name)]
        if isinstance(field.dataType, StringType) and field.name != partition_by:
            column = F.decode(F.encode(column, _LATIN1), CP949)
        columns.append(column.alias(field.name))
    with enable_legacy_charsets(spark):
        return raw_df.select(columns)

"""Export of the stored calendar for consumers that only support CP949."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.parsing import compact_date
from bloomtide.functions.text import enable_legacy_charsets, only_cp949
from bloomtide.schemas import KOREAN_HEADERS
from bloomtide.sources.files import has_unicode_file_names
from bloomtide.sources.formats import CP949_CSV
from bloomtide.sources.tables import read_table
from bloomtide.sources.warehouse import Table, Warehouse

_READ_BACK_COLUMNS = (
    "school_code",
    "school_name",
    "event_ymd",
    "event_name",
    "event_detail",
)


def calendar_export_table(warehouse: Warehouse) -> Table:
    return warehouse.table("export/calendar", CP949_CSV, partition_by="file_label")


def export_calendar(
    warehouse: Warehouse, calendar_df: DataFrame
) -> frozenset[str | None]:
    """Overwrite the export partition for each month in ``calendar_df`` and return the partition labels.

    Labels are percent-encoded if the JVM does not support Korean directory names.
    """
    has_valid_date = compact_date(F.col("event_ymd")).isNotNull()
    warehouse.report("calendar_rows_without_date", calendar_df.filter(~has_valid_date))
    year = F.substring("event_ymd", 1, 4)
    month = F.substring("event_ymd", 5, 2)
    label = F.concat(F.lit("학사일정_"), year, F.lit("년"), month, F.lit("월"))
    if not has_unicode_file_names(warehouse.spark):
        label = F.url_encode(label)
    cp949_columns = [
        only_cp949(F.col(column)).alias(header)
        for column, header in KOREAN_HEADERS.items()
    ]
    with enable_legacy_charsets(calendar_df.sparkSession):
        export_df = calendar_df.filter(has_valid_date).select(
            label.alias("file_label"), *cp949_columns
        )
    return calendar_export_table(warehouse).replace_partitions(export_df).partitions


def calendar_cp949_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the stored calendar as monthly CP949 CSV files with Korean headers.

    Characters that CP949 cannot encode are dropped. Rows without a valid date have no month partition and go to
    ``reports/calendar_rows_without_date``. Returns the main columns as read back from the files.
    """
    warehouse = Warehouse(spark, out_dir)
    labels = export_calendar(warehouse, read_table(spark, data_dir, "school_calendar"))
    output_columns = [
        F.nullif(F.col(KOREAN_HEADERS[column]), F.lit("")).alias(column)
        for column in _READ_BACK_COLUMNS
    ]
    return (
        calendar_export_table(warehouse)
        .read(labels)
        .select(F.url_decode("file_label").alias("file_label"), *output_columns)
    )

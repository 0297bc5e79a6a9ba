"""Load CSV files with a declared schema and a bad-line threshold per load.

A few bad lines are treated as typos and dropped. Exceeding the threshold suggests the wrong file, so
the load is rejected and the table keeps its existing rows.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.parsing import parse_as, is_type_mismatch
from bloomtide.operators.rows import union_all
from bloomtide.schemas import DAILY_COUNT_FIELDS, EVENT_FIELDS, Field
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.formats import CSV, read_files
from bloomtide.sources.tables import read_table
from bloomtide.sources.uploads import (
    explode_data_lines,
    get_latest_uploads,
    read_uploads,
    with_lines,
)
from bloomtide.sources.warehouse import Warehouse

MAX_BAD_LINES = 10
DECLARED_FIELDS = {"event_list": EVENT_FIELDS, "graduation_counts": DAILY_COUNT_FIELDS}

_UPLOAD_COLUMNS = ["file_id", "dataset", "object_name", "uploaded_at"]


class TooManyBadLines(ValueError):
    """Raised when a load exceeds its bad-line threshold."""


def _has_schema_violation(
    raw_columns: Sequence[Column], fields: Sequence[Field]
) -> Column:
    mismatches = [
        is_type_mismatch(raw, field.dtype)
        for raw, field in zip(raw_columns, fields, strict=True)
    ]
    return reduce(operator.or_, mismatches)


def _get_fields_by_position(fields: Sequence[Field]) -> list[Column]:
    return [F.get("fields", position) for position in range(len(fields))]


def _is_bad_line(fields: Sequence[Field]) -> Column:
    return (F.size("fields") != len(fields)) | _has_schema_violation(
        _get_fields_by_position(fields), fields
    )


def _parse_data_lines(uploads: DataFrame) -> DataFrame:
    return explode_data_lines(with_lines(uploads), F.lit(1))


def validate_uploads(
    uploads: DataFrame, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Count each upload's valid and bad lines against its dataset's schema, and flag whether it is accepted."""
    is_bad = F.coalesce(
        *(
            F.when(F.col("dataset") == dataset, _is_bad_line(fields))
            for dataset, fields in DECLARED_FIELDS.items()
        )
    )
    lines = _parse_data_lines(uploads).select(
        *_UPLOAD_COLUMNS, "line_no", is_bad.alias("bad")
    )
    with_empty_files = union_all([lines, uploads.select(*_UPLOAD_COLUMNS)])
    line_counts = with_empty_files.groupBy(*_UPLOAD_COLUMNS).agg(
        F.count_if(~F.col("bad")).alias("good_lines"),
        F.count_if("bad").alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    return checkpoint_reliably(
        line_counts.withColumn("accepted", F.col("bad_lines") <= max_bad_lines)
    )


def _get_latest_accepted_files(validation_results: DataFrame) -> DataFrame:
    return get_latest_uploads(validation_results.filter("accepted")).select("file_id")


def rejected_uploads_table_name(dataset: str) -> str:
    """Return the name of the table listing the uploads rejected by the last load of ``dataset``."""
    return f"reports/{dataset}_rejected_uploads"


def parse_accepted_rows(
    warehouse: Warehouse,
    uploads: DataFrame,
    dataset: str,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Parse the valid lines of each path's latest accepted upload into typed rows, and report rejected uploads."""
    fields = DECLARED_FIELDS[dataset]
    validation_results = validate_uploads(uploads, max_bad_lines)
    warehouse.report(
        f"{dataset}_rejected_uploads",
        validation_results.filter(~F.col("accepted")).drop("accepted"),
    )
    valid_lines = _parse_data_lines(
        uploads.join(
            _get_latest_accepted_files(validation_results), "file_id", "left_semi"
        )
    ).filter(~_is_bad_line(fields))
    typed_columns = [
        parse_as(raw, field.dtype).alias(field.column)
        for raw, field in zip(_get_fields_by_position(fields), fields, strict=True)
    ]
    return valid_lines.select("object_name", "file_id", *typed_columns)


def load_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    dataset: str,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Overwrite the ``dataset`` table with the accepted uploads. Paths with only rejected uploads keep their rows."""
    rows = parse_accepted_rows(warehouse, uploads, dataset, max_bad_lines)
    rejected_count = warehouse.rows_written(rejected_uploads_table_name(dataset))
    table = warehouse.table(dataset)
    if (
        rejected_count
        and table.exists
        and "object_name" in (existing_rows := table.read()).columns
    ):
        rejected_uploads = warehouse.read(rejected_uploads_table_name(dataset))
        accepted_uploads = uploads.select("file_id", "object_name").join(
            rejected_uploads, "file_id", "left_anti"
        )
        rejected_only_paths = rejected_uploads.join(
            accepted_uploads, "object_name", "left_anti"
        )
        rows = rows.unionByName(
            existing_rows.join(rejected_only_paths, "object_name", "left_semi")
        )
    published = warehouse.publish(dataset, rows)
    warehouse.note(
        f"{dataset}_load",
        rows_loaded=warehouse.rows_written(dataset),
        uploads_rejected=rejected_count,
    )
    return published


def load_csv_files(
    warehouse: Warehouse,
    paths: Sequence[str],
    table_name: str,
    fields: Sequence[Field],
    max_bad_lines: int = MAX_BAD_LINES,
) -> int:
    """Overwrite the table with the UTF-8 CSV files at ``paths`` and return the number of rows loaded.

    Bad lines are counted in the same pass that writes the rows, and checked before the write is committed.
    """
    schema = (
        ", ".join(f"{field.column} string" for field in fields) + ", _misshapen string"
    )
    read_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_misshapen",
        "enforceSchema": "true",
    }
    lines = read_files(warehouse.spark, paths, schema, CSV, **read_options)
    raw_columns = [F.col(field.column) for field in fields]
    is_bad = F.col("_misshapen").isNotNull() | _has_schema_violation(
        raw_columns, fields
    )
    typed_columns = [
        (raw if field.dtype == "string" else parse_as(raw, field.dtype)).alias(
            field.column
        )
        for raw, field in zip(raw_columns, fields, strict=True)
    ]
    observation = Observation()
    observed_lines = lines.observe(observation, F.count_if(is_bad).alias("bad"))

    def check_bad_line_threshold(_written: DataFrame) -> None:
        if observation.get["bad"] > max_bad_lines:
            raise TooManyBadLines(
                f"{table_name} has {observation.get['bad']} bad lines; only {max_bad_lines} are allowed"
            )

    warehouse.publish(
        table_name,
        observed_lines.filter(~is_bad).select(typed_columns),
        check=check_bad_line_threshold,
    )
    return warehouse.rows_written(table_name)


def event_list_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Overwrite the table ``event_list`` with the uploaded event files.

    An upload with too many bad lines is listed in ``reports/event_list_rejected_uploads``, and the
    last accepted upload for its path remains active.
    """
    uploads = read_uploads(spark, data_dir, "event_list")
    return load_uploads(Warehouse(spark, out_dir), uploads, "event_list", max_bad_lines)


def graduation_counts_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Overwrite the table ``graduation_counts`` with the uploaded daily count files.

    An upload with too many bad lines is listed in ``reports/graduation_counts_rejected_uploads``, and
    the last accepted upload for its path remains active.
    """
    uploads = read_uploads(spark, data_dir, "graduation_counts")
    return load_uploads(
        Warehouse(spark, out_dir), uploads, "graduation_counts", max_bad_lines
    )


def csv_load_report(
    spark: SparkSession, data_dir: str, *, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Report valid and bad line counts for each event and count upload, and flag each path's active upload."""
    uploads = read_table(spark, data_dir, "csv_files").filter(
        F.col("dataset").isin(*DECLARED_FIELDS)
    )
    validation_results = validate_uploads(uploads, max_bad_lines)
    active_files = _get_latest_accepted_files(validation_results).withColumn(
        "is_live", F.lit(True)
    )
    return (
        validation_results.join(active_files, "file_id", "left")
        .fillna({"is_live": False})
        .drop("dataset", "uploaded_at")
    )

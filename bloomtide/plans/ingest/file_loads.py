"""Load uploaded CSV files, mapping columns by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.schemas import AUCTION_FIELDS, ROSTER_FIELDS, Field, column_names
from bloomtide.session import materialize
from bloomtide.sources.uploads import (
    UPLOAD_KEYS,
    bind_by_header,
    read_files_as_uploads,
    matches_header_width,
    explode_lines_with_header,
    get_latest_uploads,
    read_uploads,
)
from bloomtide.sources.warehouse import Warehouse

_SCHOOL_CODES = ("office_code", "school_code")


def parse_lines(
    uploads: DataFrame, fields: Sequence[Field], required_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line into typed ``fields``, with the rejection reason in ``fault`` (null if valid)."""
    rejection_reason: Column = F.when(~F.col("fits"), "field_count")
    for column in required_columns:
        rejection_reason = rejection_reason.when(F.col(column).isNull(), f"no_{column}")
    lines = explode_lines_with_header(uploads)
    typed = lines.select(
        *UPLOAD_KEYS,
        "line_no",
        "line",
        matches_header_width().alias("fits"),
        *bind_by_header(fields),
    )
    return typed.withColumn("fault", rejection_reason).drop("fits")


def publish_load(
    warehouse: Warehouse,
    table_name: str,
    valid_rows: DataFrame,
    rejected_lines: DataFrame,
) -> DataFrame:
    """Quarantine the rejected lines, overwrite the table with the valid rows, and report both counts."""
    rejected_count = warehouse.report(f"{table_name}_quarantine", rejected_lines)
    table = warehouse.publish(table_name, valid_rows)
    warehouse.note(
        f"{table_name}_load",
        rows_loaded=warehouse.rows_written(table_name),
        lines_left_out=rejected_count,
    )
    return table


def load_by_header(
    warehouse: Warehouse,
    uploads: DataFrame,
    table_name: str,
    fields: Sequence[Field],
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the table from each path's latest upload, so superseded files leave no stale rows."""
    parsed = parse_lines(get_latest_uploads(uploads), fields, required_columns)
    lines = materialize(
        parsed.withColumn("line", F.when(F.col("fault").isNotNull(), F.col("line")))
    )
    rejected_lines = lines.filter(F.col("fault").isNotNull()).select(
        *UPLOAD_KEYS, "line_no", "line", "fault"
    )
    valid_rows = lines.filter(F.col("fault").isNull()).select(
        "object_name", *column_names(fields)
    )
    return publish_load(warehouse, table_name, valid_rows, rejected_lines)


def load_auction_files(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    return load_by_header(warehouse, uploads, "auction_files", AUCTION_FIELDS)


def load_rosters(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    return load_by_header(
        warehouse, uploads, "school_roster", ROSTER_FIELDS, _SCHOOL_CODES
    )


def read_roster_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid school records from the CP949 roster files at ``path``."""
    lines = parse_lines(
        read_files_as_uploads(spark, path, "roster"), ROSTER_FIELDS, _SCHOOL_CODES
    )
    return lines.filter(F.col("fault").isNull()).select(*column_names(ROSTER_FIELDS))


def auction_files_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the uploaded daily auction files into the typed table ``auction_files``.

    Columns are mapped by each file's header, so reordered, extra and missing columns are tolerated. Lines
    with the wrong number of fields go to ``reports/auction_files_quarantine``. The files have no market id, so
    they are kept in a separate table, which any job can read with ``--table auction_results auction_files``.
    """
    return load_auction_files(
        Warehouse(spark, out_dir), read_uploads(spark, data_dir, "auction")
    )


def roster_cp949_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the uploaded CP949 rosters into the table ``school_roster``, preserving Hangul and leading zeros.

    Lines with the wrong field count or a missing office or school code go to ``reports/school_roster_quarantine``.
    """
    return load_rosters(
        Warehouse(spark, out_dir), read_uploads(spark, data_dir, "roster")
    )

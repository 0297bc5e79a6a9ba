"""Infer the schema of uploaded CSV files and load them using that schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.parsing import infer_type, parse_as
from bloomtide.plans.ingest.file_loads import publish_load
from bloomtide.schemas import WEATHER_FIELDS, Field, column_names
from bloomtide.session import materialize
from bloomtide.sources.tables import read_table
from bloomtide.sources.uploads import (
    UPLOAD_KEYS,
    bind_by_header,
    explode_data_lines,
    matches_header_width,
    get_latest_uploads,
    read_uploads,
    with_header,
)
from bloomtide.sources.warehouse import Warehouse

OTHER_FIELDS = "other_fields"


def _parse_lines_including_header(uploads: DataFrame) -> DataFrame:
    return explode_data_lines(with_header(uploads), F.col("header_no") - 1)


def _is_data_line() -> Column:
    return F.col("line_no") > F.col("header_no")


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field, skipping lines whose field count differs from the header's.

    The header line is included with null values, so header-only files still report their columns.
    """
    cells = lines.filter(matches_header_width()).select(
        "file_id",
        _is_data_line().alias("is_data"),
        F.posexplode(F.arrays_zip("header", "fields")).alias("position", "cell"),
    )
    return cells.select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        F.col("cell.header").alias("column_name"),
        F.when(
            F.col("is_data") & (F.col("cell.fields") != ""), F.col("cell.fields")
        ).alias("value"),
    )


def csv_schema_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type of each column in each uploaded file.

    Inference scans all values without sampling, so a single mismatched value makes its column a string.
    """
    cells = _explode_fields(
        _parse_lines_including_header(read_table(spark, data_dir, "csv_files"))
    )
    return cells.groupBy("file_id", "column_no", "column_name").agg(
        infer_type(F.col("value")).alias("detected_type"),
        F.count("value").alias("filled_values"),
    )


def _collect_other_fields(known_fields: Sequence[Field]) -> Column:
    """Collect non-empty fields outside ``known_fields`` into a map. Duplicate headers use the first occurrence."""

    def is_extra_field(cell: Column, position: Column) -> Column:
        is_known = cell["header"].isin([field.key for field in known_fields])
        return (
            ~is_known
            & (cell["fields"] != "")
            & (F.array_position("header", cell["header"]) == position + 1)
        )

    return F.map_from_entries(
        F.filter(F.arrays_zip("header", "fields"), is_extra_field)
    ).alias(OTHER_FIELDS)


def load_inferred(
    warehouse: Warehouse,
    uploads: DataFrame,
    table_name: str,
    known_fields: Sequence[Field] = (),
) -> DataFrame:
    """Overwrite the table with each path's latest upload, keeping the union of their columns.

    ``known_fields`` become columns of their declared types. Unexpected headers can add any number of extra
    fields, so those are stored in the ``other_fields`` map. The table ``<table_name>_columns`` lists each
    column's inferred type, which ``read_inferred`` uses to expand the map into typed columns.
    """
    parsed = _parse_lines_including_header(get_latest_uploads(uploads))
    lines = materialize(
        parsed.withColumn("line", F.when(~matches_header_width(), F.col("line")))
    )
    valid_rows = lines.filter(_is_data_line() & matches_header_width()).select(
        "object_name",
        *bind_by_header(known_fields),
        _collect_other_fields(known_fields),
    )
    table = publish_load(
        warehouse,
        table_name,
        valid_rows,
        lines.filter(~matches_header_width()).select(*UPLOAD_KEYS, "line_no", "line"),
    )
    inferred_types = (
        _explode_fields(lines)
        .groupBy("column_name")
        .agg(infer_type(F.col("value")).alias("detected_type"))
    )
    is_known = F.col("column_name").isin([field.key for field in known_fields])
    warehouse.table(f"{table_name}_columns").replace(
        inferred_types.withColumn("known", is_known)
    )
    return table


def _make_unique_column_names(
    headers: Iterable[str], existing_columns: Iterable[str]
) -> dict[str, str]:
    """Map each header to a unique column name. Spark cannot store blank names or names that differ only in case."""
    names_by_header = {}
    used_names = {"", *map(str.lower, existing_columns)}
    for header in headers:
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names_by_header[header] = name
    return names_by_header


def read_inferred(
    warehouse: Warehouse, table_name: str, headers: Sequence[str] | None = None
) -> DataFrame:
    """Read a ``load_inferred`` table, expanding its extra fields, or only those in ``headers``, into typed columns."""
    table = warehouse.read(table_name)
    extra_columns = warehouse.read(f"{table_name}_columns").filter(~F.col("known"))
    selected_columns = (
        extra_columns
        if headers is None
        else extra_columns.filter(F.col("column_name").isin(list(headers)))
    )
    inferred_types = dict(
        sorted(selected_columns.select("column_name", "detected_type").collect())
    )
    names_by_header = _make_unique_column_names(inferred_types, table.columns)
    typed_columns = [
        parse_as(F.col(OTHER_FIELDS)[header], inferred_types[header]).alias(column)
        for header, column in names_by_header.items()
    ]
    return table.select("*", *typed_columns).drop(OTHER_FIELDS)


def load_weather_files(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    return load_inferred(warehouse, uploads, "weather_days", WEATHER_FIELDS)


def weather_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the raw table ``weather_days`` from the latest weather uploads, inferring their schema.

    The table keeps the union of all files' columns, and ``weather_days_columns`` lists them. Lines with the
    wrong number of fields go to ``reports/weather_days_quarantine``. Returns the standard weather columns.
    """
    table = load_weather_files(
        Warehouse(spark, out_dir), read_uploads(spark, data_dir, "weather")
    )
    return table.select(*column_names(WEATHER_FIELDS))

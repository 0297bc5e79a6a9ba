"""Load folders of CSV files into the raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.operators.rows import union_all
from bloomtide.plans.ingest.file_loads import load_auction_files, load_rosters
from bloomtide.plans.ingest.inferred_loads import load_weather_files
from bloomtide.plans.ingest.typed_loads import (
    DECLARED_FIELDS,
    load_uploads,
    rejected_uploads_table_name,
)
from bloomtide.sources.files import Folder
from bloomtide.sources.uploads import materialize_uploads
from bloomtide.sources.warehouse import Warehouse


class Dataset(NamedTuple):
    """Load configuration for a dataset: target table, loader and the columns used for control totals."""

    table: str
    load: Callable[[Warehouse, DataFrame], DataFrame]
    date: str = "null"
    amount: str = "null"


DATASETS = {
    "auction": Dataset("auction_files", load_auction_files, "sale_date", "tot_amt"),
    "weather": Dataset("weather_days", load_weather_files, "tm"),
    "roster": Dataset("school_roster", load_rosters),
    "event_list": Dataset(
        "event_list",
        partial(load_uploads, dataset="event_list"),
        "event_date",
        "event_count",
    ),
    "graduation_counts": Dataset(
        "graduation_counts",
        partial(load_uploads, dataset="graduation_counts"),
        "date",
        "event_count",
    ),
}


def load_path(warehouse: Warehouse, dataset_name: str, path: str) -> DataFrame:
    """Overwrite the dataset's table with the files at ``path`` and return control totals per file."""
    dataset = DATASETS[dataset_name]
    uploads = materialize_uploads(warehouse.spark, path, dataset_name)
    table = warehouse.table(dataset.table)
    file_names = uploads.select("object_name")
    old_rows = table.read_or(file_names.limit(0))
    new_rows = dataset.load(warehouse, uploads)

    control_exprs = (
        f"cast({dataset.date} AS date) AS day",
        f"cast({dataset.amount} AS bigint) AS amount",
    )
    rejected_uploads = (
        warehouse.read(rejected_uploads_table_name(dataset_name))
        if dataset_name in DECLARED_FIELDS
        else file_names.limit(0)
    )
    audit_inputs = [
        file_names,
        rejected_uploads.selectExpr("object_name", "1 AS refusal"),
        (
            old_rows if "object_name" in old_rows.columns else file_names.limit(0)
        ).selectExpr("object_name", "1 AS old_row"),
        new_rows.selectExpr("object_name", "1 AS new_row", *control_exprs),
    ]
    return (
        union_all(audit_inputs)
        .groupBy(F.lit(dataset_name).alias("dataset"), "object_name")
        .agg(
            (F.count("refusal") > 0).alias("rejected"),
            F.count("old_row").alias("rows_before"),
            F.count("new_row").alias("rows_after"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("amount").alias("total"),
        )
    )


def load_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    auction: str | None = None,
    weather: str | None = None,
    roster: str | None = None,
    event_list: str | None = None,
    graduation_counts: str | None = None,
) -> DataFrame:
    """Load auction, weather, roster, event and graduation CSV files from paths into their raw tables.

    Each dataset takes a file or folder path, defaulting to the subfolder of ``data_dir`` with its name. Datasets
    without files are skipped. The same rules apply as in the five upload loaders, so an event or count file with
    too many bad lines is rejected and its existing rows are retained. Returns each file's row counts before and
    after the load, with its resulting date range and total amount or count.
    """
    folder = Folder(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    path_overrides = dict(
        zip(
            DATASETS,
            (auction, weather, roster, event_list, graduation_counts),
            strict=True,
        )
    )
    paths = {
        name: path or folder.pattern(name)
        for name, path in path_overrides.items()
        if path or folder.has(name)
    }
    if not paths:
        raise FileNotFoundError(
            f"{data_dir} has none of the folders {', '.join(DATASETS)}"
        )
    if any(
        not path_overrides[name] and Warehouse(spark, data_dir).table(name).exists
        for name in paths
    ):
        raise ValueError(
            f"{data_dir} holds tables; keep the files to load in a folder of their own"
        )
    return union_all([load_path(warehouse, name, path) for name, path in paths.items()])

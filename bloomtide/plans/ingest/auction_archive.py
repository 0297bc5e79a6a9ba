"""Compaction of small daily auction CSV files into a monthly Parquet archive."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.periods import batch_by_size, month_label
from bloomtide.functions.sales import row_count, sum_amount_and_quantity
from bloomtide.operators.rows import create_literal_df
from bloomtide.plans.ingest.auction_landing import by_base_month, landed_auctions
from bloomtide.schemas import RAW_TABLES
from bloomtide.sources.files import Folder
from bloomtide.sources.formats import CSV, bounded_listing, read_files
from bloomtide.sources.tables import conform_to_schema
from bloomtide.sources.warehouse import NULL_PARTITION, Table, Warehouse

BYTES_PER_COMMIT = 2**40


class ArchiveMismatchError(RuntimeError):
    """Raised when a month's archived row count does not match its daily files."""


class DailyFileSource(NamedTuple):
    """Daily file paths, their partition column, and a reader that loads the given days with ``base_date``."""

    paths: list[str]
    filed_by: str
    read: Callable[[Collection[str]], DataFrame]


def auction_archive(warehouse: Warehouse) -> Table:
    """Return the archive of all landed rows, partitioned by the month of the source file's ``base_date``."""
    return warehouse.table(
        "auction_archive",
        partition_by="base_month",
        order_by=["market_id", "sale_date"],
    )


def _get_daily_file_source(spark: SparkSession, data_dir: str) -> DailyFileSource:
    for table in (landed_auctions(Warehouse(spark, data_dir)), Table(spark, data_dir)):
        if table.exists:
            return DailyFileSource(
                table.paths_of(table.partitions), "base_date", table.read
            )
    folder = Folder(spark, data_dir)

    def read_days(days: Collection[str]) -> DataFrame:
        paths = [folder.pattern(f"sale_date={day}") for day in days]
        df = read_files(
            spark,
            paths,
            RAW_TABLES["auction_results"],
            CSV,
            "sale_date",
            basePath=folder.path,
        )
        return df.withColumn("base_date", F.col("sale_date"))

    return DailyFileSource([folder.pattern("")], "sale_date", read_days)


def _get_file_stats_by_day(
    spark: SparkSession, source: DailyFileSource
) -> dict[str, list[int]]:
    """Return each day's total bytes and a hash of its file paths, sizes and mtimes. Lists every file but opens none."""
    if not source.paths:
        return {}
    with bounded_listing(spark):
        files_df = spark.read.load(source.paths, "binaryFile", recursiveFileLookup=True)
    partition_value = F.regexp_substr(
        "path",
        F.lit(
            rf"(?<=/{source.filed_by}=)(\d{{4}}-\d\d-\d\d|{NULL_PARTITION})(?=/[^/]+$)"
        ),
    )
    aggregations = (
        F.min("path"),
        F.sum("length"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
    )
    stats_by_day = {
        row[0]: row[1:]
        for row in files_df.groupBy(partition_value).agg(*aggregations).collect()
    }
    if None in stats_by_day:
        raise ValueError(
            f"{stats_by_day[None][0]} does not lie in a folder {source.filed_by}=yyyy-MM-dd"
        )
    return {day: [size, digest] for day, (_, size, digest) in stats_by_day.items()}


def _month_partition(day: str) -> str | None:
    return None if day == NULL_PARTITION else day[:7]


def _archive_days(
    archive: Table, source: DailyFileSource, stats_by_day: Mapping[str, list[int]]
) -> None:
    """Rewrite the affected month partitions, replacing only the days in ``stats_by_day`` with their source rows."""
    months = set(map(_month_partition, stats_by_day))
    output_df = by_base_month(
        conform_to_schema(source.read(stats_by_day), "auction_results", "base_date")
    )
    if archive.exists:
        day = F.coalesce(F.col("base_date").cast("string"), F.lit(NULL_PARTITION))
        output_df = output_df.unionByName(
            archive.read(months).filter(~day.isin(list(stats_by_day)))
        )

    def validate_row_counts(written_df: DataFrame) -> None:
        expected, actual = (
            dict(df.groupBy("base_month").count().collect())
            for df in (output_df, written_df)
        )
        if actual != expected:
            raise ArchiveMismatchError(
                f"the daily files hold {expected} rows, but the archive {actual}"
            )

    compacted_stats = {**archive.marks.get("compacted", {}), **stats_by_day}
    archive.replace_partitions(
        output_df, months, {"compacted": compacted_stats}, validate_row_counts
    )


def compact_auction_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Compact daily auction CSV files into a typed archive partitioned by month.

    ``data_dir`` is a warehouse with landed auctions, its ``landing/auction`` directory, or a plain directory of
    ``sale_date=yyyy-MM-dd`` partitions; a file outside this layout raises an error. Only new and changed days are
    read and replaced within their month, so a restart skips completed months. A month is published once its
    row count matches an independent count of its sources. Returns the archive's totals per sale month
    and market.
    """
    archive = auction_archive(Warehouse(spark, out_dir))
    source = _get_daily_file_source(spark, data_dir)
    compacted_stats = archive.marks.get("compacted", {})
    pending_stats = {
        day: stats
        for day, stats in _get_file_stats_by_day(spark, source).items()
        if compacted_stats.get(day) != stats
    }
    bytes_by_month: Counter[str | None] = Counter()
    for day, (size, _) in sorted(pending_stats.items()):
        bytes_by_month[_month_partition(day)] += size
    for months in batch_by_size(bytes_by_month.items(), bytes_per_commit):
        _archive_days(
            archive,
            source,
            {
                day: stats
                for day, stats in pending_stats.items()
                if _month_partition(day) in months
            },
        )
    archive.update_view()
    return compute_monthly_market_totals(
        archive.read_or(create_literal_df(spark, [], RAW_TABLES["auction_results"]))
    )


def compute_monthly_market_totals(archive_df: DataFrame) -> DataFrame:
    """Compute control totals per month and market. Sale days use a bitmap to avoid a second distinct aggregation."""
    day_bitmap = F.bit_or(F.expr("shiftleft(1L, day(sale_date))"))
    return archive_df.groupBy(
        month_label("sale_date").alias("sale_month"), "market_id"
    ).agg(
        row_count(),
        F.coalesce(F.bit_count(day_bitmap), F.lit(0)).cast("bigint").alias("sale_days"),
        F.count_distinct(
            F.when(F.col("variety_name") != "", F.col("variety_name"))
        ).alias("varieties"),
        *sum_amount_and_quantity(),
    )

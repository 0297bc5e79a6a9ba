"""Read raw tables by name and build the derived views shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.events import GRADUATION, is_significant_event
from bloomtide.functions.parsing import compact_date, finite_or_null
from bloomtide.functions.sales import is_valid_sale
from bloomtide.operators.joins import join_lookup
from bloomtide.operators.rows import create_literal_df, union_all
from bloomtide.schemas import RAW_TABLES, RESPONSE_LOGS
from bloomtide.sources.files import Folder
from bloomtide.sources.warehouse import Table, Warehouse

# Config key prefix. Setting ``<prefix><raw table name>`` redirects all jobs to a different stored table.
TABLE_SETTING = "spark.bloomtide.table."


def conform_to_schema(
    df: DataFrame, name: str, *extra_columns: Column | str
) -> DataFrame:
    """Select the declared columns of raw table ``name`` (null if missing from ``df``), then ``extra_columns``."""
    column_specs = [column.split() for column in RAW_TABLES[name].split(", ")]
    missing_columns = {
        column: F.lit(None).cast(dtype)
        for column, dtype in column_specs
        if column not in df.columns
    }
    return df.withColumns(missing_columns).select(
        *(column for column, _ in column_specs), *extra_columns
    )


def resolve_table_name(spark: SparkSession, name: str) -> str:
    return spark.conf.get(TABLE_SETTING + name, name)


def published_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the published table in ``data_dir`` for raw table ``name``. It may not exist yet."""
    return Warehouse(spark, data_dir).table(resolve_table_name(spark, name))


def read_seed(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read the externally supplied seed file or directory ``<name>.parquet``, or return None if it is missing."""
    folder = Folder(spark, data_dir)
    seed_name = f"{resolve_table_name(spark, name)}.parquet"
    return (
        spark.read.schema(RAW_TABLES[name]).parquet(folder.pattern(seed_name))
        if folder.has(seed_name)
        else None
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        published_table(spark, data_dir, name).exists
        or read_seed(spark, data_dir, name) is not None
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    A table published to ``data_dir`` takes precedence over its seed data, so jobs that share a directory see
    each other's output. Response logs are append-only, so their fetched rows are unioned with the seed.
    """
    published = published_table(spark, data_dir, name)
    dfs = [conform_to_schema(published.read(), name)] if published.exists else []
    if (not dfs or name in RESPONSE_LOGS) and (
        seed_df := read_seed(spark, data_dir, name)
    ) is not None:
        dfs.append(seed_df)
    if not dfs and not missing_ok:
        raise FileNotFoundError(
            f"{data_dir} holds no table named {resolve_table_name(spark, name)}"
        )
    return union_all(dfs) if dfs else create_literal_df(spark, [], RAW_TABLES[name])


def read_maintained_table(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Read a caller-maintained raw table from the warehouse, falling back to ``data_dir``, then an empty DataFrame."""
    if warehouse.table(name).exists:
        return conform_to_schema(warehouse.read(name), name)
    return read_table(warehouse.spark, data_dir, name, missing_ok=True)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "auction_results").filter(is_valid_sale())


def read_graduations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read calendar entries that mention a graduation, adding a parsed ``date`` and dropping invalid dates."""
    graduations_df = read_table(spark, data_dir, "school_calendar").filter(
        F.col("event_name").contains(GRADUATION)
    )
    return graduations_df.withColumn("date", compact_date(F.col("event_ymd"))).filter(
        F.col("date").isNotNull()
    )


def read_occasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct dated events that are significant for the flower trade."""
    events_df = read_table(spark, data_dir, "event_list")
    significant_df = events_df.filter(
        F.col("event_date").isNotNull() & is_significant_event()
    )
    return significant_df.select("event_date", "event_name").distinct()


def filter_valid_temperatures(weather_df: DataFrame) -> DataFrame:
    """Return weather readings that have a ``stn_id``, a ``date`` and a finite ``temperature``."""
    temperature = finite_or_null(F.col("avg_ta")).alias("temperature")
    return weather_df.select("stn_id", F.col("tm").alias("date"), temperature).dropna()


def read_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean ``temperature`` per ``stn_id`` and ``date``, so duplicate readings cause no join fan-out."""
    readings_df = filter_valid_temperatures(read_table(spark, data_dir, "weather_days"))
    return readings_df.groupBy("stn_id", "date").agg(
        F.avg("temperature").alias("temperature")
    )


def read_markets_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read markets repartitioned across all cores, for jobs that expand each market into many rows.

    Spark sizes tasks by their input, so the expansion would otherwise run in very few tasks.
    """
    markets_df = read_table(spark, data_dir, "markets").select(
        "market_id", "office_code", "stn_id"
    )
    return markets_df.repartition(spark.sparkContext.defaultParallelism, "market_id")


def with_station(
    df: DataFrame, data_dir: str, how: str = "inner", single_sales: bool = False
) -> DataFrame:
    """Add the ``stn_id`` of each row's market. Set ``single_sales`` for unaggregated sales, which may have key skew."""
    markets_df = read_table(df.sparkSession, data_dir, "markets").select(
        "market_id", "stn_id"
    )
    return (
        join_lookup(df, markets_df, ["market_id"], how)
        if single_sales
        else df.join(markets_df, "market_id", how)
    )


def with_local_temperature(
    df: DataFrame, data_dir: str, how: str = "inner", single_sales: bool = False
) -> DataFrame:
    """Add the ``temperature`` at each row's market on its ``sale_date``.

    Looking up the station first and then joining weather on station and date avoids a cross product of
    markets and dates when many markets share a station.
    """
    weather_df = read_station_temperatures(df.sparkSession, data_dir).withColumnRenamed(
        "date", "sale_date"
    )
    with_station_df = with_station(df, data_dir, how, single_sales)
    return join_lookup(
        with_station_df, weather_df, ["stn_id", "sale_date"], how, hot_keys=single_sales
    ).drop("stn_id")

"""Checks for revisions, invalid values and gaps in the daily temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.parsing import finite_or_null
from bloomtide.functions.sales import row_count, sum_columns
from bloomtide.operators.joins import join_lookup
from bloomtide.operators.rows import union_all
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.feeds import (
    WEATHER,
    is_readable,
    get_latest_responses,
    parse_responses,
    explode_typed_records,
)
from bloomtide.sources.tables import (
    read_sales,
    read_station_temperatures,
    read_table,
    with_local_temperature,
)


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the temperatures that each station's latest readable refetch would add, remove or change.

    If the stored or fetched data has several values for a day, the maximum is used.
    """
    parsed = parse_responses(
        read_table(spark, data_dir, "weather_pages"), WEATHER, ["tm", "avg_ta"]
    )
    readable = parsed.filter(is_readable())
    latest = checkpoint_reliably(
        get_latest_responses(readable, ["stn_id"]).select("stn_id", "records")
    )
    fetched = explode_typed_records(latest, WEATHER, ["stn_id"])
    stored = join_lookup(
        read_table(spark, data_dir, "weather_days"), latest.select("stn_id"), ["stn_id"]
    )
    combined = union_all(
        [
            fetched.select(
                "stn_id",
                "tm",
                F.lit(True).alias("is_new"),
                F.col("avg_ta").alias("new_temp"),
            ),
            stored.select(
                "stn_id",
                "tm",
                F.lit(False).alias("is_new"),
                F.col("avg_ta").alias("old_temp"),
            ),
        ]
    )
    old_temp = F.max(finite_or_null(F.col("old_temp")))
    new_temp = F.max("new_temp")
    change_type = (
        F.when(F.every("is_new"), "added")
        .when(~F.some("is_new"), "removed")
        .when(~old_temp.eqNullSafe(new_temp), "changed")
    )
    by_station_day = combined.groupBy("stn_id", F.col("tm").alias("date"))
    diff = by_station_day.agg(
        change_type.alias("change_type"),
        old_temp.alias("old_temp"),
        new_temp.alias("new_temp"),
    )
    return diff.dropna(subset=["date", "change_type"])


def weather_station_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, blank, duplicated and inconsistent days per station.

    A duplicated day also duplicates that day's price in ``daily_price_and_temp``. A day is conflicting if its rows
    have different means, and out of bounds if a mean is outside its own row's minimum and maximum.
    """
    avg_temp, min_temp, max_temp = (
        finite_or_null(F.col(name)) for name in ("avg_ta", "min_ta", "max_ta")
    )
    observations = read_table(spark, data_dir, "weather_days").filter(
        F.col("tm").isNotNull()
    )
    daily_flags = observations.groupBy("stn_id", "tm").agg(
        (F.count(avg_temp) == 0).alias("blank"),
        (F.count("tm") > 1).alias("repeated"),
        (F.min(avg_temp) < F.max(avg_temp)).alias("conflicting"),
        F.some((avg_temp < min_temp) | (avg_temp > max_temp)).alias("out_of_bounds"),
    )
    flag_cols = ("blank", "repeated", "conflicting", "out_of_bounds")
    return daily_flags.groupBy("stn_id").agg(
        row_count("stored_days"),
        (F.datediff(F.max("tm"), F.min("tm")) + 1 - F.count("tm")).alias(
            "missing_days"
        ),
        *(F.count_if(flag).alias(f"{flag}_days") for flag in flag_cols),
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each station's daily temperatures between its first and last observation.

    Missing days are linearly interpolated between the adjacent observations. ``gap_days`` holds the gap
    length, so consumers can treat long gaps as less reliable. Each observation is exploded into the days
    up to the next one, which avoids joining a date spine.
    """
    station_window = Window.partitionBy("stn_id").orderBy("date")
    spans = read_station_temperatures(spark, data_dir).withColumns(
        {
            "span": F.coalesce(
                F.datediff(F.lead("date").over(station_window), "date"), F.lit(1)
            ),
            "rise": F.lead("temperature").over(station_window) - F.col("temperature"),
        }
    )
    step = F.col("step")
    span = F.col("span")
    start_temp = F.col("temperature")
    return spans.withColumn("step", F.explode(F.sequence(F.lit(0), span - 1))).select(
        "stn_id",
        F.date_add("date", step).alias("date"),
        F.when(step == 0, start_temp)
        .otherwise(start_temp + F.col("rise") * step / span)
        .alias("avg_temp"),
        F.when(step == 0, 0).otherwise(span - 1).alias("gap_days"),
    )


def market_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's number of sale days and share of volume with no local temperature.

    The price-versus-temperature analyses silently drop those sales.
    """
    market_days = (
        read_sales(spark, data_dir)
        .groupBy("market_id", "sale_date")
        .agg(*sum_columns("tot_qty"))
    )
    is_temp_missing = F.col("temperature").isNull()
    qty_without_weather = F.sum(F.when(is_temp_missing, F.col("tot_qty")).otherwise(0))
    by_market = with_local_temperature(market_days, data_dir, "left").groupBy(
        "market_id"
    )
    return by_market.agg(
        row_count("sale_days"),
        F.count_if(is_temp_missing).alias("days_without_weather"),
        (qty_without_weather / F.sum("tot_qty")).alias("qty_share_without_weather"),
    )

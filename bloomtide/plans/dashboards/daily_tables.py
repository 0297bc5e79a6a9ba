"""The three daily dashboard tables: temperature, price joined with temperature, and sales joined with events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.events import (
    GRADUATION_WEIGHT,
    MIN_GRADUATIONS,
    OTHER_EVENT_WEIGHT,
    is_significant_event,
    weighted_event_count,
)
from bloomtide.functions.sales import weighted_avg_price, sum_columns
from bloomtide.operators.joins import broadcast_join_by_day
from bloomtide.sources.tables import read_table
from bloomtide.sources.warehouse import Warehouse

EVENT_CUTOFF = date(2024, 1, 14)


def select_temperatures(weather: DataFrame) -> DataFrame:
    return weather.select(
        "stn_id", F.col("tm").alias("date"), F.col("avg_ta").alias("avg_temp")
    )


def join_prices_with_temperatures(auctions: DataFrame, weather: DataFrame) -> DataFrame:
    prices = auctions.groupBy(F.col("sale_date").alias("date")).agg(
        weighted_avg_price().alias("avg_price_per_quantity")
    )
    return broadcast_join_by_day(select_temperatures(weather), prices, "date").select(
        "stn_id",
        "date",
        F.col("avg_temp").alias("avg_temperature"),
        "avg_price_per_quantity",
    )


def join_sales_with_events(
    auctions: DataFrame,
    events: DataFrame,
    min_graduations: int = MIN_GRADUATIONS,
    cutoff: date = EVENT_CUTOFF,
    graduation_weight: int = GRADUATION_WEIGHT,
    other_weight: int = OTHER_EVENT_WEIGHT,
) -> DataFrame:
    sales_by_lot_size = auctions.groupBy(
        F.col("sale_date").alias("date"), "tot_qty"
    ).agg(*sum_columns("tot_amt"))
    weighted_events = events.filter(
        is_significant_event(min_graduations) & (F.col("event_date") < cutoff)
    ).select(
        F.col("event_date").alias("date"),
        "event_name",
        weighted_event_count(graduation_weight, other_weight).alias(
            "modified_event_count"
        ),
    )
    return sales_by_lot_size.join(weighted_events, "date", "full").select(
        "date", "tot_amt", "tot_qty", "event_name", "modified_event_count"
    )


def daily_avg_temp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each station's daily mean temperature as the table ``daily_avg_temp``.

    The feed already reports the mean, so the output has one row per weather row with no aggregation.
    """
    weather = read_table(spark, data_dir, "weather_days")
    return Warehouse(spark, out_dir).publish(
        "daily_avg_temp", select_temperatures(weather)
    )


def daily_price_and_temp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each sale date's unit price joined with every station's temperature.

    The price is the day's total amount divided by its total quantity across all markets, including
    cancellations, and is null if the quantities sum to 0. The output table is ``daily_price_and_temp``.
    """
    prices_with_temperatures = join_prices_with_temperatures(
        read_table(spark, data_dir, "auction_results"),
        read_table(spark, data_dir, "weather_days"),
    )
    return Warehouse(spark, out_dir).publish(
        "daily_price_and_temp", prices_with_temperatures
    )


def daily_price_and_event_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_graduations: int = MIN_GRADUATIONS,
    cutoff: date = EVENT_CUTOFF,
    graduation_weight: int = GRADUATION_WEIGHT,
    other_weight: int = OTHER_EVENT_WEIGHT,
) -> DataFrame:
    """Publish the full outer join of daily sales with the significant events before ``cutoff``.

    Sales are aggregated by day *and lot size*, so an event is duplicated for each lot size on its date and
    its weight must not be summed; use ``market_daily_mart`` for additive measures. The output table is
    ``daily_price_and_event_list``.
    """
    auctions, events = (
        read_table(spark, data_dir, name) for name in ("auction_results", "event_list")
    )
    joined = join_sales_with_events(
        auctions, events, min_graduations, cutoff, graduation_weight, other_weight
    )
    return Warehouse(spark, out_dir).publish("daily_price_and_event_list", joined)

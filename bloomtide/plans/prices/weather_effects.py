"""Analyses of how flower prices vary with the weather at each market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.sales import (
    weighted_avg_price,
    row_count,
    sum_columns,
    sum_amount_and_quantity,
    unit_price,
)
from bloomtide.operators.joins import join_lookup
from bloomtide.operators.rows import explode_literals
from bloomtide.sources.tables import (
    read_markets_repartitioned,
    read_sales,
    read_table,
    filter_valid_temperatures,
    with_local_temperature,
    with_station,
)


def aggregate_item_market_days(sales: DataFrame) -> DataFrame:
    """Sum sales amount and quantity per item, market and day."""
    return sales.groupBy("item_name", "market_id", "sale_date").agg(
        *sum_amount_and_quantity()
    )


def price_by_temperature_band(
    spark: SparkSession, data_dir: str, *, band_width: int = 5
) -> DataFrame:
    """Aggregate each item's price and volume by local temperature band.

    Sales with a missing temperature go into the null band, so every sale is counted exactly once.
    """
    daily_totals = with_local_temperature(
        aggregate_item_market_days(read_sales(spark, data_dir)), data_dir, "left"
    )
    # Round to six decimals so floating-point error (e.g. 4.999999999999999) cannot put a mean in the band below.
    band = F.floor(F.round("temperature", 6) / band_width).cast("double") * band_width
    return daily_totals.groupBy(
        "item_name", band.try_cast("int").alias("band_from")
    ).agg(
        row_count("market_days"),
        *sum_columns("tot_qty"),
        weighted_avg_price().alias("price"),
    )


def _has_variation(column: str) -> Column:
    return F.min(column) < F.max(column)


def price_temp_lag_correlation(
    spark: SparkSession, data_dir: str, *, max_lag_days: int = 7, min_pairs: int = 30
) -> DataFrame:
    """Correlate each item's daily market prices with local temperature lagged by 0 to ``max_lag_days`` days.

    ``slope`` is the change in price per degree. Lags are collected into an array on the weather side, so
    the much larger price side is joined once rather than once per lag.
    """
    lags = range(max_lag_days + 1)
    lagged_temperatures = F.array(
        *(F.avg(F.when(F.col("lag") == lag, F.col("temperature"))) for lag in lags)
    )
    lagged_weather = (
        filter_valid_temperatures(read_table(spark, data_dir, "weather_days"))
        .withColumn("lag", explode_literals(lags))
        .groupBy("stn_id", F.date_add("date", "lag").alias("sale_date"))
        .agg(lagged_temperatures.alias("by_lag"))
    )
    prices = with_station(
        aggregate_item_market_days(read_sales(spark, data_dir)), data_dir
    )
    pairs = (
        join_lookup(prices, lagged_weather, ["stn_id", "sale_date"], hot_keys=False)
        .select(
            "item_name",
            unit_price().alias("price"),
            F.posexplode("by_lag").alias("lag_days", "degrees"),
        )
        .filter(F.col("degrees").isNotNull())
    )
    covariance = F.when(_has_variation("degrees"), F.covar_pop("price", "degrees"))
    stddev_product = F.when(
        _has_variation("price"), F.sqrt(F.var_pop("price") * F.var_pop("degrees"))
    )
    correlations = pairs.groupBy("item_name", "lag_days").agg(
        row_count("pairs"),
        F.try_divide(covariance, stddev_product).alias("correlation"),
        F.try_divide(covariance, F.var_pop("degrees")).alias("slope"),
    )
    return correlations.filter(F.col("pairs") >= min_pairs)


def find_cold_spells(
    weather: DataFrame, max_temperature: float, min_days: int
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive cold days per station. A missing day ends a run."""
    cold_readings = weather.filter(
        F.col("tm").isNotNull() & (F.col("min_ta") <= max_temperature)
    )
    cold_days = cold_readings.groupBy("stn_id", "tm").agg(
        F.min("min_ta").alias("min_ta")
    )
    spell_id = F.unix_date("tm") - F.row_number().over(
        Window.partitionBy("stn_id").orderBy("tm")
    )
    spells = (
        cold_days.withColumn("run", spell_id)
        .groupBy("stn_id", "run")
        .agg(
            F.min("tm").alias("spell_start"),
            F.count("tm").cast("int").alias("spell_days"),
            F.min("min_ta").alias("lowest_temp"),
        )
    )
    return spells.filter(F.col("spell_days") >= min_days).drop("run")


def cold_spell_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    max_temperature: float = -5.0,
    min_days: int = 3,
    window_days: int = 7,
) -> DataFrame:
    """Compare each market's prices before, during and after every cold spell at its station.

    Spells are exploded to one row per day in their window, turning the range join into an equi-join on
    market and day.
    """
    spells = find_cold_spells(
        read_table(spark, data_dir, "weather_days"), max_temperature, min_days
    )
    daily_totals = (
        read_sales(spark, data_dir)
        .groupBy("market_id", "sale_date")
        .agg(*sum_amount_and_quantity())
    )
    offset = F.col("offset")
    spell_days = F.col("spell_days")
    return (
        join_lookup(read_markets_repartitioned(spark, data_dir), spells, ["stn_id"])
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(-window_days), spell_days + window_days - 1)),
        )
        .withColumn("sale_date", F.date_add("spell_start", offset))
        .join(daily_totals, ["market_id", "sale_date"], "left")
        .groupBy("market_id", "spell_start", "spell_days", "lowest_temp")
        .agg(
            weighted_avg_price(offset < 0).alias("price_before"),
            weighted_avg_price((offset >= 0) & (offset < spell_days)).alias(
                "price_during"
            ),
            weighted_avg_price(offset >= spell_days).alias("price_after"),
        )
    )

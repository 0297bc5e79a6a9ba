"""Dashboard data mart at market-day grain."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.events import is_significant_event, weighted_event_count
from bloomtide.functions.periods import Period, month_label
from bloomtide.functions.sales import row_count, sum_amount_and_quantity, unit_price
from bloomtide.operators.joins import broadcast_join_by_day
from bloomtide.sources.tables import (
    read_graduations,
    read_markets_repartitioned,
    read_station_temperatures,
    read_table,
)
from bloomtide.sources.warehouse import Warehouse


def market_daily_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = date(2022, 1, 1),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Publish one row per market and day with its sales, weather, regional graduations and event weight.

    Each input is aggregated to one row per join key first to avoid join fan-out, so any column can
    be summed within a market. The ``market_daily_mart`` table is partitioned by month.
    """
    period = Period(first_day, last_day)
    in_period = F.col("date").between(first_day, last_day)
    auctions_df = read_table(spark, data_dir, "auction_results").withColumnRenamed(
        "sale_date", "date"
    )
    daily_sales_df = (
        auctions_df.filter(in_period)
        .groupBy("market_id", "date")
        .agg(*sum_amount_and_quantity())
    )
    graduations_df = read_graduations(spark, data_dir)
    graduation_counts_df = graduations_df.groupBy("office_code", "date").agg(
        row_count("graduations")
    )
    events_df = read_table(spark, data_dir, "event_list").filter(is_significant_event())
    event_weights_df = events_df.groupBy(F.col("event_date").alias("date")).agg(
        F.sum(weighted_event_count()).alias("event_weight")
    )
    market_days_df = (
        read_markets_repartitioned(spark, data_dir)
        .withColumn("date", F.explode(period.days()))
        .join(graduation_counts_df, ["office_code", "date"], "left")
        .join(
            read_station_temperatures(spark, data_dir).filter(in_period),
            ["stn_id", "date"],
            "left",
        )
        .join(daily_sales_df, ["market_id", "date"], "left")
    )
    mart_df = broadcast_join_by_day(
        market_days_df, event_weights_df, "date", "left"
    ).select(
        "market_id",
        "date",
        "tot_amt",
        "tot_qty",
        unit_price().alias("price"),
        F.col("temperature").alias("avg_temp"),
        "graduations",
        "event_weight",
        month_label("date").alias("month"),
    )
    filled_df = mart_df.fillna(0, ["tot_amt", "tot_qty", "graduations", "event_weight"])
    return (
        Warehouse(spark, out_dir)
        .publish("market_daily_mart", filled_df, partition_by="month")
        .drop("month")
    )

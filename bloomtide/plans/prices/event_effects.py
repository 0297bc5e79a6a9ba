"""Analyses of flower prices around events.

Events are exploded to one row per day in their window, so both jobs use a date equi-join, not a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.sales import (
    weighted_avg_price,
    row_count,
    sum_columns,
    sum_amount_and_quantity,
)
from bloomtide.operators.joins import join_lookup
from bloomtide.operators.rows import explode_literals, deduplicate_by_key
from bloomtide.sources.tables import read_occasions, read_sales

PROFILE_OFFSETS = range(-7, 4)
BASELINE_OFFSETS = range(-28, -14)


def event_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's daily price from seven days before to three days after each type of event.

    ``uplift`` is the ratio to the baseline price two to four weeks before the same events. A sale in
    several event windows counts towards each.
    """
    offset = F.col("offset")
    event_days = (
        read_occasions(spark, data_dir)
        .withColumn("offset", explode_literals([*BASELINE_OFFSETS, *PROFILE_OFFSETS]))
        .select(
            "event_name",
            F.date_add("event_date", offset).alias("sale_date"),
            F.when(offset.isin(*PROFILE_OFFSETS), offset).alias("offset_days"),
        )
    )
    item_days = (
        read_sales(spark, data_dir)
        .groupBy("item_name", "sale_date")
        .agg(*sum_amount_and_quantity())
    )
    profile = (
        item_days.join(event_days, "sale_date")
        .groupBy("event_name", "item_name", "offset_days")
        .agg(*sum_columns("tot_qty"), weighted_avg_price().alias("price"))
    )
    is_baseline = F.col("offset_days").isNull()
    baseline_price = F.max(F.when(is_baseline, F.col("price"))).over(
        Window.partitionBy("event_name", "item_name")
    )
    return profile.withColumn("uplift", F.col("price") / baseline_price).filter(
        ~is_baseline
    )


def price_by_days_to_event(
    spark: SparkSession, data_dir: str, *, horizon_days: int = 14
) -> DataFrame:
    """Aggregate each market's sales by the next event and the number of days until it.

    Each sale is assigned to at most one event, so the rows sum to total sales. Sales with no event
    within ``horizon_days`` have a null ``event_name`` and ``days_ahead``.
    """
    run_up_days = (
        read_occasions(spark, data_dir)
        .withColumn("days_ahead", explode_literals(range(horizon_days + 1)))
        .select(
            F.date_sub("event_date", "days_ahead").alias("sale_date"),
            "event_name",
            "days_ahead",
        )
    )
    next_event = deduplicate_by_key(
        run_up_days, ["sale_date"], ["days_ahead", "event_name"]
    )
    sales = read_sales(spark, data_dir).select(
        "market_id", "sale_date", "tot_amt", "tot_qty"
    )
    return (
        join_lookup(sales, next_event, ["sale_date"], "left")
        .groupBy("market_id", "event_name", "days_ahead")
        .agg(row_count(), *sum_columns("tot_qty"), weighted_avg_price().alias("price"))
    )

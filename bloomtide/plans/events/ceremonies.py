"""Date and region aggregates of the school ceremonies that drive flower demand."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.parsing import compact_date
from bloomtide.functions.periods import week_start
from bloomtide.functions.sales import (
    weighted_avg_price,
    row_count,
    sum_columns,
    sum_amount_and_quantity,
)
from bloomtide.functions.text import (
    has_uncommon_characters,
    normalise_nfc,
    remove_whitespace,
)
from bloomtide.operators.rows import explode_literals, evaluate_once
from bloomtide.sources.tables import read_graduations, read_sales, read_table
from bloomtide.sources.warehouse import Warehouse

# Graduation, entrance and completion ceremonies, and Teachers' Day.
CEREMONIES = ("졸업식", "입학식", "수료식", "스승의날")

# 2**14 registers give a standard error of 0.8%; counts are exact at low cardinality.
SKETCH_PRECISION = 14


def ceremony_keyword_counts(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = CEREMONIES
) -> DataFrame:
    """Count entries per ceremony keyword and day, ignoring whitespace and Unicode composition differences.

    ``exact_entries`` counts matches without normalisation, while ``entries`` counts them after it. Only
    names that already match, or that normalisation could change, are sent to the Python UDF.
    """
    event_name = F.col("event_name")
    keyword_pattern = "|".join(
        r"\s*".join(map(re.escape, keyword)) for keyword in keywords
    )
    calendar_df = read_table(spark, data_dir, "school_calendar")
    candidates_df = calendar_df.filter(
        has_uncommon_characters(event_name) | event_name.rlike(keyword_pattern)
    )
    valid_df = candidates_df.withColumn(
        "date", compact_date(F.col("event_ymd"))
    ).filter(F.col("date").isNotNull())
    matches_df = (
        evaluate_once(
            valid_df, "plain_name", remove_whitespace(normalise_nfc(event_name))
        )
        .withColumn("keyword", explode_literals(dict.fromkeys(keywords)))
        .filter(F.col("plain_name").contains(F.col("keyword")))
    )
    return matches_df.groupBy("keyword", "date").agg(
        row_count("entries"),
        F.count_if(event_name.contains(F.col("keyword"))).alias("exact_entries"),
        F.count_distinct("school_code").alias("schools"),
    )


def graduation_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first, median, peak and last graduation dates for each region, year and school level.

    Entries are pre-aggregated by day, so the exact median is computed from at most one row per calendar day.
    """
    season_keys = ["office_code", "academic_year", "school_level"]
    daily_counts_df = (
        read_graduations(spark, data_dir)
        .groupBy(*season_keys, "date")
        .agg(row_count("entries"))
    )
    season_window = Window.partitionBy(*season_keys)
    has_reached_median = 2 * F.sum("entries").over(
        season_window.orderBy("date")
    ) >= F.sum("entries").over(season_window)
    peak_sort_key = F.struct(-F.col("entries"), "date")
    return (
        daily_counts_df.withColumn("past_half", has_reached_median)
        .groupBy(*season_keys)
        .agg(
            *sum_columns("entries"),
            F.min("date").alias("first_date"),
            F.min(F.when(F.col("past_half"), F.col("date"))).alias("median_date"),
            F.max("date").alias("last_date"),
            F.min_by("date", peak_sort_key).alias("peak_date"),
            (F.max("entries") / F.sum("entries")).alias("peak_share"),
        )
    )


def regional_graduation_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's weekly graduation counts with its markets' sales volume and average price."""
    region_week_keys = ["office_code", "week_start"]
    has_region = F.col("office_code").isNotNull()
    graduations_df = (
        read_graduations(spark, data_dir)
        .filter(has_region)
        .withColumn("week_start", week_start("date"))
    )
    weekly_counts_df = graduations_df.groupBy(*region_week_keys).agg(
        row_count("graduations"), F.count_distinct("school_code").alias("schools")
    )
    weekly_sales_df = (
        read_sales(spark, data_dir)
        .groupBy("market_id", week_start("sale_date").alias("week_start"))
        .agg(*sum_amount_and_quantity())
        .join(read_table(spark, data_dir, "markets").filter(has_region), "market_id")
        .groupBy(*region_week_keys)
        .agg(*sum_columns("tot_qty"), weighted_avg_price().alias("price"))
    )
    return weekly_counts_df.join(weekly_sales_df, region_week_keys, "full").fillna(
        0, ["graduations", "schools", "tot_qty"]
    )


def build_daily_school_sketches(graduations_df: DataFrame) -> DataFrame:
    """Return the entry count and a HyperLogLog sketch of school codes per office and day."""
    # The sketch skips empty strings, so every code gets a prefix.
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), "school_code"), SKETCH_PRECISION)
    valid_df = graduations_df.dropna(subset=["office_code", "school_code"])
    return valid_df.groupBy("office_code", "date").agg(
        row_count("entries"), sketch.alias("sketch")
    )


def rollup_school_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches by day, month and year, per office and overall (null ``office_code``)."""
    date_str = F.col("date").cast("string")
    periods_df = sketches_df.withColumn(
        "period",
        F.explode(F.array(date_str, date_str.substr(1, 7), date_str.substr(1, 4))),
    )
    grouped = periods_df.groupingSets(
        [["office_code", "period"], ["period"]], "office_code", "period"
    )
    return grouped.agg(
        *sum_columns("entries"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("schools"),
    )


def approx_graduating_schools(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct schools with graduations per day, month and year, by region and overall.

    Distinct counts are not additive, but sketches can be merged. Daily sketches are published as
    ``graduating_school_sketches`` and every period is rolled up from that table.
    """
    sketches_df = build_daily_school_sketches(read_graduations(spark, data_dir))
    return rollup_school_sketches(
        Warehouse(spark, out_dir).publish("graduating_school_sketches", sketches_df)
    )

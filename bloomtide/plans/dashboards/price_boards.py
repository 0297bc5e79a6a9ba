"""Daily, monthly and rollup sales aggregates for price dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.keys import (
    market_bitmap_agg,
    market_bitmap_bucket,
    count_distinct_markets,
)
from bloomtide.functions.periods import month_label, month_index, month_start
from bloomtide.functions.sales import (
    row_count,
    sum_columns,
    sum_amount_and_quantity,
    unit_price,
)
from bloomtide.operators.rows import top_n_per_key
from bloomtide.sources.tables import read_sales
from bloomtide.sources.warehouse import Warehouse

ROLLUP_GRAINS = {
    "total": [],
    "category": ["flower_gubn"],
    "item": ["flower_gubn", "item_name"],
    "month": ["month"],
    "month_category": ["month", "flower_gubn"],
    "month_item": ["month", "flower_gubn", "item_name"],
}


def _read_sales_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, data_dir).withColumn("month", month_start("sale_date"))


def item_daily_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each flower's daily volume and price with its previous and trailing prices.

    Trailing prices are volume-weighted averages over 7 or 28 calendar days. The output table
    is ``item_daily_prices``.
    """
    item_day_keys = ["item_name", "sale_date"]
    bitmap_buckets_df = (
        read_sales(spark, data_dir)
        .groupBy(*item_day_keys, market_bitmap_bucket())
        .agg(*sum_amount_and_quantity(), market_bitmap_agg())
    )
    daily_df = bitmap_buckets_df.groupBy(*item_day_keys).agg(
        *sum_amount_and_quantity(), count_distinct_markets()
    )
    item_window = Window.partitionBy("item_name").orderBy("day_number")

    def trailing_price(window_days: int) -> Column:
        trailing_window = item_window.rangeBetween(1 - window_days, 0)
        return F.sum("tot_amt").over(trailing_window) / F.sum("tot_qty").over(
            trailing_window
        )

    prices_df = daily_df.withColumn("day_number", F.unix_date("sale_date")).select(
        "item_name",
        "sale_date",
        "tot_qty",
        "market_count",
        unit_price().alias("price"),
        F.lag(unit_price()).over(item_window).alias("previous_price"),
        trailing_price(7).alias("price_7d"),
        trailing_price(28).alias("price_28d"),
    )
    return Warehouse(spark, out_dir).publish("item_daily_prices", prices_df)


def auction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute revenue, volume, market count and price at six grains of month, category and item.

    ``grain`` distinguishes a subtotal from a null category. Sales are pre-aggregated to the finest grain
    to avoid exploding every raw row six times.
    """
    dimensions = ROLLUP_GRAINS["month_item"]
    metric_sums = sum_columns("row_count", "tot_amt", "tot_qty")

    def build_grouping_key(grain: str) -> Column:
        key_columns = [
            (F.col(name) if name in ROLLUP_GRAINS[grain] else F.lit(None)).alias(name)
            for name in dimensions
        ]
        return F.struct(F.lit(grain).alias("grain"), *key_columns)

    rollup_df = (
        _read_sales_with_month(spark, data_dir)
        .groupBy(*dimensions, market_bitmap_bucket())
        .agg(row_count(), *sum_amount_and_quantity(), market_bitmap_agg())
        .withColumn(
            "group", F.explode(F.array(*map(build_grouping_key, ROLLUP_GRAINS)))
        )
        .groupBy(*(f"group.{name}" for name in ("grain", *dimensions)), "market_block")
        .agg(*metric_sums, F.bit_or("market_bits").alias("market_bits"))
        .groupBy("grain", *dimensions)
        .agg(*metric_sums, count_distinct_markets())
    )
    return rollup_df.select(
        "grain",
        month_label("month").alias("sale_month"),
        "flower_gubn",
        "item_name",
        "row_count",
        "tot_amt",
        "tot_qty",
        "market_count",
        unit_price().alias("price"),
    )


def item_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year price ratios for each market and flower.

    A ratio is null if the comparison month had no sales; there is no fallback to another month.
    """
    monthly_df = (
        _read_sales_with_month(spark, data_dir)
        .groupBy("market_id", "item_name", "month")
        .agg(*sum_amount_and_quantity())
    )
    market_item_window = Window.partitionBy("market_id", "item_name").orderBy(
        "month_number"
    )

    def lagged_ratio(column: str, lag_months: int) -> Column:
        return F.col(column) / F.first(column).over(
            market_item_window.rangeBetween(-lag_months, -lag_months)
        )

    return monthly_df.withColumns(
        {"price": unit_price(), "month_number": month_index("month")}
    ).select(
        "market_id",
        "item_name",
        month_label("month").alias("sale_month"),
        "tot_qty",
        "price",
        lagged_ratio("price", 1).alias("month_ratio"),
        lagged_ratio("price", 12).alias("year_ratio"),
        lagged_ratio("tot_qty", 12).alias("qty_year_ratio"),
    )


def top_varieties(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Rank the best-selling varieties of each month and category, with their share of its revenue.

    The category subtotal is ranked with its varieties, at rank 0. A single scan therefore produces both,
    and the window that computes each share only processes the top N rows and the subtotal.
    """
    category_keys = ["month", "flower_gubn"]
    variety_keys = [*category_keys, "item_name", "variety_name"]
    sales_df = _read_sales_with_month(spark, data_dir).dropna(
        subset=["flower_gubn", "variety_name"]
    )
    revenue_df = sales_df.groupingSets(
        [variety_keys, category_keys], *variety_keys
    ).agg(*sum_amount_and_quantity())
    ordering = [F.desc("tot_amt"), F.asc_nulls_first("item_name"), "variety_name"]
    ranked_df = top_n_per_key(revenue_df, category_keys, ordering, places + 1).select(
        month_label("month").alias("sale_month"),
        "flower_gubn",
        (F.col("place") - 1).alias("place"),
        "item_name",
        "variety_name",
        "tot_amt",
        unit_price().alias("price"),
        (
            F.col("tot_amt") / F.max("tot_amt").over(Window.partitionBy(*category_keys))
        ).alias("share"),
    )
    return ranked_df.filter(F.col("place") > 0)

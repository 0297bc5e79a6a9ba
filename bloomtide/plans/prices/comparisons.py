"""Like-for-like price comparisons across months, grades and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.periods import month_label, month_start, week_start
from bloomtide.functions.sales import (
    weighted_avg_price,
    row_count,
    sum_columns,
    sum_amount_and_quantity,
    unit_price,
)
from bloomtide.operators.order_statistics import (
    lower_middle,
    order_statistics,
    upper_middle,
)
from bloomtide.session import materialize
from bloomtide.sources.tables import read_sales


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly chained Laspeyres price index for each category, starting at 100.

    A month's ``link`` values the previous month's basket at current prices, using only products sold in
    both months, so a shift towards more expensive products is not mistaken for a price increase.
    """
    product_keys = ["flower_gubn", "item_name", "variety_name", "grade_name"]
    sales = read_sales(spark, data_dir).filter(F.col("flower_gubn").isNotNull())
    product_months = sales.groupBy(
        *product_keys, month_start("sale_date").alias("month")
    ).agg(*sum_amount_and_quantity())
    previous_totals = F.lag(F.struct("month", "tot_amt", "tot_qty")).over(
        Window.partitionBy(*product_keys).orderBy("month")
    )
    baskets = (
        product_months.withColumn("last", previous_totals)
        .groupBy("flower_gubn", "month", F.col("last.month").alias("since"))
        .agg(
            row_count("products"),
            (F.sum(unit_price() * F.col("last.tot_qty")) / F.sum("last.tot_amt")).alias(
                "link"
            ),
        )
    )
    # Only the basket with the latest base month can match the category's previous month.
    latest_baskets = baskets.groupBy("flower_gubn", "month").agg(
        F.max(F.struct("since", "products", "link")).alias("basket")
    )
    category_window = Window.partitionBy("flower_gubn").orderBy("month")
    is_linked = F.col("basket.since") == F.lag("month").over(category_window)
    links = latest_baskets.withColumns(
        {
            "matched_products": F.when(is_linked, F.col("basket.products")).otherwise(
                0
            ),
            "link": F.when(is_linked, F.col("basket.link")).otherwise(1.0),
        }
    )
    return links.select(
        "flower_gubn",
        month_label("month").alias("sale_month"),
        "matched_products",
        "link",
        (100 * F.product("link").over(category_window)).alias("price_index"),
    )


def grade_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium per item and grade, relative to all grades of the same variety and month.

    A ``premium`` of 1 means no premium. Variety-months with only one grade allow no comparison and are
    excluded.
    """
    cell_keys = ["item_name", "variety_name", "month"]
    sales = read_sales(spark, data_dir).withColumn("month", month_start("sale_date"))
    graded_sales = sales.dropna(subset=["variety_name", "grade_name"])
    grade_totals = graded_sales.groupBy(*cell_keys, "grade_name").agg(
        *sum_amount_and_quantity()
    )
    cell_window = Window.partitionBy(*cell_keys)
    comparable_grades = grade_totals.withColumns(
        {
            "cell_price": F.sum("tot_amt").over(cell_window)
            / F.sum("tot_qty").over(cell_window),
            "cell_grades": F.count("grade_name").over(cell_window),
        }
    ).filter(F.col("cell_grades") >= 2)
    return comparable_grades.groupBy("item_name", "grade_name").agg(
        row_count("cells"),
        *sum_columns("tot_qty"),
        (F.sum("tot_amt") / F.sum(F.col("tot_qty") * F.col("cell_price"))).alias(
            "premium"
        ),
    )


def market_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's weekly min, median and max market price, with the lowest- and highest-priced markets.

    Markets are weighted equally, and each week needs at least two. The number of markets is unbounded,
    so the exact median is computed without collecting a week's prices in a single task.
    """
    group_keys = ["item_name", "week_start"]
    sales = read_sales(spark, data_dir).withColumn(
        "week_start", week_start("sale_date")
    )
    prices = materialize(
        sales.groupBy(*group_keys, "market_id").agg(weighted_avg_price().alias("price"))
    )
    median_bounds = order_statistics(
        prices, group_keys, "price", {"lower": lower_middle, "upper": upper_middle}
    )
    extremes = prices.groupBy(*group_keys).agg(
        row_count("market_count"),
        F.min(F.struct("price", "market_id")).alias("low"),
        F.min(F.struct(-F.col("price"), "market_id", "price")).alias("high"),
    )
    spreads = extremes.filter(F.col("market_count") >= 2).join(
        median_bounds, group_keys
    )
    return spreads.select(
        *group_keys,
        "market_count",
        F.col("low.price").alias("low_price"),
        ((F.col("lower") + F.col("upper")) / 2).alias("median_price"),
        F.col("high.price").alias("high_price"),
        F.col("low.market_id").alias("low_market_id"),
        F.col("high.market_id").alias("high_market_id"),
    )

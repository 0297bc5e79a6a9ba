"""Data quality checks for invalid, late-arriving and misspelled auction rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.periods import month_label, month_start
from bloomtide.functions.sales import row_count, unit_price
from bloomtide.functions.text import normalise_nfc, remove_whitespace
from bloomtide.operators.joins import join_lookup
from bloomtide.operators.order_statistics import lower_middle, order_statistics
from bloomtide.sources.tables import read_sales, read_table
from bloomtide.sources.warehouse import Warehouse

OK = "ok"


def validation_status() -> Column:
    """Return the first validation rule an auction row fails, or ``ok``. Null price bounds are allowed."""
    amount = F.col("tot_amt")
    quantity = F.col("tot_qty")

    def total_at_price(price_col: str) -> Column:
        return F.col(price_col).cast("decimal(19, 0)") * quantity.cast("decimal(19, 0)")

    return (
        F.when(F.col("sale_date").isNull(), "no_date")
        .when(F.coalesce(F.trim("item_name"), F.lit("")) == "", "no_item")
        .when(amount.isNull() | quantity.isNull(), "no_total")
        .when((amount <= 0) | (quantity <= 0), "not_positive")
        .when(F.col("min_amt") > F.col("max_amt"), "swapped_bounds")
        .when(
            (amount < total_at_price("min_amt")) | (amount > total_at_price("max_amt")),
            "out_of_bounds",
        )
        .otherwise(OK)
    )


def auction_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the stored auction rows into the tables ``auction_clean`` and ``auction_quarantine``.

    Returns the row count per market and validation status, and the number of rows that landed after their
    sale date. Both are computed from the written tables.
    """
    warehouse = Warehouse(spark, out_dir)
    validated = read_table(spark, data_dir, "auction_results").withColumn(
        "verdict", validation_status()
    )
    clean = warehouse.publish(
        "auction_clean", validated.filter(F.col("verdict") == OK).drop("verdict")
    )
    quarantine = warehouse.publish(
        "auction_quarantine", validated.filter(F.col("verdict") != OK)
    )
    is_late = F.col("landed_at").cast("date") > F.col("sale_date")
    written = quarantine.unionByName(clean.withColumn("verdict", F.lit(OK)))
    return written.groupBy("market_id", "verdict").agg(
        row_count(), F.count_if(is_late).alias("late_rows")
    )


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 4.0, min_sales: int = 10
) -> DataFrame:
    """Flag sales priced more than ``factor`` times above or below the flower's monthly median.

    Uses the exact median because the mistyped amounts this check looks for would skew a mean.
    Months with fewer than ``min_sales`` sales of the flower are skipped.
    """
    group_keys = ["item_name", "month"]
    sales = read_sales(spark, data_dir).withColumns(
        {"month": month_start("sale_date"), "unit_price": unit_price()}
    )
    positions = {
        "median_price": lambda count: F.when(count >= min_sales, lower_middle(count))
    }
    price = F.col("unit_price")
    median = F.col("median_price")
    with_median = join_lookup(
        sales, order_statistics(sales, group_keys, "unit_price", positions), group_keys
    )
    return with_median.filter(
        (price > median * factor) | (price < median / factor)
    ).select(
        "market_id",
        "sale_date",
        "item_name",
        "variety_name",
        "grade_name",
        "tot_amt",
        "tot_qty",
        price,
        median,
    )


def auction_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each sale month's rows by arrival lag in days.

    This shows how long a published day keeps changing, and therefore the lookback window a refetch needs.
    """
    auctions = read_table(spark, data_dir, "auction_results").filter(
        F.col("sale_date").isNotNull()
    )
    days_late = F.greatest(
        F.datediff(F.col("landed_at").cast("date"), "sale_date"), F.lit(0)
    )
    by_lag = auctions.groupBy(
        month_start("sale_date").alias("month"), days_late.alias("days_late")
    )
    month_window = Window.partitionBy("month")
    landed_share = F.sum("row_count").over(month_window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(month_window)
    return by_lag.agg(row_count()).select(
        month_label("month").alias("sale_month"),
        "days_late",
        "row_count",
        landed_share.alias("landed_share"),
    )


def item_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item names that differ from a more common one only in whitespace or Unicode normalisation.

    The price tables match names exactly, so each variant splits a flower's time series. ``usual_name``
    is the most frequent spelling.
    """
    auctions = read_table(spark, data_dir, "auction_results").filter(
        F.col("item_name").isNotNull()
    )
    name_counts = auctions.groupBy("item_name").agg(row_count())
    frequency_window = Window.partitionBy("plain_name").orderBy(
        F.desc("row_count"), "item_name"
    )
    name_mapping = name_counts.withColumn(
        "plain_name", remove_whitespace(normalise_nfc(F.col("item_name")))
    ).select(
        "item_name",
        F.first("item_name").over(frequency_window).alias("usual_name"),
        "row_count",
    )
    return name_mapping.filter(F.col("item_name") != F.col("usual_name"))

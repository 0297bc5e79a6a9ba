"""Approximate summaries of the sales table: quantiles, frequent varieties and a weighted sample."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.periods import month_label, month_start
from bloomtide.functions.sales import row_count, unit_price
from bloomtide.operators.rows import top_n_per_key
from bloomtide.sources.tables import read_sales

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of each item's unit prices per month and over ``all`` months.

    The quantile sketches merge map-side, and the relative rank error is at most 1/``accuracy``.
    """
    sales = read_sales(spark, data_dir).withColumn("month", month_start("sale_date"))
    groups = sales.groupingSets(
        [["item_name", "month"], ["item_name"]], "item_name", "month"
    )
    estimates = F.percentile_approx(unit_price(), list(QUANTILES.values()), accuracy)
    return groups.agg(row_count(), estimates.alias("estimates")).select(
        "item_name",
        F.coalesce(month_label("month"), F.lit("all")).alias("sale_month"),
        "row_count",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def approx_frequent_varieties(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the varieties that make up at least ``min_share`` of a year's sales, with estimated counts.

    Each task keeps one fixed-size frequent-items sketch per year, regardless of variety cardinality.
    Its error is under 10% of ``min_share`` and the threshold is lowered by that margin, so there are no
    false negatives and no variety below 80% of ``min_share`` is reported.
    """
    threshold = 0.9 * min_share
    max_items_tracked = math.ceil(40 / min_share)
    # The sketch counts strings, so length-prefix the composite key to recover both names afterwards.
    variety_key = F.concat(
        F.length("item_name"), F.lit(":"), "item_name", "variety_name"
    )
    top_k = F.call_function(
        "approx_top_k",
        variety_key,
        F.lit(math.ceil(1 / threshold)),
        F.lit(max_items_tracked),
    )
    sales = read_sales(spark, data_dir).filter(F.col("variety_name").isNotNull())
    sales_by_year = sales.groupBy(F.year("sale_date").alias("sale_year"))
    variety_counts = sales_by_year.agg(
        row_count("year_rows"), top_k.alias("leaders")
    ).select("*", F.inline("leaders"))
    key_parts = F.split("item", ":", 2)
    item_length = key_parts[0].cast("int")
    names = key_parts[1]
    return variety_counts.filter(
        F.col("count") >= threshold * F.col("year_rows")
    ).select(
        "sale_year",
        F.left(names, item_length).alias("item_name"),
        F.substr(names, item_length + 1).alias("variety_name"),
        F.col("count").alias("estimated_rows"),
        "year_rows",
    )


def auction_stratified_sample(
    spark: SparkSession, data_dir: str, *, per_item: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_item`` sales of each item, weighted by inverse inclusion probability.

    The sampling key is a hash that includes the seed, source file name and row index. Duplicate rows are
    therefore sampled independently, and the sample is deterministic across task retries and clusters.
    """
    columns = ["item_name", "market_id", "sale_date", "tot_amt", "tot_qty"]
    sales = read_sales(spark, data_dir)
    sampling_key = F.xxhash64(
        F.lit(seed), "_metadata.file_name", "_metadata.row_index", *columns
    )
    sampled = top_n_per_key(
        sales.select(*columns, sampling_key.alias("lot")),
        ["item_name"],
        ["lot"],
        per_item,
    )
    stratum_sizes = sales.groupBy("item_name").agg(row_count("item_rows"))
    weight = F.col("item_rows") / F.least("item_rows", F.lit(per_item))
    return sampled.join(stratum_sizes, "item_name").select(
        *columns, "item_rows", weight.alias("weight")
    )

"""Price time series models: a mix-adjusted index, smoothing, co-movement and seasonal clustering."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.periods import month_index, week_start
from bloomtide.functions.sales import weighted_avg_price, row_count, unit_price
from bloomtide.operators.components import connected_components
from bloomtide.operators.correlation import find_correlated_pairs
from bloomtide.operators.fixed_effects import fit_period_effects
from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.operators.rows import create_literal_df, union_all
from bloomtide.operators.smoothing import holt_smoothing
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.tables import read_sales

QUARTERS = ["q1", "q2", "q3", "q4"]

# The k-means cost decreases on every iteration, so the convergence tolerance is a sufficient stopping rule.
_UNBOUNDED_ITERATIONS = 2**31 - 1


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a weekly price index adjusted for changes in the mix of markets, varieties and grades.

    Log unit prices are decomposed into product and week fixed effects (the time-product dummy method).
    The first week is 100; a week not connected to it by a chain of shared products has no index.
    """
    sales = read_sales(spark, data_dir).withColumns(
        {"period": F.unix_date(week_start("sale_date")), "value": F.log(unit_price())}
    )
    counts_by_week = dict(sorted(sales.groupBy("period").count().collect()))
    effects = fit_period_effects(
        sales,
        ["market_id", "item_name", "variety_name", "grade_name"],
        list(counts_by_week),
    )
    rows = zip(counts_by_week, counts_by_week.values(), effects, strict=True)
    return create_literal_df(
        spark, rows, "period int, row_count bigint, effect double"
    ).select(
        F.date_from_unix_date("period").alias("week_start"),
        "row_count",
        (100 * F.exp("effect")).alias("price_index"),
    )


def smoothed_market_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    level_gain: float = 0.3,
    trend_gain: float = 0.1,
) -> DataFrame:
    """Smooth daily prices per market and item, and forecast the next trading day's price.

    Each trading day is one step of Holt's method, so later days never change earlier rows.
    """
    series_keys = ["market_id", "item_name"]
    daily_prices = (
        read_sales(spark, data_dir)
        .groupBy(*series_keys, "sale_date")
        .agg(weighted_avg_price().alias("price"))
    )
    return holt_smoothing(
        daily_prices, series_keys, "sale_date", "price", level_gain, trend_gain
    ).select(
        *series_keys,
        "sale_date",
        "price",
        F.col("level").alias("smoothed_price"),
        (F.col("level") + F.col("trend")).alias("next_price"),
    )


def comoving_item_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_correlation: float = 0.8,
    min_months: int = 12,
) -> DataFrame:
    """Group items into the connected components of their monthly price correlation graph.

    Two items share an edge if their correlation reaches ``min_correlation`` over at least ``min_months``
    overlapping months. Each group is named after its first item, and an isolated item forms its own group.
    """
    item_months = read_sales(spark, data_dir).groupBy(
        "item_name", month_index("sale_date").alias("period")
    )
    history = F.collect_list(F.struct("period", "value")).alias("history")
    has_min_history = F.size("history") >= min_months
    items = checkpoint_and_measure(
        item_months.agg(weighted_avg_price().alias("value"))
        .groupBy("item_name")
        .agg(history),
        linkable=F.count_if(has_min_history),
    )
    series = items.rows.filter(has_min_history).select(
        F.col("item_name").alias("name"), F.inline("history")
    )
    edges = checkpoint_reliably(
        find_correlated_pairs(
            series, items.figures["linkable"], min_correlation, min_months
        )
    )

    node_attributes = union_all(
        [
            items.rows.select("item_name"),
            edges.select(
                F.explode(F.array("source", "target")).alias("item_name"),
                F.lit(1).alias("link"),
            ),
            connected_components(edges).withColumnRenamed("node", "item_name"),
        ]
    )
    members = node_attributes.groupBy("item_name").agg(
        F.coalesce(F.min("root"), "item_name").alias("group_name"),
        F.count("link").alias("links"),
    )
    group_sizes = members.groupBy("group_name").agg(row_count("group_size"))
    return join_lookup(members, group_sizes, ["group_name"]).select(
        "item_name", "group_name", "group_size", "links"
    )


def variety_season_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster varieties by their seasonal price profile.

    Each variety's four quarterly prices are normalized by their geometric mean to remove the overall
    price level. The log ratios are then clustered with k-means.
    """
    quarterly_prices = [
        weighted_avg_price(F.quarter("sale_date") == n).alias(name)
        for n, name in enumerate(QUARTERS, 1)
    ]
    varieties = (
        read_sales(spark, data_dir)
        .groupBy("item_name", "variety_name")
        .agg(*quarterly_prices)
        .dropna()
    )
    geometric_mean = F.pow(math.prod(map(F.col, QUARTERS)), 1 / len(QUARTERS))
    normalized = checkpoint_and_measure(
        varieties.withColumns({name: F.col(name) / geometric_mean for name in QUARTERS})
    )
    if normalized.count == 0:
        return normalized.rows.withColumn("cluster_id", F.lit(0))
    profiles = normalized.rows.withColumn(
        "features", array_to_vector(F.array(*map(F.log, QUARTERS)))
    )
    k_means = KMeans(
        k=clusters,
        seed=seed,
        initSteps=5,
        tol=1e-4,
        maxIter=_UNBOUNDED_ITERATIONS,
        predictionCol="cluster_id",
    )
    return k_means.fit(profiles).transform(profiles).drop("features")

"""Regression model for the unit price of a lot.

A lot's log price is modelled as its item's mean log price, plus a weighted sum of variety, grade, market
and month effects, plus weather, event and trend terms. Markets and varieties have unbounded cardinality,
so their effects are stored as table rows rather than in a vector on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.sales import (
    weighted_avg_price,
    row_count,
    sum_amount_and_quantity,
    unit_price,
)
from bloomtide.operators import least_squares
from bloomtide.operators.joins import (
    HotKeys,
    MeasuredFrame,
    join_lookup,
    checkpoint_and_measure,
)
from bloomtide.plans.models.features import (
    daily_run_ups,
    run_up_terms,
    fourier_terms,
    trend_term,
    with_run_ups,
)
from bloomtide.sources.tables import read_occasions, read_sales, with_local_temperature
from bloomtide.sources.warehouse import Table, Warehouse

LOT_KEYS = ["sale_date", "market_id", "item_name", "variety_name", "grade_name"]
DEVIATION_FACTORS = ("variety", "grade", "market", "month")
FACTORS = ("item", *DEVIATION_FACTORS)

# Smoothing pseudo-count: each effect is shrunk as if it had this many extra sales with zero deviation.
PRIOR_SALES = 3.0


def _with_factor_levels(lots: DataFrame) -> DataFrame:
    """Add a hashed join key for each factor's effect. Null is treated as a regular level."""
    factor_columns = {
        "item": ["item_name"],
        "variety": ["item_name", "variety_name"],
        "grade": ["grade_name"],
        "market": ["market_id"],
        "month": ["item_name", F.month("sale_date")],
    }
    return lots.withColumns(
        {
            name: F.xxhash64(F.lit(name), *columns)
            for name, columns in factor_columns.items()
        }
    )


def _find_hot_levels(lots: DataFrame) -> HotKeys:
    return HotKeys(lots, *([factor] for factor in FACTORS))


def _join_effects(
    lots: DataFrame,
    effects: MeasuredFrame,
    hot_keys: HotKeys,
    factors: Sequence[str] = FACTORS,
) -> DataFrame:
    """Join each factor's ``total`` and ``sales`` onto the lots.

    A small model is broadcast once for all factors. For a large model, each factor's lookup is sized separately.
    """
    for factor in factors:
        stat_columns = [
            F.col(name).alias(f"{factor}_{name}") for name in ("total", "sales")
        ]
        columns = [F.col("level").alias(factor), *stat_columns]
        if effects.fits_memory():
            lookup = replace(effects, rows=effects.rows.select(columns))
        else:
            lookup = checkpoint_and_measure(
                effects.rows.filter(F.col("factor") == factor).select(columns)
            )
        lots = join_lookup(lots, lookup, [factor], "left", hot_keys)
    return lots.fillna(
        0, [f"{factor}_{stat}" for factor in factors for stat in ("total", "sales")]
    )


def _sum_by_level(lots: DataFrame, factors: Sequence[str], value: Column) -> DataFrame:
    levels = lots.withColumn("value", value).unpivot(
        "value", list(factors), "factor", "level"
    )
    return levels.groupBy("factor", "level").agg(
        F.sum("value").alias("total"), row_count("sales")
    )


def _item_level(overall_mean: float) -> Column:
    return F.coalesce(F.try_divide("item_total", "item_sales"), F.lit(overall_mean))


def _build_features(row_deviation: Column | None = None) -> list[Column]:
    """Build the feature columns. Training uses leave-one-out target encoding to avoid overfitting rare levels."""
    excluded_total, excluded_sales = (
        (0.0, 0) if row_deviation is None else (row_deviation, 1)
    )
    effects = [
        (F.col(f"{factor}_total") - excluded_total)
        / (F.col(f"{factor}_sales") - excluded_sales + PRIOR_SALES)
        for factor in DEVIATION_FACTORS
    ]
    weather_terms = [
        F.zeroifnull("temperature") / 10,
        F.col("temperature").isNull().cast("double"),
    ]
    return [
        *effects,
        *weather_terms,
        *run_up_terms(),
        *fourier_terms("sale_date"),
        trend_term("sale_date"),
    ]


def _with_weather_and_events(
    lots: DataFrame, data_dir: str, single_sales: bool = False
) -> DataFrame:
    """Add the temperature at each lot's market and the run-up features for upcoming events."""
    run_ups = daily_run_ups(read_occasions(lots.sparkSession, data_dir))
    return with_run_ups(
        with_local_temperature(lots, data_dir, "left", single_sales),
        run_ups,
        "sale_date",
    )


def train_lot_model(sales: DataFrame, data_dir: str, model_table: Table) -> None:
    """Fit the model in three aggregations, saving effects as table rows and weights as table metadata."""
    log_price = F.log(unit_price()).alias("log_price")
    lots = _with_factor_levels(sales).select(
        "market_id", "sale_date", *FACTORS, log_price
    )
    item_stats = checkpoint_and_measure(
        _sum_by_level(lots, ["item"], F.col("log_price")),
        mean=F.try_divide(F.sum("total"), F.sum("sales")),
    )
    overall_mean = item_stats.figures["mean"] or 0.0
    deviation = F.col("log_price") - _item_level(overall_mean)
    hot_keys = _find_hot_levels(lots)
    deviation_stats = _sum_by_level(
        _join_effects(lots, item_stats, hot_keys, ["item"]),
        DEVIATION_FACTORS,
        deviation,
    )
    effects = checkpoint_and_measure(item_stats.rows.unionByName(deviation_stats))

    features = _build_features(deviation)
    examples = _join_effects(
        _with_weather_and_events(lots, data_dir, single_sales=True), effects, hot_keys
    )
    weights = examples.agg(least_squares.fit(features, deviation, ridge=1.0)).first()[0]
    metadata = {
        "overall_mean": overall_mean,
        "weights": weights or [0.0] * (len(features) + 1),
    }
    model_table.replace(effects.rows, metadata)


def score_lots(lots: DataFrame, data_dir: str, model_table: Table) -> DataFrame:
    """Add ``predicted_price`` using the saved model. Unseen factor levels have zero effect."""
    metadata = model_table.marks
    keyed_lots = _with_factor_levels(lots)
    enriched_lots = _join_effects(
        _with_weather_and_events(keyed_lots, data_dir),
        checkpoint_and_measure(model_table.read()),
        _find_hot_levels(keyed_lots),
    )
    log_price = _item_level(metadata["overall_mean"]) + least_squares.predict(
        metadata["weights"], _build_features()
    )
    return enriched_lots.select(
        *lots.columns, F.exp(log_price).alias("predicted_price")
    )


def lot_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2023, 10, 1),
) -> DataFrame:
    """Train the unit price model on sales before ``cutoff``, save it, and score the holdout lots.

    The model is saved to the ``models/lot_price`` table. Each holdout lot is returned with its predicted
    price, its actual price and a baseline (the item's average training price).
    """
    sales = read_sales(spark, data_dir)
    training = sales.filter(F.col("sale_date") < cutoff)
    model_table = Warehouse(spark, out_dir).table("models/lot_price")
    train_lot_model(training, data_dir, model_table)

    baselines = checkpoint_and_measure(
        training.groupBy("item_name").agg(*sum_amount_and_quantity()),
        overall=weighted_avg_price(),
    )
    baseline = F.coalesce(unit_price(), F.lit(baselines.figures["overall"]))
    holdout = (
        sales.filter(F.col("sale_date") >= cutoff)
        .groupBy(*LOT_KEYS)
        .agg(weighted_avg_price().alias("actual_price"))
    )
    lots = join_lookup(holdout, baselines, ["item_name"], "left")
    return score_lots(
        lots.select(*LOT_KEYS, "actual_price", baseline.alias("baseline_price")),
        data_dir,
        model_table,
    )

"""Regressions that estimate the effects of temperature, graduations and gift days on prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.events import is_graduation_day
from bloomtide.functions.periods import week_start
from bloomtide.functions.sales import row_count, sum_columns, unit_price
from bloomtide.operators import least_squares
from bloomtide.operators.huber import fit_huber_lines
from bloomtide.operators.joins import (
    join_lookup,
    broadcast_join_by_day,
    checkpoint_and_measure,
)
from bloomtide.operators.rows import explode_literals, union_all
from bloomtide.plans.events.graduations import count_entries
from bloomtide.plans.models.features import (
    daily_run_ups,
    explode_run_up_days,
    run_up_terms,
    fourier_terms,
    trend_term,
    with_run_ups,
)
from bloomtide.plans.prices.weather_effects import aggregate_item_market_days
from bloomtide.sources.tables import (
    read_occasions,
    read_sales,
    read_table,
    with_local_temperature,
)

EVENT_KINDS = ("gift_day", "graduation")
Z_95 = 1.96


def robust_temperature_slope(
    spark: SparkSession, data_dir: str, *, delta: float = 0.5, min_sales: int = 30
) -> DataFrame:
    """Estimate each item's change in log price per degree of local temperature using robust regression.

    The Huber loss caps the influence of residuals larger than ``delta``, so outliers such as mistyped
    amounts and event spikes cannot dominate the fit.
    """
    sales = read_sales(spark, data_dir)
    log_prices = sales.select(
        "item_name", "market_id", "sale_date", F.log(unit_price()).alias("y")
    )
    points = with_local_temperature(
        log_prices, data_dir, single_sales=True
    ).withColumnRenamed("temperature", "x")
    return fit_huber_lines(points, ["item_name"], delta, min_sales)


def _read_daily_graduations(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_entries(read_table(spark, data_dir, "school_calendar"))
    return counts.filter(F.col("date").isNotNull()).select("date", "event_count")


def _build_week_ahead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count graduations and flag other events in the seven days starting on each ``sale_date``."""
    events = read_table(spark, data_dir, "event_list").filter(~is_graduation_day())
    other_events = events.select(
        F.col("event_date").alias("date"), F.lit(1).alias("other_event")
    )
    return (
        union_all([_read_daily_graduations(spark, data_dir), other_events])
        .withColumn("days_ahead", explode_literals(range(7)))
        .groupBy(F.date_sub("date", "days_ahead").alias("sale_date"))
        .agg(
            F.sum("event_count").alias("graduations"),
            F.max("other_event").alias("other_event"),
        )
    )


def item_price_drivers(
    spark: SparkSession, data_dir: str, *, min_observations: int = 50
) -> DataFrame:
    """Regress each item's log price jointly on local temperature, upcoming graduations and other events.

    An observation is the item's price in one market on one day. The coefficients are null when the
    features are collinear, for example if the item was never sold before a graduation.
    """
    daily_totals = with_local_temperature(
        aggregate_item_market_days(read_sales(spark, data_dir)), data_dir
    )
    observations = broadcast_join_by_day(
        daily_totals, _build_week_ahead_events(spark, data_dir), "sale_date", "left"
    )
    features = {
        "temp_coef": F.col("temperature"),
        "graduation_coef": F.log1p(F.zeroifnull("graduations")),
        "event_coef": F.zeroifnull("other_event"),
    }
    fit = least_squares.fit(list(features.values()), F.log(unit_price()))
    models = observations.groupBy("item_name").agg(
        row_count("observations"), fit.alias("fit")
    )
    coefficients = [
        F.col("fit")[i].alias(name) for i, name in enumerate(["intercept", *features])
    ]
    eligible_models = models.filter(F.col("observations") >= min_observations)
    return eligible_models.select("item_name", "observations", *coefficients)


def _compute_event_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily run-ups, deriving the graduation run-up from the school calendar and scaling it by its peak."""
    graduations_by_date = explode_run_up_days(
        _read_daily_graduations(spark, data_dir), "date"
    ).groupBy("sale_date")
    demand = checkpoint_and_measure(
        graduations_by_date.agg(
            F.sum(F.col("event_count") * F.col("pull")).alias("demand")
        ),
        peak=F.max("demand"),
    )
    run_up = (F.col("demand") / demand.figures["peak"]).alias("graduation_run_up")
    gift_days = daily_run_ups(read_occasions(spark, data_dir)).drop("graduation_run_up")
    return gift_days.join(demand.rows.select("sale_date", run_up), "sale_date", "full")


def _compute_relative_market_prices(sales: DataFrame) -> DataFrame:
    """Demean log prices by item and grade, then average them per category, market and day."""
    cleaned_sales = sales.filter(F.col("flower_gubn").isNotNull()).fillna(
        {"grade_name": ""}
    )
    product_keys = ["item_name", "grade_name"]
    market_day_keys = ["flower_gubn", "market_id", "sale_date"]
    log_prices = cleaned_sales.select(
        *product_keys, *market_day_keys, F.log(unit_price()).alias("log_price")
    )
    product_means = log_prices.groupBy(*product_keys).agg(
        F.avg("log_price").alias("usual")
    )
    relative_price = F.avg(F.col("log_price") - F.col("usual")).alias("relative_price")
    return (
        join_lookup(log_prices, product_means, product_keys)
        .groupBy(*market_day_keys)
        .agg(relative_price, row_count("sales"))
    )


def _jackknife(weekly_moments: DataFrame, feature_count: int) -> DataFrame:
    """Add each category's full-sample (``fit``) and leave-one-week-out (``refit``) coefficients."""
    category_window = Window.partitionBy("flower_gubn")
    indices = range(least_squares.moment_count(feature_count))
    total_moments = F.array(
        *(F.sum(F.get("moments", i)).over(category_window) for i in indices)
    )
    leave_one_out_moments = F.zip_with(
        "total", "moments", lambda total, weekly: total - weekly
    )
    # A tiny ridge penalty lets the other terms be fitted when one event type never occurs.
    return weekly_moments.withColumn("total", total_moments).withColumns(
        {
            "fit": least_squares.solve_coefficients(
                F.col("total"), feature_count, ridge=1e-6
            ),
            "refit": least_squares.solve_coefficients(
                leave_one_out_moments, feature_count, ridge=1e-6
            ),
        }
    )


def event_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the peak percentage effect of gift days and graduations on prices in each category.

    Like-for-like market prices are regressed on the two run-ups, controlling for local temperature,
    seasonality and trend. The estimate is causal only if no confounder affects prices specifically in
    the week before these events. Events affect all markets at once, so the sampling unit is the week
    rather than the sale: the 95% confidence interval comes from a leave-one-week-out jackknife.
    """
    prices = with_local_temperature(
        _compute_relative_market_prices(read_sales(spark, data_dir)), data_dir
    )
    features = [
        *run_up_terms(),
        F.col("temperature"),
        *fourier_terms("sale_date", 2),
        trend_term("sale_date"),
    ]
    weekly_moments = (
        with_run_ups(prices, _compute_event_exposure(spark, data_dir), "sale_date")
        .groupBy("flower_gubn", week_start("sale_date"))
        .agg(
            least_squares.moments(
                features, F.col("relative_price"), F.col("sales")
            ).alias("moments"),
            F.array(*(F.max(run_up) > 0 for run_up in run_up_terms())).alias(
                "exposures"
            ),
            *sum_columns("sales"),
        )
    )
    fits_by_kind = _jackknife(weekly_moments, len(features)).select(
        "*", F.posexplode("exposures").alias("kind", "exposed")
    )
    coef, jackknife_coef = (F.col(name)[F.col("kind") + 1] for name in ("fit", "refit"))
    estimates = fits_by_kind.groupBy("flower_gubn", "kind").agg(
        F.when(F.some("exposed"), F.max(coef)).alias("log_effect"),
        F.when(
            F.count_if("exposed") > 1,
            F.sqrt((F.count(jackknife_coef) - 1) * F.var_pop(jackknife_coef)),
        ).alias("log_error"),
        F.count_if("exposed").alias("event_weeks"),
        row_count("weeks"),
        *sum_columns("sales"),
    )

    def to_percent_change(log_change: Column) -> Column:
        return 100 * F.expm1(log_change)

    effect = F.col("log_effect")
    margin = Z_95 * F.col("log_error")
    return estimates.select(
        "flower_gubn",
        F.lit(list(EVENT_KINDS))[F.col("kind")].alias("event_kind"),
        to_percent_change(effect).alias("effect_pct"),
        to_percent_change(effect - margin).alias("low_pct"),
        to_percent_change(effect + margin).alias("high_pct"),
        "event_weeks",
        "weeks",
        "sales",
    )

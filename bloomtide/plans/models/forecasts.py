"""Price, volume and price spike forecasts, each evaluated on a time-based holdout set."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.periods import Period, week_start
from bloomtide.functions.sales import (
    weighted_avg_price,
    row_count,
    sum_columns,
    sum_amount_and_quantity,
    unit_price,
)
from bloomtide.operators import least_squares
from bloomtide.operators.joins import broadcast_join_by_day, checkpoint_and_measure
from bloomtide.operators.rows import explode_literals
from bloomtide.plans.models.features import (
    daily_run_ups,
    run_up_terms,
    fourier_terms,
    trend_term,
    weekly_run_ups,
    with_run_ups,
)
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.tables import (
    read_occasions,
    read_sales,
    read_table,
    filter_valid_temperatures,
)
from bloomtide.sources.warehouse import Warehouse

RECENT_WEEKS = 4

# Cap on a week's sample weight: more sales than this barely make its price more reliable.
_FULL_WEIGHT_SALES = 20


def _aggregate_item_weeks(sales: DataFrame) -> DataFrame:
    item_weeks = sales.groupBy("item_name", week_start("sale_date").alias("week_start"))
    return item_weeks.agg(*sum_amount_and_quantity(), row_count("sales"))


def _week_features() -> list[Column]:
    return [*fourier_terms("week_start"), trend_term("week_start"), *run_up_terms()]


def _fit_weekly_price_models(item_weeks: DataFrame) -> DataFrame:
    """Fit a ridge regression of weekly log price on seasonality, trend and events for each item."""
    weight = F.least("sales", F.lit(_FULL_WEIGHT_SALES))
    return item_weeks.groupBy("item_name").agg(
        row_count("weeks"),
        weighted_avg_price().alias("baseline_price"),
        least_squares.fit(
            _week_features(), F.log(unit_price()), weight, ridge=5.0
        ).alias("fit"),
    )


def _expected_log_price() -> Column:
    return least_squares.predict(F.col("fit"), _week_features())


def _require_monday(day: date) -> None:
    if day.weekday() != 0:
        raise ValueError(
            f"{day} is not a Monday, so its week would be both learned from and forecast"
        )


def _report_errors(
    warehouse: Warehouse, job_name: str, forecasts: DataFrame, **errors: Column
) -> DataFrame:
    evaluated = checkpoint_and_measure(forecasts, **errors)
    warehouse.note(job_name, rows=evaluated.count, **evaluated.figures)
    return evaluated.rows


def item_price_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_week: date = date(2023, 12, 4),
    weeks_ahead: int = 12,
    min_training_weeks: int = 52,
) -> DataFrame:
    """Forecast each item's weekly price from seasonality, trend and scheduled events.

    One ridge regression per item is trained on the weeks before ``first_week``. The mean absolute log
    errors of the forecast and the baseline (the item's average training price) are written to ``reports/``.
    """
    _require_monday(first_week)
    sales = read_sales(spark, data_dir)
    run_ups = weekly_run_ups(read_occasions(spark, data_dir))
    training = with_run_ups(
        _aggregate_item_weeks(sales.filter(F.col("sale_date") < first_week)),
        run_ups,
        "week_start",
    )
    models = _fit_weekly_price_models(training).filter(
        F.col("weeks") >= min_training_weeks
    )
    horizon = [first_week + timedelta(weeks=offset) for offset in range(weeks_ahead)]
    future = with_run_ups(
        models.withColumn("week_start", explode_literals(horizon)),
        run_ups,
        "week_start",
    )
    actuals = _aggregate_item_weeks(sales.filter(F.col("sale_date") >= first_week))
    forecasts = future.join(actuals, ["item_name", "week_start"], "left").select(
        "item_name",
        "week_start",
        unit_price().alias("actual_price"),
        "baseline_price",
        F.exp(_expected_log_price()).alias("forecast_price"),
    )
    errors = {
        f"{prefix}_error": F.avg(
            F.abs(F.log(F.col(f"{prefix}_price") / F.col("actual_price")))
        )
        for prefix in ("forecast", "baseline")
    }
    return _report_errors(
        Warehouse(spark, out_dir), "item_price_forecast", forecasts, **errors
    )


def _estimate_event_lift(training: DataFrame, run_ups: DataFrame) -> Column:
    """Estimate the multiplicative lift in daily volume from upcoming events, pooled across markets."""
    daily_totals = training.groupBy("sale_date").agg(
        *sum_columns("tot_qty"), row_count()
    )
    weekday_dummies = [F.weekday("sale_date") == weekday for weekday in range(1, 7)]
    fit = least_squares.fit(
        [*run_up_terms(), *weekday_dummies],
        F.log("tot_qty"),
        F.col("row_count"),
        ridge=1.0,
    )
    coefficients = with_run_ups(daily_totals, run_ups, "sale_date").agg(fit).first()[0]
    if coefficients is None:
        return F.lit(1.0)
    return F.exp(least_squares.predict([0.0, *coefficients[1:]], run_up_terms()))


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = date(2024, 1, 29),
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast each market's daily quantity as its day-of-week average multiplied by the event lift.

    Days without sales count as 0, so the model also captures market closures. The total absolute errors
    of the forecast and the baseline (the market's daily mean) are written to ``reports/``.
    """
    horizon = Period(first_day, first_day + timedelta(days=days_ahead - 1))
    sales = read_sales(spark, data_dir)
    training = sales.filter(F.col("sale_date") < first_day)
    run_ups = checkpoint_reliably(daily_run_ups(read_occasions(spark, data_dir)))
    lift = _estimate_event_lift(training, run_ups)

    weekday = F.weekday("sale_date")
    event_adjusted_totals = [
        F.sum(F.when(weekday == n, F.col("tot_qty") / lift).otherwise(0.0))
        for n in range(7)
    ]
    market_stats = (
        with_run_ups(training, run_ups, "sale_date")
        .groupBy("market_id")
        .agg(
            F.datediff(F.lit(first_day), F.min("sale_date")).alias("days_open"),
            F.sum("tot_qty").alias("training_qty"),
            F.array(*event_adjusted_totals).alias("qty_by_weekday"),
        )
    )
    future = with_run_ups(
        market_stats.withColumn("sale_date", F.explode(horizon.days())),
        run_ups,
        "sale_date",
    )
    holdout_sales = sales.filter(
        F.col("sale_date").between(horizon.first, horizon.last)
    )
    actuals = holdout_sales.groupBy("market_id", "sale_date").agg(
        *sum_columns("tot_qty")
    )

    baseline = F.col("training_qty") / F.col("days_open")
    weekday_count = F.floor(
        (F.col("days_open") + F.pmod(weekday - first_day.weekday(), F.lit(7))) / 7
    )
    weekday_avg = F.coalesce(
        F.try_divide(F.col("qty_by_weekday")[weekday], weekday_count), baseline
    )
    forecasts = future.join(actuals, ["market_id", "sale_date"], "left").select(
        "market_id",
        F.col("sale_date").alias("date"),
        F.zeroifnull("tot_qty").alias("actual_qty"),
        baseline.alias("baseline_qty"),
        (weekday_avg * lift).alias("forecast_qty"),
    )
    errors = {
        f"{prefix}_error": F.sum(F.abs(F.col(f"{prefix}_qty") - F.col("actual_qty")))
        for prefix in ("forecast", "baseline")
    }
    return _report_errors(
        Warehouse(spark, out_dir), "daily_volume_forecast", forecasts, **errors
    )


def _compute_weekly_temperature_change(weather: DataFrame) -> DataFrame:
    """Return the previous week's mean temperature minus that of the other recent weeks, per ``week_start``."""
    weekly_readings = filter_valid_temperatures(weather).groupBy(
        week_start("date").alias("week_start")
    )
    weeks_ago = F.col("weeks_ago")
    temperature = F.col("temperature")
    return (
        weekly_readings.agg(F.avg(temperature).alias("temperature"))
        .withColumn("weeks_ago", explode_literals(range(1, RECENT_WEEKS + 1)))
        .groupBy(F.date_add("week_start", 7 * weeks_ago).alias("week_start"))
        .agg(
            (
                F.avg(F.when(weeks_ago == 1, temperature))
                - F.avg(F.when(weeks_ago > 1, temperature))
            ).alias("warming")
        )
    )


def _build_spike_examples(item_weeks: DataFrame, spike_ratio: float) -> DataFrame:
    """Build one labelled example per item and week, using only ``features`` known at the start of the week."""
    item_window = Window.partitionBy("item_name").orderBy("week_number")

    def trailing_sum(column: str, week_count: int = RECENT_WEEKS) -> Column:
        return F.sum(column).over(item_window.rangeBetween(-week_count, -1))

    recent_price = trailing_sum("tot_amt") / trailing_sum("tot_qty")
    spike_margin = _expected_log_price() - F.log(spike_ratio * recent_price)
    # Prices based on few sales are noisy and may exceed the spike threshold regardless of the prediction.
    noise = 1 / F.sqrt(
        F.least(trailing_sum("sales"), F.lit(RECENT_WEEKS * _FULL_WEIGHT_SALES))
    )
    momentum = F.log(
        trailing_sum("tot_amt", 1) / trailing_sum("tot_qty", 1) / recent_price
    )
    features = [
        spike_margin,
        spike_margin / noise,
        noise,
        momentum,
        F.col("warming"),
        *run_up_terms(),
    ]
    examples = item_weeks.withColumn(
        "week_number", F.floor(F.unix_date("week_start") / 7)
    ).select(
        "item_name",
        "week_start",
        recent_price.alias("recent_price"),
        (unit_price() > spike_ratio * recent_price).alias("is_spike"),
        F.array(*map(F.zeroifnull, features)).alias("features"),
    )
    return examples.filter(F.col("recent_price").isNotNull())


def price_spike_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    first_week: date = date(2023, 7, 3),
    spike_ratio: float = 1.15,
) -> DataFrame:
    """Predict each item's probability of a price spike as of the start of each week.

    A spike is a price above ``spike_ratio`` times the trailing average. Per-item seasonal models predict
    the price, and a single logistic regression predicts spikes from that prediction, recent prices,
    weather and events. Both are trained on the weeks before ``first_week``. Returns the holdout weeks
    with their actual labels.
    """
    _require_monday(first_week)
    is_training = F.col("week_start") < first_week
    label = F.col("is_spike").cast("double")
    run_ups = weekly_run_ups(read_occasions(spark, data_dir))
    temperature_change = _compute_weekly_temperature_change(
        read_table(spark, data_dir, "weather_days")
    )
    item_weeks = with_run_ups(
        _aggregate_item_weeks(read_sales(spark, data_dir)), run_ups, "week_start"
    )
    item_weeks = checkpoint_reliably(
        broadcast_join_by_day(item_weeks, temperature_change, "week_start", "left")
    )
    weeks_with_models = item_weeks.join(
        _fit_weekly_price_models(item_weeks.filter(is_training)), "item_name", "left"
    )
    examples = checkpoint_and_measure(
        _build_spike_examples(weeks_with_models, spike_ratio),
        spike_rate=F.avg(F.when(is_training, label)),
    )
    spike_rate = examples.figures["spike_rate"]
    features = F.col("features")
    if spike_rate in (None, 0.0, 1.0):
        probability = F.lit(0.5 if spike_rate is None else spike_rate)
    else:
        vectorized = examples.rows.withColumns(
            {"features": array_to_vector(features), "label": label}
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            vectorized.filter(is_training)
        )
        terms = [features[i] for i in range(model.numFeatures)]
        log_odds = least_squares.predict(
            [model.intercept, *model.coefficients.toArray().tolist()], terms
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return examples.rows.filter(~is_training).select(
        "item_name",
        "week_start",
        "recent_price",
        "is_spike",
        probability.alias("spike_probability"),
    )

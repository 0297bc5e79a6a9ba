"""Tests for model properties, using synthetic sales with known ground truth."""

from __future__ import annotations

import math
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from bloomtide.jobs import JOBS
from bloomtide.plans.models.features import RUN_UP_WEIGHTS
from bloomtide.plans.models.lot_prices import LOT_KEYS, score_lots
from bloomtide.session import scoped_settings
from tests.support import assert_rows, make_event, make_sale

DAYS = [date(2022, 1, 3) + timedelta(days=n) for n in range(784)]
GIFT_DAYS = [day for day in DAYS if day.day == 14 and day.month in (1, 2, 3, 11, 12)]
GIFT_EFFECT = 0.2


def simulated_tables():
    """Generate tables where prices rise before gift days and in winter, with every gift day falling in winter."""
    rng = Random(0)
    run_up_by_day = {
        gift_day - timedelta(days=lead_days): weight
        for gift_day in GIFT_DAYS
        for lead_days, weight in enumerate(RUN_UP_WEIGHTS)
    }
    weather, sales = [], []
    for day in DAYS:
        seasonality = math.cos(2 * math.pi * day.timetuple().tm_yday / 365.25)
        temperature = 12 - 14 * seasonality + rng.gauss(0, 3)
        weather.append({"stn_id": "108", "tm": day, "avg_ta": temperature})
        for item, base_log_price in (("장미", 9.0), ("국화", 8.0)):
            log_price = (
                base_log_price
                + 0.2 * seasonality
                - 0.01 * temperature
                + GIFT_EFFECT * run_up_by_day.get(day, 0)
            )
            sales.append(
                make_sale(
                    day,
                    int(10 * math.exp(log_price + rng.gauss(0, 0.05))),
                    10,
                    item_name=item,
                )
            )
    return {
        "auction_results": sales,
        "weather_days": weather,
        "markets": [{"market_id": 1, "stn_id": "108"}],
        "event_list": [make_event(day.isoformat(), "gift day", 1) for day in GIFT_DAYS],
    }


def test_event_effect_controls_for_seasonality(spark, tables):
    data_dir = tables(**simulated_tables())
    effects = {
        row.event_kind: row
        for row in JOBS["event_causal_effect"](spark, data_dir).collect()
    }
    gift_estimate = effects["gift_day"]
    assert (
        gift_estimate.low_pct
        < 100 * math.expm1(GIFT_EFFECT)
        < gift_estimate.high_pct
        < gift_estimate.low_pct + 6
    )
    assert (effects["graduation"].effect_pct, effects["graduation"].event_weeks) == (
        None,
        0,
    )


def test_graduation_effect_is_recovered_with_different_run_up_weights(spark, tables):
    table_rows = simulated_tables()
    true_effect = 0.3
    run_up_weights = (0.5, 0.9, 1.0, 0.6, 0.5, 0.2)
    graduation_days = [
        day for day in DAYS if day.day == 28 and day.month in (1, 2, 6, 8, 12)
    ]
    run_up_by_day = {
        day - timedelta(days=lead_days): weight
        for day in graduation_days
        for lead_days, weight in enumerate(run_up_weights)
    }
    for row in table_rows["auction_results"]:
        row["tot_amt"] = int(
            row["tot_amt"]
            * math.exp(true_effect * run_up_by_day.get(row["sale_date"], 0))
        )
    entries = [
        {"event_ymd": f"{day:%Y%m%d}", "event_name": "졸업식"}
        for day in graduation_days
    ] * 20
    estimates = JOBS["event_causal_effect"](
        spark, tables(**table_rows, school_calendar=entries)
    ).collect()
    effects = {row.event_kind: math.log1p(row.effect_pct / 100) for row in estimates}
    assert effects == pytest.approx(
        {"gift_day": GIFT_EFFECT, "graduation": true_effect}, abs=0.04
    )


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (
            "lot_price_model",
            date(2023, 10, 1),
            ["sale_date", "item_name", "predicted_price"],
        ),
        (
            "item_price_forecast",
            date(2023, 12, 4),
            ["week_start", "item_name", "forecast_price"],
        ),
        ("daily_volume_forecast", date(2024, 1, 29), ["date", "forecast_qty"]),
    ],
)
def test_future_sales_do_not_leak_into_predictions(spark, tables, job, cutoff, columns):
    table_rows = simulated_tables()
    baseline = JOBS[job](spark, tables(**table_rows)).select(columns).collect()
    for row in table_rows["auction_results"]:
        if row["sale_date"] >= cutoff:
            row.update(tot_amt=row["tot_amt"] * 7, tot_qty=row["sale_date"].day)
    assert baseline
    assert_rows(JOBS[job](spark, tables(**table_rows)).select(columns), baseline)


def test_same_week_sales_and_weather_do_not_leak_into_spike_predictions(spark, tables):
    table_rows = simulated_tables()
    cutoff_week = date(2023, 11, 6)

    def predict_spikes():
        predictions_df = JOBS["price_spike_classifier"](
            spark, tables(**table_rows)
        ).filter(F.col("week_start") <= cutoff_week)
        return predictions_df.drop("is_spike").collect()

    baseline = predict_spikes()
    for table, date_col, value_col in (
        ("auction_results", "sale_date", "tot_amt"),
        ("weather_days", "tm", "avg_ta"),
    ):
        table_rows[table] = [
            (
                row | {value_col: row[value_col] * 5}
                if row[date_col] >= cutoff_week
                else row
            )
            for row in table_rows[table]
        ]
    assert len({row.spike_probability for row in baseline}) > 1
    assert_rows(predict_spikes(), baseline, tolerance=1e-6)


def test_saved_lot_model_scores_unseen_lots(spark, tables, warehouse):
    data_dir = tables(**simulated_tables())
    scored_df = JOBS["lot_price_model"](spark, data_dir, warehouse.root)
    model_table = warehouse.table("models/lot_price")
    assert_rows(
        score_lots(scored_df.select(LOT_KEYS), data_dir, model_table),
        scored_df.select(*LOT_KEYS, "predicted_price"),
    )
    unseen_df = scored_df.select(LOT_KEYS).withColumns(
        {"item_name": F.lit("new"), "market_id": F.lit(9).cast("bigint")}
    )
    assert all(
        1000 < row.predicted_price < 20_000
        for row in score_lots(unseen_df, data_dir, model_table).collect()
    )


def test_duplicate_sales_are_sampled_independently_and_reproducibly(spark, tables):
    duplicates = [make_sale("2024-01-05", 1, 1)] * 1000
    data_dir = tables(
        auction_results=duplicates
        + [make_sale("2024-01-05", n + 2, 1) for n in range(2000)]
    )

    def sample_amounts(seed):
        return sorted(
            row.tot_amt
            for row in JOBS["auction_stratified_sample"](
                spark, data_dir, seed=seed
            ).collect()
        )

    baseline = sample_amounts(0)
    assert baseline.count(1) == pytest.approx(200 / 3, abs=25)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert sample_amounts(0) == baseline != sample_amounts(1)


@pytest.mark.parametrize("shapes", [1, 2, 4, 5])
def test_cluster_count_is_distinct_profile_count_capped_at_four(spark, tables, shapes):
    winter_prices = [100, 101, 102, 100_000, 103][:shapes]
    sales = [
        make_sale(
            date(2023, month, 1),
            price if month == 1 else 100,
            1,
            variety_name=f"{price}/{copy}",
        )
        for price in winter_prices
        for copy in range(50 if price == 100 else 1)
        for month in (1, 4, 7, 10)
    ]
    clusters = JOBS["variety_season_clusters"](
        spark, tables(auction_results=sales)
    ).collect()
    assert {row.cluster_id for row in clusters} == set(range(min(shapes, 4)))

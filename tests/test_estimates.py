"""Test fitted, sampled and approximate results against brute-force references, error bounds and holdout data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from bloomtide.jobs import JOBS
from tests.brute_force import group_by_keys, parse_ymd
from tests.support import assert_rows, read_latest_progress, load

PRODUCT_KEYS = ("market_id", "item_name", "variety_name", "grade_name")


def load_sales(data_dir):
    temperatures = {
        key: np.mean([row["avg_ta"] for row in rows])
        for key, rows in group_by_keys(
            [
                r
                for r in load(data_dir, "weather_days")
                if r["avg_ta"] is not None and math.isfinite(r["avg_ta"])
            ],
            *("stn_id", "tm"),
        ).items()
    }
    stations = {
        market["market_id"]: market["stn_id"] for market in load(data_dir, "markets")
    }
    sales = []
    for row in load(data_dir, "auction_results"):
        day = row["sale_date"]
        if (
            day
            and row["item_name"] is not None
            and (row["tot_amt"] or 0) > 0
            and (row["tot_qty"] or 0) > 0
        ):
            row["week"], row["month"] = (
                day - timedelta(days=day.weekday()),
                f"{day:%Y-%m}",
            )
            row["year"], row["quarter"] = day.year, (day.month + 2) // 3
            row["price"] = row["tot_amt"] / row["tot_qty"]
            row["degrees"] = temperatures.get((stations.get(row["market_id"]), day))
            sales.append(row)
    return sales


def weighted_average_price(sales):
    return (
        sum(s["tot_amt"] for s in sales) / sum(s["tot_qty"] for s in sales)
        if sales
        else None
    )


def load_graduations(data_dir):
    graduations = [
        row
        for row in load(data_dir, "school_calendar")
        if "졸업식" in (row["event_name"] or "")
    ]
    return [
        row | {"day": day}
        for row in graduations
        if (day := parse_ymd(row["event_ymd"]))
    ]


def mean_log_error(rows, column):
    return np.mean(
        [
            abs(math.log(row[column] / row.actual_price))
            for row in rows
            if row.actual_price
        ]
    )


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def realistic_data(request, sample_dir):
    """Return a sample data directory whose prices have seasonal and event effects for models to learn."""
    return sample_dir(request.param)


def test_mix_adjusted_index_matches_alternating_least_squares(spark, any_data):
    sales = load_sales(any_data)
    weeks = sorted({sale["week"] for sale in sales})
    products = {key: n for n, key in enumerate(group_by_keys(sales, *PRODUCT_KEYS))}
    week_idx = np.array([weeks.index(sale["week"]) for sale in sales], int)
    product_idx = np.array(
        [products[tuple(sale[key] for key in PRODUCT_KEYS)] for sale in sales], int
    )
    log_prices, effects = np.log([sale["price"] for sale in sales]), np.zeros(
        len(weeks)
    )
    connected = np.arange(len(weeks)) == 0
    for _ in range(5000):
        levels = np.bincount(product_idx, log_prices - effects[week_idx]) / np.bincount(
            product_idx
        )
        effects = np.bincount(week_idx, log_prices - levels[product_idx]) / np.bincount(
            week_idx
        )
        connected = (
            np.bincount(
                week_idx, np.bincount(product_idx, connected[week_idx])[product_idx]
            )
            > 0
        )
    expected = [
        (
            start,
            int(row_count),
            100 * math.exp(effect - effects[0]) if is_connected else None,
        )
        for start, row_count, effect, is_connected in zip(
            weeks, np.bincount(week_idx), effects, connected, strict=True
        )
    ]
    assert_rows(JOBS["mix_adjusted_price_index"](spark, any_data), expected)


def test_smoothing_matches_holt_recurrence(spark, any_data):
    expected = []
    for series_key, sales in group_by_keys(
        load_sales(any_data), "market_id", "item_name"
    ).items():
        level, trend = None, 0.0
        for (day,), rows in sorted(group_by_keys(sales, "sale_date").items()):
            prev_level = level
            price = weighted_average_price(rows)
            level = (
                price
                if prev_level is None
                else 0.3 * price + 0.7 * (prev_level + trend)
            )
            trend = (
                0.0 if prev_level is None else 0.1 * (level - prev_level) + 0.9 * trend
            )
            expected.append((*series_key, day, price, level, level + trend))
    assert_rows(JOBS["smoothed_market_prices"](spark, any_data), expected)


def test_robust_slope_matches_reweighted_least_squares(spark, any_data):
    expected = []
    for (item,), sales in group_by_keys(
        [s for s in load_sales(any_data) if s["degrees"] is not None], "item_name"
    ).items():
        if len(sales) >= 30 and len({sale["degrees"] for sale in sales}) > 1:
            x = np.array([[1, sale["degrees"]] for sale in sales])
            y = np.log([sale["price"] for sale in sales])
            weights = np.ones(len(sales))
            for _ in range(1000):
                coefficients = np.linalg.solve((x.T * weights) @ x, (x.T * weights) @ y)
                weights = 0.5 / np.maximum(abs(y - x @ coefficients), 0.5)
            expected.append((item, len(sales), *coefficients.tolist()))
    assert_rows(
        JOBS["robust_temperature_slope"](spark, any_data), expected, tolerance=1e-7
    )


def test_price_drivers_match_dense_regression(spark, any_data):
    graduations = Counter(entry["day"] for entry in load_graduations(any_data))
    event_dates = {
        e["event_date"]
        for e in load(any_data, "event_list")
        if e["event_name"] not in (None, "졸업식")
    }
    observations = defaultdict(list)
    daily_sales = group_by_keys(
        load_sales(any_data), "item_name", "market_id", "sale_date", "degrees"
    )
    for (item, _, day, temperature), sales in daily_sales.items():
        if temperature is not None:
            lookahead = {day + timedelta(days=n) for n in range(7)}
            event_features = math.log1p(sum(graduations[d] for d in lookahead)), bool(
                lookahead & event_dates
            )
            observations[item].append(
                [
                    1,
                    temperature,
                    *event_features,
                    math.log(weighted_average_price(sales)),
                ]
            )
    expected = []
    for item, rows in observations.items():
        if len(rows) >= 50:
            coefficients, _, rank, _ = np.linalg.lstsq(
                np.array(rows)[:, :4], np.array(rows)[:, 4], rcond=None
            )
            expected.append(
                (item, len(rows), *(coefficients.tolist() if rank == 4 else [None] * 4))
            )
    assert_rows(JOBS["item_price_drivers"](spark, any_data), expected)


def test_quantile_rank_error_is_within_one_percent(spark, any_data):
    sales = load_sales(any_data)
    groups = group_by_keys(
        sales + [sale | {"month": "all"} for sale in sales], "item_name", "month"
    )
    rows = JOBS["approx_price_quantiles"](spark, any_data).collect()
    assert_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for item, month, n, *estimates in rows:
        prices = sorted(sale["price"] for sale in groups[item, month])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            low = max(math.floor((quantile - 0.01) * n), 1)
            high = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert prices[low - 1] <= estimate <= prices[high - 1]


def test_frequent_varieties_have_full_recall_and_bounded_count_error(spark, any_data):
    sales = [sale for sale in load_sales(any_data) if sale["variety_name"] is not None]
    year_counts = Counter(sale["year"] for sale in sales)
    counts = Counter(
        (sale["year"], sale["item_name"], sale["variety_name"]) for sale in sales
    )
    rows = JOBS["approx_frequent_varieties"](spark, any_data).collect()
    assert {key for key, n in counts.items() if n >= 0.005 * year_counts[key[0]]} <= {
        row[:3] for row in rows
    }
    for row in rows:
        assert row.year_rows == year_counts[row.sale_year]
        assert counts[row[:3]] >= 0.004 * row.year_rows
        assert abs(row.estimated_rows - counts[row[:3]]) <= 0.001 * row.year_rows


def test_distinct_school_estimates_are_within_five_percent(spark, any_data):
    schools = defaultdict(list)
    for entry in load_graduations(any_data):
        if entry["office_code"] is not None and entry["school_code"] is not None:
            for office in (entry["office_code"], None):
                for prefix_length in (4, 7, 10):
                    schools[office, entry["day"].isoformat()[:prefix_length]].append(
                        entry["school_code"]
                    )
    rows = JOBS["approx_graduating_schools"](spark, any_data).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(*key, len(codes)) for key, codes in schools.items()],
    )
    for row in rows:
        assert row.schools == pytest.approx(len(set(schools[row[:2]])), rel=0.05)


def test_stratified_sample_has_expected_size_and_distribution_per_item(spark, any_data):
    columns = ("item_name", "market_id", "sale_date", "tot_amt", "tot_qty")
    sales_by_item = group_by_keys(load_sales(any_data), "item_name")
    samples_by_item = group_by_keys(
        JOBS["auction_stratified_sample"](spark, any_data).collect(), "item_name"
    )
    assert set(samples_by_item) == set(sales_by_item)
    for item, sales in sales_by_item.items():
        rows = samples_by_item[item]
        assert len(rows) == min(len(sales), 200)
        assert {(row.item_rows, row.weight) for row in rows} == {
            (len(sales), len(sales) / len(rows))
        }
        assert Counter(row[:5] for row in rows) <= Counter(
            tuple(s[name] for name in columns) for s in sales
        )
        for name in ("sale_date", "tot_qty"):
            population, sample = sorted(sale[name] for sale in sales), sorted(
                row[name] for row in rows
            )
            ecdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (population, sample)
            ]
            assert abs(ecdfs[0] - ecdfs[1]).max() <= 0.2


def test_season_clusters_are_compact_and_converged(spark, any_data):
    expected = []
    for variety, sales in group_by_keys(
        load_sales(any_data), "item_name", "variety_name"
    ).items():
        prices = [
            weighted_average_price(rows)
            for _, rows in sorted(group_by_keys(sales, "quarter").items())
        ]
        if len(prices) == 4 and None not in variety:
            expected.append(
                (*variety, *(price / math.prod(prices) ** 0.25 for price in prices))
            )
    rows = JOBS["variety_season_clusters"](spark, any_data).collect()
    assert_rows([row[:6] for row in rows], expected)
    if rows:
        profiles = np.log([row[2:6] for row in rows])
        labels = np.array([row.cluster_id for row in rows])
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(4)])
        distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.99
        assert ((profiles - centroids[labels]) ** 2).sum() <= 0.65 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_lot_model_scores_every_holdout_lot(spark, any_data):
    sales = load_sales(any_data)
    training = [sale for sale in sales if sale["sale_date"] < date(2023, 10, 1)]
    baselines = {
        item: weighted_average_price(rows)
        for (item,), rows in group_by_keys(training, "item_name").items()
    }
    global_baseline = weighted_average_price(training)
    lots = group_by_keys(
        [sale for sale in sales if sale["sale_date"] >= date(2023, 10, 1)],
        "sale_date",
        *PRODUCT_KEYS,
    )
    rows = JOBS["lot_price_model"](spark, any_data).collect()
    expected = [
        (*lot, weighted_average_price(group), baselines.get(lot[2], global_baseline))
        for lot, group in lots.items()
    ]
    assert_rows([row[:-1] for row in rows], expected)
    assert all(0 < row.predicted_price < math.inf for row in rows)


def test_lot_model_outperforms_item_price_baseline(spark, realistic_data):
    rows = JOBS["lot_price_model"](spark, realistic_data).collect()
    assert mean_log_error(rows, "predicted_price") <= 0.8 * mean_log_error(
        rows, "baseline_price"
    )


def test_price_forecast_covers_every_item_with_sufficient_history(spark, any_data):
    horizon = [date(2023, 12, 4) + timedelta(weeks=n) for n in range(12)]
    expected = []
    for (item,), sales in group_by_keys(load_sales(any_data), "item_name").items():
        training, weekly_sales = [
            s for s in sales if s["week"] < horizon[0]
        ], group_by_keys(sales, "week")
        if len(group_by_keys(training, "week")) >= 52:
            expected += [
                (
                    item,
                    week,
                    weighted_average_price(weekly_sales[week,]),
                    weighted_average_price(training),
                )
                for week in horizon
            ]
    rows = JOBS["item_price_forecast"](spark, any_data).collect()
    assert_rows([row[:-1] for row in rows], expected)
    assert all(0 < row.forecast_price < math.inf for row in rows)


def test_price_forecast_outperforms_baseline_and_reports_metrics(
    spark, realistic_data, out_dir
):
    rows = JOBS["item_price_forecast"](spark, realistic_data, out_dir).collect()
    forecast_error = mean_log_error(rows, "forecast_price")
    baseline_error = mean_log_error(rows, "baseline_price")
    assert forecast_error <= 0.95 * baseline_error
    metrics = read_latest_progress(out_dir, "item_price_forecast")
    assert (metrics["forecast_error"], metrics["baseline_error"]) == pytest.approx(
        (forecast_error, baseline_error)
    )


def test_volume_forecast_covers_every_trading_market(spark, any_data):
    horizon = [date(2024, 1, 29) + timedelta(days=n) for n in range(28)]
    expected = []
    for (market,), sales in group_by_keys(load_sales(any_data), "market_id").items():
        daily_qty = {
            day: sum(s["tot_qty"] for s in rows)
            for (day,), rows in group_by_keys(sales, "sale_date").items()
        }
        if min(daily_qty) < horizon[0]:
            baseline = (
                sum(n for day, n in daily_qty.items() if day < horizon[0])
                / (horizon[0] - min(daily_qty)).days
            )
            expected += [
                (market, day, daily_qty.get(day, 0), baseline) for day in horizon
            ]
    rows = JOBS["daily_volume_forecast"](spark, any_data).collect()
    assert_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row.forecast_qty < math.inf for row in rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_volume_forecast_outperforms_daily_mean_and_reports_metrics(
    spark, sample_dir, name, out_dir
):
    rows = JOBS["daily_volume_forecast"](spark, sample_dir(name), out_dir).collect()
    forecast_error = sum(abs(row.forecast_qty - row.actual_qty) for row in rows)
    baseline_error = sum(abs(row.baseline_qty - row.actual_qty) for row in rows)
    assert forecast_error <= 0.85 * baseline_error
    metrics = read_latest_progress(out_dir, "daily_volume_forecast")
    assert (metrics["forecast_error"], metrics["baseline_error"]) == pytest.approx(
        (forecast_error, baseline_error)
    )


def test_spike_classifier_labels_every_holdout_item_week(spark, any_data):
    weekly_sales = group_by_keys(load_sales(any_data), "item_name", "week")
    expected = []
    for (item, week), sales in weekly_sales.items():
        trailing_price = weighted_average_price(
            [
                s
                for n in range(1, 5)
                for s in weekly_sales.get((item, week - timedelta(weeks=n)), [])
            ]
        )
        if trailing_price and week >= date(2023, 7, 3):
            expected.append(
                (
                    item,
                    week,
                    trailing_price,
                    weighted_average_price(sales) > 1.15 * trailing_price,
                )
            )
    rows = JOBS["price_spike_classifier"](spark, any_data).collect()
    assert_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row.spike_probability <= 1 for row in rows)


def test_spike_classifier_meets_minimum_roc_auc(spark, realistic_data):
    rows = JOBS["price_spike_classifier"](spark, realistic_data).collect()
    positive_scores = np.array([row.spike_probability for row in rows if row.is_spike])
    negative_scores = np.array(
        [row.spike_probability for row in rows if not row.is_spike]
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.6


def test_event_effects_lie_within_confidence_intervals(spark, any_data):
    sales = [
        sale
        for sale in load_sales(any_data)
        if None not in (sale["degrees"], sale["flower_gubn"])
    ]
    category_counts = Counter(sale["flower_gubn"] for sale in sales)
    rows = JOBS["event_causal_effect"](spark, any_data).collect()
    expected = [
        (category, kind, n)
        for category, n in category_counts.items()
        for kind in ("gift_day", "graduation")
    ]
    assert_rows(
        [(row.flower_gubn, row.event_kind, row.sales) for row in rows], expected
    )
    assert all(row.low_pct <= row.effect_pct <= row.high_pct for row in rows)

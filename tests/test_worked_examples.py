"""Test the analysis jobs on small edge-case inputs against hand-calculated results."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime, timedelta

import pytest

from bloomtide.jobs import JOBS
from tests.support import (
    assert_rows,
    make_auction_page,
    make_event,
    make_response,
    make_sale,
    make_weather_body,
)

ROSE = "장미"
MARKET_ROWS = [{"market_id": 1, "stn_id": "108", "office_code": "Z01"}]


def jan_date(day: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day)


def make_weather_row(day: int, avg_temp: float | None = None, **columns) -> dict:
    return {"stn_id": "108", "tm": jan_date(day), "avg_ta": avg_temp, **columns}


def make_school_event_row(
    ymd: str, name: str | None = "졸업식", school: str | None = "1", **columns
) -> dict:
    return {
        "office_code": "Z01",
        "school_code": school,
        "event_ymd": ymd,
        "event_name": name,
        **columns,
    }


@pytest.fixture
def check(spark, tables):
    return lambda job_name, expected, **table_rows: assert_rows(
        JOBS[job_name](spark, tables(markets=MARKET_ROWS, **table_rows)), expected
    )


def test_trailing_prices_use_calendar_day_windows_and_quantity_weights(check):
    sales = [
        make_sale(jan_date(1), 10, 1),
        make_sale(jan_date(1), 50, 1, market_id=2),
        make_sale(jan_date(7), 60, 1),
        make_sale(jan_date(8), 20, 3),
    ]
    expected = [
        (ROSE, jan_date(1), 2, 2, 30.0, None, 30.0, 30.0),
        (ROSE, jan_date(7), 1, 1, 60.0, 30.0, 40.0, 40.0),
        (ROSE, jan_date(8), 3, 1, 20 / 3, 60.0, 20.0, 140 / 6),
        (ROSE, jan_date(29), 1, 1, 20.0, 20 / 3, 20.0, 20.0),
    ]
    check(
        "item_daily_prices",
        expected,
        auction_results=[
            *sales,
            make_sale(jan_date(29), 20, 1),
            make_sale(jan_date(9), -5, -1),
        ],
    )


def test_rollup_distinguishes_null_category_from_subtotal(check):
    totals = (2, 40, 2, 1, 20.0)
    category_metrics = (1, 10, 1, 1, 10.0)
    null_metrics = (1, 30, 1, 1, 30.0)
    expected = [
        ("total", None, None, None, *totals),
        ("month", "2024-01", None, None, *totals),
    ]
    for prefix, month in (("", None), ("month_", "2024-01")):
        for grain, item in (("category", None), ("item", ROSE)):
            expected += [
                (prefix + grain, month, 1, item, *category_metrics),
                (prefix + grain, month, None, item, *null_metrics),
            ]
    check(
        "auction_rollup",
        expected,
        auction_results=[
            make_sale(jan_date(1), 10, 1),
            make_sale(jan_date(31), 30, 1, flower_gubn=None),
        ],
    )


def test_monthly_change_is_null_when_comparison_month_is_missing(check):
    sales = [
        make_sale("2023-01-31", 10, 1),
        make_sale("2023-12-01", 40, 2),
        make_sale("2024-01-01", 90, 3),
    ]
    expected = [
        (1, ROSE, "2023-01", 1, 10.0, None, None, None),
        (1, ROSE, "2023-12", 2, 20.0, None, None, None),
        (1, ROSE, "2024-01", 3, 30.0, 1.5, 3.0, 3.0),
    ]
    check("item_monthly_change", expected, auction_results=sales)


def test_price_index_chains_matched_products_across_gaps_using_prior_quantities(check):
    lots = [
        (1, "a", 30, 3),
        (1, None, 20, 1),
        (3, "a", 20, 1),
        (3, None, 180, 9),
        (3, "new", 999, 1),
        (4, "b", 5, 1),
    ]
    sales = [
        make_sale(f"2024-0{month}-01", amount, units, variety_name=name)
        for month, name, amount, units in lots
    ]
    expected = [
        (1, "2024-01", 0, 1.0, 100.0),
        (1, "2024-03", 2, 1.6, 160.0),
        (1, "2024-04", 0, 1.0, 160.0),
    ]
    check("category_price_index", expected, auction_results=sales)


def test_grade_premium_requires_multiple_grades_in_same_month(check):
    lots = [
        (1, "top", 40, 1),
        (31, "low", 40, 3),
        (2, None, 999, 1),
        (32, "top", 999, 1),
    ]
    sales = [
        make_sale(jan_date(day), amount, units, variety_name="v", grade_name=grade)
        for day, grade, amount, units in lots
    ]
    check(
        "grade_price_premium",
        [(ROSE, "top", 1, 1, 2.0), (ROSE, "low", 1, 3, 2 / 3)],
        auction_results=sales,
    )


def test_price_spread_interpolates_median_and_breaks_ties_by_lowest_market_id(check):
    lots = [(1, 4, 10, 1), (7, 2, 100, 10), (3, 3, 30, 1), (4, 1, 30, 1), (8, 1, 99, 1)]
    sales = [
        make_sale(jan_date(day), amount, units, market_id=market)
        for day, market, amount, units in lots
    ]
    check(
        "market_price_spread",
        [(ROSE, jan_date(1), 4, 10.0, 20.0, 30.0, 2, 1)],
        auction_results=sales,
    )


def test_outliers_use_strict_thresholds_and_require_ten_sales_per_month(check):
    january_sales = [
        make_sale(jan_date(1), amount, 1)
        for amount in (24, 25, 100, 100, 100, 200, 200, 400, 401, 401)
    ]
    february_sales = [
        make_sale(jan_date(32), amount, 1) for amount in (*[100] * 8, 9999)
    ]
    expected = [
        (1, jan_date(1), ROSE, None, None, amount, 1, float(amount), 100.0)
        for amount in (24, 401, 401)
    ]
    check("price_outliers", expected, auction_results=january_sales + february_sales)


def test_temperature_bands_round_down_and_duplicate_readings_do_not_fan_out(check):
    readings = [
        make_weather_row(1, -0.1),
        make_weather_row(2, 4.0),
        make_weather_row(2, 6.0),
        make_weather_row(3, 4.9999999),
        make_weather_row(4, float("nan")),
    ]
    sales = [
        *(make_sale(jan_date(day), 10 * day, 1) for day in (1, 2, 3, 4)),
        make_sale(jan_date(1), 60, 1, market_id=9),
    ]
    expected = [(ROSE, -5, 1, 1, 10.0), (ROSE, 5, 2, 2, 25.0), (ROSE, None, 2, 2, 50.0)]
    check(
        "price_by_temperature_band",
        expected,
        auction_results=sales,
        weather_days=readings,
    )


def test_lag_correlation_requires_thirty_pairs(check):
    readings = [make_weather_row(day, float(day % 2)) for day in range(1, 32)]
    sales = [make_sale(jan_date(day), 100 + 7 * (day % 2), 1) for day in range(1, 32)]
    expected = [(ROSE, 0, 31, 1.0, 7.0), (ROSE, 1, 30, -1.0, -7.0)]
    check(
        "price_temp_lag_correlation",
        expected,
        auction_results=sales,
        weather_days=readings,
    )


def test_cold_spell_requires_three_consecutive_days_and_compares_adjacent_weeks(check):
    min_temps = [
        (10, -5.0),
        (11, -9.0),
        (12, 0.0),
        (12, -5.0),
        (13, -4.9),
        (20, -8.0),
        (21, -8.0),
        (23, -8.0),
    ]
    sales = [
        make_sale(jan_date(day), amount, 1)
        for day, amount in ((2, 999), (3, 10), (10, 20), (12, 40), (20, 999))
    ]
    readings = [make_weather_row(day, min_ta=min_temp) for day, min_temp in min_temps]
    expected = [(1, jan_date(10), 3, -9.0, 10.0, 30.0, None)]
    check("cold_spell_prices", expected, auction_results=sales, weather_days=readings)


def test_event_profile_uses_third_and_fourth_prior_weeks_as_baseline(check):
    amounts_by_offset = {
        -29: 999,
        -28: 10,
        -15: 30,
        -14: 999,
        -8: 999,
        -7: 40,
        3: 10,
        4: 999,
    }
    sales = [
        make_sale(jan_date(30 + offset), amount, 1)
        for offset, amount in amounts_by_offset.items()
    ]
    events = [
        make_event("2024-01-30", "fair", 1),
        make_event("2024-01-30", "fair", 2),
        make_event("2024-01-30", "졸업식", 99),
    ]
    expected = [("fair", ROSE, -7, 1, 40.0, 2.0), ("fair", ROSE, 3, 1, 10.0, 0.5)]
    check("event_price_profile", expected, auction_results=sales, event_list=events)


def test_sale_is_matched_to_next_event_within_two_weeks(check):
    events = [
        make_event("2024-01-16", "b", 1),
        make_event("2024-01-16", "a", 1),
        make_event("2024-01-18", "졸업식", 100),
    ]
    expected = [
        (1, None, None, 2, 2, 10.0),
        (1, "a", 14, 1, 1, 2.0),
        (1, "a", 0, 1, 1, 16.0),
    ]
    sales = [make_sale(jan_date(day), day, 1) for day in (1, 2, 16, 17, 19)]
    check(
        "price_by_days_to_event",
        [*expected, (1, "졸업식", 1, 1, 1, 17.0)],
        auction_results=sales,
        event_list=events,
    )


def test_regional_demand_keeps_weeks_with_only_sales_or_only_graduations(check):
    entries = [
        make_school_event_row("20240107"),
        make_school_event_row("20240107"),
        make_school_event_row("20240101", school=None),
        make_school_event_row("2024017"),
    ]
    sales = [make_sale(jan_date(8), 30, 2), make_sale(jan_date(1), 999, 1, market_id=9)]
    expected = [
        ("Z01", jan_date(1), 3, 1, 0, None),
        ("Z01", jan_date(8), 0, 0, 2, 15.0),
    ]
    check(
        "regional_graduation_demand",
        expected,
        auction_results=sales,
        school_calendar=entries,
    )


def test_season_profile_uses_lower_median_and_earliest_peak(check):
    entries = [make_school_event_row(f"2024010{day}") for day in (1, 2, 2, 5, 5, 9)]
    expected = [
        (
            "Z01",
            None,
            None,
            6,
            jan_date(1),
            jan_date(2),
            jan_date(9),
            jan_date(2),
            1 / 3,
        )
    ]
    check("graduation_season_profile", expected, school_calendar=entries)


def test_ceremony_matching_normalizes_whitespace_and_unicode(check):
    names = [
        "졸업식 졸업식",
        "졸　업 식 및 수료식",
        unicodedata.normalize("NFD", "졸업식"),
        None,
    ]
    entries = [
        make_school_event_row("20240105", name, school)
        for name, school in zip(names, ["1", "1", None, "2"], strict=True)
    ]
    expected = [("졸업식", jan_date(5), 3, 1, 1), ("수료식", jan_date(5), 1, 1, 1)]
    check("ceremony_keyword_counts", expected, school_calendar=entries)


def test_revisions_use_latest_parseable_response_and_null_safe_equality(check):
    request = {
        "stn_id": "108",
        "start_dt": "20220101",
        "end_dt": "20240229",
        "num_of_rows": 790,
    }
    records = [
        {"tm": f"2024-01-0{day}", "avgTa": avg_temp}
        for day, avg_temp in ((1, "2.0"), (2, ""), (3, "n/a"), (5, "5"))
    ]
    pages = [
        make_response(make_weather_body(records), **request),
        make_response("cut", **request),
    ]
    stored_rows = [
        make_weather_row(1, 1.0),
        make_weather_row(1, 2.0),
        make_weather_row(2),
        make_weather_row(3, 3.0),
        make_weather_row(4, 4.0),
    ]
    changes = [
        (jan_date(3), "changed", 3.0, None),
        (jan_date(4), "removed", 4.0, None),
        (jan_date(5), "added", None, 5.0),
    ]
    check(
        "weather_revisions",
        [("108", *change) for change in changes],
        weather_pages=pages,
        weather_days=stored_rows,
    )


def test_gap_fill_interpolates_linearly_without_extrapolating(check):
    readings = [
        make_weather_row(1),
        make_weather_row(2, 0.0),
        make_weather_row(2, 2.0),
        make_weather_row(3, float("inf")),
        make_weather_row(5, 7.0),
    ]
    expected = [
        ("108", jan_date(day), avg_temp, gap_days)
        for day, avg_temp, gap_days in (
            (2, 1.0, 0),
            (3, 3.0, 2),
            (4, 5.0, 2),
            (5, 7.0, 0),
        )
    ]
    check("weather_gap_fill", expected, weather_days=readings)


def test_current_entry_is_latest_modified_with_nulls_last(check):
    versions = [
        (None, "z"),
        ("20240101", "z"),
        ("20240102", None),
        ("20240102", "a"),
        ("20240102", "a"),
    ]
    entries = [
        make_school_event_row("x", modified_at=modified_at, event_detail=detail)
        for modified_at, detail in versions
    ]
    expected = [("1", "x", "졸업식", "20240102", "a", 5)]
    check(
        "calendar_current_entries",
        expected,
        school_calendar=[*entries, make_school_event_row("x", None)],
    )


def test_roster_coverage_includes_every_office_year_combination(check):
    schools = [("Z01", "1"), ("Z01", "1"), ("Z01", "2"), ("Z02", "1"), ("Z03", None)]
    roster = [
        {"office_code": office, "school_code": school} for office, school in schools
    ]
    school_events = [
        ("1", "졸업식", "2023"),
        ("2", "방학", "2023"),
        ("9", "졸업식", "2024"),
        ("1", "졸업식", None),
    ]
    entries = [
        make_school_event_row("", name, school, academic_year=year)
        for school, name, year in school_events
    ]
    expected = [("Z01", "2023", 2, 2, 1, 0), ("Z01", "2024", 2, 0, 0, 1)]
    expected_no_entries = [("Z02", year, 1, 0, 0, 0) for year in ("2023", "2024")]
    check(
        "roster_calendar_coverage",
        expected + expected_no_entries,
        school_roster=roster,
        school_calendar=entries,
    )


def test_paging_audit_reports_stop_page_and_reason_per_category(check):
    def make_page(category, page_number, record_count, **columns):
        return make_auction_page(
            "2024-01-01",
            [1] * record_count,
            flower_gubn=category,
            current_page=page_number,
            **columns,
        )

    pages = [
        make_page(1, 1, 0, http_status=500),
        make_page(1, 1, 3),
        make_page(1, 2, 2),
        make_page(1, 3, 1),
        make_page(2, 1, 3),
    ]
    pages += [
        make_page(3, 1, 1),
        make_page(3, 1, 1, http_status=None),
        make_page(4, 1, 1, body="{"),
    ]
    outcomes = [
        (1, "complete", 2, 5, 2),
        (2, "missing", 2, 3, 0),
        (3, "http_error", 1, 0, 1),
        (4, "unreadable", 1, 0, 0),
    ]
    check(
        "auction_paging_audit",
        [(1, jan_date(1), *outcome) for outcome in outcomes],
        auction_pages=pages,
    )


def test_arrival_lag_counts_whole_days_and_clamps_early_arrivals_to_zero(check):
    arrival_times = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 2, 23, 59),
        datetime(2024, 1, 3),
        datetime(2024, 3, 2),
    ]
    sales = [
        make_sale(jan_date(2), 1, 1, landed_at=landed_at) for landed_at in arrival_times
    ]
    expected = [
        ("2024-01", 0, 2, 0.5),
        ("2024-01", 1, 1, 0.75),
        ("2024-01", 60, 1, 1.0),
    ]
    check("auction_arrival_lag", expected, auction_results=sales)


def test_name_variants_map_to_most_frequent_spelling_and_are_case_sensitive(check):
    nfd_name = unicodedata.normalize("NFD", ROSE)
    sales = [
        make_sale(jan_date(1), 1, 1, item_name=name)
        for name in (ROSE, ROSE, nfd_name, "a b", "ab", "AB", None)
    ]
    check(
        "item_name_variants",
        [(nfd_name, ROSE, 1), ("ab", "a b", 1)],
        auction_results=sales,
    )


def test_weather_coverage_weights_missing_days_by_volume(check):
    sales = [
        make_sale(jan_date(1), 1, 1),
        make_sale(jan_date(2), 1, 1),
        make_sale(jan_date(2), 1, 2),
        make_sale(jan_date(1), 1, 5, market_id=9),
    ]
    readings = [make_weather_row(1, 0.0), make_weather_row(1, 0.0), make_weather_row(2)]
    check(
        "market_weather_coverage",
        [(1, 2, 1, 0.75), (9, 1, 1, 1.0)],
        auction_results=sales,
        weather_days=readings,
    )


def test_station_faults_count_each_day_once_per_fault_type(check):
    duplicate_rows = [make_weather_row(1, 1.0)] * 3
    conflicting_rows = [make_weather_row(2, 1.0), make_weather_row(2, 2.0)]
    boundary_rows = [
        make_weather_row(6, 3.0, min_ta=3.0, max_ta=3.0),
        make_weather_row(7, 3.1, min_ta=0.0, max_ta=3.0),
    ]
    readings = [
        *duplicate_rows,
        *conflicting_rows,
        make_weather_row(3, float("nan")),
        *boundary_rows,
    ]
    check("weather_station_faults", [("108", 5, 2, 1, 2, 1, 1)], weather_days=readings)

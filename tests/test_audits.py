"""Example-based tests for the data quality audits of stored history."""

from __future__ import annotations

from datetime import datetime

import pytest

from bloomtide.plans.quality.auction_completeness import (
    auction_cancellations,
    auction_missing_days,
    auction_refetch_changes,
)
from bloomtide.plans.quality.calendar_checks import calendar_refetch_changes
from bloomtide.plans.quality.sales_cleanup import auction_sales_cleanup
from tests.support import (
    assert_rows,
    make_auction_day_pages,
    make_calendar_page,
    day,
    make_sale,
)


def test_missing_days_flags_inactive_markets_and_outages_but_not_non_trading_days(
    spark, tables
):
    all_days = range(1, 21)
    open_days = {
        market: [n for n in all_days if not 6 <= n <= 15] for market in (1, 2, 3)
    }
    open_days |= {4: range(1, 6), 5: all_days, 6: [1, 4, 8, 11, 15, 18]}
    sales = [
        make_sale(f"2024-01-{n:02}", 1, 1, market_id=market)
        for market, days in open_days.items()
        for n in days
    ]
    gaps = auction_missing_days(
        spark,
        tables(auction_results=[*sales, *sales, make_sale(None, 1, 1)]),
        min_days=1,
    )
    outages = [
        (market, day("2024-01-05"), day("2024-01-16"), 8) for market in (1, 2, 3)
    ]
    assert_rows(gaps, [*outages, (4, day("2024-01-05"), None, 15)])


def test_refetch_detects_changed_lots_with_equal_totals(spark, tables):
    stored = [
        make_sale("2024-02-01", amount, 1, flower_gubn=None) for amount in (10, 90)
    ]
    data_dir = tables(
        auction_results=stored,
        auction_pages=make_auction_day_pages("2024-02-01", [50, 50]),
    )
    assert_rows(
        auction_refetch_changes(spark, data_dir),
        [(1, day("2024-02-01"), 2, 100, 2, 2, 100, 2)],
    )


def test_refetch_reports_only_complete_days_that_differ(spark, tables):
    unchanged = make_auction_day_pages("2024-02-01", [10])
    revised = make_auction_day_pages("2024-02-02", [20])
    failed = make_auction_day_pages("2024-02-03", [20])[:3]
    empty = make_auction_day_pages("2024-02-04", [])
    new = make_auction_day_pages("2024-02-05", [30, 30])
    stored = [make_sale(f"2024-02-0{n}", 10, 1, flower_gubn=None) for n in (1, 2, 3, 4)]
    data_dir = tables(
        auction_results=stored, auction_pages=unchanged + revised + failed + empty + new
    )
    expected = [
        (1, day("2024-02-02"), 1, 10, 1, 1, 20, 1),
        (1, day("2024-02-05"), 0, None, None, 2, 60, 2),
    ]
    assert_rows(auction_refetch_changes(spark, data_dir), expected)


def test_cancellation_reverses_at_most_one_sale(spark, tables):
    sold_twice = [(100, 2), (100, 2), (-100, -2)]
    cancelled_twice = [(30, 1), (-30, -1), (-30, -1)]
    unmatched = [(-7, -1)]
    non_cancellations = [(-100, 2), (-5, None)]
    lots = sold_twice + cancelled_twice + unmatched + non_cancellations
    data_dir = tables(
        auction_results=[make_sale("2024-01-05", *totals) for totals in lots]
    )
    assert_rows(auction_cancellations(spark, data_dir), [(1, "2024-01", 4, 2, 130, 3)])


@pytest.mark.parametrize("deliveries", [1, 2])
def test_cleanup_classifies_every_row_and_deduplicates_sales(
    spark, tables, warehouse, deliveries
):
    first_landed_at = datetime(2022, 1, 1)
    valid = [
        make_sale("2024-01-05", 10, 1),
        make_sale("2024-01-05", 10, 1, item_name=" 장미", landed_at=first_landed_at),
    ]
    cancelled = [
        make_sale("2024-01-05", *totals)
        for totals in ((200, 2), (-200, -2), (-200, -2))
    ]
    invalid = [make_sale("2024-01-05", -7, -1), make_sale(None, 3, 1)]
    data_dir = tables(auction_results=(valid + cancelled + invalid) * deliveries)
    summary = auction_sales_cleanup(spark, data_dir, warehouse.root)
    redelivered = (2, -190, -1) if deliveries == 1 else (8, -377, -2)
    verdicts = [
        ("ok", 1, 10, 1),
        ("cancelled", 2, 0, 0),
        ("not_positive", 1, -7, -1),
        ("redelivered", *redelivered),
    ]
    undated = [
        (None, "장미", verdict, 1, 3, 1)
        for verdict in ("no_date", "redelivered")[:deliveries]
    ]
    assert_rows(
        summary, [*(("2024-01", "장미", *verdict) for verdict in verdicts), *undated]
    )
    assert_rows(
        warehouse.read("clean_sales").select("item_name", "tot_amt", "landed_at"),
        [("장미", 10, first_landed_at)],
    )


@pytest.mark.parametrize(
    ("to_ymd", "withdrawn"), [("20231130", 1), ("20231231", 2), ("20240131", 4)]
)
def test_calendar_refetch_detects_withdrawn_entries_for_any_period_length(
    spark, tables, to_ymd, withdrawn
):
    dates = ["20231105", "20231205", "20231305", "20240105", "20240205"]
    stored = [
        {"school_code": "0000007", "event_ymd": ymd, "event_name": "졸업식"}
        for ymd in dates
    ]
    data_dir = tables(
        school_calendar=stored,
        calendar_pages=[make_calendar_page("20231101", to_ymd, [])],
    )
    assert_rows(
        calendar_refetch_changes(spark, data_dir).select("event_ymd"),
        [(ymd,) for ymd in dates[:withdrawn]],
    )

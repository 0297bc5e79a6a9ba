"""Example-based tests for the dashboard tables, their pipelines and incremental refreshes."""

from __future__ import annotations

from datetime import datetime

import pytest

from bloomtide.plans.dashboards.chains import (
    feeds_to_price_and_events,
    feeds_to_price_and_temp,
)
from bloomtide.plans.dashboards.daily_tables import (
    daily_price_and_event_list,
    daily_price_and_temp,
)
from bloomtide.plans.dashboards.incremental_prices import (
    daily_market_prices,
    daily_price_incremental_refresh,
    daily_price_versions,
)
from bloomtide.plans.dashboards.market_mart import market_daily_mart
from bloomtide.plans.quality.auction_checks import auction_validation
from tests.support import (
    assert_rows,
    make_auction_day_pages,
    make_auction_page,
    day,
    make_event,
    read_latest_progress,
    make_sale,
    stopping_at,
)


@pytest.fixture
def worked_example(tables):
    lots = [
        ("04", 1000, 10),
        ("04", 3000, 10),
        ("04", 2000, 20),
        ("05", 900, 3),
        ("15", 500, 5),
        ("15", 1, -5),
    ]
    temperatures = [("04", -1.5), ("05", None), ("06", 2.0), ("15", 0.0)]
    events = [
        ("04", "졸업식", 100),
        ("05", "졸업식", 99),
        ("06", "fair", 1),
        ("07", None, 300),
        ("14", "fair", 1),
    ]
    return tables(
        auction_results=[
            make_sale(f"2024-01-{n}", amount, quantity) for n, amount, quantity in lots
        ],
        weather_days=[
            {"stn_id": "108", "tm": day(f"2024-01-{n}"), "avg_ta": t}
            for n, t in temperatures
        ],
        event_list=[
            make_event(f"2024-01-{n}", name, count) for n, name, count in events
        ],
        markets=[{"market_id": 1, "stn_id": "108"}],
    )


def test_price_is_ratio_of_sums_and_null_for_zero_quantity(spark, worked_example):
    daily_price_and_temp(spark, worked_example)
    expected = [("04", -1.5, 150.0), ("05", None, 300.0), ("15", 0.0, None)]
    assert_rows(
        spark.table("daily_price_and_temp"),
        [("108", day(f"2024-01-{n}"), *rest) for n, *rest in expected],
    )


def test_events_are_filtered_by_threshold_and_cutoff(spark, worked_example):
    assert_rows(
        daily_price_and_event_list(spark, worked_example),
        [
            (day("2024-01-04"), 4000, 10, "졸업식", 500),
            (day("2024-01-04"), 2000, 20, "졸업식", 500),
            (day("2024-01-05"), 900, 3, None, None),
            (day("2024-01-06"), None, None, "fair", 5000),
            (day("2024-01-15"), 500, 5, None, None),
            (day("2024-01-15"), 1, -5, None, None),
        ],
    )


def test_threshold_cutoff_and_weights_are_configurable(spark, worked_example):
    options = {
        "min_graduations": 99,
        "cutoff": day("2024-01-15"),
        "graduation_weight": 2,
        "other_weight": 7,
    }
    weights = daily_price_and_event_list(spark, worked_example, **options).select(
        "modified_event_count"
    )
    assert_rows(weights.dropna(), [(200,), (200,), (198,), (7,), (7,)])


def test_mart_is_partitioned_by_month_with_additive_measures(
    spark, worked_example, warehouse
):
    period = {"first_day": day("2023-12-31"), "last_day": day("2024-01-31")}
    mart = market_daily_mart(spark, worked_example, warehouse.root, **period)
    assert_rows(mart.groupBy().sum("tot_amt", "event_weight"), [(7401, 10_500)])
    assert warehouse.table("market_daily_mart").partitions == {"2023-12", "2024-01"}


def test_validation_routes_each_row_to_exactly_one_table(
    spark, worked_example, warehouse
):
    auction_validation(spark, worked_example, warehouse.root)
    assert warehouse.read("auction_clean").count() == 5
    assert_rows(
        warehouse.read("auction_quarantine").select("tot_qty", "verdict"),
        [(-5, "not_positive")],
    )


def test_incremental_refresh_resumes_after_failure_and_skips_unchanged_partitions(
    spark, tables, warehouse
):
    rows = [
        make_sale("2023-11-01", 100, 1, landed_at=datetime(2023, 11, 1)),
        make_sale("2023-12-01", 100, 1, landed_at=datetime(2023, 12, 1)),
        make_sale("2023-12-01", 500, 1, landed_at=datetime(2024, 1, 1)),
        make_sale("2023-12-01", 300, 2, landed_at=datetime(2024, 2, 1)),
    ]
    data_dir = tables(auction_results=rows)
    table = daily_market_prices(warehouse)
    with stopping_at("daily_market_prices", after_commits=2):
        daily_price_incremental_refresh(spark, data_dir, warehouse.root)
    assert table.marks["applied_through"] == "2024-01-31T23:59:59.999999"
    (november_path,) = [path for path in table.paths if path.endswith("2023-11")]
    for _ in range(2):
        prices = daily_price_incremental_refresh(spark, data_dir, warehouse.root)
        assert_rows(
            prices,
            [
                (1, day("2023-11-01"), 100.0, 100.0, 0),
                (1, day("2023-12-01"), 100.0, 225.0, 2),
            ],
        )

    sale_at_watermark = make_sale("2023-12-01", 100, 1, landed_at=datetime(2024, 2, 1))
    for rows_written in (1, 0):
        prices = daily_price_incremental_refresh(
            spark, tables(auction_results=[*rows, sale_at_watermark]), warehouse.root
        )
        assert_rows(prices.select("price", "added_rows"), [(100.0, 0), (200.0, 3)])
        assert table.last_write.rows == rows_written
    assert november_path in table.paths


def test_daily_pipeline_run_reloads_only_landed_partition(spark, tables, warehouse):
    pages = make_auction_day_pages("2024-01-31", [1]) + make_auction_day_pages(
        "2024-02-01", [2]
    )
    feeds_to_price_and_temp(spark, tables(auction_pages=pages), warehouse.root)
    data_dir = tables(auction_pages=pages + make_auction_day_pages("2024-02-02", [3]))
    feeds_to_price_and_temp(spark, data_dir, warehouse.root, days=[day("2024-02-02")])
    assert warehouse.table("auction_results").last_write.partitions == {"2024-02-02"}
    assert_rows(warehouse.read("auction_results").select("tot_amt"), [(1,), (2,), (3,)])


def test_incremental_prices_include_late_arriving_day(spark, tables, warehouse):
    incomplete_pages = make_auction_day_pages("2024-02-01", [100])[
        :3
    ] + make_auction_day_pages("2024-02-02", [300])
    last_page = make_auction_page("2024-02-01", [], flower_gubn=4)
    for pages in (incomplete_pages, [*incomplete_pages, last_page]):
        feeds_to_price_and_temp(spark, tables(auction_pages=pages), warehouse.root)
        prices = daily_price_incremental_refresh(
            spark, warehouse.root, warehouse.root, cutoffs=()
        )
    assert_rows(
        prices,
        [
            (1, day("2024-02-01"), None, 100.0, 1),
            (1, day("2024-02-02"), 300.0, 300.0, 0),
        ],
    )


def test_incremental_prices_reflect_refetch_updates_and_deletes(
    spark, tables, warehouse
):
    initial_pages = make_auction_day_pages("2024-02-01", [100])
    initial_pages[1]["body"] = make_auction_page("2024-01-31", [7])["body"]
    for pages in (
        initial_pages,
        initial_pages + make_auction_day_pages("2024-02-01", [300]),
    ):
        feeds_to_price_and_temp(spark, tables(auction_pages=pages), warehouse.root)
        prices = daily_price_incremental_refresh(
            spark, warehouse.root, warehouse.root, cutoffs=()
        )
    assert_rows(prices, [(1, day("2024-02-01"), 100.0, 300.0, 1)])


def test_price_version_is_created_only_when_totals_change(spark, tables):
    arrivals = [
        (1, None, None),
        (2, 100, 2),
        (3, 0, 0),
        (4, 50, 1),
        (4, -50, -1),
        (6, -100, -2),
    ]
    rows = [
        make_sale("2024-01-01", amount, quantity, landed_at=datetime(2024, 1, n, 23))
        for n, amount, quantity in arrivals
    ]
    jan_1, jan_2, jan_6 = (day(f"2024-01-0{n}") for n in (1, 2, 6))
    versions = [
        (jan_1, jan_2, None, None, None),
        (jan_2, jan_6, 100, 2, 50.0),
        (jan_6, None, 0, 0, None),
    ]
    data_dir = tables(auction_results=rows)
    assert_rows(
        daily_price_versions(spark, data_dir),
        [(1, jan_1, *version) for version in versions],
    )
    assert_rows(
        daily_price_versions(spark, data_dir, known_on=jan_2),
        [(1, jan_1, *versions[1])],
    )


@pytest.mark.parametrize(
    ("chain", "finished", "published"),
    [
        (
            feeds_to_price_and_temp,
            [
                "landing/auction",
                "landing/weather",
                "auction_results",
                "weather_days",
                "daily_avg_temp",
            ],
            "daily_price_and_temp",
        ),
        (
            feeds_to_price_and_events,
            [
                "landing/calendar",
                "state/graduation_history",
                "state/event_list",
                "graduation_counts",
            ],
            "daily_price_and_event_list",
        ),
    ],
)
def test_restarted_pipeline_skips_completed_stages(
    spark, awkward_dir, warehouse, chain, finished, published
):
    with stopping_at(published):
        chain(spark, awkward_dir, warehouse.root)
    paths_before = [warehouse.table(name).paths for name in finished]
    restarted = chain(spark, awkward_dir, warehouse.root)
    assert all(paths_before) and paths_before == [
        warehouse.table(name).paths for name in finished
    ]
    assert_rows(restarted, chain(spark, awkward_dir))
    assert (
        read_latest_progress(warehouse.root, chain.__name__)[published]
        == restarted.count()
    )

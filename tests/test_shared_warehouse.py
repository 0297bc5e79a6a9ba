"""Tests that jobs sharing a seeded warehouse directory read and preserve each other's output."""

from __future__ import annotations

import pytest

from bloomtide.cli import main
from bloomtide.jobs import JOBS
from bloomtide.sources.tables import read_table
from bloomtide.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    make_auction_day_pages,
    make_calendar_page,
    day,
    make_event,
    read_latest_progress,
    make_response,
    make_sale,
    stopping_at,
    make_upload,
    make_weather_body,
)

FIRST = day("2024-01-01")
SECOND = day("2024-01-02")


@pytest.fixture
def folder(tables):
    history_request = {
        "stn_id": "090",
        "start_dt": "20220101",
        "end_dt": "20240229",
        "num_of_rows": 790,
    }
    return tables(
        auction_results=[make_sale(FIRST, 100, 1), make_sale(SECOND, 70, 1)],
        weather_days=[
            {"stn_id": "108", "tm": weather_date, "avg_ta": 1.0}
            for weather_date in (FIRST, SECOND)
        ],
        school_roster=[{"office_code": "Z01", "school_code": "0000007"}],
        school_calendar=[
            {"event_ymd": ymd, "event_name": "stored"}
            for ymd in ("20231205", "20240105", "soon")
        ],
        event_list=[make_event("2023-12-25", "listed", 1)],
        auction_pages=make_auction_day_pages("2024-01-01", [300]),
        weather_pages=[
            make_response(
                make_weather_body([{"tm": "2024-01-01", "avgTa": "5"}]),
                **history_request,
            )
        ],
        calendar_pages=[
            make_calendar_page("20240101", "20240131", [("20240102", "졸업식")] * 100)
        ],
        csv_files=[
            make_upload(
                "weather", "stnId,tm,avgTa\n108,2024-01-01,9.5\n108,2024-01-02,2"
            ),
            make_upload("auction", "saleDate,totAmt,totQty\n2024-01-01,50,2"),
            make_upload(
                "roster", "시도교육청코드,행정표준코드\nZ02,0000008".encode("cp949")
            ),
            make_upload("event_list", "header\n2024-01-01,uploaded,1"),
            make_upload("graduation_counts", "header\n2023-02-01,4"),
        ],
    )


@pytest.fixture
def run(spark, folder):
    return lambda job, **options: JOBS[job](spark, folder, folder, **options)


def test_pipelines_preserve_seeded_history(spark, run, folder):
    prices_df = run("feeds_to_price_and_temp")
    assert_rows(
        prices_df,
        [
            ("108", FIRST, 1.0, 300.0),
            ("090", FIRST, 5.0, 300.0),
            ("108", SECOND, 1.0, 70.0),
        ],
    )
    run("feeds_to_price_and_events", run_dates=[FIRST])
    event_dates_df = (
        read_table(spark, folder, "school_calendar").select("event_ymd").distinct()
    )
    assert_rows(event_dates_df, [("20231205",), ("20240102",), ("soon",)])


def test_fetch_uses_loaded_roster_and_preserves_seeded_responses(spark, run, folder):
    run("roster_cp949_load")
    run(
        "fetch_feeds",
        run_day=FIRST,
        transport=lambda feed, request: (200, "<RESULT/>"),
        retry_delay_seconds=0.0,
    )
    responses_df = read_table(spark, folder, "calendar_pages").orderBy("response_id")
    assert [row.school_code for row in responses_df.collect()] == ["0000007", "0000008"]


def test_job_reads_loaded_auction_files_via_table_override(spark, run, folder):
    run("auction_files_load")
    table_override_args = ["--table", "auction_results", "auction_files"]
    main(
        [
            "daily_price_and_temp",
            "--data-dir",
            folder,
            "--out-dir",
            folder,
            *table_override_args,
        ]
    )
    assert_rows(
        Warehouse(spark, folder).read("daily_price_and_temp"),
        [("108", FIRST, 1.0, 25.0)],
    )


def test_monthly_update_preserves_uploaded_events_and_counts(run):
    run("calendar_monthly_update", run_date=FIRST)
    run("event_list_load")
    run("graduation_counts_load")
    expected = [(FIRST, "uploaded", 1), (day("2023-02-01"), "졸업식", 4)]
    assert_rows(run("calendar_monthly_update", run_date=day("2024-02-01")), expected)
    assert_rows(run("merge_event_list"), expected)


def test_warehouse_refresh_is_idempotent_across_restart_and_rerun(spark, run, folder):
    with stopping_at("state/event_list"):
        run("warehouse_refresh", run_dates=[FIRST])
    auction_paths = Warehouse(spark, folder).table("auction_results").paths
    for _ in range(2):
        assert_rows(
            run("warehouse_refresh", run_dates=[FIRST]),
            [
                (day("2023-12-25"), 0, None, None, None, "listed", 5000),
                (FIRST, 2, 3.0, 300.0, 300, "uploaded", 5000),
                (SECOND, 1, 1.0, 70.0, 70, "졸업식", 500),
            ],
        )
    assert Warehouse(spark, folder).table("auction_results").paths == auction_paths
    assert read_latest_progress(folder, "warehouse_refresh")["failed_market_days"] == 0

"""Tests for updating the graduation history and event list across runs."""

from __future__ import annotations

import pytest

from bloomtide.plans.events.graduations import graduation_counts
from bloomtide.plans.events.maintenance import (
    EventState,
    backfill,
    calendar_monthly_update,
    merge_event_list,
    upsert_counts,
)
from bloomtide.plans.ingest.calendar_landing import calendar_monthly_landing
from tests.support import (
    assert_rows,
    make_calendar_page,
    day,
    make_event,
    read_file_lines,
    stopping_at,
    write_table,
)

RUN_DATE = day("2024-02-27")
ENTRIES = [
    ("20240227", "졸업식"),
    ("20240227", "졸업식 예행연습"),
    ("20240227", "제3회 졸업식"),
    ("20240228", "종업식"),
    (None, "졸업식"),
    ("20240230", "졸업식"),
    ("20240228", None),
    ("20240229", "졸업식"),
    ("20240301", "졸업식"),
]
CALENDAR = [{"event_ymd": ymd, "event_name": name} for ymd, name in ENTRIES]
HISTORY = [
    {"line_no": 1, **make_event("2024-01-31", None, 7)},
    {"line_no": 2, **make_event("2024-02-28", None, 4)},
]
LISTED_EVENTS = [
    make_event("2024-02-27", "holiday", 1),
    make_event("2024-02-29", "holiday", 0),
    make_event(None, "undated", 1),
]
EXPECTED_DAILY_COUNTS = [
    (day("2024-02-27"), 3),
    (day("2024-02-28"), 0),
    (day("2024-02-29"), 1),
]
EXPECTED_MERGED_EVENTS = [
    (day("2024-01-31"), "졸업식", 7),
    (day("2024-02-27"), "holiday", 1),
    (day("2024-02-29"), "졸업식", 1),
    (None, "undated", 1),
]


@pytest.fixture
def data_dir(tables):
    return tables(
        school_calendar=CALENDAR, graduation_history=HISTORY, event_list=LISTED_EVENTS
    )


def test_counts_every_day_in_period_and_reports_malformed_dates(
    spark, data_dir, warehouse
):
    overlapping_dates = [day("2024-02-28"), RUN_DATE, RUN_DATE]
    assert_rows(
        graduation_counts(spark, data_dir, warehouse.root, run_dates=overlapping_dates),
        EXPECTED_DAILY_COUNTS,
    )
    assert_rows(
        warehouse.read("reports/graduations_with_malformed_dates"),
        [(None, 1), ("20240230", 1)],
    )
    closing_ceremony_counts = graduation_counts(
        spark, data_dir, run_dates=[day("2024-02-28")], keyword="종업"
    )
    assert_rows(
        closing_ceremony_counts, [(day("2024-02-28"), 1), (day("2024-02-29"), 0)]
    )


def test_upsert_overwrites_counts_and_merge_prefers_listed_events(
    spark, data_dir, warehouse
):
    state = EventState(warehouse, data_dir)
    for _ in range(2):
        history = upsert_counts(spark, data_dir, warehouse.root, run_date=RUN_DATE)
        assert_rows(history, [(day("2024-01-31"), 7), *EXPECTED_DAILY_COUNTS])
        assert_rows(
            merge_event_list(spark, data_dir, warehouse.root), EXPECTED_MERGED_EVENTS
        )
    assert read_file_lines(state.history_file)[:3] == [
        "date,event_count",
        "2024-01-31,7",
        "2024-02-27,3",
    ]
    expected_lines = [
        f"{event_date or ''},{name},{count}"
        for event_date, name, count in EXPECTED_MERGED_EVENTS
    ]
    assert read_file_lines(state.event_file) == [
        "event_date,event_name,event_count",
        *expected_lines,
    ]


def test_missing_state_is_treated_as_empty(spark, tmp_path):
    write_table(tmp_path / "school_calendar.parquet", "school_calendar", CALENDAR)
    events = calendar_monthly_update(spark, str(tmp_path), run_date=RUN_DATE)
    assert_rows(
        events, [(day("2024-02-27"), "졸업식", 3), (day("2024-02-29"), "졸업식", 1)]
    )


def test_restart_between_stages_runs_only_second_stage(spark, data_dir, warehouse):
    state = EventState(warehouse, data_dir)
    with stopping_at("state/event_list"):
        calendar_monthly_update(spark, data_dir, warehouse.root, run_date=RUN_DATE)
    history_files = state.history_file.paths
    assert history_files and not state.event_file.exists
    assert_rows(
        calendar_monthly_update(spark, data_dir, warehouse.root, run_date=RUN_DATE),
        EXPECTED_MERGED_EVENTS,
    )
    assert state.history_file.paths == history_files
    assert_rows(
        warehouse.read("graduation_counts"),
        [(day("2024-01-31"), 7), *EXPECTED_DAILY_COUNTS],
    )


def test_monthly_update_uses_landed_calendar_data(spark, tables, out_dir):
    data_dir = tables(
        school_calendar=CALENDAR,
        school_roster=[{"office_code": "Z01", "school_code": "0000007"}],
        calendar_pages=[
            make_calendar_page("20240227", "20240229", [("20240228", "졸업식")] * 2)
        ],
    )
    calendar_monthly_landing(spark, data_dir, out_dir, run_dates=[RUN_DATE])
    events = calendar_monthly_update(spark, data_dir, out_dir, run_date=RUN_DATE)
    assert_rows(events, [(day("2024-02-28"), "졸업식", 2)])


def test_backfill_matches_monthly_runs_after_failure_and_rerun(spark, tables, tmp_path):
    data_dir = tables(
        school_calendar=CALENDAR,
        graduation_history=HISTORY[:1],
        event_list=LISTED_EVENTS,
    )
    months = {"first_month": day("2024-02-01"), "last_month": day("2024-03-01")}
    for run_date in months.values():
        monthly = calendar_monthly_update(
            spark, data_dir, str(tmp_path / "monthly"), run_date=run_date
        )
    counts = spark.table("graduation_counts")
    with stopping_at("state/event_list"):
        backfill(spark, data_dir, str(tmp_path / "at_once"), **months)
    for _ in range(2):
        backfilled = backfill(spark, data_dir, str(tmp_path / "at_once"), **months)
        assert_rows(
            backfilled.drop("graduation_count").dropna(subset=["event_count"]), monthly
        )
        assert_rows(backfilled.select("date", "graduation_count").dropna(), counts)

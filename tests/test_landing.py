"""Tests for ingest job output files and their behavior on reruns, failures and restarts."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from bloomtide.plans.ingest import auction_archive
from bloomtide.plans.ingest.auction_archive import (
    ArchiveMismatchError,
    compact_auction_files,
)
from bloomtide.plans.ingest.auction_catchup import auction_catchup
from bloomtide.plans.ingest.calendar_export import (
    calendar_cp949_export,
    calendar_export_table,
)
from bloomtide.plans.ingest.calendar_landing import (
    calendar_monthly_landing,
    calendar_xml_records,
    calendar_landing_table,
)
from bloomtide.schemas import CALENDAR_FIELDS, KOREAN_HEADERS, column_names
from bloomtide.sources.formats import CSV, write_files
from bloomtide.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_auction_day_pages,
    make_calendar_page,
    day,
    read_file_lines,
    read_latest_progress,
    make_sale,
    stopping_at,
)

ROSTER = [{"office_code": "Z01", "school_code": "0000007"}]
JANUARY = ("20240101", "20240131")
FEBRUARY = ("20240201", "20240229")


@pytest.fixture
def catchup_tables():
    history = [make_sale(f"2024-0{month}-10", 5, 5) for month in (1, 1, 2, 3, 5)] + [
        make_sale(None, 1, 1)
    ]
    pages = [
        *make_auction_day_pages("2024-01-10", [1]),
        *make_auction_day_pages("2024-02-10", []),
        *make_auction_day_pages("2024-03-10", [1])[:3],
        *make_auction_day_pages("2024-04-10", [1, 2]),
    ]
    return {"auction_results": history, "auction_pages": pages}


EXPECTED_CATCH_UP_ROWS = [
    (1, day("2024-01-10"), "replaced", 1, 1),
    (1, day("2024-02-10"), "empty", 1, 5),
    (1, day("2024-03-10"), "failed", 1, 5),
    (1, day("2024-04-10"), "added", 2, 2),
    (1, day("2024-05-10"), "untouched", 1, 5),
]


def test_catchup_respects_date_range_and_backfills_failed_and_refetched_days(
    spark, tables, catchup_tables, out_dir
):
    date_range = {"first_day": day("2024-02-10"), "last_day": day("2024-03-10")}
    outcomes = (
        auction_catchup(spark, tables(**catchup_tables), out_dir, **date_range)
        .orderBy("date")
        .collect()
    )
    assert [row.outcome for row in outcomes] == [
        "untouched",
        "empty",
        "failed",
        "untouched",
    ]

    catchup_tables["auction_pages"] += make_auction_day_pages(
        "2024-02-10", [1, 1]
    ) + make_auction_day_pages("2024-03-10", [1])
    backfilled = [
        (1, day("2024-02-10"), "replaced", 2, 2),
        (1, day("2024-03-10"), "replaced", 1, 1),
    ]
    assert_rows(
        auction_catchup(spark, tables(**catchup_tables), out_dir),
        EXPECTED_CATCH_UP_ROWS[:1] + backfilled + EXPECTED_CATCH_UP_ROWS[3:],
    )


def test_landing_overwrites_empty_month_and_preserves_failed_month(
    spark, tables, warehouse
):
    def run_landing(*pages):
        data_dir = tables(school_roster=ROSTER, calendar_pages=list(pages))
        run_dates = [day("2024-01-01"), day("2024-02-01")]
        return calendar_monthly_landing(
            spark, data_dir, warehouse.root, run_dates=run_dates
        )

    run_landing(
        make_calendar_page(*JANUARY, [("20240105", "a")]),
        make_calendar_page(*FEBRUARY, [("20240205", "b")]),
    )
    rerun_df = run_landing(
        make_calendar_page(*JANUARY, []),
        make_calendar_page(*FEBRUARY, [("20240205", "c")], p_size=1),
    )
    assert_rows(
        rerun_df.select("run_month", "outcome"),
        [("2024-01", "empty"), ("2024-02", "failed")],
    )
    assert_rows(
        calendar_landing_table(warehouse).read().select("run_month", "event_name"),
        [("2024-02", "b")],
    )
    assert (
        read_file_lines(calendar_landing_table(warehouse)).count(
            ",".join(column_names(CALENDAR_FIELDS))
        )
        == 2
    )
    failed_df = warehouse.read("reports/calendar_failed_requests")
    assert_rows(failed_df, [("Z01", "0000007", *FEBRUARY, 2, "missing", 0)])
    progress = read_latest_progress(warehouse.root, "calendar_monthly_landing")
    assert progress == {"rows_by_month": {"2024-01": 0, "2024-02": None}}


def test_landing_accepts_cp949_roster_file_and_mid_month_run_date(
    spark, tables, tmp_path
):
    roster_path = tmp_path / "schools.csv"
    roster_path.write_text(
        "학교명,행정표준코드,시도교육청코드\r\n똠,0000007,Z01\r\n없음,,Z01\r\n", "cp949"
    )
    data_dir = tables(
        calendar_pages=[
            make_calendar_page("20240227", "20240229", [("20240228", "졸업식")])
        ]
    )
    landed_df = calendar_monthly_landing(
        spark, data_dir, run_dates=[day("2024-02-27")], roster_file=str(roster_path)
    )
    assert_rows(
        landed_df.select("run_month", "outcome", "event_name"),
        [("2024-02", "landed", "졸업식")],
    )
    with pytest.raises(ValueError, match="one run date for each month"):
        calendar_monthly_landing(
            spark, data_dir, run_dates=[day("2024-02-01"), day("2024-02-27")]
        )


def test_unusable_calendar_responses_are_reported(spark, tables, warehouse):
    pages = [
        make_calendar_page(*JANUARY, [], **overrides)
        for overrides in ({}, {"http_status": None}, {"body": "<cut"})
    ]
    calendar_xml_records(spark, tables(calendar_pages=pages), warehouse.root)
    report_df = warehouse.read("reports/calendar_unusable_responses").select(
        "response_id", "state"
    )
    assert_rows(
        report_df,
        [
            (pages[1]["response_id"], "http_error"),
            (pages[2]["response_id"], "unreadable"),
        ],
    )


def test_export_writes_cp949_and_rerun_overwrites_affected_months(
    spark, tables, warehouse
):
    def run_export(*entries):
        rows = [{"event_ymd": ymd, "event_name": name} for ymd, name in entries]
        calendar_cp949_export(spark, tables(school_calendar=rows), warehouse.root)

    run_export(("20240105", "old"), ("20240205", "kept"))
    run_export(("20240106", "똠🌷?"), ("20240230", "no such day"))
    export_table = calendar_export_table(warehouse)
    assert export_table.partitions == {"학사일정_2024년01월", "학사일정_2024년02월"}
    lines = {line.strip(",") for line in read_file_lines(export_table, "cp949")}
    assert lines == {",".join(KOREAN_HEADERS.values()), "20240106,똠?", "20240205,kept"}
    assert_rows(
        warehouse.read("reports/calendar_rows_without_date").select("event_ymd"),
        [("20240230",)],
    )


@pytest.fixture
def daily_files(spark, tables, tmp_path):
    sale_dates = ["2024-01-01", "2024-01-31", "2024-01-31", "2024-02-01", None]
    rows = [
        make_sale(sale_date, 10, 2, variety_name=name)
        for sale_date in sale_dates
        for name in ('a, "b"\n', "", None)
    ]
    source_df = read_table(spark, tables(auction_results=rows), "auction_results")
    write_files(source_df, str(tmp_path / "landing"), CSV, "sale_date")
    return str(tmp_path / "landing"), source_df


def test_compaction_skips_completed_months_and_rewrites_changed_months(
    spark, daily_files, warehouse
):
    (landing_dir, source_df), archive = daily_files, auction_archive.auction_archive(
        warehouse
    )
    with stopping_at("auction_archive", after_commits=1):
        compact_auction_files(spark, landing_dir, warehouse.root, bytes_per_commit=1)
    (january_path,) = archive.paths
    totals_df = compact_auction_files(spark, landing_dir, warehouse.root)
    expected = [
        ("2024-01", 1, 9, 2, 1, 90, 18),
        ("2024-02", 1, 3, 1, 1, 30, 6),
        (None, 1, 3, 0, 1, 30, 6),
    ]
    assert_rows(totals_df, expected)
    assert_rows(archive.read().select(source_df.columns), source_df)
    assert [len(list(Path(path).glob("*.parquet"))) for path in archive.paths] == [
        1,
        1,
        1,
    ]

    write_files(
        source_df.drop("sale_date").limit(1), f"{landing_dir}/sale_date=2024-02-09", CSV
    )
    compact_auction_files(spark, landing_dir, warehouse.root)
    assert (archive.last_write.partitions, archive.read().count()) == ({"2024-02"}, 16)
    assert january_path in archive.paths


def test_month_with_row_count_mismatch_is_not_published(spark, daily_files, warehouse):
    def write_with_dropped_rows(df, *args):
        write_files(df.dropna(subset=["variety_name"]), *args)

    with mock.patch(
        "bloomtide.sources.warehouse.write_files", write_with_dropped_rows
    ), pytest.raises(ArchiveMismatchError):
        compact_auction_files(spark, daily_files[0], warehouse.root)
    assert not auction_archive.auction_archive(warehouse).exists


def test_compaction_fails_on_file_outside_daily_partitions(
    spark, daily_files, warehouse
):
    landing_dir, source_df = daily_files
    write_files(source_df, f"{landing_dir}/day=2024-02-09", CSV)
    with pytest.raises(ValueError, match="does not lie in a folder"):
        compact_auction_files(spark, landing_dir, warehouse.root)

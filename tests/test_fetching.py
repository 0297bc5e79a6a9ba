"""Tests for feed fetching with stub transports. No test opens a connection, and the API key and URL are fake."""

from __future__ import annotations

import io
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, quote_plus, urlsplit

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from bloomtide.cli import main
from bloomtide.jobs import JOBS
from bloomtide.plans.ingest.live_fetch import fetch_feeds, fetch_range, refetch_feeds
from bloomtide.sources import feeds
from bloomtide.sources.feeds import WEATHER
from bloomtide.sources.fetching import HttpTransport, _as_requests
from bloomtide.sources.warehouse import Warehouse
from bloomtide.streaming.responses import stream_auction_day_completion
from tests.support import (
    assert_rows,
    make_auction_body,
    make_calendar_body,
    day,
    stopping_at,
    make_weather_body,
    write_table,
)

RUN_DAY = day("2024-03-01")
KEY = "made-up/key+1="
REQUEST = {
    "stn_id": "108",
    "start_dt": "20220101",
    "end_dt": "20240229",
    "num_of_rows": 790,
}


def make_flaky_transport(call_log: Path, failures: int):
    """Return a stub transport where auction category n has (n - 1) / 2 pages and page 2 fails ``failures`` times."""
    auction_bodies = {
        size: make_auction_body([{"totQty": 1}] * size) for size in (0, 1500, 3000)
    }
    static_bodies = {
        "weather": make_weather_body([{"tm": "2024-02-29"}] * 790),
        "calendar": "<RESULT/>",
    }
    attempts = Counter()

    def transport(feed, request):
        with call_log.open("a") as log:
            print(feed.name, TaskContext.get().partitionId(), file=log)
        if feed.name in static_bodies:
            return 200, static_bodies[feed.name]
        category = request["flower_gubn"]
        page = request["current_page"]
        attempts[category, page] += 1
        if page == 2 and attempts[category, page] <= failures:
            return 503, "busy"
        return 200, auction_bodies[min(3000, 1500 * (category - 1) - 3000 * (page - 1))]

    return transport


@pytest.fixture
def fetch(spark, tables, out_dir, tmp_path):
    data_dir = tables(
        markets=[{"market_id": 1, "stn_id": "108"}],
        weather_days=[{"stn_id": "108"}, {"stn_id": "090"}],
        school_roster=[
            {"office_code": "Z01", "school_code": code}
            for code in ("1", "1", "2", None)
        ],
    )

    def run(failures):
        call_log = tmp_path / "calls.txt"
        call_log.write_text("")
        options = {"concurrency": 3, "retry_delay_seconds": 0.0}
        fetch_feeds(
            spark,
            data_dir,
            out_dir,
            run_day=RUN_DAY,
            transport=make_flaky_transport(call_log, failures),
            **options,
        )
        calls = [line.split() for line in call_log.read_text().splitlines()]
        assert all(int(partition_id) < 3 for _, partition_id in calls)
        return Counter(feed for feed, _ in calls)

    return run


def test_task_retry_does_not_duplicate_rows_or_counts(spark, tables, warehouse):
    calls = Counter()

    def transport(feed, request):
        calls[feed.name] += 1
        if calls[feed.name] == 250 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        return 200, "<RESULT/>"

    data_dir = tables(
        school_roster=[
            {"office_code": "Z01", "school_code": str(n)} for n in range(300)
        ]
    )
    fetch_feeds(
        spark,
        data_dir,
        warehouse.root,
        run_day=RUN_DAY,
        concurrency=1,
        transport=transport,
    )
    assert_rows(
        warehouse.read("calendar_pages").select("school_code"),
        [(str(n),) for n in range(300)],
    )
    assert warehouse.rows_written("calendar_pages") == 300


def test_pagination_reports_repeated_pages_but_allows_long_results(
    spark, tables, warehouse
):
    def transport(feed, request):
        page = request["p_index"] if request["school_code"] == "long" else 0
        return (
            200,
            f"<all><asked>{request['p_index']}</asked>{f'<row><n>{page}</n></row>' * 1000 * (page < 40)}</all>",
        )

    data_dir = tables(
        school_roster=[
            {"office_code": "Z01", "school_code": code} for code in ("long", "endless")
        ]
    )
    for _ in range(2):
        fetch_feeds(
            spark, data_dir, warehouse.root, run_day=RUN_DAY, transport=transport
        )
        failed = warehouse.read("reports/calendar_failed_fetches")
        assert_rows(
            failed.select("school_code", "p_index", "reason"),
            [("endless", 2, "repeated_page")],
        )
    assert warehouse.read("calendar_pages").filter("school_code = 'long'").count() == 40


def make_stub_fetcher(amounts, entries=()):
    """Return fetch options that stub auction pages with ``amounts`` (HTTP 500 if None) and calendars with ``entries``."""
    auction_response = (
        (200, make_auction_body([{"totAmt": amount} for amount in amounts]))
        if amounts is not None
        else (500, "")
    )
    responses = {
        "auction": auction_response,
        "calendar": (200, make_calendar_body([{"EVENT_NM": name} for name in entries])),
    }
    return {
        "transport": lambda feed, request: responses[feed.name],
        "retry_delay_seconds": 0.0,
    }


@pytest.fixture
def one_market(tables):
    return tables(
        markets=[{"market_id": 1}],
        school_roster=[{"office_code": "Z01", "school_code": "1"}],
    )


def test_fetch_range_backfills_gaps_found_by_audit(spark, one_market):
    gaps = [
        (1, day("2024-01-01"), day("2024-01-03")),
        (2, day("2024-01-08"), None),
        (3, day("2024-01-09"), None),
    ]
    Warehouse(spark, one_market).publish(
        "gaps", spark.createDataFrame(gaps, ["market_id", "last_seen", "next_seen"])
    )
    period = {"first_day": day("2024-01-01"), "last_day": day("2024-01-09")}
    calls = fetch_range(
        spark, one_market, gaps="gaps", **period, **make_stub_fetcher([])
    ).filter("flower_gubn = 1")
    assert_rows(
        calls.select("market_id", "period_start"),
        [(1, day("2024-01-02")), (2, day("2024-01-09"))],
    )


def test_refetch_fills_empty_day_clears_empty_month_and_resumes(spark, one_market):
    def refetch(amounts, entries):
        options = {
            "days": [RUN_DAY],
            "months": [RUN_DAY],
            **make_stub_fetcher(amounts, entries),
        }
        periods = refetch_feeds(spark, one_market, one_market, **options)
        return [tuple(period[3:]) for period in periods.orderBy("feed").collect()]

    assert refetch([], ["졸업식", "other"]) == [("empty", 0, 0), ("landed", 2, 1)]
    with stopping_at("calendar_pages"):
        refetch([5], [])
    assert refetch([999], []) == [("landed", 4, 20), ("empty", 0, 0)]
    assert refetch(None, [])[0] == ("failed", 4, 20)


def test_refetch_parses_each_logged_response_once_and_reports_failures(
    spark, one_market, monkeypatch
):
    parse_counts = Counter()
    evaluate_once = feeds.evaluate_once

    def spy_evaluate_once(responses, name, value):
        parse_counts.update(
            responses.select(
                F.lit("p_index" in responses.columns), "response_id"
            ).collect()
        )
        return evaluate_once(responses, name, value)

    monkeypatch.setattr(feeds, "evaluate_once", spy_evaluate_once)
    periods = refetch_feeds(
        spark,
        one_market,
        one_market,
        days=[RUN_DAY],
        months=[RUN_DAY],
        **make_stub_fetcher(None, ["졸업식"]),
    )
    assert_rows(
        periods.select("feed", "outcome", "rows"),
        [("auction", "failed", 0), ("calendar", "landed", 1)],
    )
    warehouse = Warehouse(spark, one_market)
    assert_rows(
        warehouse.read("reports/auction_failed_fetches").select("flower_gubn"),
        [(1,), (2,), (3,), (4,)],
    )
    response_count = sum(
        warehouse.read(log).count() for log in ("auction_pages", "calendar_pages")
    )
    assert list(parse_counts.values()) == [1] * response_count


def test_requests_preserve_native_python_values_and_nulls():
    populated_row = {
        "market_id": 2**60 + 1,
        "base_date": day("9999-12-31"),
        "code": "007",
        "at": datetime(2024, 3, 1, 9),
    }
    schema = pa.RecordBatch.from_pylist([populated_row]).schema
    null_row = dict.fromkeys(populated_row)
    for rows in ([populated_row], [populated_row, null_row], [null_row], []):
        assert repr(
            list(_as_requests(pa.RecordBatch.from_pylist(rows, schema)))
        ) == repr(rows)


def test_multiple_markets_require_market_id_url_placeholder(spark, tables):
    data_dir = tables(markets=[{"market_id": 1}, {"market_id": 2}])
    with pytest.raises(ValueError, match="must hold {market_id}"):
        fetch_feeds(
            spark,
            data_dir,
            run_day=RUN_DAY,
            transport=HttpTransport({"auction": "https://feeds.invalid"}),
        )


def test_daily_schedule_runs_for_two_days_from_empty_warehouse(spark, warehouse):
    roster = [{"office_code": "Z01", "school_code": "0000007"}]
    markets = [{"market_id": 1, "office_code": "Z01", "stn_id": "108"}]
    for name, rows in (
        ("markets", markets),
        ("school_roster", roster),
        ("event_list", []),
    ):
        write_table(Path(warehouse.root, f"{name}.parquet"), name, rows)
    dir_args = ["--data-dir", warehouse.root, "--out-dir", warehouse.root]
    for yesterday, today, amount in (
        ("2024-01-31", "2024-02-01", 100),
        ("2024-02-01", "2024-02-02", 300),
    ):
        bodies = {
            "auction": make_auction_body(
                [{"saleDate": today, "totAmt": amount, "totQty": 2}]
            ),
            "weather": make_weather_body([{"tm": yesterday, "avgTa": "-1.5"}]),
            "calendar": make_calendar_body(
                [
                    {
                        "ATPT_OFCDC_SC_CODE": "Z01",
                        "AA_YMD": "20240202",
                        "EVENT_NM": "졸업식",
                    }
                ]
                * 100
            ),
        }

        def transport(feed, request, bodies=bodies):
            return 200, bodies[feed.name]

        fetch_feeds(
            spark,
            warehouse.root,
            warehouse.root,
            run_day=day(today),
            transport=transport,
        )
        main(
            ["feeds_to_price_and_temp", "--run-day", today, "--days", today, *dir_args]
        )
        main(
            [
                "feeds_to_price_and_events",
                "--run-dates",
                "2024-02-01",
                "--cutoff",
                "2024-03-01",
                *dir_args,
            ]
        )
    assert_rows(
        warehouse.read("daily_price_and_temp"), [("108", day("2024-02-01"), -1.5, 50.0)]
    )
    expected = [
        (day("2024-02-01"), 400, 2, None, None),
        (day("2024-02-02"), 1200, 2, "졸업식", 500),
    ]
    assert_rows(warehouse.read("daily_price_and_event_list"), expected)

    # Downstream analytics jobs need only the tables in the warehouse after the scheduled runs.
    mart = JOBS["market_daily_mart"](
        spark, warehouse.root, first_day=day(today), last_day=day(today)
    )
    assert_rows(mart, [(1, day(today), 1200, 8, 150.0, None, 100, 500)])
    assert_rows(
        JOBS["auction_validation"](spark, warehouse.root).select("row_count"), [(8,)]
    )
    assert JOBS["event_count_reconciliation"](spark, warehouse.root).isEmpty()


@pytest.fixture
def urlopen(monkeypatch):
    monkeypatch.setenv("BLOOMTIDE_WEATHER_KEY", KEY)
    with mock.patch("bloomtide.sources.fetching.urlopen") as mock_urlopen:
        yield mock_urlopen


TRANSPORT = HttpTransport({"weather": "https://feeds.invalid/{stn_id}"})


def test_api_key_is_sent_in_request_and_redacted_from_response(urlopen):
    error_body = io.BytesIO(f"bad key {KEY} in ?k={quote_plus(KEY)}".encode())
    urlopen.side_effect = HTTPError(
        "https://feeds.invalid", 403, "Forbidden", {}, error_body
    )
    assert TRANSPORT(WEATHER, REQUEST) == (403, "bad key *** in ?k=***")
    url = urlsplit(urlopen.call_args.args[0])
    assert url.path == "/108"
    assert {"serviceKey": KEY, "stnIds": "108", "numOfRows": "790"}.items() <= dict(
        parse_qsl(url.query)
    ).items()


def test_api_key_is_not_serialized_with_transport(monkeypatch):
    monkeypatch.setenv("BLOOMTIDE_WEATHER_KEY", KEY)
    assert KEY.encode() not in cloudpickle.dumps(TRANSPORT)


@pytest.mark.parametrize("error", [TimeoutError(), URLError(f"cannot reach ?k={KEY}")])
def test_network_error_returns_no_status_or_body(urlopen, error):
    urlopen.side_effect = error
    assert TRANSPORT(WEATHER, REQUEST) == (None, None)


def test_missing_api_key_raises_with_env_var_name_before_request(urlopen, monkeypatch):
    monkeypatch.delenv("BLOOMTIDE_WEATHER_KEY")
    with pytest.raises(RuntimeError, match="BLOOMTIDE_WEATHER_KEY"):
        TRANSPORT(WEATHER, REQUEST)
    urlopen.assert_not_called()

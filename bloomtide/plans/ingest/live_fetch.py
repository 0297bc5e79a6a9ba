"""Populate the response logs from the live feeds with daily fetches, range backfills and refetches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.events import GRADUATION
from bloomtide.functions.parsing import compact_date
from bloomtide.functions.periods import Period, batch_by_size, month_starts
from bloomtide.functions.sales import row_count
from bloomtide.operators.paging import (
    REPEATED_PAGE,
    get_failed_requests,
    classify_responses,
    resolve_pagination,
)
from bloomtide.operators.rows import create_literal_df, union_all
from bloomtide.plans.ingest.auction_landing import (
    MARKET_DAY,
    category_fetches,
    land_auction_days,
    landed_auctions,
    market_day_outcomes,
)
from bloomtide.plans.ingest.calendar_landing import (
    land_calendar_months,
    calendar_landing_table,
    build_school_fetches,
)
from bloomtide.plans.ingest.weather_snapshot import history_request
from bloomtide.plans.quality.feed_audits import summarise_responses
from bloomtide.session import checkpoint_reliably, materialize
from bloomtide.sources.feeds import (
    AUCTION,
    CALENDAR,
    WEATHER,
    Feed,
    count_records,
    is_readable,
    materialize_parsed_responses,
)
from bloomtide.sources.fetching import Fetcher, HttpTransport, Transport
from bloomtide.sources.tables import read_markets_repartitioned, read_table
from bloomtide.sources.warehouse import Warehouse

# Maximum page size supported by each paginated API.
PAGE_SIZES = {AUCTION: 3000, CALENDAR: 1000}

FETCHES_PER_COMMIT = 1_000_000

# The request column that identifies the day or month of a fetch.
_PERIOD_COLUMNS = {AUCTION: "base_date", WEATHER: "end_dt", CALENDAR: "from_ymd"}

# monotonically_increasing_id() starts the ids of partition n at n * 2**33.
_IDS_PER_TASK = 2**33


def _read_response_log(
    warehouse: Warehouse, feed: Feed, min_response_id: int | None = None
) -> DataFrame:
    log = read_table(warehouse.spark, warehouse.root, feed.log_table, missing_ok=True)
    return (
        log
        if min_response_id is None
        else log.filter(F.col("response_id") >= min_response_id)
    )


def next_response_id(warehouse: Warehouse, feed: Feed) -> int:
    """Return an id greater than every response id in the feed's log."""
    stored_next_id = warehouse.table(feed.log_table).marks.get("next_response_id")
    return (
        stored_next_id
        or (
            _read_response_log(warehouse, feed).agg(F.max("response_id")).first()[0]
            or 0
        )
        + 1
    )


def _find_pending_requests(
    fetches: DataFrame, responses: DataFrame, feed: Feed
) -> DataFrame:
    """Return the pending request for each incomplete fetch, given ``responses`` with record counts."""
    if feed.page_column:
        return get_failed_requests(
            resolve_pagination(fetches, classify_responses(responses, feed), feed), feed
        )
    return fetches.join(responses.filter(is_readable()), feed.request_keys, "left_anti")


def _build_resume_requests(pending_requests: DataFrame, feed: Feed) -> DataFrame:
    """Build requests to resume each fetch. A repeated page restarts at page 1, the only way to detect a repeat."""
    if not feed.page_column:
        return pending_requests
    page = (
        F.when(F.col("reason") == REPEATED_PAGE, 1)
        .otherwise(F.col(feed.page_column))
        .alias(feed.page_column)
    )
    return pending_requests.select(
        *feed.fetch_keys, page, F.lit(PAGE_SIZES[feed]).alias(feed.size_column)
    )


def _append_to_log(
    warehouse: Warehouse, feed: Feed, requests: DataFrame, fetcher: Fetcher
) -> None:
    """Send ``requests`` and append the responses to the log directly from each fetching task. If a task is
    retried, only the successful attempt is committed, so no response is stored twice.
    """
    first_id = next_response_id(warehouse, feed)
    response_id = (F.monotonically_increasing_id() + first_id).alias("response_id")
    commit_metadata = {
        "next_response_id": first_id + fetcher.concurrency * _IDS_PER_TASK
    }
    warehouse.table(feed.log_table).append(
        fetcher.fetch(requests, feed).select(response_id, "*"), commit_metadata
    )


def fetch_unfinished(
    warehouse: Warehouse,
    feed: Feed,
    fetches: DataFrame,
    fetcher: Fetcher,
    min_response_id: int | None = None,
    fetches_per_commit: int = FETCHES_PER_COMMIT,
    for_landing: bool = False,
) -> DataFrame:
    """Run the ``fetches`` that are not complete in the log, ignoring responses before ``min_response_id``.

    Whole periods are committed in batches sized by ``fetches_per_commit``, which limits the calls lost to an
    interruption. Fetches that remain incomplete go to ``reports/<feed>_failed_fetches``. Returns this run's
    responses with ``state`` and ``record_count`` in place of their bodies. With ``for_landing``, returns all
    responses from ``min_response_id`` onward with their ``records``, so landing need not parse the bodies again.
    """
    period = F.col(_PERIOD_COLUMNS[feed])

    def checkpoint_record_counts(responses: DataFrame) -> DataFrame:
        return checkpoint_reliably(count_records(responses, feed).drop("body"))

    first_period, last_period = fetches.agg(
        F.min(period).cast("string"), F.max(period).cast("string")
    ).first()
    prior_responses = checkpoint_record_counts(
        _read_response_log(warehouse, feed, min_response_id).filter(
            period.between(first_period, last_period)
        )
    )
    requests = checkpoint_reliably(
        _build_resume_requests(
            _find_pending_requests(fetches, prior_responses, feed), feed
        )
    )
    first_id = next_response_id(warehouse, feed)
    counts_by_period = sorted(requests.groupBy(period.cast("string")).count().collect())
    for periods in batch_by_size(counts_by_period, fetches_per_commit):
        _append_to_log(
            warehouse,
            feed,
            requests.filter(period.between(periods[0], periods[-1])),
            fetcher,
        )
    if not warehouse.table(feed.log_table).exists:
        # The landing jobs expect the log to exist, even if there were no requests to send.
        _append_to_log(warehouse, feed, requests, fetcher)

    if for_landing:
        fetched = responses = materialize_parsed_responses(
            _read_response_log(warehouse, feed, min_response_id), feed
        )
    else:
        fetched = checkpoint_record_counts(
            _read_response_log(warehouse, feed, first_id)
        )
        responses = prior_responses.union(fetched)
    warehouse.report(
        f"{feed.name}_failed_fetches", _find_pending_requests(fetches, responses, feed)
    )
    return fetched


def _build_live_fetcher(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None,
    concurrency: int,
    retry_delay_seconds: float,
) -> Fetcher:
    transport = transport or HttpTransport.from_settings(spark)
    is_single_market_url = (
        isinstance(transport, HttpTransport)
        and "{market_id}" not in transport.urls[AUCTION.name]
    )
    if (
        is_single_market_url
        and read_table(spark, data_dir, "markets")
        .select("market_id")
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(
            "with several markets the auction URL must hold {market_id}, or all would get the same sales"
        )
    return Fetcher(transport, concurrency, retry_delay_seconds)


def fetch_day(
    warehouse: Warehouse, data_dir: str, run_day: date, fetcher: Fetcher
) -> DataFrame:
    """Fetch the auctions for ``run_day``, the weather history to date and that month's school calendars."""
    spark = warehouse.spark
    markets = read_table(spark, data_dir, "markets")
    stored_weather = read_table(spark, data_dir, "weather_days", missing_ok=True)
    stations = (
        stored_weather.select("stn_id")
        .union(markets.select("stn_id"))
        .dropna()
        .distinct()
    )
    month = Period.rest_of_month(run_day.replace(day=1))
    fetches_by_feed = {
        AUCTION: category_fetches(markets.withColumn("base_date", F.lit(run_day))),
        WEATHER: stations.withColumns(
            {name: F.lit(value) for name, value in history_request(run_day).items()}
        ),
        CALENDAR: build_school_fetches(
            read_table(spark, data_dir, "school_roster"), [month]
        ),
    }
    responses = {
        feed: fetch_unfinished(warehouse, feed, fetches, fetcher)
        for feed, fetches in fetches_by_feed.items()
    }
    return summarise_responses(responses, ["feed"])


def fetch_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_day: date,
    concurrency: int = 8,
    retry_delay_seconds: float = 5.0,
    transport: Transport | None = None,
) -> DataFrame:
    """Call the three feeds for every market, station and roster school, and log the responses.

    Rerunning a day sends only the pending requests. The landing jobs take ``out_dir`` as their
    ``data_dir``. Returns a per-feed summary of this run's responses.
    """
    fetcher = _build_live_fetcher(
        spark, data_dir, transport, concurrency, retry_delay_seconds
    )
    return fetch_day(Warehouse(spark, out_dir), data_dir, run_day, fetcher)


def _build_paginated_fetches(
    market_days: DataFrame, roster: DataFrame, months: Sequence[date]
) -> dict[Feed, DataFrame]:
    school_fetches = build_school_fetches(
        roster, [Period.rest_of_month(month) for month in months]
    )
    return {
        AUCTION: category_fetches(market_days.select(*MARKET_DAY).distinct()),
        CALENDAR: school_fetches,
    }


def _build_call_report(responses: DataFrame, feed: Feed) -> DataFrame:
    period = F.col(_PERIOD_COLUMNS[feed])
    return responses.withColumns(
        {
            "feed": F.lit(feed.name),
            "period_start": period if feed is AUCTION else compact_date(period),
            "page_no": F.col(feed.page_column),
            "attempt": F.row_number().over(
                Window.partitionBy(*feed.request_keys).orderBy("response_id")
            ),
        }
    )


def fetch_periods(
    warehouse: Warehouse,
    market_days: DataFrame,
    roster: DataFrame,
    months: Sequence[date],
    fetcher: Fetcher,
    fetches_per_commit: int = FETCHES_PER_COMMIT,
) -> DataFrame:
    """Fetch auctions per ``market_id`` and ``base_date``, and calendars for ``months``. Returns one row per call."""
    call_reports = [
        _build_call_report(
            fetch_unfinished(
                warehouse, feed, fetches, fetcher, fetches_per_commit=fetches_per_commit
            ),
            feed,
        )
        for feed, fetches in _build_paginated_fetches(
            market_days, roster, months
        ).items()
    ]
    request_columns = [
        "feed",
        "market_id",
        "flower_gubn",
        "office_code",
        "school_code",
        "period_start",
        "page_no",
    ]
    return union_all(call_reports).select(
        *request_columns, "attempt", "response_id", F.col("record_count").cast("bigint")
    )


def _build_market_days(
    spark: SparkSession, data_dir: str, days: Period, gaps: str | None
) -> DataFrame:
    """Return a row per market and date in ``days``, limited to each market's gaps if a ``gaps`` table is given."""
    if not gaps:
        return read_markets_repartitioned(spark, data_dir).withColumn(
            "base_date", F.explode(days.days())
        )
    start_date = F.greatest(F.date_add("last_seen", 1), F.lit(days.first))
    end_date = F.least(F.date_sub("next_seen", 1), F.lit(days.last))
    overlapping_gaps = (
        Warehouse(spark, data_dir).read(gaps).filter(start_date <= end_date)
    )
    return overlapping_gaps.withColumn(
        "base_date", F.explode(F.sequence(start_date, end_date))
    )


def fetch_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date,
    last_day: date,
    first_month: date | None = None,
    last_month: date | None = None,
    gaps: str | None = None,
    concurrency: int = 8,
    retry_delay_seconds: float = 5.0,
    fetches_per_commit: int = FETCHES_PER_COMMIT,
    transport: Transport | None = None,
) -> DataFrame:
    """Backfill a range of auction days and calendar months in one run, and log the responses.

    The months default to those covered by the date range. ``gaps`` names a published ``auction_missing_days``
    result and limits each market to its missing days. A restart runs only incomplete fetches, and failures are
    listed under ``reports/``. Returns one row per call, with its record count or null if it failed.
    """
    market_days = _build_market_days(spark, data_dir, Period(first_day, last_day), gaps)
    months = month_starts(first_month or first_day, last_month or last_day)
    fetcher = _build_live_fetcher(
        spark, data_dir, transport, concurrency, retry_delay_seconds
    )
    roster = read_table(spark, data_dir, "school_roster", missing_ok=True)
    return fetch_periods(
        Warehouse(spark, out_dir),
        market_days,
        roster,
        months,
        fetcher,
        fetches_per_commit,
    )


def _reland_auctions(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    outcomes = market_day_outcomes(land_auction_days(warehouse, responses).rows)
    landing_table = landed_auctions(warehouse)
    by_market_day = landing_table.read(landing_table.partitions_in(outcomes)).groupBy(
        *MARKET_DAY
    )
    summary = outcomes.join(
        by_market_day.agg(row_count("rows"), F.sum("tot_amt").alias("total")),
        MARKET_DAY,
        "left",
    )
    return summary.withColumns(
        {"feed": F.lit(AUCTION.name), "period_start": F.col("base_date")}
    )


def _reland_calendars(
    warehouse: Warehouse, counts_by_month: Mapping[str, int | None]
) -> DataFrame:
    outcomes = [
        (month, {None: "failed", 0: "empty"}.get(count, "landed"))
        for month, count in counts_by_month.items()
    ]
    graduation_count = F.count_if(F.col("event_name").contains(GRADUATION)).alias(
        "total"
    )
    monthly_totals = (
        calendar_landing_table(warehouse)
        .read(counts_by_month)
        .groupBy("run_month")
        .agg(row_count("rows"), graduation_count)
    )
    summary = create_literal_df(
        warehouse.spark, outcomes, "run_month string, outcome string"
    ).join(monthly_totals, "run_month", "left")
    return summary.withColumns(
        {"feed": F.lit(CALENDAR.name), "period_start": F.col("run_month").cast("date")}
    )


def refetch_periods(
    warehouse: Warehouse,
    market_days: DataFrame,
    roster: DataFrame,
    months: Sequence[date],
    fetcher: Fetcher,
) -> DataFrame:
    """Refetch and land auctions per ``market_id`` and ``base_date``, and calendars for ``months``.

    A refetch first records each log's high-water mark and ignores earlier responses. This keeps pages from
    different runs separate and lets a restart resume the same refetch.
    """
    fetches_by_feed = {
        feed: materialize(fetches)
        for feed, fetches in _build_paginated_fetches(
            market_days, roster, months
        ).items()
    }
    fetch_keys_hash = (
        fetches_by_feed[AUCTION]
        .agg(F.bit_xor(F.xxhash64(*AUCTION.fetch_keys)))
        .first()[0]
    )
    with warehouse.restartable("refetch_feeds", fetch_keys_hash, months) as run_stage:
        first_ids = run_stage(
            "first_ids",
            lambda: {
                feed.name: next_response_id(warehouse, feed) for feed in fetches_by_feed
            },
        )
        responses = {
            feed: fetch_unfinished(
                warehouse,
                feed,
                fetches,
                fetcher,
                first_ids[feed.name],
                for_landing=True,
            )
            for feed, fetches in fetches_by_feed.items()
        }
        feed_summaries = [_reland_auctions(warehouse, responses[AUCTION])]
        if months:
            counts_by_month = land_calendar_months(
                warehouse, roster, responses[CALENDAR], months
            )
            feed_summaries.append(_reland_calendars(warehouse, counts_by_month))
    summary = union_all(feed_summaries).select(
        "feed", "market_id", "period_start", "outcome", "rows", "total"
    )
    return summary.fillna(0, ["rows", "total"])


def refetch_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: Sequence[date] = (),
    months: Sequence[date] = (),
    concurrency: int = 8,
    retry_delay_seconds: float = 5.0,
    transport: Transport | None = None,
) -> DataFrame:
    """Refetch completed auction days and calendar months to pick up late-arriving sales and revised calendars.

    A successfully landed period is fully overwritten. Empty months are cleared, while empty market-days and
    failed periods keep their existing data. Returns each period's outcome, its current row count as ``rows``,
    and a ``total`` holding the summed amount for a market-day or the number of graduation entries for a month.
    """
    base_date = F.explode(F.lit(list(days)).cast("array<date>"))
    market_days = read_markets_repartitioned(spark, data_dir).withColumn(
        "base_date", base_date
    )
    roster = read_table(spark, data_dir, "school_roster", missing_ok=not months)
    fetcher = _build_live_fetcher(
        spark, data_dir, transport, concurrency, retry_delay_seconds
    )
    month_start_dates = [month.replace(day=1) for month in months]
    return refetch_periods(
        Warehouse(spark, out_dir), market_days, roster, month_start_dates, fetcher
    )

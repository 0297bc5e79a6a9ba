"""End-to-end pipelines from raw feed responses to published dashboard tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.parsing import finite_or_null
from bloomtide.functions.periods import Period
from bloomtide.operators.rows import union_all
from bloomtide.plans.dashboards.daily_tables import (
    EVENT_CUTOFF,
    join_prices_with_temperatures,
    join_sales_with_events,
    select_temperatures,
)
from bloomtide.plans.events.maintenance import EventState, read_landed_entries
from bloomtide.plans.ingest.auction_catchup import backfill_market_days
from bloomtide.plans.ingest.auction_landing import (
    land_auction_days,
    load_landed_auctions,
)
from bloomtide.plans.ingest.calendar_landing import (
    RUN_DATES,
    land_calendar_months,
    load_landed_calendar,
)
from bloomtide.plans.ingest.typed_loads import parse_accepted_rows
from bloomtide.plans.ingest.weather_snapshot import (
    RUN_DAY,
    load_snapshot,
    refresh_snapshot,
)
from bloomtide.sources.tables import read_maintained_table, read_table
from bloomtide.sources.uploads import read_uploads
from bloomtide.sources.warehouse import Stage, Warehouse


def _run_publish_stage(
    stage: Stage, warehouse: Warehouse, table_name: str, df: DataFrame
) -> None:
    def publish_table() -> int:
        warehouse.publish(table_name, df)
        return warehouse.rows_written(table_name)

    stage(table_name, publish_table)


def _publish_temperatures(
    stage: Stage, warehouse: Warehouse, auctions: DataFrame
) -> None:
    weather = warehouse.read("weather_days")
    _run_publish_stage(stage, warehouse, "daily_avg_temp", select_temperatures(weather))
    _run_publish_stage(
        stage,
        warehouse,
        "daily_price_and_temp",
        join_prices_with_temperatures(auctions, weather),
    )


def _publish_events(
    stage: Stage, state: EventState, auctions: DataFrame, cutoff: date
) -> None:
    sales_with_events = join_sales_with_events(auctions, state.events(), cutoff=cutoff)
    _run_publish_stage(
        stage, state.warehouse, "daily_price_and_event_list", sales_with_events
    )


def _run_calendar_stages(
    stage: Stage, state: EventState, run_dates: Sequence[date]
) -> None:
    """Land the calendar months, then load the successful ones and recompute their event counts."""
    warehouse = state.warehouse
    roster = read_table(warehouse.spark, state.data_dir, "school_roster")
    responses = read_table(warehouse.spark, state.data_dir, "calendar_pages")
    landed_counts = stage(
        "land_calendar",
        lambda: land_calendar_months(warehouse, roster, responses, run_dates),
    )
    failed_months = stage(
        "failed_months",
        lambda: [month for month, count in landed_counts.items() if count is None],
    )
    stage(
        "load_calendar",
        lambda: load_landed_calendar(warehouse, landed_counts.keys() - failed_months),
    )
    successful_dates = [
        day for day in run_dates if Period.rest_of_month(day).month not in failed_months
    ]
    state.update(
        stage, read_landed_entries(warehouse, successful_dates), successful_dates
    )


def feeds_to_price_and_temp(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_day: date = RUN_DAY,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build and publish ``daily_price_and_temp`` from auction and weather responses.

    Lands the auction ``days`` (all by default) and the weather snapshot, loads them into the warehouse's raw
    tables, and publishes both temperature tables. Existing warehouse history is preserved; none is seeded from
    a separate ``data_dir``. Each stage records its row count, and a restart skips completed stages.
    """
    warehouse = Warehouse(spark, out_dir)
    auction_pages = read_table(spark, data_dir, "auction_pages")
    weather_pages = read_table(spark, data_dir, "weather_pages")
    weather = read_maintained_table(warehouse, warehouse.root, "weather_days")
    with warehouse.restartable("feeds_to_price_and_temp", run_day, days) as stage:
        stage(
            "land_auctions",
            lambda: land_auction_days(warehouse, auction_pages, days).figures[
                "rows_landed"
            ],
        )
        stage(
            "land_weather",
            lambda: refresh_snapshot(warehouse, weather, weather_pages, run_day),
        )
        stage("load_auctions", lambda: load_landed_auctions(warehouse))
        stage("load_weather", lambda: load_snapshot(warehouse))
        _publish_temperatures(stage, warehouse, warehouse.read("auction_results"))
    return warehouse.read("daily_price_and_temp")


def feeds_to_price_and_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_dates: Sequence[date] = RUN_DATES,
    cutoff: date = EVENT_CUTOFF,
) -> DataFrame:
    """Build and publish ``daily_price_and_event_list`` from school calendar responses.

    Lands the months, loads and recounts the successful ones, updates and loads the history and the
    event list, and joins the events with sales. A failed month keeps its stored entries and counts.
    A restart skips completed stages.
    """
    warehouse = Warehouse(spark, out_dir)
    state = EventState(warehouse, data_dir)
    auctions = read_table(spark, data_dir, "auction_results")
    with warehouse.restartable("feeds_to_price_and_events", run_dates, cutoff) as stage:
        _run_calendar_stages(stage, state, run_dates)
        _publish_events(stage, state, auctions, cutoff)
    return warehouse.read("daily_price_and_event_list")


def _add_uploaded_events(state: EventState) -> int:
    warehouse = state.warehouse
    existing = state.events()
    uploaded = parse_accepted_rows(
        warehouse,
        read_uploads(warehouse.spark, state.data_dir, "event_list"),
        "event_list",
    )
    warehouse.publish(
        "event_list", existing.union(uploaded.select(existing.columns)).distinct()
    )
    return warehouse.rows_written("event_list")


def _summarise_dashboards_by_date(warehouse: Warehouse) -> DataFrame:
    temperature = warehouse.read("daily_avg_temp").withColumn("temp_row", F.lit(1))
    combined = union_all(
        [
            temperature,
            *map(
                warehouse.read, ("daily_price_and_temp", "daily_price_and_event_list")
            ),
        ]
    )
    return combined.groupBy("date").agg(
        F.count("temp_row").alias("temp_rows"),
        F.avg(finite_or_null(F.col("avg_temp"))).alias("avg_temp"),
        F.max("avg_price_per_quantity").alias("price"),
        F.sum("tot_amt").alias("tot_amt"),
        *(F.max(name).alias(name) for name in ("event_name", "modified_event_count")),
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_day: date = RUN_DAY,
    run_dates: Sequence[date] = RUN_DATES,
    cutoff: date = EVENT_CUTOFF,
) -> DataFrame:
    """Merge all fetched and uploaded data into an existing warehouse and republish the three dashboard tables.

    Backfills the auctions, refreshes the weather, adds the uploaded events to the event list, then lands the
    calendars and counts their events. Missing warehouse tables are seeded from ``data_dir``, and existing rows
    are kept unless replaced. Failures are listed under ``reports/``. A restart skips completed stages.
    Returns a combined summary of the three tables, one row per date.
    """
    warehouse = Warehouse(spark, out_dir)
    state = EventState(warehouse, data_dir)
    auction_pages = read_table(spark, data_dir, "auction_pages")
    weather_pages = read_table(spark, data_dir, "weather_pages")
    weather = read_maintained_table(warehouse, data_dir, "weather_days")
    with warehouse.restartable(
        "warehouse_refresh", run_day, run_dates, cutoff
    ) as stage:
        stage(
            "failed_market_days",
            lambda: backfill_market_days(warehouse, data_dir, auction_pages),
        )
        stage(
            "land_weather",
            lambda: refresh_snapshot(warehouse, weather, weather_pages, run_day),
        )
        stage("load_weather", lambda: load_snapshot(warehouse))
        stage("uploaded_events", lambda: _add_uploaded_events(state))
        _run_calendar_stages(stage, state, run_dates)
        auctions = warehouse.read("auction_results")
        _publish_temperatures(stage, warehouse, auctions)
        _publish_events(stage, state, auctions, cutoff)
    return _summarise_dashboards_by_date(warehouse)

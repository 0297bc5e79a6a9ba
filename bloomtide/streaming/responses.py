"""Streaming jobs that incrementally update tables from feed responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.events import GRADUATION
from bloomtide.functions.parsing import compact_date
from bloomtide.functions.periods import month_label, month_start
from bloomtide.functions.sales import sum_columns
from bloomtide.operators.paging import (
    is_fetch_complete,
    get_latest_page_statuses,
    classify_responses,
    resolve_pagination,
    reachable_record_count,
)
from bloomtide.operators.rows import deduplicate_by_key, union_all
from bloomtide.plans.ingest.auction_landing import (
    CATEGORIES,
    MARKET_DAY,
    by_base_month,
    category_fetches,
)
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.feeds import (
    AUCTION,
    CALENDAR,
    WEATHER,
    Feed,
    is_readable,
    get_latest_responses,
    newest_first,
    parse_responses,
    explode_typed_records,
)
from bloomtide.sources.views import WITHDRAWN
from bloomtide.sources.warehouse import Warehouse
from bloomtide.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    TriggerConfig,
    run_stream,
    stream_table,
)


def _parse_and_quarantine_pages(
    batch: MicroBatch, warehouse: Warehouse, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    """Parse the batch once, quarantine invalid responses with their raw bodies, and return the valid pages."""
    parsed = parse_responses(batch.rows, feed, columns)
    pages = checkpoint_reliably(
        parsed.withColumn("body", F.when(~is_readable(), F.col("body")))
    )
    quarantine = warehouse.table(
        f"reports/{feed.name}_stream_quarantine", partition_by="fetch_date"
    )
    if batch.is_new_to(quarantine):
        invalid_pages = pages.filter(~is_readable()).drop("records")
        quarantine.append(
            invalid_pages.withColumn("fetch_date", F.col("fetched_at").cast("date")),
            batch.marks,
        )
        quarantine.compact()
    return pages.filter(is_readable()).select(
        *feed.request_keys, "fetched_at", "response_id", "records"
    )


def stream_auction_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Parse incoming auction responses into typed rows. A refetched page replaces its earlier records.

    The table ``live_auction_records`` is as large as the feed, so it is partitioned by requested date and each
    batch writes only its own pages. An empty page is stored as a placeholder row with a null ``record_no``,
    which prevents an older, late-arriving response from restoring stale records.
    """
    warehouse = Warehouse(spark, out_dir)
    target = warehouse.keyed_table(
        "live_auction_records", AUCTION.request_keys, "base_date"
    )
    page_columns = [*AUCTION.request_keys, "fetched_at", "response_id"]
    value_columns = ["sale_date", "item_name", "tot_amt", "tot_qty"]

    def process_batch(batch: MicroBatch) -> None:
        pages = _parse_and_quarantine_pages(batch, warehouse, AUCTION, value_columns)
        if target.exists:
            # Represent a stored page by its first row. It has no ``records``, so it is not rewritten if still the latest.
            stored_pages = target.lookup(pages, AUCTION.request_keys).filter(
                F.zeroifnull("record_no") <= 1
            )
            pages = union_all([pages, stored_pages.select(*page_columns)])
        latest_pages = get_latest_responses(pages, AUCTION.request_keys).filter(
            F.col("records").isNotNull()
        )
        target.revise(
            explode_typed_records(latest_pages, AUCTION, page_columns, keep_empty=True)
        )

    records = run_stream(
        partial(stream_table, spark, data_dir, "auction_pages", pace),
        target,
        process_batch,
        pace,
    )
    return records.dropna(subset=["record_no"]).select(
        "response_id", "record_no", "market_id", *value_columns
    )


def market_day_readiness(page_statuses: DataFrame) -> DataFrame:
    """Count the complete categories of each market-day from its latest page statuses."""
    pages = resolve_pagination(
        category_fetches(page_statuses), page_statuses, AUCTION, MARKET_DAY
    )
    categories = pages.groupBy(*AUCTION.fetch_keys).agg(
        F.count_if(is_fetch_complete()).alias("complete"),
        F.sum(reachable_record_count()).alias("record_count"),
        F.sum("attempts").alias("responses"),
    )
    return categories.groupBy(*MARKET_DAY).agg(
        F.sum("complete").cast("int").alias("complete_categories"),
        (F.sum("complete") == len(CATEGORIES)).alias("is_ready"),
        F.sum(F.col("complete") * F.col("record_count")).alias("record_count"),
        *sum_columns("responses"),
    )


def stream_auction_day_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Track which market-days are complete and ready to publish in the table ``market_day_readiness``.

    Only each page's latest status is stored, not its body. A failed refetch makes a day
    incomplete again.
    """
    warehouse = Warehouse(spark, out_dir)
    page_state = warehouse.keyed_table(
        "state/auction_page_verdicts", [*AUCTION.fetch_keys, "page"], "base_month"
    )
    readiness = warehouse.keyed_table("market_day_readiness", MARKET_DAY, "base_month")

    def merge_page_statuses(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_page_statuses(
            stored.unionByName(incoming), [*AUCTION.fetch_keys, "base_month"]
        )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(page_state):
            page_state.merge(
                by_base_month(classify_responses(batch.rows, AUCTION)),
                merge_page_statuses,
                batch.marks,
            )
        affected_statuses = page_state.lookup(by_base_month(batch.rows), MARKET_DAY)
        readiness.revise(by_base_month(market_day_readiness(affected_statuses)))

    read_source = partial(stream_table, spark, data_dir, "auction_pages", pace)
    return run_stream(read_source, readiness, process_batch, pace).drop("base_month")


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Upsert the latest temperature per station and day into the table ``live_temperatures``.

    Where responses overlap, the latest record takes precedence even if its value is null. Days omitted
    from newer responses are left unchanged.
    """
    warehouse = Warehouse(spark, out_dir)
    temperatures = warehouse.keyed_table(
        "live_temperatures", ["stn_id", "date"], "month"
    )

    def get_latest_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        sort_order = [*newest_first(), F.desc("record_no")]
        return deduplicate_by_key(
            stored.unionByName(incoming), ["stn_id", "date"], sort_order
        )

    def process_batch(batch: MicroBatch) -> None:
        pages = _parse_and_quarantine_pages(batch, warehouse, WEATHER, ["tm", "avg_ta"])
        records = explode_typed_records(
            pages, WEATHER, ["stn_id", "fetched_at", "response_id"]
        )
        readings = records.filter(F.col("tm").isNotNull()).withColumnsRenamed(
            {"tm": "date", "avg_ta": "avg_temp"}
        )
        temperatures.merge(
            readings.withColumn("month", month_label("date")), get_latest_readings
        )

    current = run_stream(
        partial(stream_table, spark, data_dir, "weather_pages", pace),
        temperatures,
        process_batch,
        pace,
    )
    return current.select("stn_id", "date", "avg_temp", "response_id")


def _extract_graduation_entries(pages: DataFrame, sign: int) -> DataFrame:
    """Return one row with ``event_count`` set to ``sign`` per graduation entry within its request's date range."""
    entries = explode_typed_records(
        pages, CALENDAR, ["office_code", "from_ymd", "to_ymd"]
    ).filter(F.col("event_ymd").between(F.col("from_ymd"), F.col("to_ymd")))
    deltas = entries.select(
        "office_code",
        compact_date(F.col("event_ymd")).alias("date"),
        F.lit(sign).cast("bigint").alias("event_count"),
    )
    return deltas.filter(F.col("date").isNotNull()).withColumn(
        "month", month_label("date")
    )


def stream_graduation_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain each region's daily graduation counts in the table ``live_graduation_counts``.

    The graduation entries of each request's latest page are stored as state. A refetch adds its entries and
    retracts those of the page it replaces, and a count that drops to zero is deleted.
    """
    warehouse = Warehouse(spark, out_dir)
    page_state = warehouse.keyed_table(
        "state/calendar_page_graduations", CALENDAR.request_keys, "month"
    )
    counts = warehouse.keyed_table(
        "live_graduation_counts", ["office_code", "date"], "month"
    )

    def merge_counts(stored: DataFrame, deltas: DataFrame) -> DataFrame:
        office_days = stored.unionByName(deltas).groupBy("office_code", "date", "month")
        return office_days.agg(*sum_columns("event_count")).withColumn(
            WITHDRAWN, F.col("event_count") == 0
        )

    def process_batch(batch: MicroBatch) -> None:
        incoming = _parse_and_quarantine_pages(
            batch, warehouse, CALENDAR, ["event_ymd", "event_name"]
        ).withColumns(
            {
                "records": F.filter(
                    "records", lambda record: record["EVENT_NM"].contains(GRADUATION)
                ),
                "month": month_start(compact_date(F.col("from_ymd"))),
            }
        )
        stored_pages = (
            page_state.lookup(incoming, CALENDAR.request_keys)
            if page_state.exists
            else incoming.limit(0)
        )
        latest_pages = get_latest_responses(
            stored_pages.unionByName(incoming), CALENDAR.request_keys
        )
        # Commit the counts first: until the page state is updated, a retried batch computes the same deltas.
        if batch.is_new_to(counts):
            deltas = _extract_graduation_entries(latest_pages, 1).unionByName(
                _extract_graduation_entries(stored_pages, -1)
            )
            counts.merge(deltas, merge_counts, batch.marks)
        page_state.revise(latest_pages)

    read_source = partial(stream_table, spark, data_dir, "calendar_pages", pace)
    return run_stream(read_source, counts, process_batch, pace).drop("month")

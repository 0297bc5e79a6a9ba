"""Feed health audits based on the response logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.periods import Period, month_starts
from bloomtide.functions.sales import row_count
from bloomtide.operators.paging import (
    get_failed_requests,
    terminal_page_number,
    reachable_record_count,
)
from bloomtide.operators.rows import union_all
from bloomtide.plans.ingest.auction_landing import walk_market_days
from bloomtide.plans.ingest.calendar_landing import paginate_school_months
from bloomtide.sources.feeds import (
    AUCTION,
    CALENDAR,
    FEEDS,
    HTTP_ERROR,
    UNREADABLE,
    Feed,
    count_records,
    is_successful,
)
from bloomtide.sources.tables import read_table

RUN_DATES = month_starts(date(2024, 1, 1), date(2024, 5, 1))


def _read_response_logs(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, data_dir, feed.log_table) for feed in FEEDS}


def _with_feed_and_fetch_date(responses: DataFrame, feed: Feed) -> DataFrame:
    return responses.withColumns(
        {"feed": F.lit(feed.name), "fetch_date": F.col("fetched_at").cast("date")}
    )


def auction_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the page at which pagination stopped, and why, for each market, day and category.

    The outcome is complete, missing, http_error or unreadable. ``unused_responses`` counts responses that were
    superseded by a retry or are past the last page.
    """
    pages = walk_market_days(read_table(spark, data_dir, "auction_pages"))
    fetch_summary = pages.groupBy(*AUCTION.fetch_keys).agg(
        F.max("outcome").alias("outcome"),
        F.max(terminal_page_number()).alias("last_page"),
        F.sum(reachable_record_count()).alias("record_count"),
        (F.sum("attempts") - F.count_if(F.col("walked") & (F.col("page") > 0))).alias(
            "unused_responses"
        ),
    )
    return fetch_summary.filter(F.col("outcome").isNotNull())


def calendar_outstanding_requests(
    spark: SparkSession, data_dir: str, *, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """List the next page to request for every roster school and period with an incomplete fetch.

    A resumed fetch sends only these requests, so completed schools are not refetched.
    """
    periods = [Period.rest_of_month(run_date) for run_date in run_dates]
    roster = read_table(spark, data_dir, "school_roster")
    pages = paginate_school_months(
        roster, read_table(spark, data_dir, "calendar_pages"), periods
    )
    return get_failed_requests(pages, CALENDAR)


def summarise_responses(
    logs: Mapping[Feed, DataFrame], group_keys: Sequence[str]
) -> DataFrame:
    """Count responses by outcome, grouped by ``feed`` or by ``feed`` and ``fetch_date``."""
    responses = union_all(
        count_records(_with_feed_and_fetch_date(log, feed), feed).select(
            *group_keys, "state", "record_count"
        )
        for feed, log in logs.items()
    )
    return responses.groupBy(*group_keys).agg(
        row_count("responses"),
        F.count_if(F.col("state") == HTTP_ERROR).alias("http_errors"),
        F.count_if(F.col("state") == UNREADABLE).alias("unreadable"),
        F.count_if(F.col("record_count") == 0).alias("empty_responses"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
    )


def feed_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unreadable and empty responses, and the records fetched, per feed and day."""
    return summarise_responses(
        _read_response_logs(spark, data_dir), ["feed", "fetch_date"]
    )


def _profile_record_fields(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per record, with the names of its ``present`` and ``blank`` fields."""
    successful = _with_feed_and_fetch_date(responses.filter(is_successful()), feed)
    profiles = successful.select(
        "feed", "fetch_date", F.inline(feed.payload.record_shapes(F.col("body")))
    )
    return profiles.filter(F.col("present").isNotNull())


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feed field is present, blank or absent, and when it was first and last seen.

    Fields are inferred from the records, so an added or renamed field shows up here before a
    load with a declared schema silently ignores it. There are few distinct field profiles, so records are
    aggregated by profile before the field names are exploded.
    """
    records = union_all(
        _profile_record_fields(log, feed)
        for feed, log in _read_response_logs(spark, data_dir).items()
    )
    profile_counts = records.groupBy("feed", "fetch_date", "present", "blank").agg(
        row_count("records")
    )
    # Also count every record under a null field name to get the feed's total.
    field_names = F.array_append(F.array_distinct("present"), None)
    is_blank = F.array_contains("blank", F.col("field_name"))
    field_stats = (
        profile_counts.withColumn("field_name", F.explode(field_names))
        .groupBy("feed", "field_name")
        .agg(
            F.sum("records").alias("present_records"),
            F.sum(F.when(is_blank, F.col("records")).otherwise(0)).alias(
                "blank_records"
            ),
            F.min("fetch_date").alias("first_seen"),
            F.max("fetch_date").alias("last_seen"),
        )
    )
    total_records = F.max("present_records").over(Window.partitionBy("feed"))
    return field_stats.select(
        "feed",
        "field_name",
        "present_records",
        "blank_records",
        (total_records - F.col("present_records")).alias("absent_records"),
        "first_seen",
        "last_seen",
    ).filter(F.col("field_name").isNotNull())

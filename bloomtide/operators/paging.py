"""Replay pagination from a response log, for all fetches at once.

A fetch reads page 1, 2, ... and stops at the first page that is missing, invalid or shorter than its
page size; only the last case is a success. Resolving pagination shuffles only page metadata. Records are
not shuffled until the reachable pages are known, and are then joined on their unique response ID, so
neither a long fetch nor a heavily retried request causes skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomtide.operators.rows import union_all
from bloomtide.sources.feeds import (
    REPEATED_PAGE_STATUS,
    Feed,
    count_records,
    is_readable,
    explode_typed_records,
)

COMPLETE = "complete"
MISSING = "missing"
REPEATED_PAGE = "repeated_page"


def classify_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return one status row per response. ``stop`` is the reason pagination would end there, or null to continue."""
    is_short_page = F.col("record_count") < F.col(feed.size_column)
    is_repeated = F.col("http_status") == REPEATED_PAGE_STATUS
    stop_reason = (
        F.when(is_repeated, REPEATED_PAGE)
        .when(~is_readable(), F.col("state"))
        .when(is_short_page, COMPLETE)
    )
    return count_records(responses, feed).select(
        *feed.fetch_keys,
        F.col(feed.page_column).alias("page"),
        "fetched_at",
        "response_id",
        stop_reason.alias("stop"),
        "record_count",
        F.lit(1).cast("bigint").alias("attempts"),
    )


def get_latest_page_statuses(statuses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each page's latest status and total ``attempts``. The result can be re-aggregated."""
    latest = F.max(F.struct("fetched_at", "response_id", "stop", "record_count"))
    pages = statuses.groupBy(*keys, "page").agg(
        latest.alias("latest"), F.sum("attempts").alias("attempts")
    )
    return pages.select(*keys, "page", "latest.*", "attempts")


def resolve_pagination(
    fetches: DataFrame,
    statuses: DataFrame,
    feed: Feed,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Flag each page reached by one of the ``fetches`` as ``walked``. ``fetches`` may contain duplicates.

    Every fetch starts from a sentinel page 0. A page is reachable if and only if all preceding pages
    exist and have no stop reason, which also excludes unrequested pages. The last reachable page holds
    the fetch's ``outcome``. Fetches that share the ``partition_by`` keys are co-located in one
    partition, so they can be evaluated together without another shuffle.
    """
    page, stop_reason = F.col("page"), F.col("stop")
    sentinel_pages = fetches.select(
        *feed.fetch_keys, F.lit(0).alias("page"), F.lit(0).alias("attempts")
    )
    cleaned_statuses = statuses.withColumn("page", F.when(page >= 1, page))
    pages = get_latest_page_statuses(
        union_all([cleaned_statuses, sentinel_pages]), feed.fetch_keys
    )
    page_window = Window.partitionBy(*feed.fetch_keys).orderBy(page.asc_nulls_last())
    prior_full_pages = F.count_if(stop_reason.isNull()).over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_reachable = prior_full_pages.eqNullSafe(page)
    missing_page_reason = F.when(
        ~page.eqNullSafe(F.lead(page).over(page_window) - 1), MISSING
    )
    return pages.repartition(*(partition_by or feed.fetch_keys)).withColumns(
        {
            "walked": is_reachable,
            "outcome": F.when(
                is_reachable, F.coalesce(stop_reason, missing_page_reason)
            ),
        }
    )


def is_fetch_complete() -> Column:
    """Return true on the last page of a complete fetch, false on that of a failed fetch, and null otherwise."""
    return F.col("outcome") == COMPLETE


def terminal_page_number() -> Column:
    """Return the page number that the row's ``outcome`` refers to, or null if it has no outcome."""
    return F.when(
        F.col("outcome").isNotNull(), F.col("page") + F.col("stop").isNull().cast("int")
    )


def reachable_record_count() -> Column:
    """Return the page's record count if it is reachable, otherwise 0."""
    return F.zeroifnull(F.when(F.col("walked"), F.col("record_count")))


def get_failed_requests(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return the request at which each incomplete fetch stopped, with its ``reason`` and number of ``attempts``."""
    return pages.filter(~is_fetch_complete()).select(
        *feed.fetch_keys,
        terminal_page_number().alias(feed.page_column),
        F.col("outcome").alias("reason"),
        F.when(F.col("outcome") == MISSING, 0)
        .otherwise(F.col("attempts"))
        .alias("attempts"),
    )


def get_reachable_responses(
    parsed: DataFrame, pages: DataFrame, page_cols: Sequence[str]
) -> DataFrame:
    """Return the ``response_id`` and ``records`` of the reachable ``pages``, along with their ``page_cols``."""
    reachable_pages = pages.filter(reachable_record_count() > 0).select(
        "response_id", *page_cols
    )
    return (
        parsed.filter(F.col("record_count") > 0)
        .select("response_id", "records")
        .join(reachable_pages, "response_id")
    )


def get_reachable_records(
    parsed: DataFrame, pages: DataFrame, feed: Feed, page_cols: Sequence[str]
) -> DataFrame:
    """Return the typed records of the reachable ``pages``, along with their ``page_cols``."""
    return explode_typed_records(
        get_reachable_responses(parsed, pages, page_cols), feed, page_cols
    ).drop("record_no")

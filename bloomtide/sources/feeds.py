"""Definitions of the three feeds, and helpers that parse their response logs into typed records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomtide.functions.parsing import parse_as
from bloomtide.operators.rows import evaluate_once, deduplicate_by_key
from bloomtide.schemas import AUCTION_FIELDS, CALENDAR_FIELDS, WEATHER_FIELDS, Field
from bloomtide.session import materialize
from bloomtide.sources.payloads import JsonPayload, XmlPayload

READABLE = "readable"
HTTP_ERROR = "http_error"
UNREADABLE = "unreadable"

# Logged instead of 200 when a service keeps returning the same page regardless of the page requested.
REPEATED_PAGE_STATUS = -200


@dataclass(frozen=True)
class Feed:
    """Configuration of a feed's response log. ``fetch_keys`` identify one fetch, which may span several pages."""

    name: str
    log_table: str
    fetch_keys: tuple[str, ...]
    page_column: str | None
    size_column: str
    payload: JsonPayload | XmlPayload
    fields: tuple[Field, ...]

    @property
    def request_keys(self) -> list[str]:
        """The columns that identify a single page request."""
        return (
            [*self.fetch_keys, self.page_column]
            if self.page_column
            else list(self.fetch_keys)
        )


AUCTION = Feed(
    name="auction",
    log_table="auction_pages",
    fetch_keys=("market_id", "base_date", "flower_gubn"),
    page_column="current_page",
    size_column="count_per_page",
    payload=JsonPayload("response.items"),
    fields=AUCTION_FIELDS,
)
WEATHER = Feed(
    name="weather",
    log_table="weather_pages",
    fetch_keys=("stn_id", "start_dt", "end_dt"),
    page_column=None,
    size_column="num_of_rows",
    payload=JsonPayload("response.body.items.item"),
    # Use the station ID from the request and ignore the one in the record.
    fields=tuple(field for field in WEATHER_FIELDS if field.column != "stn_id"),
)
CALENDAR = Feed(
    name="calendar",
    log_table="calendar_pages",
    fetch_keys=("office_code", "school_code", "from_ymd", "to_ymd"),
    page_column="p_index",
    size_column="p_size",
    payload=XmlPayload("row"),
    fields=CALENDAR_FIELDS,
)
FEEDS = (AUCTION, WEATHER, CALENDAR)


def is_successful() -> Column:
    """Check for HTTP status 200. A timeout has a null status and counts as a failure."""
    return F.col("http_status").eqNullSafe(200)


def is_readable() -> Column:
    return F.col("state") == READABLE


def newest_first() -> list[Column]:
    """Return a descending sort order on fetch time. Response IDs are not chronological, so they only break ties."""
    return [F.desc("fetched_at"), F.desc("response_id")]


def get_latest_responses(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    return deduplicate_by_key(responses, keys, newest_first())


def _with_parsed(responses: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    state = (
        F.when(~is_successful(), HTTP_ERROR)
        .when(F.col(name).isNull(), UNREADABLE)
        .otherwise(READABLE)
    )
    return evaluate_once(responses, name, parse_expr).withColumn("state", state)


def _successful_body() -> Column:
    return F.when(is_successful(), F.col("body"))


def count_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add ``state`` and, for readable responses, ``record_count``. No-op if ``record_count`` already exists."""
    if "record_count" in responses.columns:
        return responses
    return _with_parsed(
        responses, "record_count", feed.payload.record_count(_successful_body())
    )


def parse_responses(
    responses: DataFrame, feed: Feed, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``state`` and, for readable responses, the parsed ``records``, limited to ``columns`` if given."""
    keys = [
        field.key for field in feed.fields if columns is None or field.column in columns
    ]
    return _with_parsed(
        responses, "records", feed.payload.records(_successful_body(), keys)
    )


def materialize_parsed_responses(
    responses: DataFrame, feed: Feed, all_keys: bool = False
) -> DataFrame:
    """Materialize responses to scratch Parquet, replacing ``body`` with ``state``, ``record_count`` and ``records``.

    Downstream steps read only the columns they need, so no body is parsed twice or shuffled. Records contain
    the feed's declared fields, or are maps of every key present if ``all_keys`` is set. Input that already has a
    ``records`` column is returned unchanged.
    """
    if "records" in responses.columns:
        return responses
    if all_keys:
        parsed = _with_parsed(
            responses, "records", feed.payload.whole_records(_successful_body())
        )
    else:
        parsed = parse_responses(responses, feed)
    return materialize(
        parsed.drop("body").withColumn("record_count", F.array_size("records"))
    )


def explode_typed_records(
    parsed: DataFrame,
    feed: Feed,
    passthrough_cols: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Explode responses into one row per record, with ``passthrough_cols``, a 1-based ``record_no`` and typed fields.

    With ``keep_empty``, a response with no records produces one row with a null ``record_no``.
    """
    keys = parsed.schema["records"].dataType.elementType.names
    explode = F.posexplode_outer if keep_empty else F.posexplode
    typed_cols = [
        parse_as(F.col("record")[field.key], field.dtype).alias(field.column)
        for field in feed.fields
        if field.key in keys
    ]
    records = parsed.select(
        *passthrough_cols, explode("records").alias("position", "record")
    )
    return records.select(
        *passthrough_cols, (F.col("position") + 1).alias("record_no"), *typed_cols
    )

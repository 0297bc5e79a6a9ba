"""Fetch feed API responses on Spark executors."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import islice
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bloomtide.schemas import RAW_TABLES
from bloomtide.sources.feeds import FEEDS, REPEATED_PAGE_STATUS, Feed


class TransportResponse(NamedTuple):
    """HTTP status and body (both None if no response arrived), plus the page size if the service overrode it."""

    status: int | None
    body: str | None
    page_size: int | None = None


Request = Mapping[str, Any]
# Sends one request. May also return a plain (status, body) tuple.
Transport = Callable[[Feed, Request], TransportResponse]

# Query parameter templates per service. Placeholders refer to a request column or the API key.
QUERY_PARAMETERS = {
    "auction": {
        "kind": "f001",
        "serviceKey": "{key}",
        "baseDate": "{base_date}",
        "flowerGubn": "{flower_gubn}",
        "dataType": "json",
        "countPerPage": "{count_per_page}",
        "currentPage": "{current_page}",
    },
    "weather": {
        "serviceKey": "{key}",
        "pageNo": "1",
        "numOfRows": "{num_of_rows}",
        "dataType": "JSON",
        "dataCd": "ASOS",
        "dateCd": "DAY",
        "startDt": "{start_dt}",
        "endDt": "{end_dt}",
        "stnIds": "{stn_id}",
    },
    "calendar": {
        "KEY": "{key}",
        "Type": "XML",
        "pIndex": "{p_index}",
        "pSize": "{p_size}",
        "ATPT_OFCDC_SC_CODE": "{office_code}",
        "SD_SCHUL_CODE": "{school_code}",
        "AA_FROM_YMD": "{from_ymd}",
        "AA_TO_YMD": "{to_ymd}",
    },
}

# Small pages can match by chance, so assume a pagination loop only once the repeats total this many records.
_IMPLAUSIBLE_REPEAT_RECORDS = 2000

_RESPONSES_PER_BATCH = 100


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests to one URL per feed. URLs may reference request columns, e.g. ``{market_id}``.

    The API key is read on the executor from ``BLOOMTIDE_<FEED>_KEY`` to keep it out of query plans and closures.
    Underlying errors are suppressed because they may contain the URL, and the key is masked in response bodies.
    """

    urls: Mapping[str, str]
    timeout_seconds: float = 30.0

    @classmethod
    def from_settings(cls, spark: SparkSession) -> HttpTransport:
        """Create a transport using the URLs configured in ``spark.bloomtide.<feed>.url``."""
        return cls(
            {
                feed.name: spark.conf.get(f"spark.bloomtide.{feed.name}.url")
                for feed in FEEDS
            }
        )

    def __call__(self, feed: Feed, request: Request) -> TransportResponse:
        env_var = f"BLOOMTIDE_{feed.name.upper()}_KEY"
        key = os.environ.get(env_var)
        if not key:
            raise RuntimeError(f"set {env_var} in the executors' environment")
        query = {
            name: template.format(key=key, **request)
            for name, template in QUERY_PARAMETERS[feed.name].items()
        }
        try:
            status, content = self._get(
                f"{self.urls[feed.name].format(**request)}?{urlencode(query)}"
            )
        except (OSError, HTTPException):
            return None, None
        except ValueError:
            raise ValueError(f"the URL of the {feed.name} feed is not valid") from None
        return status, content.decode("utf-8", "replace").replace(
            quote_plus(key), "***"
        ).replace(key, "***")

    def _get(self, url: str) -> tuple[int, bytes]:
        try:
            response = urlopen(url, timeout=self.timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read()


@dataclass(frozen=True)
class Fetcher:
    """Sends a DataFrame of requests, at most ``concurrency`` at a time, retrying each failed request once.

    Pagination has no page limit and stops at the first partial page. A service that ignores the page number
    would never return one, so persistently repeated pages are logged as failures and end that fetch.
    """

    transport: Transport
    concurrency: int = 8
    retry_delay_seconds: float = 5.0

    def fetch(self, requests_df: DataFrame, feed: Feed) -> DataFrame:
        """Return all responses to ``requests_df``, including subsequent pages, as rows of the feed's response log.

        Every Spark action resends the requests, so write the result once and read it back.
        """
        log_schema = StructType.fromDDL(RAW_TABLES[feed.log_table])
        schema = StructType(
            [field for field in log_schema if field.name != "response_id"]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            responses = self.work_through(
                feed, (request for batch in batches for request in _as_requests(batch))
            )
            while response_batch := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(response_batch, arrow_schema)

        return self.deal_out(feed, requests_df).mapInArrow(fetch_partition, schema)

    def deal_out(self, feed: Feed, requests_df: DataFrame) -> DataFrame:
        """Repartition into ``concurrency`` partitions by fetch key, keeping all pages of a fetch together."""
        return requests_df.repartition(self.concurrency, *feed.fetch_keys)

    def work_through(
        self, feed: Feed, requests: Iterable[Request]
    ) -> Iterator[Request]:
        """Send one partition's requests sequentially and yield the responses."""
        for request in requests:
            yield from _stop_on_pagination_loop(self._page_through(feed, request))

    def _page_through(
        self, feed: Feed, request: Request
    ) -> Iterator[tuple[Request, list | None]]:
        """Paginate one fetch, yielding each response with its parsed records (None on failure)."""
        retried = False
        while True:
            status, body, page_size = TransportResponse(*self.transport(feed, request))
            if page_size is not None:
                request = {**request, feed.size_column: page_size}
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            records = feed.payload.records_in(body) if status == 200 else None
            yield {
                **request,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }, records
            if records is None and not retried:
                retried = True
                time.sleep(self.retry_delay_seconds)
            elif (
                records is not None
                and feed.page_column
                and len(records) >= request[feed.size_column]
            ):
                retried = False
                request = {**request, feed.page_column: request[feed.page_column] + 1}
            else:
                return


def _as_requests(batch: pa.RecordBatch) -> Iterator[Request]:
    """Convert a batch to request dicts by column, which is several times faster than Arrow's per-value conversion."""
    pandas_options = {"integer_object_nulls": True, "timestamp_as_object": True}
    names = batch.schema.names
    columns = [
        column.to_pandas(**pandas_options).to_numpy(object, na_value=None)
        for column in batch.columns
    ]
    return (
        dict(zip(names, values, strict=True)) for values in zip(*columns, strict=True)
    )


def _stop_on_pagination_loop(
    responses: Iterator[tuple[Request, list | None]],
) -> Iterator[Request]:
    """Yield responses, buffering repeated pages. If the repeats reach the threshold, mark them as failed and stop."""
    last_page, buffer, repeated_record_count = None, [], 0
    for response, records in responses:
        buffer.append((response, records))
        if records is not None and records == last_page:
            repeated_record_count += max(len(records), 1)
        elif records is not None:
            last_page, repeated_record_count = records, 0
        if repeated_record_count >= _IMPLAUSIBLE_REPEAT_RECORDS:
            failure = {"http_status": REPEATED_PAGE_STATUS}
            yield from (
                buffered if page is None else {**buffered, **failure}
                for buffered, page in buffer
            )
            return
        if not repeated_record_count:
            yield from (buffered for buffered, _ in buffer)
            buffer = []
    yield from (buffered for buffered, _ in buffer)

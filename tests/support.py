"""Helpers for building test data and comparing results."""

from __future__ import annotations

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bloomtide.schemas import RAW_TABLES
from bloomtide.sources.files import Folder

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = count(1)


def day(text: str) -> date:
    return date.fromisoformat(text)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    columns = [column.split() for column in RAW_TABLES[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    assert set(rows) <= set(RAW_TABLES)
    for name in RAW_TABLES:
        write_table(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _sorted(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]

    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=sort_key
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, including duplicates, in any order. Either argument may be a DataFrame."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row, [tolerance] * len(actual_row))
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def physical_plan(rows) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def read_latest_progress(out_dir: str, job: str) -> dict:
    progress_files = Path(out_dir, "reports", f"{job}.runs").glob("*.json")
    return json.loads(max(progress_files, key=lambda path: int(path.stem)).read_text())


def read_file_lines(table, encoding: str = "utf-8") -> list[str]:
    """Return the lines of a CSV table's current files, in file order."""
    files = [
        file
        for directory in table.paths
        for file in sorted(Path(directory).glob("*.csv"))
    ]
    return [line for file in files for line in file.read_text(encoding).splitlines()]


@contextmanager
def stopping_at(table_name: str, after_commits: int = 0, committed: bool = False):
    """Fail the enclosed job just before it commits a table's new files, or just after if ``committed`` is set."""
    original_add_json = Folder.add_json
    commit_counter = count()

    def failing_add_json(folder, name, content):
        if (
            folder.path.endswith(f"/{table_name}")
            and next(commit_counter) >= after_commits
        ):
            if committed:
                original_add_json(folder, name, content)
            raise RuntimeError("stopped on purpose")
        original_add_json(folder, name, content)

    with mock.patch.object(Folder, "add_json", failing_add_json), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def make_sale(sale_date, tot_amt, tot_qty, **overrides) -> dict:
    defaults = {
        "market_id": 1,
        "flower_gubn": 1,
        "item_name": "장미",
        "landed_at": datetime(2023, 1, 1),
    }
    sale_date = day(sale_date) if isinstance(sale_date, str) else sale_date
    return {
        **defaults,
        "sale_date": sale_date,
        "tot_amt": tot_amt,
        "tot_qty": tot_qty,
        **overrides,
    }


def make_event(
    event_date: str | None, name: str | None, event_count: int | None
) -> dict:
    return {
        "event_date": event_date and day(event_date),
        "event_name": name,
        "event_count": event_count,
    }


def make_response(body: str | None, **columns) -> dict:
    """Build a response log record with a monotonically increasing ID and timestamp."""
    response_id = next(_ids)
    fetched_at = datetime(2024, 3, 1) + timedelta(seconds=response_id)
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
        **columns,
    }


def make_auction_body(records: list) -> str:
    return json.dumps({"response": {"items": records}}, ensure_ascii=False)


def make_weather_body(records: list) -> str:
    return json.dumps({"response": {"body": {"items": {"item": records}}}})


def make_calendar_body(records: list[dict]) -> str:
    rows = (
        "".join(f"<{tag}>{escape(text)}</{tag}>" for tag, text in record.items())
        for record in records
    )
    return "<Schedule>" + "".join(f"<row>{row}</row>" for row in rows) + "</Schedule>"


def make_auction_page(base_date: str, amounts: list[int], **columns) -> dict:
    records = [
        {"saleDate": base_date, "itemName": "장미", "totAmt": amount, "totQty": 1}
        for amount in amounts
    ]
    request = {"market_id": 1, "flower_gubn": 1, "current_page": 1, "count_per_page": 3}
    return (
        make_response(make_auction_body(records), base_date=day(base_date), **request)
        | columns
    )


def make_auction_day_pages(base_date: str, amounts: list[int], **columns) -> list[dict]:
    """Build one response page per flower category, with all records on the first category's page."""
    return [
        make_auction_page(base_date, amounts * (n == 1), flower_gubn=n, **columns)
        for n in (1, 2, 3, 4)
    ]


def make_calendar_page(
    from_ymd: str, to_ymd: str, entries: list[tuple[str, str]], **columns
) -> dict:
    body = make_calendar_body(
        [{"AA_YMD": ymd, "EVENT_NM": name} for ymd, name in entries]
    )
    request = {
        "office_code": "Z01",
        "school_code": "0000007",
        "p_index": 1,
        "p_size": 1000,
    }
    return make_response(body, from_ymd=from_ymd, to_ymd=to_ymd, **request) | columns


def make_upload(dataset: str, content: str | bytes, object_name: str = "a.csv") -> dict:
    """Build an upload record with a monotonically increasing ID and timestamp."""
    file_id = next(_ids)
    return {
        "file_id": file_id,
        "dataset": dataset,
        "object_name": object_name,
        "uploaded_at": datetime(2024, 3, 1) + timedelta(seconds=file_id),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }

"""Pure-Python reference implementations of the jobs that parse XML or CSV and cannot be expressed in SQL."""

from __future__ import annotations

import calendar
import csv
import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import count
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from bloomtide.schemas import (
    AUCTION_FIELDS,
    CALENDAR_FIELDS,
    ROSTER_FIELDS,
    WEATHER_FIELDS,
)
from tests.support import load

FETCH_KEYS = ("office_code", "school_code", "from_ymd", "to_ymd")
JSON_PATHS = {
    "auction": ["response", "items"],
    "weather": ["response", "body", "items", "item"],
}
DECLARED_TYPES = {
    "event_list": ["date", "string", "bigint"],
    "graduation_counts": ["date", "bigint"],
}


def typed(text, dtype):
    if not text or dtype == "string":
        return text or None
    if dtype == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if dtype == "date":
        return (
            parse_ymd(text.replace("-", ""))
            if re.fullmatch(r"....-..-..", text)
            else None
        )
    limit = 2**31 if dtype == "int" else 2**63
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def parse_ymd(ymd):
    try:
        return (
            datetime.strptime(ymd, "%Y%m%d").date()
            if re.fullmatch(r"[0-9]{8}", ymd or "")
            else None
        )
    except ValueError:
        return None


def group_by_keys(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_latest_response(responses):
    return max(
        responses,
        key=lambda response: (response["fetched_at"], response["response_id"]),
    )


def parse_records(response, feed="calendar"):
    """Parse the records in a response. Return None on an HTTP error or a malformed body."""
    if response["http_status"] != 200:
        return None
    try:
        if feed == "calendar":
            rows = minidom.parseString(response["body"]).getElementsByTagName("row")
            children = [
                [n for n in row.childNodes if n.nodeType == n.ELEMENT_NODE]
                for row in rows
            ]
            return [
                {c.tagName: "".join(t.data for t in c.childNodes) or None for c in row}
                for row in children
            ]
        value = json.loads(response["body"])
        for key in JSON_PATHS[feed]:
            value = value[key]
        return value if isinstance(value, list) else None
    except (ExpatError, ValueError, KeyError, TypeError):
        return None


def number_records(response, records):
    return [
        (response["response_id"], row_no, record)
        for row_no, record in enumerate(records, 1)
    ]


def paginate_fetch(responses_by_request, fetch_key, feed="calendar", traced=False):
    """Read all pages of a fetch. Return ``(records, None)``, or ``(None, (page, reason, attempts))`` on failure."""
    records = []
    for page in count(1):
        attempts = responses_by_request.get((*fetch_key, page))
        if not attempts:
            return None, (page, "missing", 0)
        response = get_latest_response(attempts)
        page_records = parse_records(response, feed)
        if page_records is None:
            return None, (
                page,
                "unreadable" if response["http_status"] == 200 else "http_error",
                len(attempts),
            )
        records += number_records(response, page_records) if traced else page_records
        if (
            len(page_records)
            < response["p_size" if feed == "calendar" else "count_per_page"]
        ):
            return records, None


def paginate_market_days(responses, market_days):
    """Yield each market-day with its records, tagged with response ID and position, or None if a fetch failed."""
    responses_by_request = group_by_keys(
        responses, "market_id", "base_date", "flower_gubn", "current_page"
    )
    for market_day in market_days:
        fetch_results = [
            paginate_fetch(
                responses_by_request, (*market_day, n), "auction", traced=True
            )[0]
            for n in (1, 2, 3, 4)
        ]
        yield market_day, (
            None
            if None in fetch_results
            else [record for records in fetch_results for record in records]
        )


def paginate_roster(data_dir, month, responses=None):
    responses_by_request = group_by_keys(
        load(data_dir, "calendar_pages") if responses is None else responses,
        *FETCH_KEYS,
        "p_index",
    )
    period = (
        f"2024{month:02}01",
        f"2024{month:02}{calendar.monthrange(2024, month)[1]}",
    )
    schools = [
        school
        for school in group_by_keys(load(data_dir, "school_roster"), *FETCH_KEYS[:2])
        if None not in school
    ]
    return {
        school + period: paginate_fetch(responses_by_request, school + period)
        for school in schools
    }


def calendar_columns(record):
    return [record.get(field.key) for field in CALENDAR_FIELDS]


def calendar_monthly_landing(data_dir):
    for month in range(1, 5):
        fetch_results = [
            records for records, _ in paginate_roster(data_dir, month).values()
        ]
        if None in fetch_results or not any(fetch_results):
            yield f"2024-{month:02}", (
                "failed" if None in fetch_results else "empty"
            ), *calendar_columns({})
        else:
            yield from (
                (f"2024-{month:02}", "landed", *calendar_columns(r))
                for records in fetch_results
                for r in records
            )


def calendar_outstanding_requests(data_dir):
    for month in range(1, 6):
        yield from (
            fetch_key + failure
            for fetch_key, (_, failure) in paginate_roster(data_dir, month).items()
            if failure
        )


def calendar_xml_records(data_dir):
    for response in load(data_dir, "calendar_pages"):
        for row_no, record in enumerate(parse_records(response) or [], 1):
            yield response["response_id"], row_no, *calendar_columns(record)


def calendar_refetch_changes(data_dir):
    responses = load(data_dir, "calendar_pages")
    responses_by_request = group_by_keys(responses, *FETCH_KEYS, "p_index")
    rows_by_school = group_by_keys(load(data_dir, "school_calendar"), "school_code")
    for fetch_key in group_by_keys(responses, *FETCH_KEYS):
        records, failure = paginate_fetch(responses_by_request, fetch_key)
        if failure:
            continue
        stored_counts = Counter(
            (row["event_ymd"], row["event_name"] or None)
            for row in rows_by_school[fetch_key[1:2]]
        )
        fetched_counts = Counter(
            (record.get("AA_YMD"), record.get("EVENT_NM")) for record in records
        )
        for event in stored_counts | fetched_counts:
            if (
                event[0]
                and fetch_key[2] <= event[0] <= fetch_key[3]
                and stored_counts[event] != fetched_counts[event]
            ):
                yield *fetch_key, *event, stored_counts[event], fetched_counts[event]


def stream_graduation_counts(data_dir):
    valid_responses = [
        r for r in load(data_dir, "calendar_pages") if parse_records(r) is not None
    ]
    counts = Counter()
    for (office, _, from_ymd, to_ymd, _), responses in group_by_keys(
        valid_responses, *FETCH_KEYS, "p_index"
    ).items():
        for record in parse_records(get_latest_response(responses)):
            ymd = record.get("AA_YMD")
            if (
                "졸업식" in (record.get("EVENT_NM") or "")
                and parse_ymd(ymd)
                and from_ymd <= ymd <= to_ymd
            ):
                counts[office, parse_ymd(ymd)] += 1
    return [(*key, event_count) for key, event_count in counts.items()]


def feed_response_report(data_dir):
    for feed in ("auction", "weather", "calendar"):
        responses = [
            r | {"day": r["fetched_at"].date()} for r in load(data_dir, f"{feed}_pages")
        ]
        for (day,), group in group_by_keys(responses, "day").items():
            parsed_pages = [
                parse_records(r, feed) for r in group if r["http_status"] == 200
            ]
            n_records = sum(len(records) for records in parsed_pages if records)
            yield feed, day, len(group), len(group) - len(
                parsed_pages
            ), parsed_pages.count(None), parsed_pages.count([]), n_records


def feed_schema_drift(data_dir):
    for feed in ("auction", "weather", "calendar"):
        records = [
            (response["fetched_at"].date(), record)
            for response in load(data_dir, f"{feed}_pages")
            for record in parse_records(response, feed) or []
            if isinstance(record, dict)
        ]
        for name in {name for _, record in records for name in record}:
            days = [day for day, record in records if name in record]
            n_blank = sum(record.get(name, "x") in (None, "") for _, record in records)
            yield feed, name, len(days), n_blank, len(records) - len(days), min(
                days
            ), max(days)


def calendar_cp949_export(data_dir):
    columns = ("school_code", "school_name", "event_ymd", "event_name", "event_detail")
    for row in load(data_dir, "school_calendar"):
        if day := parse_ymd(row["event_ymd"]):
            values = [
                (row[name] or "").encode("cp949", "ignore").decode("cp949") or None
                for name in columns
            ]
            yield f"학사일정_{day.year:04}년{day.month:02}월", *values


def parse_numbered_lines(file):
    text = file["file_bytes"].decode(
        "cp949" if file["dataset"] == "roster" else "utf-8-sig"
    )
    lines = enumerate(text.replace("\r\n", "\n").split("\n"), 1)
    return {line_no: next(csv.reader([line])) for line_no, line in lines if line}


def parse_header_and_rows(file):
    header, *rows = list(parse_numbered_lines(file).values()) or [[]]
    return header, [fields for fields in rows if len(fields) == len(header)]


def get_latest_files(files, dataset):
    files_by_path = group_by_keys(
        [file for file in files if file["dataset"] == dataset], "object_name"
    )
    return [
        max(group, key=lambda file: (file["uploaded_at"], file["file_id"]))
        for group in files_by_path.values()
    ]


def load_by_header(data_dir, dataset, fields):
    for file in get_latest_files(load(data_dir, "csv_files"), dataset):
        header, rows = parse_header_and_rows(file)
        for row in rows:
            record = dict(zip(header, row, strict=True))
            yield file["object_name"], *(
                typed(record.get(field.key), field.dtype) for field in fields
            )


def auction_files_load(data_dir):
    return load_by_header(data_dir, "auction", AUCTION_FIELDS)


def weather_table_load(data_dir):
    return [row[1:] for row in load_by_header(data_dir, "weather", WEATHER_FIELDS)]


def roster_cp949_load(data_dir):
    return [
        row
        for row in load_by_header(data_dir, "roster", ROSTER_FIELDS)
        if row[1] and row[2]
    ]


def csv_schema_detection(data_dir):
    def matches_type(value, dtype):
        is_zero_padded = dtype != "date" and re.match("0[0-9]", value)
        return typed(value, dtype) is not None and not is_zero_padded

    for file in load(data_dir, "csv_files"):
        header, rows = parse_header_and_rows(file)
        for position, name in enumerate(header):
            values = [row[position] for row in rows if row[position]]
            candidate_types = [
                t
                for t in ("bigint", "double", "date")
                if values and all(matches_type(v, t) for v in values)
            ]
            yield file["file_id"], position + 1, name, [*candidate_types, "string"][
                0
            ], len(values)


def validate_files(data_dir):
    for file in load(data_dir, "csv_files"):
        if types := DECLARED_TYPES.get(file["dataset"]):
            valid_rows, invalid_line_numbers = [], []
            for line_no, fields in parse_numbered_lines(file).items():
                values = list(map(typed, fields, types))
                is_valid = len(fields) == len(types) and values.count(
                    None
                ) == fields.count("")
                if line_no > 1:
                    (valid_rows if is_valid else invalid_line_numbers).append(
                        values if is_valid else line_no
                    )
            yield file | {"good": valid_rows, "bad": invalid_line_numbers}


def get_latest_accepted_files(data_dir, dataset):
    return get_latest_files(
        [file for file in validate_files(data_dir) if len(file["bad"]) <= 10], dataset
    )


def get_latest_accepted_rows(data_dir, dataset):
    return [
        (f["object_name"], f["file_id"], *row)
        for f in get_latest_accepted_files(data_dir, dataset)
        for row in f["good"]
    ]


def event_list_load(data_dir):
    return get_latest_accepted_rows(data_dir, "event_list")


def graduation_counts_load(data_dir):
    return get_latest_accepted_rows(data_dir, "graduation_counts")


def csv_load_report(data_dir):
    current_file_ids = {
        file["file_id"]
        for dataset in DECLARED_TYPES
        for file in get_latest_accepted_files(data_dir, dataset)
    }
    for file in validate_files(data_dir):
        stats = len(file["good"]), len(file["bad"]), min(file["bad"], default=None)
        yield file["file_id"], file["object_name"], *stats, len(
            file["bad"]
        ) <= 10, file["file_id"] in current_file_ids


def feeds_to_price_and_events(data_dir):
    history_rows = sorted(
        load(data_dir, "graduation_history"), key=lambda row: -row["line_no"]
    )
    history = {row["event_date"]: row["event_count"] for row in history_rows}
    for month in range(1, 5):
        fetch_results = [
            records for records, _ in paginate_roster(data_dir, month).values()
        ]
        if None not in fetch_results:
            graduations = [
                r
                for records in fetch_results
                for r in records
                if "졸업식" in (r.get("EVENT_NM") or "")
            ]
            counts = Counter(parse_ymd(record.get("AA_YMD")) for record in graduations)
            days = [
                date(2024, month, n + 1)
                for n in range(calendar.monthrange(2024, month)[1])
            ]
            history.update({day: counts[day] for day in days})

    events = {
        day: ("졸업식", event_count)
        for day, event_count in history.items()
        if (event_count or 0) > 0
    }
    listed_events = [
        row for row in load(data_dir, "event_list") if (row["event_count"] or 0) > 0
    ]
    for (day,), rows in group_by_keys(listed_events, "event_date").items():
        selected_event = min(
            rows,
            key=lambda r: (
                r["event_name"] is None,
                r["event_name"] or "",
                -r["event_count"],
            ),
        )
        events[day] = (selected_event["event_name"], selected_event["event_count"])
    scaled_events = {
        day: (name, event_count * (5 if name == "졸업식" else 5000))
        for day, (name, event_count) in events.items()
        if day
        and day < date(2024, 1, 14)
        and name is not None
        and (name != "졸업식" or event_count >= 100)
    }
    sale_groups = group_by_keys(
        load(data_dir, "auction_results"), "sale_date", "tot_qty"
    )
    for (day, quantity), rows in sale_groups.items():
        amounts = [row["tot_amt"] for row in rows if row["tot_amt"] is not None]
        yield day, sum(amounts) if amounts else None, quantity, *scaled_events.get(
            day, (None, None)
        )
    yield from (
        (day, None, None, *scaled_events[day])
        for day in set(scaled_events) - {day for day, _ in sale_groups}
    )


def feeds_all_fields_landing(data_dir):
    pages = load(data_dir, "auction_pages")
    fetch_results = [
        ("auction", records)
        for _, records in paginate_market_days(
            pages, group_by_keys(pages, "market_id", "base_date")
        )
    ]
    for request, responses in group_by_keys(
        load(data_dir, "weather_pages"), "start_dt", "end_dt", "stn_id"
    ).items():
        if request[:2] == ("20220101", "20240229"):
            fetch_results.append(
                (
                    "weather",
                    number_records(
                        get_latest_response(responses),
                        parse_records(get_latest_response(responses), "weather") or [],
                    ),
                )
            )
    for feed, records in fetch_results:
        for response_id, row_no, record in records or []:
            for key, value in record.items() if isinstance(record, dict) else []:
                text = (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, separators=",:", ensure_ascii=False)
                )
                if value is not None and text:
                    yield feed, response_id, row_no, key, text


def auction_sales_cleanup(data_dir):
    def normalize_name(name):
        return "".join(unicodedata.normalize("NFC", name).split())

    def validate_row(row):
        amount, quantity, min_price, max_price = (
            row[name] for name in ("tot_amt", "tot_qty", "min_amt", "max_amt")
        )
        checks = {
            "no_date": lambda: row["sale_date"] is None,
            "no_item": lambda: not (row["item_name"] or "").strip(" "),
            "no_total": lambda: None in (amount, quantity),
            "not_positive": lambda: min(amount, quantity) <= 0,
            "swapped_bounds": lambda: None not in (min_price, max_price)
            and min_price > max_price,
            "out_of_bounds": lambda: amount < (min_price or 0) * quantity
            or (max_price is not None and amount > max_price * quantity),
        }
        return next(
            (name for name, is_violated in checks.items() if is_violated()), "ok"
        )

    rows = sorted(load(data_dir, "auction_results"), key=lambda row: row["landed_at"])
    name_counts = Counter(
        row["item_name"] for row in rows if row["item_name"] is not None
    )
    canonical_names = {
        normalize_name(name): name
        for name in sorted(
            name_counts, key=lambda name: (-name_counts[name], name), reverse=True
        )
    }
    rows = [
        row
        | {
            "item_name": row["item_name"]
            and canonical_names[normalize_name(row["item_name"])]
        }
        for row in rows
    ]
    deduplicated_rows = []
    for first, *duplicates in group_by_keys(
        rows, "market_id", *(field.column for field in AUCTION_FIELDS)
    ).values():
        deduplicated_rows.append(first)
        for row in duplicates:
            row["verdict"] = "redelivered"
    sale_groups = group_by_keys(
        deduplicated_rows,
        "sale_date",
        "item_name",
        "tot_amt",
        "tot_qty",
        "market_id",
        "variety_name",
        "grade_name",
    )
    for (sale_date, item, amount, quantity, *other_keys), sales in sale_groups.items():
        if (
            None not in (sale_date, item, amount, quantity)
            and min(amount, quantity) > 0
        ):
            for pair in zip(
                sales,
                sale_groups.get((sale_date, item, -amount, -quantity, *other_keys), []),
                strict=False,
            ):
                pair[0]["verdict"] = pair[1]["verdict"] = "cancelled"
    validated_rows = [
        {
            "month": row["sale_date"] and str(row["sale_date"])[:7],
            "verdict": validate_row(row),
        }
        | row
        for row in rows
    ]
    for key, group in group_by_keys(
        validated_rows, "month", "item_name", "verdict"
    ).items():
        non_null_values = [
            [row[name] for row in group if row[name] is not None]
            for name in ("tot_amt", "tot_qty")
        ]
        yield *key, len(group), *(
            sum(values) if values else None for values in non_null_values
        )


VERSIONS = {
    reference_impl.__name__: reference_impl
    for reference_impl in (
        auction_files_load,
        auction_sales_cleanup,
        calendar_cp949_export,
        calendar_monthly_landing,
        calendar_outstanding_requests,
        calendar_refetch_changes,
        calendar_xml_records,
        csv_load_report,
        csv_schema_detection,
        event_list_load,
        feed_response_report,
        feed_schema_drift,
        feeds_all_fields_landing,
        feeds_to_price_and_events,
        graduation_counts_load,
        roster_cp949_load,
        stream_graduation_counts,
        weather_table_load,
    )
}

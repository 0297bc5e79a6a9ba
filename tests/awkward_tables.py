"""Generate small raw tables of the edge-case values most likely to break a job.

All data here is synthetic, including the malformed JSON, XML and CSV.
"""

from __future__ import annotations

import csv
import io
import unicodedata
from datetime import date, datetime, timedelta
from random import Random

from bloomtide.schemas import (
    AUCTION_FIELDS,
    CALENDAR_FIELDS,
    ROSTER_FIELDS,
    WEATHER_FIELDS,
)
from tests.support import (
    make_auction_body,
    make_calendar_body,
    make_response,
    make_upload,
    make_weather_body,
)

TEXTS = [
    "장미",
    " 장미 ",
    "Gold",
    "gold",
    'a "b", c',
    '"',
    "\\",
    "똠?",
    "🌷?é",
    "3:x",
    "null",
    " ",
    "",
]
LONG_TEXTS = [*TEXTS, "two\nlines", "<a&b>", "긴 설명, " * 500]
INTEGERS = [
    "1",
    "20",
    "007",
    "-3",
    "0",
    "",
    "1,200",
    "3.0",
    " 4",
    "+5",
    "4294967296",
    "9" * 20,
    "１",
]
DECIMALS = ["1.5", "-0.5", "12", "", "*3.1", "1e3", ".5", "2.", "NaN", " 1.0"]
ISO_DAYS = [
    "2024-01-05",
    "2024-01-06",
    "2024-01-08",
    "2024-02-29",
    "2023-02-29",
    "2024-1-5",
    "2024.01.05",
    "",
]
YMDS = [
    "20240105",
    "20240131",
    "20240207",
    "20240229",
    "20231229",
    "20230230",
    "2024015",
    "2024-01-05",
    "",
]
EVENT_NAMES = [
    *["졸업식"] * 5,
    "졸업식 예행연습",
    "졸업 식",
    "입학\u00a0식\u3000및 졸업식",
    unicodedata.normalize("NFD", "졸업식"),
    "스승의 날",
    "Fair",
    'fair, "spring"\nedition',
    "",
]
STATIONS = ["108", "090", "112"]
SCHOOLS = [("Z01", "0000001"), ("Z01", "0000002"), ("Z02", "0000001"), ("Z03", "")]
MONTHS = [
    ("20240101", "20240131"),
    ("20240201", "20240229"),
    ("20240301", "20240331"),
    ("20240401", "20240430"),
]

_VALUES = {
    "string": TEXTS,
    "int": INTEGERS,
    "bigint": INTEGERS,
    "double": DECIMALS,
    "date": ISO_DAYS,
}


def _maybe_null(rng: Random, value, null_rate: float = 0.06):
    return None if rng.random() < null_rate else value


def _random_day(rng: Random) -> date:
    if rng.random() < 0.5:
        return date(2023, 12, 20) + timedelta(days=rng.randrange(60))
    return date(2021, 12, 25) + timedelta(days=rng.randrange(810))


def _auction_results(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        quantity = rng.choice([1, 1, 2, 2, 5, 10, 10, 0, -2])
        row = {
            "sale_date": _random_day(rng),
            "flower_gubn": rng.choice([1, 1, 2, 4]),
            "item_name": rng.choice(["장미"] * 12 + ["국화"] * 6 + TEXTS),
            "variety_name": rng.choice(LONG_TEXTS + ["a\r\nb"]),
            "grade_name": rng.choice(["특1", "상1", ""]),
            "max_amt": rng.choice([100, 400, 2**62]),
            "min_amt": rng.choice([50, 100, 200]),
            "tot_amt": quantity
            * rng.choice([25, 50, 100, 100, 100, 200, 400, 401, 2**33]),
            "tot_qty": quantity,
        }
        row = {column: _maybe_null(rng, value, 0.03) for column, value in row.items()}
        row["market_id"] = rng.choice([1, 1, 1, 2, 3, 4, 99])
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            month_start = datetime.combine(
                _random_day(rng).replace(day=1), datetime.min.time()
            )
            rows.append(
                {
                    **row,
                    "landed_at": month_start - timedelta(microseconds=rng.randrange(2)),
                }
            )
    return rows


def _weather_days(rng: Random) -> list[dict]:
    temperatures = [
        -10.0,
        -5.0,
        -5.0,
        -7.5,
        -6.0,
        -0.1,
        0.0,
        4.9,
        5.0,
        22.3,
        float("nan"),
        float("inf"),
    ]
    return [
        {
            "stn_id": rng.choice([*STATIONS, "555"]),
            "stn_nm": _maybe_null(rng, rng.choice(LONG_TEXTS[:-1])),
            "tm": _maybe_null(rng, _random_day(rng)),
            "avg_ta": _maybe_null(rng, rng.choice(temperatures)),
            "min_ta": _maybe_null(rng, rng.choice(temperatures)),
            "sum_rn": _maybe_null(rng, 1e-7),
        }
        for _ in range(1800)
    ]


def _random_record(rng: Random, fields) -> dict:
    return {
        field.key: rng.choice(_VALUES[field.dtype])
        for field in fields
        if rng.random() < 0.9
    }


def _random_json_record(rng: Random, fields):
    if rng.random() < 0.05:
        return rng.choice([None, 7, [1]])
    drifted_field = {
        rng.choice(
            [*(field.key for field in fields[-2:]), "Remark", "remark"]
        ): rng.choice([None, 12])
    }
    return _random_record(rng, fields) | drifted_field


def _random_attempts(
    rng: Random, make_body, make_malformed_bodies, failure_rate: float, **request
) -> list[dict]:
    """Generate one to three responses to a request, often with tied timestamps."""
    attempts = []
    for _ in range(rng.choice([1, 1, 2, 3])):
        body = make_body()
        fetched_at = datetime(2024, 2, 29, 22) + timedelta(
            minutes=5 * rng.choice([0, 1, 3, 6, 7, 24, 40])
        )
        attempt = make_response(body, fetched_at=fetched_at, **request)
        if rng.random() < failure_rate:
            failures = [
                {"http_status": 500},
                {"http_status": None},
                {"body": None},
                {"body": ""},
            ]
            attempt |= rng.choice(
                failures
                + [{"body": malformed} for malformed in make_malformed_bodies(body)]
            )
        attempts.append(attempt)
    return attempts


def _malformed_json_bodies(body: str) -> list[str]:
    wrong_schema_body = '{"response": {"items": {"item": []}, "body": {"items": ""}}}'
    return [
        body[:-1],
        body[: len(body) // 2],
        body + "}",
        body + " x",
        f"[{body}]",
        wrong_schema_body,
        "<fault/>",
    ]


def _page_lengths(rng: Random, failure_rate: float) -> dict[int, int]:
    """Generate record counts per page for a page size of 2, occasionally with an extra or missing page."""
    lengths = dict(
        enumerate([2, 3][: rng.choice([0, 0, 1, 2])] + [rng.randrange(2)], 1)
    )
    if rng.random() < 0.3:
        lengths[rng.choice([-1, 0, len(lengths) + 1, 9])] = 1
    if rng.random() < failure_rate:
        del lengths[rng.choice(list(lengths))]
    return lengths


def _auction_pages(rng: Random) -> list[dict]:
    days = [
        date(2024, 1, 5),
        date(2024, 1, 6),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 6, 1),
    ]
    fetch_keys = [
        (market, day, category)
        for market in (1, 2, 3)
        for day in days
        for category in range(1, 6)
    ]
    pages = []
    for market, day, category in [*fetch_keys, (7, days[0], 9)]:
        has_no_sales = market == 3 and day.day != 5
        for page, length in (
            {1: 0} if has_no_sales else _page_lengths(rng, 0.04)
        ).items():
            pages += _random_attempts(
                rng,
                lambda n=length: make_auction_body(
                    [_random_json_record(rng, AUCTION_FIELDS) for _ in range(n)]
                ),
                _malformed_json_bodies,
                0.3 if market == 2 else 0.02,
                **{"market_id": market, "base_date": day, "flower_gubn": category},
                **{"current_page": page, "count_per_page": 2},
            )
    return pages


def _weather_pages(rng: Random) -> list[dict]:
    def make_body() -> str:
        return make_weather_body(
            [
                _random_json_record(rng, WEATHER_FIELDS)
                for _ in range(rng.choice([0, 9, 20, 30]))
            ]
        )

    return [
        attempt
        for station in [*STATIONS, "777", "778", "779"]
        for end_dt in ("20240228", "20240229")
        for attempt in _random_attempts(
            rng,
            make_body,
            _malformed_json_bodies,
            0.3,
            stn_id=station,
            start_dt="20220101",
            end_dt=end_dt,
            num_of_rows=790,
        )
    ]


def _xml_body(rng: Random, n_records: int) -> str:
    records = [
        {
            field.key: rng.choice(LONG_TEXTS)
            for field in CALENDAR_FIELDS
            if rng.random() < 0.8
        }
        | {"AA_YMD": rng.choice(YMDS), "EVENT_NM": rng.choice(EVENT_NAMES)}
        | rng.choice([{}, {"PLACE": " "}, {"place": ""}])
        for _ in range(n_records)
    ]
    body = make_calendar_body(records).replace(">Gold<", "><![CDATA[<Go]]>ld&#10;<")
    nested_body = body.replace("<row>", "<a><b><row>").replace(
        "</row>", "</row></b></a>"
    )
    return rng.choice(
        [
            body,
            nested_body,
            f'<?xml version="1.0" encoding="UTF-8"?>\n{body}<!-- <row/> -->',
        ]
    )


def _calendar_pages(rng: Random) -> list[dict]:
    """Generate calendar responses: January and February are complete, March has failures and April is empty."""
    pages = []
    for office, school in [*SCHOOLS, ("Z09", "0000009")]:
        for from_ymd, to_ymd in [*MONTHS, ("20240115", "20240229"), ("2024", "x")]:
            failure_rate = 0.5 if from_ymd == "20240301" or office == "Z09" else 0
            for page, length in (
                {1: 0} if from_ymd == "20240401" else _page_lengths(rng, failure_rate)
            ).items():
                pages += _random_attempts(
                    rng,
                    lambda n=length: _xml_body(rng, n),
                    lambda body: [
                        body[:-3],
                        body + "<x/>",
                        "점검 중",
                        "<a><row>&nbsp;</row></a>",
                    ],
                    failure_rate,
                    **{
                        "office_code": office,
                        "school_code": school,
                        "from_ymd": from_ymd,
                        "to_ymd": to_ymd,
                    },
                    **{"p_index": page, "p_size": 2},
                )
    return pages


def _school_calendar(rng: Random) -> list[dict]:
    rows = []
    for _ in range(500):
        office, school = rng.choice([*SCHOOLS, ("Z08", "0000008")])
        row = {
            "office_code": office,
            "school_code": school,
            "school_name": rng.choice(TEXTS),
            "academic_year": rng.choice(["2023", "2023", "2024", ""]),
            "school_level": rng.choice(["중학교", "고등학교"]),
            "event_ymd": rng.choice([*YMDS, f"{_random_day(rng):%Y%m%d}"]),
            "event_name": rng.choice(EVENT_NAMES),
            "event_detail": rng.choice([*LONG_TEXTS, "🌷", "a\rb"]),
            "modified_at": rng.choice(["20240101", "20240102"]),
        }
        rows += [
            {column: _maybe_null(rng, value) for column, value in row.items()}
        ] * rng.choice([1, 1, 2])
    return rows


def _csv_text(rng: Random, rows: list[list[str]]) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(rows)
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.3 else buffer.getvalue()


def _upload_with_header(rng: Random, dataset: str, fields) -> dict:
    extra_columns = {
        "extra.1": INTEGERS[:2],
        "AVGTA": DECIMALS[:4],
        "a `b`": ISO_DAYS[:2],
        "": [""],
        "write": TEXTS,
    }
    values_by_column = {
        field.key: _VALUES[field.dtype] for field in fields
    } | extra_columns
    header = rng.sample(list(values_by_column), len(values_by_column) - 4)
    rows = [
        [rng.choice(values_by_column[name]) for name in header]
        for _ in range(rng.randrange(9))
    ]
    rows = [rng.choice([row, row, row, row, row[:-1], [*row, ""], []]) for row in rows]
    text = _csv_text(rng, rng.choice([[], [], [[]]]) + [header, *rows])
    content = (
        text.encode("cp949", "ignore")
        if dataset == "roster"
        else rng.choice(["", "\ufeff"]) + text
    )
    return make_upload(dataset, content, f"{rng.randrange(6)}.csv")


def _typed_upload(rng: Random, dataset: str) -> dict:
    def make_row(event_date: str, event_count: str) -> list[str]:
        return [
            event_date,
            *([rng.choice(TEXTS)] if dataset == "event_list" else []),
            event_count,
        ]

    valid_rows = [
        make_row(rng.choice(["2024-02-29", ""]), rng.choice(INTEGERS[:6]))
        for _ in range(4)
    ]
    invalid_rows = [
        make_row("2023-02-29", "1"),
        make_row("", "3.0"),
        make_row("", "9" * 20),
        ["2024-01-01"],
        ["", "", "", ""],
    ]
    rows = valid_rows + [[]] + rng.choices(invalid_rows, k=rng.choice([0, 1, 10, 11]))
    text = _csv_text(rng, [["any", "header"], *rng.sample(rows, len(rows))])
    return make_upload(
        dataset, rng.choice([text] * 8 + ["", "only,header"]), f"{rng.randrange(6)}.csv"
    )


def _csv_files(rng: Random) -> list[dict]:
    fields_by_dataset = {
        "auction": AUCTION_FIELDS,
        "weather": WEATHER_FIELDS,
        "roster": ROSTER_FIELDS,
    }
    files = [
        _upload_with_header(rng, name, fields)
        for name, fields in fields_by_dataset.items()
        for _ in range(12)
    ]
    files += [
        _typed_upload(rng, name)
        for name in ("event_list", "graduation_counts")
        for _ in range(14)
    ]
    files.append(make_upload("auction", "", "nothing.csv"))
    return [
        file | {"uploaded_at": datetime(2024, 3, rng.randint(1, 2))} for file in files
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    markets = [
        (1, "Z01", "108"),
        (2, "Z01", "108"),
        (3, None, "090"),
        (4, "Z02", None),
        (5, "Z07", "404"),
    ]
    event_counts = [-1, 0, 1, 1, 2, 99, 100, 250]
    return {
        "auction_results": _auction_results(rng),
        "markets": [
            dict(zip(("market_id", "office_code", "stn_id"), row, strict=True))
            for row in markets
        ],
        "weather_days": _weather_days(rng),
        "auction_pages": _auction_pages(rng),
        "weather_pages": _weather_pages(rng),
        "calendar_pages": _calendar_pages(rng),
        "school_roster": [
            {"office_code": office, "school_code": school}
            for office, school in [
                *SCHOOLS,
                SCHOOLS[0],
                (None, "0000005"),
                ("Z05", None),
            ]
        ],
        "school_calendar": _school_calendar(rng),
        "csv_files": _csv_files(rng),
        "graduation_history": [
            {
                "line_no": line_no,
                "event_date": _maybe_null(rng, _random_day(rng)),
                "event_count": _maybe_null(rng, rng.choice(event_counts), 0.15),
            }
            for line_no in rng.sample(range(500), 120)
        ],
        "event_list": [
            {
                "event_date": _maybe_null(rng, _random_day(rng)),
                "event_name": _maybe_null(rng, rng.choice(EVENT_NAMES), 0.15),
                "event_count": _maybe_null(rng, rng.choice(event_counts)),
            }
            for _ in range(70)
        ],
    }

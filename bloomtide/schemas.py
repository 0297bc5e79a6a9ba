"""Raw table schemas, and mappings from feed and file field names to their columns."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A mapping from a feed key, XML tag or CSV header name to a typed column."""

    key: str
    column: str
    dtype: str = "string"


def to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.column} {field.dtype}" for field in fields)


def column_names(fields: Iterable[Field]) -> list[str]:
    return [field.column for field in fields]


# Record keys of the auction feed, which are also the header of auction CSV files.
AUCTION_FIELDS = (
    Field("saleDate", "sale_date", "date"),
    Field("flowerGubn", "flower_gubn", "int"),
    Field("itemName", "item_name"),
    Field("varietyName", "variety_name"),
    Field("gradeName", "grade_name"),
    Field("maxAmt", "max_amt", "bigint"),
    Field("minAmt", "min_amt", "bigint"),
    Field("totAmt", "tot_amt", "bigint"),
    Field("totQty", "tot_qty", "bigint"),
)

# Record keys of the weather feed, which are also the header of weather CSV files.
WEATHER_FIELDS = (
    Field("stnId", "stn_id"),
    Field("stnNm", "stn_nm"),
    Field("tm", "tm", "date"),
    Field("avgTa", "avg_ta", "double"),
    Field("minTa", "min_ta", "double"),
    Field("maxTa", "max_ta", "double"),
    Field("sumRn", "sum_rn", "double"),
    Field("avgRhm", "avg_rhm", "double"),
)

# School calendar columns as (feed XML tag, column name, Korean CSV header).
_CALENDAR_COLUMNS = (
    ("ATPT_OFCDC_SC_CODE", "office_code", "시도교육청코드"),
    ("ATPT_OFCDC_SC_NM", "office_name", "시도교육청명"),
    ("SD_SCHUL_CODE", "school_code", "행정표준코드"),
    ("SCHUL_NM", "school_name", "학교명"),
    ("AY", "academic_year", "학년도"),
    ("DGHT_CRSE_SC_NM", "day_night_course", "주야과정명"),
    ("SCHUL_CRSE_SC_NM", "school_level", "학교과정명"),
    ("SBTR_DD_SC_NM", "non_teaching_day_type", "수업공제일명"),
    ("AA_YMD", "event_ymd", "학사일자"),
    ("EVENT_NM", "event_name", "행사명"),
    ("EVENT_CNTNT", "event_detail", "행사내용"),
    ("ONE_GRADE_EVENT_YN", "grade1_flag", "1학년행사여부"),
    ("TW_GRADE_EVENT_YN", "grade2_flag", "2학년행사여부"),
    ("THREE_GRADE_EVENT_YN", "grade3_flag", "3학년행사여부"),
    ("FR_GRADE_EVENT_YN", "grade4_flag", "4학년행사여부"),
    ("FIV_GRADE_EVENT_YN", "grade5_flag", "5학년행사여부"),
    ("SIX_GRADE_EVENT_YN", "grade6_flag", "6학년행사여부"),
    ("LOAD_DTM", "modified_at", "수정일자"),
)
CALENDAR_FIELDS = tuple(Field(tag, column) for tag, column, _ in _CALENDAR_COLUMNS)
KOREAN_HEADERS = {column: header for _, column, header in _CALENDAR_COLUMNS}

ROSTER_FIELDS = tuple(
    Field(KOREAN_HEADERS[column], column)
    for column in ("office_code", "school_code", "school_name", "school_level")
)

EVENT_FIELDS = (
    Field("event_date", "event_date", "date"),
    Field("event_name", "event_name"),
    Field("event_count", "event_count", "bigint"),
)

DAILY_COUNT_FIELDS = (
    Field("date", "date", "date"),
    Field("event_count", "event_count", "bigint"),
)

RESPONSE_LOGS = ("auction_pages", "weather_pages", "calendar_pages")

_RESPONSE_DDL = "fetched_at timestamp_ntz, http_status int, body string"

RAW_TABLES = {
    "auction_results": f"market_id bigint, {to_ddl(AUCTION_FIELDS)}, landed_at timestamp_ntz",
    "markets": "market_id bigint, market_name string, office_code string, stn_id string",
    "weather_days": to_ddl(WEATHER_FIELDS),
    "school_roster": to_ddl(ROSTER_FIELDS),
    "school_calendar": to_ddl(CALENDAR_FIELDS),
    "event_list": to_ddl(EVENT_FIELDS),
    "graduation_history": "line_no bigint, event_date date, event_count bigint",
    "csv_files": (
        "file_id bigint, dataset string, object_name string, uploaded_at timestamp_ntz, file_bytes binary"
    ),
    "auction_pages": (
        "response_id bigint, market_id bigint, base_date date, flower_gubn int, "
        f"current_page int, count_per_page int, {_RESPONSE_DDL}"
    ),
    "weather_pages": (
        f"response_id bigint, stn_id string, start_dt string, end_dt string, num_of_rows int, {_RESPONSE_DDL}"
    ),
    "calendar_pages": (
        "response_id bigint, office_code string, school_code string, from_ymd string, to_ymd string, "
        f"p_index int, p_size int, {_RESPONSE_DDL}"
    ),
}

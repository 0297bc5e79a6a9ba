"""Land the paginated school calendar feed as monthly CSV files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.periods import Period, month_starts
from bloomtide.operators.paging import (
    get_failed_requests,
    is_fetch_complete,
    classify_responses,
    resolve_pagination,
    reachable_record_count,
    get_reachable_records,
)
from bloomtide.operators.rows import create_literal_df, union_all
from bloomtide.plans.ingest.file_loads import read_roster_file
from bloomtide.schemas import CALENDAR_FIELDS, column_names
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.feeds import (
    CALENDAR,
    is_readable,
    materialize_parsed_responses,
    explode_typed_records,
)
from bloomtide.sources.formats import CSV
from bloomtide.sources.tables import read_seed, read_table
from bloomtide.sources.warehouse import Table, Warehouse

RUN_DATES = month_starts(date(2024, 1, 1), date(2024, 4, 1))
SCHOOL_KEY = ["office_code", "school_code"]


def get_distinct_schools(roster: DataFrame) -> DataFrame:
    return roster.select(*SCHOOL_KEY).dropna().distinct()


def build_school_fetches(roster: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Build one fetch per roster school and period."""
    date_ranges = F.array(
        *(
            F.struct(F.lit(period.first_ymd), F.lit(period.last_ymd))
            for period in periods
        )
    )
    period_columns = F.inline(
        date_ranges.cast("array<struct<from_ymd string, to_ymd string>>")
    )
    return get_distinct_schools(roster).select(*SCHOOL_KEY, period_columns)


def _in_periods(periods: Sequence[Period]) -> Column:
    return F.col("from_ymd").isin([period.first_ymd for period in periods])


def _extract_month(ymd_column: str) -> Column:
    """Extract ``yyyy-MM`` from a ``yyyyMMdd`` column, or null if it does not start with a valid year and month."""
    year_month = F.concat_ws(
        "-", F.substring(ymd_column, 1, 4), F.substring(ymd_column, 5, 2)
    )
    return F.when(F.col(ymd_column).rlike("^[0-9]{4}(0[1-9]|1[0-2])"), year_month)


def paginate_school_months(
    roster: DataFrame, responses: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Resolve pagination for each roster school and period. Response bodies for other periods are not parsed."""
    classified = classify_responses(responses.filter(_in_periods(periods)), CALENDAR)
    return resolve_pagination(
        build_school_fetches(roster, periods), classified, CALENDAR
    )


def calendar_landing_table(warehouse: Warehouse) -> Table:
    return warehouse.table("landing/calendar", CSV, partition_by="run_month")


def land_calendar_months(
    warehouse: Warehouse,
    roster: DataFrame,
    responses: DataFrame,
    run_dates: Sequence[date],
) -> dict[str, int | None]:
    """Land each run date's month and return row counts keyed by ``yyyy-MM``, with None for failed months.

    Each month is all-or-nothing, because a missing school would silently lower its counts.
    """
    periods = [Period.rest_of_month(run_date) for run_date in sorted(set(run_dates))]
    if not periods or len({period.month for period in periods}) < len(periods):
        raise ValueError("give one run date for each month to land")
    parsed = materialize_parsed_responses(
        responses.filter(_in_periods(periods)), CALENDAR
    )
    pages = checkpoint_reliably(paginate_school_months(roster, parsed, periods))
    warehouse.report("calendar_failed_requests", get_failed_requests(pages, CALENDAR))

    count_if_complete = F.when(
        F.every(is_fetch_complete()), F.sum(reachable_record_count())
    )
    counts_by_start_date = dict(
        pages.filter("walked").groupBy("from_ymd").agg(count_if_complete).collect()
    )
    counts_by_month = {
        period.month: counts_by_start_date.get(period.first_ymd, 0)
        for period in periods
    }
    complete_periods = [
        period for period in periods if counts_by_month[period.month] is not None
    ]

    records = get_reachable_records(
        parsed, pages.filter(_in_periods(complete_periods)), CALENDAR, ["from_ymd"]
    )
    output_rows = records.withColumn("run_month", _extract_month("from_ymd")).drop(
        "from_ymd"
    )
    calendar_landing_table(warehouse).replace_partitions(
        output_rows, {period.month for period in complete_periods}
    )
    warehouse.note("calendar_monthly_landing", rows_by_month=counts_by_month)
    return counts_by_month


def load_landed_calendar(warehouse: Warehouse, months: Collection[str]) -> int:
    """Overwrite the ``months`` partitions of ``school_calendar`` from the landed files and return the row count."""
    table = warehouse.table("school_calendar", partition_by="run_month")
    if (
        not table.exists
        and (seed := read_seed(warehouse.spark, warehouse.root, "school_calendar"))
        is not None
    ):
        table.replace(seed.withColumn("run_month", _extract_month("event_ymd")))
    loaded_count = table.replace_partitions(
        calendar_landing_table(warehouse).read(months), months
    ).rows
    table.update_view()
    return loaded_count


def calendar_monthly_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_dates: Sequence[date] = RUN_DATES,
    roster_file: str | None = None,
) -> DataFrame:
    """Land the calendars of all roster schools as 18-column CSV files partitioned by month.

    Schools are read from ``school_roster``, or from the CP949 ``roster_file`` if given. An empty month
    is written as a header-only file. A failed month keeps its existing files, and its failed requests
    go to ``reports/calendar_failed_requests``. Returns the landed rows read back from storage, plus one
    outcome row for each failed or empty month.
    """
    warehouse = Warehouse(spark, out_dir)
    if roster_file:
        roster = read_roster_file(spark, roster_file)
    else:
        roster = read_table(spark, data_dir, "school_roster")
    counts_by_month = land_calendar_months(
        warehouse, roster, read_table(spark, data_dir, "calendar_pages"), run_dates
    )
    landed = calendar_landing_table(warehouse).read(
        {month for month, count in counts_by_month.items() if count}
    )
    failed_or_empty = [
        (month, "failed" if count is None else "empty")
        for month, count in counts_by_month.items()
        if not count
    ]
    return union_all(
        [
            landed.select(
                "run_month",
                F.lit("landed").alias("outcome"),
                *column_names(CALENDAR_FIELDS),
            ),
            create_literal_df(
                spark, failed_or_empty, "run_month string, outcome string"
            ),
        ]
    )


def calendar_xml_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all readable logged calendar responses into rows tagged with their response id and position.

    Superseded pages and schools outside the roster are included, so any entry can be traced to its source
    response. Unreadable responses are listed in ``reports/calendar_unusable_responses``.
    """
    parsed = materialize_parsed_responses(
        read_table(spark, data_dir, "calendar_pages"), CALENDAR
    )
    unreadable = parsed.filter(~is_readable()).drop("records", "record_count")
    Warehouse(spark, out_dir).report("calendar_unusable_responses", unreadable)
    return explode_typed_records(parsed, CALENDAR, ["response_id"]).withColumnRenamed(
        "record_no", "row_no"
    )

"""Freshness and completeness checks for the school calendar and the counts derived from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.events import GRADUATION, is_graduation_day
from bloomtide.functions.sales import row_count, sum_columns
from bloomtide.operators.joins import checkpoint_and_measure
from bloomtide.operators.paging import (
    is_fetch_complete,
    classify_responses,
    resolve_pagination,
    get_reachable_records,
)
from bloomtide.operators.rows import explode_literals, union_all
from bloomtide.plans.events.graduations import count_entries
from bloomtide.plans.events.maintenance import EventState
from bloomtide.plans.ingest.calendar_landing import SCHOOL_KEY, get_distinct_schools
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.feeds import CALENDAR, materialize_parsed_responses
from bloomtide.sources.tables import read_table
from bloomtide.sources.warehouse import Warehouse

# Years are not validated, so their cardinality is unbounded. Offices are joined to blocks of about this many years.
_YEARS_PER_BLOCK = 100_000


def calendar_current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calendar rows to the latest version of each entry, and count its versions."""
    entry_keys = ["school_code", "event_ymd", "event_name"]
    by_entry = (
        read_table(spark, data_dir, "school_calendar")
        .dropna(subset=entry_keys)
        .groupBy(*entry_keys)
    )
    latest = F.max(F.struct("modified_at", "event_detail")).alias("latest")
    return by_entry.agg(latest, row_count("versions")).select(
        *entry_keys, "latest.*", "versions"
    )


def _common_prefix_length() -> Column:
    """Return the length of the prefix shared by all dates in a fetched period: 6 (month), 4 (year) or 0."""

    def bounds_share_prefix(length: int) -> Column:
        return F.substring("from_ymd", 1, length) == F.substring("to_ymd", 1, length)

    return (
        F.when(bounds_share_prefix(6), 6).when(bounds_share_prefix(4), 4).otherwise(0)
    )


def calendar_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entries that a school has added or deleted since its calendar was stored.

    Only complete fetches are compared, since a missing page would look like a deletion. Monthly
    fetches are joined on school and month, so an entry does not fan out to every fetch of its school. Returns
    each event date and name in a fetched period whose stored and fetched row counts differ.
    """
    fetch_keys = list(CALENDAR.fetch_keys)
    entry_keys = ["event_ymd", "event_name"]
    feed = replace(
        CALENDAR,
        fields=tuple(field for field in CALENDAR.fields if field.column in entry_keys),
    )
    parsed = materialize_parsed_responses(
        read_table(spark, data_dir, "calendar_pages"), feed
    )
    pagination = resolve_pagination(parsed, classify_responses(parsed, feed), feed)
    pages = checkpoint_and_measure(
        pagination, digits=F.min(F.when(is_fetch_complete(), _common_prefix_length()))
    )
    prefix_len = pages.figures["digits"] or 0
    complete = pages.rows.filter(is_fetch_complete()).select(
        *fetch_keys, F.substring("from_ymd", 1, prefix_len).alias("period")
    )

    fetched = get_reachable_records(
        parsed, pages.rows.join(complete, fetch_keys, "left_semi"), feed, fetch_keys
    )
    calendar = read_table(spark, data_dir, "school_calendar").replace(
        "", None, entry_keys
    )
    entries = calendar.groupBy("school_code", *entry_keys).agg(row_count("stored_rows"))
    stored = entries.withColumn("period", F.substring("event_ymd", 1, prefix_len)).join(
        complete, ["school_code", "period"]
    )
    combined = union_all([stored, fetched.withColumn("fetched_rows", F.lit(1))]).fillna(
        0
    )
    in_period = combined.filter(
        F.col("event_ymd").between(F.col("from_ymd"), F.col("to_ymd"))
    )
    counts = in_period.groupBy(*fetch_keys, *entry_keys).agg(
        *sum_columns("stored_rows", "fetched_rows")
    )
    return counts.filter(F.col("stored_rows") != F.col("fetched_rows"))


def event_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the stored history or the event list differs from a recomputed graduation count.

    The monthly update never changes a day already in the list, so this check surfaces stale counts. ``other_event``
    flags days on which another event would prevent a graduation row from being inserted.
    """
    count = F.col("event_count")
    recount = F.col("recount")
    calendar = read_table(spark, data_dir, "school_calendar")
    state = EventState(Warehouse(spark, data_dir), data_dir)
    events_by_date = state.events().groupBy(F.col("event_date").alias("date"))
    recomputed_counts = count_entries(calendar).select("date", count.alias("recount"))
    history_counts = state.counts().select("date", count.alias("history_count"))
    event_list_counts = events_by_date.agg(
        F.max(F.when(is_graduation_day(), count)).alias("listed_count"),
        F.some((count > 0) & ~F.col("event_name").eqNullSafe(GRADUATION)).alias(
            "other_event"
        ),
    )
    joined = recomputed_counts.join(history_counts, "date", "full").join(
        event_list_counts, "date", "full"
    )
    is_mismatch = (F.zeroifnull("history_count") != recount) | (
        F.zeroifnull("listed_count") != recount
    )
    return joined.fillna({"recount": 0, "other_event": False}).filter(
        F.col("date").isNotNull() & is_mismatch
    )


def roster_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roster schools that report a calendar and a graduation, per office and academic year.

    Low coverage means events are undercounted, not that fewer took place. Every office gets a row for every
    year, including years in which it reported nothing.
    """
    roster_schools = get_distinct_schools(read_table(spark, data_dir, "school_roster"))
    school_years = (
        read_table(spark, data_dir, "school_calendar")
        .dropna(subset=[*SCHOOL_KEY, "academic_year"])
        .groupBy(*SCHOOL_KEY, "academic_year")
        .agg(F.some(F.col("event_name").contains(GRADUATION)).alias("graduates"))
        .join(roster_schools.withColumn("listed", F.lit(True)), SCHOOL_KEY, "left")
    )
    coverage = checkpoint_reliably(
        school_years.groupBy("office_code", "academic_year").agg(
            F.count_if("listed").alias("reporting_schools"),
            F.count_if(F.col("listed") & F.col("graduates")).alias(
                "graduating_schools"
            ),
            F.count_if(F.col("listed").isNull()).alias("unlisted_schools"),
        )
    )
    by_office = union_all([roster_schools, coverage.select("office_code")]).groupBy(
        "office_code"
    )
    years = checkpoint_and_measure(coverage.select("academic_year").distinct())
    n_blocks = years.count // _YEARS_PER_BLOCK + 1
    office_years = (
        by_office.agg(F.count("school_code").alias("listed_schools"))
        .withColumn("block", explode_literals(range(n_blocks)))
        .join(
            years.rows.withColumn(
                "block", F.pmod(F.hash("academic_year"), F.lit(n_blocks))
            ),
            "block",
        )
        .select("office_code", "academic_year", "listed_schools")
    )
    return office_years.join(coverage, ["office_code", "academic_year"], "left").fillna(
        0
    )

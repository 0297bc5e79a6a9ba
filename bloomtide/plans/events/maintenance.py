"""Incremental updates to the graduation history and the event list.

The two merges deliberately use opposite precedence. The history is derived, so new counts overwrite old ones.
The event list is also maintained manually, so existing events take precedence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.events import GRADUATION
from bloomtide.functions.periods import Period, month_starts
from bloomtide.operators.rows import deduplicate_by_key, union_all
from bloomtide.plans.events.graduations import recompute_daily_counts
from bloomtide.plans.ingest.calendar_landing import calendar_landing_table
from bloomtide.plans.ingest.typed_loads import load_csv_files
from bloomtide.schemas import DAILY_COUNT_FIELDS, EVENT_FIELDS, column_names
from bloomtide.sources.formats import CSV
from bloomtide.sources.tables import read_maintained_table, read_table
from bloomtide.sources.warehouse import Stage, Warehouse


def _stored_count_ordering() -> list[Column]:
    """Order by line number, then by descending count to break ties between uploads, which have no line numbers."""
    return [F.asc("line_no"), F.desc("event_count")]


def merge_counts(history_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Upsert counts by date: use the new count, even if zero, or else the stored one with the lowest ``line_no``."""
    updates_df = counts_df.select(
        "date", "event_count", F.lit(False).alias("stored"), F.lit(0).alias("line_no")
    )
    candidates_df = union_all(
        [updates_df, history_df.withColumn("stored", F.lit(True))]
    )
    return deduplicate_by_key(
        candidates_df, ["date"], ["stored", *_stored_count_ordering()]
    ).select("date", "event_count")


def merge_events(existing_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one event per date, preferring an existing event over that day's graduations.

    Rows without a positive count are filtered out first, so an existing zero can be replaced. Name and
    count break the remaining ties, which makes the result independent of row order.
    """
    graduations_df = history_df.select(
        F.col("date").alias("event_date"),
        F.lit(GRADUATION).alias("event_name"),
        "event_count",
    )
    candidates_df = union_all(
        [
            existing_df.withColumn("derived", F.lit(False)),
            graduations_df.withColumn("derived", F.lit(True)),
        ]
    ).filter(F.col("event_count") > 0)
    precedence = ["derived", F.asc_nulls_last("event_name"), F.desc("event_count")]
    return deduplicate_by_key(candidates_df, ["event_date"], precedence).select(
        *column_names(EVENT_FIELDS)
    )


class EventState:
    """Manages the ``graduation_counts`` and ``event_list`` tables shared by uploads and monthly updates.

    An update reads a table, writes its new state to a sorted CSV file, and loads that back into the table.
    A table missing from the warehouse is read from ``data_dir``, or treated as empty if it is missing there too.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.history_file = warehouse.table(
            "state/graduation_history", CSV, order_by=[F.asc_nulls_last("date")]
        )
        self.event_file = warehouse.table(
            "state/event_list", CSV, order_by=[F.asc_nulls_last("event_date")]
        )

    def history(self) -> DataFrame:
        """Return the stored counts. A ``date`` may have multiple rows, distinguished by ``line_no``."""
        spark = self.warehouse.spark
        for warehouse in (self.warehouse, Warehouse(spark, self.data_dir)):
            if warehouse.table("graduation_counts").exists:
                return warehouse.read("graduation_counts").select(
                    "date", "event_count", F.lit(0).alias("line_no")
                )
        seed_df = read_table(
            spark, self.data_dir, "graduation_history", missing_ok=True
        )
        return seed_df.withColumnRenamed("event_date", "date")

    def counts(self) -> DataFrame:
        """Return the history deduplicated to one ``event_count`` per ``date``."""
        return deduplicate_by_key(
            self.history(), ["date"], _stored_count_ordering()
        ).drop("line_no")

    def events(self) -> DataFrame:
        return read_maintained_table(self.warehouse, self.data_dir, "event_list")

    def update_history(self, calendar_df: DataFrame, run_dates: Sequence[date]) -> int:
        """Recompute counts for the run periods, write the updated history and return its row count."""
        self.history_file.replace(
            merge_counts(
                self.history(),
                recompute_daily_counts(self.warehouse, calendar_df, run_dates),
            )
        )
        return load_csv_files(
            self.warehouse,
            self.history_file.paths,
            "graduation_counts",
            DAILY_COUNT_FIELDS,
        )

    def update_events(self) -> int:
        """Merge the history's graduation days into the event list, write it and return its row count."""
        self.event_file.replace(merge_events(self.events(), self.history()))
        return load_csv_files(
            self.warehouse, self.event_file.paths, "event_list", EVENT_FIELDS
        )

    def update(
        self, stage: Stage, calendar_df: DataFrame, run_dates: Sequence[date]
    ) -> None:
        """Run both updates as restartable stages, committing the history before the event list."""
        stage("history", lambda: self.update_history(calendar_df, run_dates))
        stage("event_list", self.update_events)


def read_landed_entries(warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
    """Read the landed entries for the run dates' months, excluding those dated outside their ``run_month``."""
    months = {Period.rest_of_month(run_date).month for run_date in run_dates}
    landed_df = calendar_landing_table(warehouse).read(months)
    return landed_df.filter(
        F.col("event_ymd").startswith(F.replace(F.col("run_month"), F.lit("-")))
    )


def upsert_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = date(2024, 2, 7),
) -> DataFrame:
    """Recompute graduation counts from the run date to month end and upsert them into the stored history.

    New counts, including zeros, overwrite stored counts within the period; other dates keep their stored count.
    Returns the updated history.
    """
    state = EventState(Warehouse(spark, out_dir), data_dir)
    state.update_history(read_table(spark, data_dir, "school_calendar"), [run_date])
    return state.warehouse.read("graduation_counts")


def merge_event_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the history's graduation days into the stored event list, which is kept sorted by date.

    An existing event with a positive count is never overwritten. Returns the updated list.
    """
    state = EventState(Warehouse(spark, out_dir), data_dir)
    state.update_events()
    return state.events()


def calendar_monthly_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Run the monthly update: recompute counts, write the history and event list, and load both as tables.

    Entries are read from the month's landed files, or from ``school_calendar`` if the month was not
    landed in ``out_dir``. A restart resumes at the interrupted stage. Returns the ``event_list`` table.
    """
    warehouse = Warehouse(spark, out_dir)
    state = EventState(warehouse, data_dir)
    if (
        Period.rest_of_month(run_date).month
        in calendar_landing_table(warehouse).partitions
    ):
        calendar_df = read_landed_entries(warehouse, [run_date])
    else:
        calendar_df = read_table(spark, data_dir, "school_calendar")
    with warehouse.restartable("calendar_monthly_update", run_date) as stage:
        state.update(stage, calendar_df, [run_date])
    return warehouse.read("event_list")


def backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 4, 1),
) -> DataFrame:
    """Backfill graduation counts and events for a range of months with one scan of the calendar.

    Returns the full outer join of the updated history and event list on date.
    """
    warehouse = Warehouse(spark, out_dir)
    state = EventState(warehouse, data_dir)
    run_dates = month_starts(first_month, last_month)
    with warehouse.restartable("backfill", run_dates) as stage:
        state.update(stage, read_table(spark, data_dir, "school_calendar"), run_dates)
    history_df = warehouse.read("graduation_counts").withColumnRenamed(
        "event_count", "graduation_count"
    )
    return history_df.join(
        state.events(), F.col("date").eqNullSafe(F.col("event_date")), "full"
    ).select(
        F.coalesce("date", "event_date").alias("date"),
        "graduation_count",
        "event_name",
        "event_count",
    )

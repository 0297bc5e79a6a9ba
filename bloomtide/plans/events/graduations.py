"""Daily counts of graduation entries in the school calendar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.events import GRADUATION
from bloomtide.functions.parsing import compact_date
from bloomtide.functions.periods import Period, month_starts
from bloomtide.functions.sales import row_count
from bloomtide.operators.rows import create_literal_df
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.tables import read_table
from bloomtide.sources.warehouse import Warehouse

build_date_spine = month_starts(date(2022, 1, 1), date(2024, 4, 1))


def period_days(spark: SparkSession, run_dates: Sequence[date]) -> DataFrame:
    """Return one ``date`` row for every day from each run date to the end of its month."""
    start_by_month_end = {
        Period.rest_of_month(run_date).last: run_date
        for run_date in sorted(run_dates, reverse=True)
    }
    periods_df = create_literal_df(
        spark, start_by_month_end.items(), "last date, first date"
    )
    return periods_df.select(F.explode(F.sequence("first", "last")).alias("date"))


def count_entries(calendar_df: DataFrame, keyword: str = GRADUATION) -> DataFrame:
    """Count entries containing ``keyword`` per raw ``event_ymd``; ``date`` is null for malformed values.

    Counts entries rather than schools, so rehearsals are included. Only distinct dates are parsed.
    """
    matches_df = calendar_df.filter(F.col("event_name").contains(keyword))
    counts_df = matches_df.groupBy("event_ymd").agg(row_count("event_count"))
    return counts_df.withColumn("date", compact_date(F.col("event_ymd")))


def recompute_daily_counts(
    warehouse: Warehouse,
    calendar_df: DataFrame,
    run_dates: Sequence[date],
    keyword: str = GRADUATION,
) -> DataFrame:
    """Return ``event_count`` for every day of the run periods and report entries with invalid dates."""
    counts_df = checkpoint_reliably(count_entries(calendar_df, keyword))
    warehouse.report(
        "graduations_with_malformed_dates",
        counts_df.filter(F.col("date").isNull()).drop("date"),
    )
    daily_df = period_days(calendar_df.sparkSession, run_dates).join(
        counts_df, "date", "left"
    )
    return daily_df.select(
        "date", F.coalesce("event_count", F.lit(0)).alias("event_count")
    )


def graduation_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_dates: Sequence[date] = build_date_spine,
    keyword: str = GRADUATION,
) -> DataFrame:
    """Count graduation entries for every day of the run periods, including days with no entries.

    A period runs from its run date to the end of that month. Entries whose date is missing or
    malformed are listed in ``reports/graduations_with_malformed_dates``.
    """
    calendar_df = read_table(spark, data_dir, "school_calendar")
    return recompute_daily_counts(
        Warehouse(spark, out_dir), calendar_df, run_dates, keyword
    )

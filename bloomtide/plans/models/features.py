"""Calendar features shared by the models. All are known before the date they describe."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomtide.functions.events import is_graduation_day
from bloomtide.functions.periods import week_start
from bloomtide.operators.joins import broadcast_join_by_day

DAYS_PER_YEAR = 365.25
TREND_ORIGIN = date(2023, 1, 1)

# Weight of an event's effect on demand 0, 1, ... 6 days before it. Florists stock up in advance, so
# the effect builds over a week, peaks the day before and is mostly gone on the event date.
RUN_UP_WEIGHTS = (0.3, 1.0, 0.85, 0.7, 0.55, 0.4, 0.2)
RUN_UP_COLUMNS = ["gift_run_up", "graduation_run_up"]


def fourier_terms(date_column: str, harmonics: int = 1) -> list[Column]:
    """Return sine and cosine terms for yearly seasonality, one pair per harmonic."""
    angle = F.unix_date(date_column) * (2 * math.pi / DAYS_PER_YEAR)
    return [
        trig_fn(angle * harmonic)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]


def trend_term(date_column: str) -> Column:
    return F.datediff(date_column, F.lit(TREND_ORIGIN)) / DAYS_PER_YEAR


def run_up_terms() -> list[Column]:
    return [F.col(name) for name in RUN_UP_COLUMNS]


def explode_run_up_days(df: DataFrame, date_column: str) -> DataFrame:
    """Explode each row into one per ``sale_date`` in the run-up to ``date_column``, with its weight in ``pull``."""
    exploded = df.select(
        "*", F.posexplode(F.lit(list(RUN_UP_WEIGHTS))).alias("days_ahead", "pull")
    )
    return exploded.withColumn("sale_date", F.date_sub(date_column, "days_ahead"))


def daily_run_ups(events: DataFrame) -> DataFrame:
    """Return the maximum run-up weights of upcoming gift days and graduation days per ``sale_date``."""
    return (
        explode_run_up_days(events, "event_date")
        .groupBy("sale_date")
        .agg(
            F.max(F.when(is_graduation_day(), 0.0).otherwise(F.col("pull"))).alias(
                "gift_run_up"
            ),
            F.max(F.when(is_graduation_day(), F.col("pull")).otherwise(0.0)).alias(
                "graduation_run_up"
            ),
        )
    )


def weekly_run_ups(events: DataFrame) -> DataFrame:
    """Return the mean daily run-up weights per ``week_start``."""
    by_week = daily_run_ups(events).groupBy(week_start("sale_date").alias("week_start"))
    return by_week.agg(*((F.sum(name) / 7).alias(name) for name in RUN_UP_COLUMNS))


def with_run_ups(df: DataFrame, run_ups: DataFrame, date_column: str) -> DataFrame:
    return broadcast_join_by_day(df, run_ups, date_column, "left").fillna(
        0.0, RUN_UP_COLUMNS
    )

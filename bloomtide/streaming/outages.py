"""Grouping failed feed responses into outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.sales import row_count, sum_columns
from bloomtide.operators.rows import union_all
from bloomtide.sources.feeds import FEEDS, is_successful
from bloomtide.sources.warehouse import Warehouse
from bloomtide.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    TriggerConfig,
    run_stream,
    stream_table,
)

OUTAGE_GAP_MINUTES = 10

# Every state partition writes a file per batch, and a year of windows is only a few megabytes.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def aggregate_failure_windows(failures: DataFrame) -> DataFrame:
    """Aggregate failures per feed in tumbling windows of ``OUTAGE_GAP_MINUTES``.

    Failures in one window always belong to the same outage, so these aggregates are enough to derive
    outages. The window count is bounded by elapsed time, regardless of how many requests fail.
    """
    return failures.groupBy(
        "feed", F.window("fetched_at", f"{OUTAGE_GAP_MINUTES} minutes")
    ).agg(
        F.min("fetched_at").alias("first_failure"),
        F.max("fetched_at").alias("last_failure"),
        row_count("failures"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
    )


def sessionize_outages(failure_windows: DataFrame) -> DataFrame:
    """Merge consecutive windows into one outage when their failures are at most ``OUTAGE_GAP_MINUTES`` apart."""
    feed_window = Window.partitionBy("feed").orderBy("first_failure")
    gap_cutoff = F.lag("last_failure").over(feed_window) + F.make_dt_interval(
        mins=F.lit(OUTAGE_GAP_MINUTES)
    )
    flagged = failure_windows.withColumn(
        "starts_outage", F.col("first_failure") > gap_cutoff
    )
    with_outage_id = flagged.withColumn(
        "outage", F.count_if("starts_outage").over(feed_window)
    )
    outages = with_outage_id.groupBy("feed", "outage").agg(
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        *sum_columns("failures", "timeouts"),
    )
    return outages.drop("outage")


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the table ``feed_outages``: sequences of failed responses that are at most ten minutes apart.

    Ongoing outages are included, and a late response can merge two outages into one. There are
    few enough windows to keep in Spark's state store.
    """
    outages = Warehouse(spark, out_dir).table("feed_outages")

    def read_failure_windows() -> DataFrame:
        failures = (
            stream_table(spark, data_dir, feed.log_table, pace)
            .filter(~is_successful())
            .select(F.lit(feed.name).alias("feed"), "fetched_at", "http_status")
            for feed in FEEDS
        )
        return aggregate_failure_windows(union_all(failures))

    def process_batch(batch: MicroBatch) -> None:
        outages.replace(sessionize_outages(batch.rows))

    return run_stream(
        read_failure_windows,
        outages,
        process_batch,
        pace,
        "complete",
        _SMALL_STATE_SETTINGS,
    )

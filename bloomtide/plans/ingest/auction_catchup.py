"""Resumable backfill of the stored auction history from fetched responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.functions.periods import batch_by_size
from bloomtide.functions.sales import row_count, sum_columns
from bloomtide.operators.joins import join_lookup
from bloomtide.plans.ingest.auction_landing import (
    MARKET_DAY,
    auction_store,
    complete_day_records,
    market_day_outcomes,
    start_auction_store,
    walk_market_days,
)
from bloomtide.session import checkpoint_reliably
from bloomtide.sources.feeds import AUCTION, materialize_parsed_responses
from bloomtide.sources.tables import read_table
from bloomtide.sources.warehouse import KeyedTable, Warehouse

RESPONSES_PER_COMMIT = 20_000_000


def catchup_state_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each replayed market-day's ``outcome`` and ``responses`` count (null while in progress)."""
    return warehouse.keyed_table(
        "auction_catchup_ledger", MARKET_DAY, partition_by="base_date"
    )


def _get_pending_responses(
    responses_df: DataFrame, state_table: KeyedTable
) -> DataFrame:
    """Return responses for market-days that were never replayed, failed, or were refetched since their last replay."""
    if not state_table.exists:
        return responses_df
    requested_df = responses_df.groupBy(*MARKET_DAY).agg(row_count("responses"))
    completed_df = state_table.read().filter(F.col("outcome") != "failed")
    pending_df = requested_df.join(
        completed_df, [*MARKET_DAY, "responses"], "left_anti"
    )
    return join_lookup(responses_df, pending_df.select(*MARKET_DAY), MARKET_DAY)


def _commit_days(warehouse: Warehouse, responses_df: DataFrame) -> None:
    """Record the outcomes, upsert the auction rows, then mark the days complete.

    The upsert is idempotent, so retrying after an interruption is safe. Recording outcomes first prevents
    an added day from being reported as replaced on retry.
    """
    auction_table = auction_store(warehouse)
    state_table = catchup_state_table(warehouse)
    parsed_responses = materialize_parsed_responses(responses_df, AUCTION)
    pages_df = checkpoint_reliably(walk_market_days(parsed_responses))
    outcomes_df = market_day_outcomes(pages_df)

    existing_df = (
        auction_table.lookup(outcomes_df, ["market_id"]).select(*MARKET_DAY).distinct()
        if auction_table.exists
        else outcomes_df.limit(0)
    )
    if state_table.exists:
        pending_inserts_df = state_table.lookup(outcomes_df, MARKET_DAY).filter(
            F.isnull("responses") & (F.col("outcome") == "added")
        )
        existing_df = existing_df.join(pending_inserts_df, MARKET_DAY, "left_anti")
    joined_df = outcomes_df.join(
        existing_df.select(*MARKET_DAY, F.lit("replaced").alias("effect")),
        MARKET_DAY,
        "left",
    )
    outcome = F.coalesce(F.nullif("outcome", F.lit("landed")), "effect", F.lit("added"))
    state_df = checkpoint_reliably(
        joined_df.select(*MARKET_DAY, "responses", outcome.alias("outcome"))
    )

    state_table.revise(state_df.withColumn("responses", F.lit(None).cast("bigint")))
    auction_table.upsert(complete_day_records(parsed_responses, pages_df), MARKET_DAY)
    state_table.revise(state_df)


def backfill_market_days(
    warehouse: Warehouse,
    data_dir: str,
    responses_df: DataFrame,
    responses_per_commit: int = RESPONSES_PER_COMMIT,
) -> int:
    """Replay pending market-days from ``responses_df`` into the auction table and return how many remain failed.

    Days are committed in date order, in batches sized by ``responses_per_commit``, which limits
    the work lost to an interruption.
    """
    auction_table = start_auction_store(warehouse, data_dir)
    state_table = catchup_state_table(warehouse)
    pending_df = _get_pending_responses(responses_df, state_table)
    counts_by_date = sorted(
        pending_df.groupBy(F.col("base_date").cast("string")).count().collect()
    )
    for batch_dates in batch_by_size(counts_by_date, responses_per_commit):
        _commit_days(
            warehouse,
            pending_df.filter(
                F.col("base_date").between(batch_dates[0], batch_dates[-1])
            ),
        )
    if not (state_table.exists and auction_table.exists):
        # Commit an empty batch so both tables have a schema even when there is nothing to replay.
        _commit_days(warehouse, responses_df.limit(0))
    auction_table.update_view()
    return warehouse.report(
        "auction_failed_days",
        state_table.read().filter(F.col("outcome") == "failed").drop("outcome"),
    )


def auction_catchup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    responses_per_commit: int = RESPONSES_PER_COMMIT,
) -> DataFrame:
    """Backfill ``auction_results`` with every fetched market-day in a date range, resuming any interrupted run.

    The table is seeded from the history in ``data_dir``. A fully fetched market-day replaces all its stored rows.
    Empty and failed market-days keep their stored rows, and failures are listed in ``reports/auction_failed_days``.
    Returns the outcome (replaced, added, empty, failed or untouched) and the current row count and
    quantity for each market-day with a non-null date.
    """
    warehouse = Warehouse(spark, out_dir)
    responses_df = read_table(spark, data_dir, "auction_pages")
    if first_day:
        responses_df = responses_df.filter(F.col("base_date") >= first_day)
    if last_day:
        responses_df = responses_df.filter(F.col("base_date") <= last_day)
    backfill_market_days(warehouse, data_dir, responses_df, responses_per_commit)

    auctions_df = auction_store(warehouse).read().filter(F.col("base_date").isNotNull())
    totals_df = auctions_df.groupBy(*MARKET_DAY).agg(
        row_count(), *sum_columns("tot_qty")
    )
    return totals_df.join(
        catchup_state_table(warehouse).read(), MARKET_DAY, "full"
    ).select(
        "market_id",
        F.col("base_date").alias("date"),
        F.coalesce("outcome", F.lit("untouched")).alias("outcome"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("tot_qty", F.lit(0)).alias("tot_qty"),
    )

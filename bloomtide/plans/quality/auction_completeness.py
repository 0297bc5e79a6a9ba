"""Checks for missing days, stale data and cancelled sales in the stored auction history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bloomtide.functions.keys import fingerprint_columns
from bloomtide.functions.periods import month_label
from bloomtide.functions.sales import is_valid_sale, row_count, sum_columns
from bloomtide.operators.joins import (
    join_lookup,
    broadcast_join_by_day,
    checkpoint_and_measure,
)
from bloomtide.plans.ingest.auction_landing import (
    MARKET_DAY,
    complete_day_records,
    read_filed_auctions,
    walk_market_days,
)
from bloomtide.schemas import column_names
from bloomtide.sources.feeds import AUCTION, materialize_parsed_responses
from bloomtide.sources.tables import read_table

LOT_KEYS = [
    "market_id",
    "sale_date",
    "item_name",
    "variety_name",
    "grade_name",
    "tot_amt",
    "tot_qty",
]

_WEEKDAYS = range(7)


def _count_days_by_weekday(window: WindowSpec) -> Column:
    return F.array(
        *(
            F.count_if(F.weekday("sale_date") == weekday).over(window)
            for weekday in _WEEKDAYS
        )
    )


def _build_trading_calendar(market_days: DataFrame) -> DataFrame:
    """Count remaining trading days by weekday, excluding (``after``) and including (``from_here``) each ``sale_date``.

    The window processes only one row per calendar day, regardless of the number of markets and sales.
    """
    desc_window = Window.orderBy(F.desc("sale_date"))
    counts = {
        "after": _count_days_by_weekday(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "from_here": _count_days_by_weekday(
            desc_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return market_days.select("sale_date").distinct().withColumns(counts)


def auction_missing_days(
    spark: SparkSession, data_dir: str, *, min_days: int = 3
) -> DataFrame:
    """Find backfill candidates: date ranges in which a market has no rows while other markets traded.

    A day is missing if any other market has rows for it, unless the market is usually closed on that weekday: its
    trading-day count for the weekday, plus one day of tolerance, is at most half that of its busiest weekday. Returns
    each gap of at least ``min_days`` missing days with the market's stored dates on either side. ``next_seen`` is
    null if the gap is still open on the latest trading day.
    """
    auctions = read_table(spark, data_dir, "auction_results").filter(
        F.col("sale_date").isNotNull()
    )
    market_days = auctions.select("market_id", "sale_date").distinct()
    market_window = Window.partitionBy("market_id")
    gaps = broadcast_join_by_day(
        market_days, _build_trading_calendar(market_days), "sale_date"
    ).withColumns(
        {
            "next_seen": F.lead("sale_date").over(market_window.orderBy("sale_date")),
            "from_next": F.lead("from_here").over(market_window.orderBy("sale_date")),
            "traded": _count_days_by_weekday(market_window),
        }
    )

    def count_missed_days(weekday: int) -> Column:
        is_trading = 2 * (F.col("traded")[weekday] + 1) > F.array_max("traded")
        return F.when(
            is_trading,
            F.col("after")[weekday] - F.zeroifnull(F.col("from_next")[weekday]),
        ).otherwise(0)

    missed_days = sum(map(count_missed_days, _WEEKDAYS)).alias("missed_days")
    gap_lengths = gaps.select(
        "market_id", F.col("sale_date").alias("last_seen"), "next_seen", missed_days
    )
    return gap_lengths.filter(F.col("missed_days") >= min_days)


def _compute_control_totals(df: DataFrame, side: str) -> DataFrame:
    """Compute each market-day's row count, totals and an order-independent checksum of all field values."""
    checksum = F.sum(
        sum(
            part.cast("decimal(20, 0)")
            for part in fingerprint_columns(column_names(AUCTION.fields)).values()
        )
    )
    totals = (
        row_count(f"{side}_rows"),
        F.sum("tot_amt").alias(f"{side}_amt"),
        F.sum("tot_qty").alias(f"{side}_qty"),
    )
    return df.groupBy(*MARKET_DAY).agg(
        F.struct(*totals, checksum.alias("content")).alias(side)
    )


def auction_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the market-days in which a backfill would change any value, with their stored and fetched totals.

    Failed and empty market-days are excluded, since a backfill keeps their stored rows. Only the fetched
    date range of the history is read, and no table is modified.
    """
    parsed = materialize_parsed_responses(
        read_table(spark, data_dir, "auction_pages"), AUCTION
    )
    base_date = F.col("base_date")
    bounds = {
        "first": F.min(base_date).cast("string"),
        "last": F.max(base_date).cast("string"),
    }
    fetched = checkpoint_and_measure(
        _compute_control_totals(
            complete_day_records(parsed, walk_market_days(parsed)), "fetched"
        ),
        **bounds,
    )

    history = read_filed_auctions(spark, data_dir)
    in_range = history.filter(
        base_date.between(fetched.figures["first"], fetched.figures["last"])
    )
    joined = fetched.rows.join(
        _compute_control_totals(in_range, "stored"), MARKET_DAY, "left"
    )
    changed = joined.filter(~F.col("fetched").eqNullSafe(F.col("stored")))
    totals = changed.select(
        "market_id", base_date.alias("date"), "stored.*", "fetched.*"
    ).drop("content")
    return totals.fillna({"stored_rows": 0})


def derive_cancelled_sales(df: DataFrame) -> DataFrame:
    """Derive the original sale for each cancellation in ``df`` by negating its amount and quantity."""
    negated = {name: F.try_subtract(F.lit(0), name) for name in ("tot_amt", "tot_qty")}
    return df.filter(F.col("tot_amt") < 0).withColumns(negated).filter(is_valid_sale())


def auction_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cancellations to the sales they reverse, and aggregate them per market and month.

    A cancellation is a copy of a sale with both totals negated, and reverses at most one matching sale. The
    price analyses read only positive rows, so they overstate turnover by ``cancelled_amt``. Since
    cancellations are rare, they serve as the lookup table and only matching sales are counted.
    """
    auctions = read_table(spark, data_dir, "auction_results")
    lot_key = F.struct(*LOT_KEYS).alias("lot")
    cancelled = checkpoint_and_measure(
        derive_cancelled_sales(auctions)
        .groupBy(lot_key)
        .agg(row_count("cancellations"))
    )
    sale_counts = (
        join_lookup(
            auctions.filter(is_valid_sale()).select(lot_key), cancelled, ["lot"]
        )
        .groupBy("lot")
        .agg(row_count("sales"))
    )

    lots = cancelled.rows.join(sale_counts, "lot", "left").select(
        "lot.*", "cancellations", "sales"
    )
    matched_count = F.least("cancellations", F.zeroifnull("sales"))
    return lots.groupBy("market_id", month_label("sale_date").alias("sale_month")).agg(
        *sum_columns("cancellations"),
        F.sum(matched_count).alias("matched"),
        F.sum(matched_count * F.col("tot_amt")).alias("cancelled_amt"),
        F.sum(matched_count * F.col("tot_qty")).alias("cancelled_qty"),
    )

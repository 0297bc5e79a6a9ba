"""Incremental refresh and version history of daily market prices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.periods import month_label
from bloomtide.functions.sales import row_count, sum_amount_and_quantity, unit_price
from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.sources.tables import published_table, read_table
from bloomtide.sources.views import WITHDRAWN
from bloomtide.sources.warehouse import KeyedTable, CommitMetadata, Table, Warehouse

CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 2, 1))

_KEY_COLUMNS = ["market_id", "sale_date"]


def daily_market_prices(warehouse: Warehouse) -> KeyedTable:
    """Return the table of current row counts and totals per market-day, with the initial load's count and price."""
    return warehouse.keyed_table("daily_market_prices", _KEY_COLUMNS, "sale_month")


def _has_landed_by(cutoff: datetime) -> Column:
    return F.col("landed_at") <= F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _with_sale_month(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sale_date").isNotNull()).withColumn(
        "sale_month", month_label("sale_date")
    )


def _run_initial_load(
    table: KeyedTable, landed_df: DataFrame, metadata: CommitMetadata
) -> None:
    daily_df = (
        _with_sale_month(landed_df)
        .groupBy(*_KEY_COLUMNS, "sale_month")
        .agg(*sum_amount_and_quantity(), row_count())
    )
    baseline_columns = {
        "rows_before": F.col("row_count"),
        "price_before": unit_price(),
        "added_rows": F.lit(0).cast("bigint"),
    }
    table.revise(
        daily_df.withColumns(baseline_columns),
        {**metadata, "built_through": metadata["applied_through"]},
    )


def _recompute_market_days(
    table: KeyedTable,
    landed_df: DataFrame,
    affected_df: DataFrame,
    metadata: CommitMetadata,
) -> None:
    """Re-aggregate the market-days in ``affected_df`` from all their rows and write only those that changed."""
    sale_date = F.col("sale_date")
    date_bounds = {
        "first": F.min(sale_date).cast("string"),
        "last": F.max(sale_date).cast("string"),
    }
    keys = checkpoint_and_measure(
        _with_sale_month(affected_df).select(*_KEY_COLUMNS, "sale_month").distinct(),
        **date_bounds,
    )
    source_df = join_lookup(
        landed_df.filter(
            sale_date.between(keys.figures["first"], keys.figures["last"])
        ),
        keys,
        _KEY_COLUMNS,
    )
    late_row_count = F.count_if(
        ~_has_landed_by(datetime.fromisoformat(table.marks["built_through"]))
    ).alias("late_rows")
    recomputed_df = source_df.groupBy(*_KEY_COLUMNS).agg(
        *sum_amount_and_quantity(), row_count(), late_row_count
    )

    metric_columns = ["tot_amt", "tot_qty", "row_count"]
    stored_df = table.lookup(keys.rows, _KEY_COLUMNS).select(
        *_KEY_COLUMNS,
        F.struct(*metric_columns).alias("was"),
        "rows_before",
        "price_before",
    )
    joined_df = keys.rows.join(recomputed_df, _KEY_COLUMNS, "left").join(
        stored_df, _KEY_COLUMNS, "left"
    )
    changed_df = joined_df.filter(
        ~F.when(F.isnotnull("row_count"), F.struct(*metric_columns)).eqNullSafe(
            F.col("was")
        )
    )
    added_rows = F.greatest(
        "late_rows", F.col("row_count") - F.zeroifnull("rows_before")
    ).alias("added_rows")
    updates_df = changed_df.select(
        *_KEY_COLUMNS,
        "sale_month",
        *metric_columns,
        "rows_before",
        "price_before",
        added_rows,
    )
    table.revise(updates_df.withColumn(WITHDRAWN, F.isnull("row_count")), metadata)


def _find_rewritten_market_days(source: Table, table: KeyedTable) -> DataFrame:
    """Return the market-days in files added to or removed from the published ``source`` since ``table`` was refreshed.

    A refetch can add rows with old arrival times, or only delete rows. If the removed rows cannot be
    determined, every market-day is returned.
    """
    last_version = table.marks["source_version"]
    changed_df = source.changed_since(last_version) if last_version else None
    if changed_df is None:
        return (
            source.read()
            .select(*_KEY_COLUMNS)
            .union(table.read().select(*_KEY_COLUMNS))
        )
    return changed_df.select(*_KEY_COLUMNS)


def refresh_prices_incrementally(
    table: KeyedTable, data_dir: str, watermark: datetime
) -> None:
    """Refresh the table from the auction rows that landed at or before ``watermark``.

    Rows that arrived at or after the previous watermark only identify which market-days to recompute, so no
    row is counted twice. The new watermark is committed atomically with the data.
    """
    source = published_table(table.spark, data_dir, "auction_results")
    metadata = {
        "applied_through": watermark.isoformat(),
        "source_version": source.version,
    }
    auctions_df = read_table(table.spark, data_dir, "auction_results").select(
        *_KEY_COLUMNS, "tot_amt", "tot_qty", "landed_at"
    )
    landed_df = auctions_df.filter(_has_landed_by(watermark))
    if not table.exists:
        _run_initial_load(table, landed_df, metadata)
        return
    affected_df = landed_df.filter(
        F.col("landed_at")
        >= F.lit(table.marks["applied_through"]).cast("timestamp_ntz")
    )
    affected_df = (
        affected_df.select(*_KEY_COLUMNS).union(
            _find_rewritten_market_days(source, table)
        )
        if source.exists
        else affected_df
    )
    _recompute_market_days(table, landed_df, affected_df, metadata)


def daily_price_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Apply new, late-arriving and refetched auction rows to the ``daily_market_prices`` table.

    Rows are batched by arrival time: those before each of the ``cutoffs`` in turn, then the remainder. Only
    changed market-days are written, and the resulting prices match a full rebuild. Returns each market-day's
    current price, its price after the initial load, and the number of rows added since.
    """
    table = daily_market_prices(Warehouse(spark, out_dir))
    watermark = datetime.fromisoformat(
        table.marks.get("applied_through", datetime.min.isoformat())
    )
    last_arrival = (
        read_table(spark, data_dir, "auction_results")
        .agg(F.max("landed_at"))
        .first()[0]
        or datetime.min
    )
    for batch_end in sorted(cutoff - timedelta.resolution for cutoff in cutoffs):
        if watermark < batch_end < last_arrival:
            refresh_prices_incrementally(table, data_dir, batch_end)
    refresh_prices_incrementally(table, data_dir, max(watermark, last_arrival))
    table.update_view()
    return table.read().select(
        *_KEY_COLUMNS, "price_before", unit_price().alias("price"), "added_rows"
    )


def get_prices_as_of(versions_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ``daily_price_versions`` row that was valid on ``as_of_date`` for each market-day."""
    return versions_df.filter(
        (F.col("valid_from") <= as_of_date)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of_date))
    )


def daily_price_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    known_on: date | None = None,
) -> DataFrame:
    """Publish the SCD Type 2 history of each market's daily price for point-in-time backtests.

    A row takes effect on the date it landed. A version is valid from the date the market-day's totals changed
    until ``valid_to`` (exclusive), which is null for the current version. Writes ``daily_price_versions`` and
    returns the full table, or only the versions valid on ``known_on`` if it is given.
    """
    auctions_df = read_table(spark, data_dir, "auction_results").filter(
        F.col("sale_date").isNotNull()
    )
    arrivals_df = auctions_df.groupBy(
        *_KEY_COLUMNS, F.col("landed_at").cast("date").alias("valid_from")
    ).agg(*sum_amount_and_quantity())
    version_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("valid_from")
    cumulative_df = arrivals_df.withColumns(
        {
            column: F.sum(column).over(version_window)
            for column in ("tot_amt", "tot_qty")
        }
    )
    totals = F.struct("tot_amt", "tot_qty")
    changes_df = cumulative_df.withColumn(
        "same", totals.eqNullSafe(F.lag(totals).over(version_window))
    ).filter(~F.col("same"))
    valid_to = F.lead("valid_from").over(version_window).alias("valid_to")
    history_df = _with_sale_month(
        changes_df.select(
            *_KEY_COLUMNS,
            "valid_from",
            valid_to,
            "tot_amt",
            "tot_qty",
            unit_price().alias("price"),
        )
    )
    versions_df = (
        Warehouse(spark, out_dir)
        .publish("daily_price_versions", history_df, "sale_month")
        .drop("sale_month")
    )
    return get_prices_as_of(versions_df, known_on) if known_on else versions_df

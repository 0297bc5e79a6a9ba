"""Streaming jobs that incrementally update tables from auction rows."""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.parsing import finite_or_null
from bloomtide.functions.periods import month_label
from bloomtide.functions.sales import (
    is_valid_sale,
    sum_columns,
    sum_amount_and_quantity,
    unit_price,
)
from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.operators.rows import explode_literals, union_all
from bloomtide.session import (
    checkpoint_reliably,
    scoped_settings,
    scaled_shuffle_partitions,
    get_partition_count,
)
from bloomtide.sources.tables import read_table, with_station
from bloomtide.sources.views import WITHDRAWN
from bloomtide.sources.warehouse import KeyedTable, Table, Warehouse
from bloomtide.streaming.runner import (
    CATCH_UP,
    MicroBatch,
    TriggerConfig,
    run_stream,
    stream_table,
)

MARKET_DAY_KEYS = ["market_id", "sale_date"]
STATION_DAY_KEYS = ["stn_id", "sale_date"]
SERIES_KEYS = ["market_id", "item_name"]
SERIES_MONTH_KEYS = [*SERIES_KEYS, "sale_month"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "sale_date"]

# Maps each total to its non-null count column, so a total with no values is null even after retractions.
_VALUE_COUNTS = {"tot_amt": "amounts", "tot_qty": "quantities"}

JUMP_FACTOR = 2.0
MAX_GAP_DAYS = 7

# When grouping keys are nearly unique, a task needs over ten times its compressed input size in memory.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def _with_sale_month(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_month", month_label("sale_date"))


def _signed_sum(column: Column | str, alias: str) -> Column:
    """Sum ``column`` weighted by ``sign``, adding inserted rows and subtracting retracted ones."""
    return F.sum(
        F.col("sign") * (F.col(column) if isinstance(column, str) else column)
    ).alias(alias)


def _aggregate_market_days(auctions: DataFrame) -> DataFrame:
    sums = [
        _signed_sum(F.lit(1), "row_count"),
        *(_signed_sum(total, total) for total in _VALUE_COUNTS),
    ]
    non_null_counts = [
        _signed_sum(F.isnotnull(total).cast("int"), count)
        for total, count in _VALUE_COUNTS.items()
    ]
    return _with_sale_month(
        auctions.groupBy(*MARKET_DAY_KEYS).agg(*sums, *non_null_counts)
    )


def _merge_market_day_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Update each market-day's running totals and price. Fully retracted days become tombstones."""
    measures = ["row_count", *_VALUE_COUNTS, *_VALUE_COUNTS.values()]
    daily_totals = _with_sale_month(
        union_all([stored, arrived])
        .groupBy(*MARKET_DAY_KEYS)
        .agg(*sum_columns(*measures))
    )
    is_empty = reduce(and_, (F.zeroifnull(measure) == 0 for measure in measures))
    nullable_totals = {
        total: F.when((F.col(count) != 0) | (F.col(total) != 0), F.col(total))
        for total, count in _VALUE_COUNTS.items()
    }
    return daily_totals.withColumns(nullable_totals).withColumns(
        {"price": unit_price(), WITHDRAWN: is_empty}
    )


def _stream_dated_auctions(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    auctions = stream_table(spark, data_dir, "auction_results", pace)
    return auctions.filter(F.col("sale_date").isNotNull()).select(
        *MARKET_DAY_KEYS, *_VALUE_COUNTS, "sign"
    )


def stream_daily_unit_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain each market's daily turnover, volume and unit price in the table ``live_daily_prices``.

    Every row with a sale date is counted, including cancellations and late arrivals, until a refetch replaces it.
    """
    prices = Warehouse(spark, out_dir).keyed_table(
        "live_daily_prices", MARKET_DAY_KEYS, "sale_month"
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(prices):
            prices.merge(
                _aggregate_market_days(batch.rows),
                _merge_market_day_totals,
                batch.marks,
            )

    daily_prices = run_stream(
        partial(_stream_dated_auctions, spark, data_dir, pace),
        prices,
        process_batch,
        pace,
    )
    return daily_prices.select(*MARKET_DAY_KEYS, "row_count", *_VALUE_COUNTS, "price")


def stream_auction_redeliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Deduplicate auction results and append them to the table ``distinct_auction_results``.

    Rows are duplicates if they match on every column except arrival time. Each batch is anti-joined against
    the stored rows for its market-days, so redeliveries are detected after any delay or restart. A result
    is retained even if a refetch later replaces it.
    """
    warehouse = Warehouse(spark, out_dir)
    results = warehouse.table(
        "distinct_auction_results", partition_by="sale_month", order_by=MARKET_DAY_KEYS
    )

    def read_source() -> DataFrame:
        return (
            stream_table(spark, data_dir, "auction_results", pace)
            .filter("sign > 0")
            .drop("landed_at", "sign")
        )

    def process_batch(batch: MicroBatch) -> None:
        incoming = _with_sale_month(batch.rows.distinct())
        if results.exists:
            stored = results.lookup(_with_sale_month(batch.rows), MARKET_DAY_KEYS)
            join_conditions = [
                incoming[name].eqNullSafe(stored[name]) for name in batch.rows.columns
            ]
            incoming = incoming.join(stored, join_conditions, "left_anti")
        results.append(incoming)
        results.compact()

    return run_stream(read_source, results, process_batch, pace).drop("sale_month")


def _merge_temperature_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return _with_sale_month(
        stored.unionByName(arrived)
        .groupBy(*STATION_DAY_KEYS)
        .agg(*sum_columns("temperature", "readings"))
    )


def stream_price_and_local_temp(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain each market's daily price and local temperature in the table ``live_price_and_temp``.

    Either side may arrive first. Both streams are aggregated to running totals, per market and per station,
    before the join, so duplicate weather rows cannot fan out sales. Each batch recomputes only the
    market-days affected by its sales or weather readings.
    """
    warehouse = Warehouse(spark, out_dir)
    sales_state = warehouse.keyed_table(
        "state/market_day_sums", MARKET_DAY_KEYS, "sale_month"
    )
    weather_state = warehouse.keyed_table(
        "state/station_day_sums", STATION_DAY_KEYS, "sale_month"
    )
    target = warehouse.keyed_table(
        "live_price_and_temp", ["market_id", "date"], "sale_month"
    )

    def read_source() -> DataFrame:
        columns = (
            "stn_id",
            F.col("tm").alias("sale_date"),
            finite_or_null(F.col("avg_ta")).alias("temperature"),
            "sign",
        )
        readings = (
            stream_table(spark, data_dir, "weather_days", pace)
            .select(*columns)
            .dropna()
        )
        return union_all([_stream_dated_auctions(spark, data_dir, pace), readings])

    def process_batch(batch: MicroBatch) -> None:
        sales_delta = _aggregate_market_days(
            batch.rows.filter(F.col("stn_id").isNull())
        )
        station_days = batch.rows.filter(F.col("stn_id").isNotNull()).groupBy(
            *STATION_DAY_KEYS
        )
        weather_delta = _with_sale_month(
            station_days.agg(
                _signed_sum("temperature", "temperature"),
                _signed_sum(F.lit(1), "readings"),
            )
        )
        for table, delta, combine in (
            (sales_state, sales_delta, _merge_market_day_totals),
            (weather_state, weather_delta, _merge_temperature_totals),
        ):
            if batch.is_new_to(table):
                table.merge(delta, combine, batch.marks)

        markets = read_table(batch.rows.sparkSession, data_dir, "markets")
        affected = union_all([sales_delta, weather_delta.join(markets, "stn_id")])
        affected_keys = checkpoint_reliably(
            with_station(
                affected.select(*MARKET_DAY_KEYS, "sale_month").distinct(), data_dir
            )
        )
        prices = sales_state.lookup(affected_keys, MARKET_DAY_KEYS).drop("sale_month")
        temperatures = weather_state.lookup(affected_keys, STATION_DAY_KEYS).drop(
            "sale_month"
        )
        joined = affected_keys.join(prices, MARKET_DAY_KEYS, "left").join(
            temperatures, STATION_DAY_KEYS, "left"
        )
        updates = joined.select(
            "market_id",
            F.col("sale_date").alias("date"),
            F.try_divide("temperature", "readings").alias("avg_temperature"),
            F.col("price").alias("avg_price_per_quantity"),
            "sale_month",
            ((F.zeroifnull("row_count") <= 0) | (F.zeroifnull("readings") <= 0)).alias(
                WITHDRAWN
            ),
        )
        target.revise(updates if target.exists else updates.filter(~F.col(WITHDRAWN)))

    return run_stream(read_source, target, process_batch, pace).drop("sale_month")


def _explode_to_affected_months(df: DataFrame) -> DataFrame:
    """Emit each row for its own month, and also for the next month if it falls in that month's lookback window."""
    with_window_end = df.withColumn("reach", F.date_add("sale_date", MAX_GAP_DAYS))
    months = F.array_distinct(F.array(month_label("sale_date"), month_label("reach")))
    return with_window_end.withColumn("sale_month", F.explode(months)).drop("reach")


def _detect_price_jumps(partial_sums: DataFrame, num_series_days: int) -> DataFrame:
    """Return the days on which a series' price at least doubled or halved from a recent previous trading day.

    ``partial_sums`` comes from ``_explode_to_affected_months``, so each series-month can be evaluated independently.
    A task holds all its days in memory, so the partition count scales with ``num_series_days``, the total
    number of days across all series.
    """
    num_partitions = get_partition_count(partial_sums.sparkSession, num_series_days)
    daily_totals = (
        partial_sums.repartition(num_partitions, *SERIES_MONTH_KEYS)
        .groupBy(*SERIES_MONTH_KEYS, "sale_date")
        .agg(*sum_amount_and_quantity())
    )
    series_window = Window.partitionBy(*SERIES_MONTH_KEYS).orderBy("sale_date")
    with_previous = daily_totals.filter(F.col("tot_qty") > 0).select(
        *SERIES_MONTH_KEYS,
        "sale_date",
        unit_price().alias("price"),
        F.lag("sale_date").over(series_window).alias("previous_date"),
        F.lag(unit_price()).over(series_window).alias("previous_price"),
    )
    price = F.col("price")
    previous_price = F.col("previous_price")
    is_jump = (price >= previous_price * JUMP_FACTOR) | (
        price <= previous_price / JUMP_FACTOR
    )
    is_recent = F.datediff("sale_date", "previous_date") <= MAX_GAP_DAYS
    return with_previous.filter(
        is_jump & is_recent & (month_label("sale_date") == F.col("sale_month"))
    )


def _recompute_alerts(
    alerts: KeyedTable, sales_state: Table, arrived: DataFrame
) -> None:
    """Recompute alerts for only the series-months that ``arrived`` can affect."""
    affected_keys = checkpoint_and_measure(
        _explode_to_affected_months(arrived).select(*SERIES_MONTH_KEYS).distinct()
    )
    month_offsets = affected_keys.rows.withColumn("back", explode_literals((0, -1)))
    lookup_keys = _with_sale_month(
        month_offsets.withColumn(
            "sale_date", F.add_months(F.col("sale_month").cast("date"), "back")
        )
    )
    history = _explode_to_affected_months(sales_state.lookup(lookup_keys, SERIES_KEYS))
    max_series_days = affected_keys.count * (31 + MAX_GAP_DAYS)
    updates = _detect_price_jumps(
        join_lookup(history, affected_keys, SERIES_MONTH_KEYS, hot_keys=False),
        max_series_days,
    )
    alerts.revise(
        union_all(
            [
                updates,
                alerts.lookup(affected_keys.rows, SERIES_KEYS).withColumn(
                    WITHDRAWN, F.lit(True)
                ),
            ]
        )
    )


def stream_price_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Maintain the table ``price_jump_alerts``: days on which a flower's price at a market doubled or halved.

    A late row changes its own day's price and the next day's baseline, so it can also retract an alert. The
    daily totals have nearly as many rows as the sales, so each batch appends partial sums instead of rewriting them.
    """
    warehouse = Warehouse(spark, out_dir)
    sales_state = warehouse.table(
        "state/item_market_day_sums", partition_by="sale_month", order_by=SERIES_KEYS
    )
    alerts = warehouse.keyed_table("price_jump_alerts", SERIES_DAY_KEYS, "sale_month")

    def read_source() -> DataFrame:
        valid_sales = stream_table(spark, data_dir, "auction_results", pace).filter(
            is_valid_sale()
        )
        return valid_sales.select(
            *SERIES_DAY_KEYS,
            *((F.col("sign") * F.col(total)).alias(total) for total in _VALUE_COUNTS),
        )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return _with_sale_month(
            df.groupBy(*SERIES_DAY_KEYS).agg(*sum_amount_and_quantity())
        )

    def merge_partial_sums(stored: DataFrame) -> DataFrame:
        return aggregate_daily(
            stored.repartition(
                get_partition_count(spark, stored.count()), *SERIES_DAY_KEYS
            )
        )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(sales_state):
            with scaled_shuffle_partitions(batch.rows.sparkSession, batch.rows.count()):
                sales_state.append(aggregate_daily(batch.rows), batch.marks)
            sales_state.compact(condense=merge_partial_sums)
        if alerts.exists:
            _recompute_alerts(alerts, sales_state, batch.rows)
        else:
            history = sales_state.read()
            alerts.revise(
                _detect_price_jumps(
                    _explode_to_affected_months(history), history.count()
                )
            )

    with scoped_settings(spark, _SMALL_PARTITION_SETTINGS):
        return run_stream(read_source, alerts, process_batch, pace).drop("sale_month")

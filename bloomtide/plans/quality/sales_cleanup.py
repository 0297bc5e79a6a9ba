"""Build a clean sales table and quarantine every rejected auction row with its reason.

Duplicates and cancellations are rare, so each step finds the few affected keys, processes only their
rows, and passes all other rows through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomtide.functions.keys import fingerprint_columns
from bloomtide.functions.periods import month_label
from bloomtide.functions.sales import row_count, sum_amount_and_quantity
from bloomtide.operators.joins import HotKeys, join_lookup, checkpoint_and_measure
from bloomtide.operators.rows import union_all
from bloomtide.plans.quality.auction_checks import (
    OK,
    item_name_variants,
    validation_status,
)
from bloomtide.plans.quality.auction_completeness import (
    LOT_KEYS,
    derive_cancelled_sales,
)
from bloomtide.session import materialize
from bloomtide.sources.tables import read_table
from bloomtide.sources.warehouse import Warehouse


def _with_canonical_names(df: DataFrame, variants: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, variants.select("item_name", "usual_name"), ["item_name"], "left"
    )
    return joined.withColumn("item_name", F.coalesce("usual_name", "item_name")).select(
        df.columns
    )


def _split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that do not. ``keys`` must be distinct."""
    lookup = checkpoint_and_measure(keys)
    hot_keys = HotKeys(df, keys.columns)
    return tuple(
        join_lookup(df, lookup, keys.columns, how, hot_keys)
        for how in ("inner", "left_anti")
    )


def _mark_duplicates(df: DataFrame) -> DataFrame:
    """Among rows identical apart from ``landed_at``, mark all but the earliest as ``redelivered``."""
    hash_cols = fingerprint_columns(
        [name for name in df.columns if name != "landed_at"]
    )
    hashed = df.withColumns(hash_cols)
    duplicates, unique = _split_by_keys(
        hashed,
        hashed.groupBy(*hash_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(*hash_cols),
    )
    deliveries = materialize(
        duplicates.withColumn("delivery", F.monotonically_increasing_id())
    )
    first_delivery_id = F.min_by("delivery", F.struct("landed_at", "delivery")).alias(
        "first"
    )
    joined = join_lookup(
        deliveries,
        deliveries.groupBy(*hash_cols).agg(first_delivery_id),
        list(hash_cols),
    )
    marked = joined.withColumn(
        "verdict", F.when(F.col("delivery") != F.col("first"), "redelivered")
    )
    return union_all([marked, unique]).select(*df.columns, "verdict")


def _cancellation_match_key(sign: Column) -> Column:
    """Build the join key shared by a sale and its cancellation, with the totals multiplied by ``sign``."""
    key_cols = (
        F.try_multiply(sign, name).alias(name) if name.startswith("tot_") else name
        for name in LOT_KEYS
    )
    return F.struct(*key_cols).alias("lot")


def _mark_cancellations(df: DataFrame) -> DataFrame:
    """Pair unmarked cancellations and sales one-to-one per lot, earliest first, and mark both as ``cancelled``."""
    is_cancellation = F.col("tot_amt") < 0
    is_unmarked = F.col("verdict").isNull()
    keyed = df.withColumn(
        "lot", _cancellation_match_key(F.when(is_cancellation, -1).otherwise(1))
    )
    candidates, unaffected = _split_by_keys(
        keyed,
        derive_cancelled_sales(df).select(_cancellation_match_key(F.lit(1))).distinct(),
    )

    lot_window = Window.partitionBy("lot")
    running_window = lot_window.orderBy(
        "landed_at", "flower_gubn", "max_amt", "min_amt"
    ).rowsBetween(Window.unboundedPreceding, 0)
    n_cancellations = F.count_if(is_cancellation)
    n_sales = F.count_if(~is_cancellation)
    rank = F.when(is_cancellation, n_cancellations.over(running_window)).otherwise(
        n_sales.over(running_window)
    )
    is_paired = rank <= F.least(
        n_cancellations.over(lot_window), n_sales.over(lot_window)
    )
    marked = candidates.filter(is_unmarked).withColumn(
        "verdict", F.when(is_paired, "cancelled")
    )
    return union_all([marked, candidates.filter(~is_unmarked), unaffected]).select(
        df.columns
    )


def auction_sales_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish valid sales as ``clean_sales`` and all other rows as ``sales_quarantine``.

    Flower names are normalised first. A row is then marked ``redelivered`` if it duplicates an earlier one apart from
    ``landed_at``, or ``cancelled`` if it belongs to a sale-cancellation pair. The rest are validated as in
    ``auction_validation``. Price jobs read the result with ``--table auction_results clean_sales``. Returns the
    written row counts and totals per month, flower and validation status, which reconcile with the raw table.
    """
    warehouse = Warehouse(spark, out_dir)
    normalised = _with_canonical_names(
        read_table(spark, data_dir, "auction_results"),
        item_name_variants(spark, data_dir),
    )
    classified = _mark_cancellations(materialize(_mark_duplicates(normalised)))
    classified = classified.withColumn(
        "verdict", F.coalesce("verdict", validation_status())
    )
    quarantine = warehouse.publish(
        "sales_quarantine", classified.filter(F.col("verdict") != OK)
    )
    clean = warehouse.publish(
        "clean_sales", classified.filter(F.col("verdict") == OK).drop("verdict")
    )
    written = quarantine.unionByName(clean.withColumn("verdict", F.lit(OK)))
    by_status = written.groupBy(
        month_label("sale_date").alias("sale_month"), "item_name", "verdict"
    )
    return by_status.agg(row_count(), *sum_amount_and_quantity())

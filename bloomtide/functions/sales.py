"""Column expressions for validating sales and computing totals and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_sale() -> Column:
    """Match auction rows with a date, an item name and positive totals, excluding cancellations and blanks."""
    return (
        F.col("sale_date").isNotNull()
        & F.col("item_name").isNotNull()
        & (F.col("tot_amt") > 0)
        & (F.col("tot_qty") > 0)
    )


def unit_price() -> Column:
    """Return a row's amount divided by its quantity, or null if either is null or the quantity is 0."""
    return F.try_divide("tot_amt", "tot_qty")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name so the results can be re-aggregated."""
    return [F.sum(column).alias(column) for column in columns]


def sum_amount_and_quantity() -> list[Column]:
    """Sum amount and quantity, ignoring nulls in each column independently."""
    return sum_columns("tot_amt", "tot_qty")


def row_count(name: str = "row_count") -> Column:
    return F.count(F.lit(1)).alias(name)


def weighted_avg_price(condition: Column | None = None) -> Column:
    """Compute the quantity-weighted average price: total amount divided by total quantity."""
    amount = F.col("tot_amt")
    quantity = F.col("tot_qty")
    if condition is not None:
        amount = F.when(condition, amount)
        quantity = F.when(condition, quantity)
    return F.try_divide(F.sum(amount), F.sum(quantity))

"""Strict parsing of string columns.

Spark's casts accept padding, signs, exponents and partial dates. Feeds and uploads are parsed more
strictly: any value that does not match the exact format becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign as ``dtype``; overflow, ``1,200`` and ``3.0`` yield null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(dtype))


def parse_double(text: Column) -> Column:
    """Parse a plain decimal number with an optional fractional part as a double."""
    return F.when(
        text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), finite_or_null(text.try_cast("double"))
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def compact_date(text: Column) -> Column:
    """Parse a valid calendar date in eight-digit ``yyyyMMdd`` format."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def parse_as(text: Column, dtype: str) -> Column:
    """Parse ``text`` as ``dtype``. Empty strings become null, and values are never trimmed."""
    if dtype == "string":
        return F.when(text != "", text)
    if dtype == "date":
        return parse_iso_date(text)
    if dtype == "double":
        return parse_double(text)
    if dtype in ("int", "bigint"):
        return parse_integer(text, dtype)
    raise ValueError(f"no strict parser for type {dtype}")


def is_type_mismatch(text: Column, dtype: str) -> Column:
    """Check whether ``text`` is non-empty and cannot be parsed as ``dtype``."""
    return F.coalesce(text != "", F.lit(False)) & parse_as(text, dtype).isNull()


_BIGINT, _DOUBLE, _DATE = 1, 2, 4


def infer_type(text: Column) -> Column:
    """Infer a column's type: the first of bigint, double, date and string that fits every non-empty value.

    This is an aggregate. Each value maps to a bitmask of compatible types, so partial results merge with
    a bitwise AND. Digit strings with a leading zero are treated as codes rather than numbers.
    """
    type_mask = (
        F.when(text.rlike(r"^0[0-9]") & parse_iso_date(text).isNull(), 0)
        .when(parse_integer(text).isNotNull(), _BIGINT | _DOUBLE)
        .when(parse_double(text).isNotNull(), _DOUBLE)
        .when(parse_iso_date(text).isNotNull(), _DATE)
        .when(text != "", 0)
    )
    common_mask = F.bit_and(type_mask)
    return (
        F.when(common_mask == _BIGINT | _DOUBLE, "bigint")
        .when(common_mask == _DOUBLE, "double")
        .when(common_mask == _DATE, "date")
        .otherwise("string")
    )

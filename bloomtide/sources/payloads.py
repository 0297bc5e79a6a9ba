"""Extract records from JSON or XML response bodies.

Both parsers return null, never a partial result, for a body that is malformed or has an unexpected
structure. Values remain strings; strict type casting is a separate step.
"""

from __future__ import annotations

import json
import operator
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Key of the JSON wrapper around a body. It is random so that a body cannot close the wrapper and inject another.
_SENTINEL = f"seal{uuid.uuid4().hex}"


def _string_struct(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, StringType()) for key in keys])


@dataclass(frozen=True)
class JsonPayload:
    """Extracts records from the JSON array at ``path``. Columns are parsed in the JVM."""

    path: str

    def records(self, body: Column, keys: Sequence[str]) -> Column:
        """Parse records into structs of ``keys``; non-object elements have no values."""
        return self._objects(body, _string_struct(keys))

    def whole_records(self, body: Column) -> Column:
        """Parse records into maps of all their keys, including duplicates; non-object elements are null."""
        return self._objects(body, MapType(StringType(), StringType()))

    def record_count(self, body: Column) -> Column:
        return F.array_size(self.records(body, ["_"]))

    def record_shapes(self, body: Column) -> Column:
        """Return each record's ``present`` and ``blank`` keys; non-object elements are null."""

        def get_shape(record: Column) -> Column:
            blank = F.map_filter(
                record, lambda key, value: value.isNull() | (value == "")
            )
            return F.struct(
                F.map_keys(record).alias("present"), F.map_keys(blank).alias("blank")
            )

        return F.transform(self.whole_records(body), get_shape)

    def records_in(self, text: str | None) -> list | None:
        """Parse one body's records in Python so a fetch task can decide whether to request the next page."""
        try:
            # Python accepts NaN and Infinity, which are invalid JSON; parsing them with ``int`` rejects them.
            records = reduce(
                operator.getitem,
                self.path.split("."),
                json.loads(text, parse_constant=int),
            )
        except (ValueError, KeyError, TypeError):
            return None
        return records if isinstance(records, list) else None

    def _objects(self, body: Column, record_type: DataType) -> Column:
        # A single scalar element makes Spark reject the whole array; only then fall back to per-element parsing.
        per_element = F.transform(
            self._array(body, StringType()), lambda text: F.from_json(text, record_type)
        )
        return F.coalesce(self._array(body, record_type), per_element)

    def _array(self, body: Column, element_type: DataType) -> Column:
        keys = self.path.split(".")
        envelope: DataType = ArrayType(element_type)
        for key in reversed(keys):
            envelope = StructType([StructField(key, envelope)])
        # Spark stops after the first JSON value. Require a sentinel as the next value to detect trailing content.
        wrapped = F.concat(
            F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        )
        wrapper_type = (
            StructType()
            .add(_SENTINEL, ArrayType(envelope.add(_SENTINEL, "boolean")))
            .add("fault", "string")
        )
        parsed = F.from_json(wrapped, wrapper_type, _STRICT_JSON)

        def extract_array_if_valid(wrapper: Column) -> Column:
            document = F.get(wrapper[_SENTINEL], 0)
            marker = F.get(wrapper[_SENTINEL], 1)
            return F.when(
                marker[_SENTINEL] & wrapper["fault"].isNull(),
                reduce(operator.getitem, keys, document),
            )

        return F.get(F.transform(F.array(parsed), extract_array_if_valid), 0)


@dataclass(frozen=True)
class XmlPayload:
    """Extracts records from XML elements named ``row_tag``, at any depth.

    ``from_xml`` needs the depth in advance and ``xpath`` fails the job on a truncated body, so an Arrow
    UDF parses each body with ``ElementTree`` and returns only the requested data.
    """

    row_tag: str

    def records(self, body: Column, keys: Sequence[str]) -> Column:
        """Parse records into structs of the child tags ``keys``; empty and missing tags are null."""

        def extract_values(
            rows: list[ElementTree.Element],
        ) -> list[tuple[str | None, ...]]:
            return [tuple([row.findtext(key) or None for key in keys]) for row in rows]

        return self._from_rows(body, extract_values, ArrayType(_string_struct(keys)))

    def record_count(self, body: Column) -> Column:
        return self._from_rows(body, len, IntegerType())

    def record_shapes(self, body: Column) -> Column:
        """Return each record's ``present`` and ``blank`` child tags, using the first occurrence of a duplicate tag."""

        def get_shapes(
            rows: list[ElementTree.Element],
        ) -> list[tuple[list[str], list[str]]]:
            records = (
                {child.tag: child.text for child in reversed(row)} for row in rows
            )
            return [
                (list(record), [tag for tag in record if not record[tag]])
                for record in records
            ]

        dtype = ArrayType(StringType())
        return self._from_rows(
            body,
            get_shapes,
            ArrayType(StructType().add("present", dtype).add("blank", dtype)),
        )

    def records_in(self, text: str | None) -> list | None:
        """Parse one body's records in Python so a fetch task can decide whether to request the next page."""
        rows = self._rows_in(text)
        return None if rows is None else [list(row.itertext()) for row in rows]

    def _rows_in(self, text: str | None) -> list[ElementTree.Element] | None:
        try:
            return list(ElementTree.fromstring(text or "").iter(self.row_tag))
        except ElementTree.ParseError:
            return None

    def _from_rows(
        self,
        body: Column,
        extract: Callable[[list[ElementTree.Element]], object],
        dtype: DataType,
    ) -> Column:
        arrow_type = to_arrow_type(dtype)

        def read_xml(bodies: pa.Array) -> pa.Array:
            parsed = (self._rows_in(text.as_py()) for text in bodies)
            return pa.array(
                [None if rows is None else extract(rows) for rows in parsed], arrow_type
            )

        return F.arrow_udf(read_xml, dtype)(body)

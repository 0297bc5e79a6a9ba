"""Build SQL views that let dashboards query warehouse tables without this library."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql.types import StructType

DATABASE_SETTING = "spark.bloomtide.database"

# Revision and tombstone columns that determine which rows of a keyed table are current.
REVISION, WITHDRAWN = "_revision", "_withdrawn"


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def is_current_revision(keys: Sequence[str]) -> str:
    """Return a SQL predicate matching rows in their key's latest revision, excluding tombstones."""
    return f"rank() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {REVISION} DESC) = 1 AND NOT {WITHDRAWN}"


def build_view_query(
    schema: StructType,
    partition_by: str | None,
    writes: Mapping[str, Collection[str | None]],
    keys: Sequence[str],
) -> str:
    """Build a view query over Parquet directories. ``writes`` maps each directory to its still-current partitions."""

    def build_select_list(value: Callable[[str], str]) -> str:
        return ", ".join(
            f"CAST({value(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )

    def build_partition_filter(partitions: Collection[str | None]) -> str:
        if not partition_by:
            return "true"
        column = f"CAST({quoted(partition_by)} AS string)"
        return f"if({column} IS NULL, {None in partitions}, {column} IN ({', '.join(map(_sql_literal, partitions))}))"

    selects = [
        f"SELECT {build_select_list(quoted)} FROM parquet.{quoted(path)} WHERE {build_partition_filter(partitions)}"
        for path, partitions in writes.items()
    ]
    union_query = (
        " UNION ALL ".join(selects)
        or f"SELECT {build_select_list(lambda name: 'NULL')} WHERE false"
    )
    if not keys:
        return union_query
    flagged_query = (
        f"SELECT *, {is_current_revision(keys)} AS _current FROM ({union_query})"
    )
    return f"SELECT * EXCEPT ({REVISION}, {WITHDRAWN}, _current) FROM ({flagged_query}) WHERE _current"

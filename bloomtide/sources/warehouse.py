"""Versioned tables that can be overwritten while they are being read.

Spark's overwrite deletes the old files first, so a failed job loses the data and a job cannot read
the table it overwrites. Here every write goes to a new folder and is then committed by a numbered
manifest file that lists the table's folders::

    daily_prices/write=3f2a/sale_month=2024-01/part-....parquet
    daily_prices/write=9c41/sale_month=2024-02/part-....parquet
    daily_prices/_versions/2.json

The manifest also stores commit metadata (``marks``), such as the last batch applied, so data and
progress are committed atomically. A table supports one writer at a time. Old files are never deleted;
see ``Table.superseded_folders``.

A ``KeyedTable`` is merge-on-read: frequent small changes are appended, and reads return each key's latest revision.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.session import materialize, new_scratch_path
from bloomtide.sources.files import Folder
from bloomtide.sources.formats import PARQUET, FileFormat, read_files, write_files
from bloomtide.sources.views import (
    DATABASE_SETTING,
    REVISION,
    WITHDRAWN,
    is_current_revision,
    quoted,
    build_view_query,
)

log = logging.getLogger(__name__)

# Spark treats the write folder as a partition column, so this column name is reserved.
WRITE_COLUMN = "write"

_VERSION = "_versions/{}.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, Any]
Partitions = Collection[str | None]
Check = Callable[[DataFrame], None]
Combine = Callable[[DataFrame, DataFrame], DataFrame]
Stage = Callable[[str, Callable[[], Any]], Any]


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str | None:
    """Return a folder's partition value, decoding both Spark's escaping and any percent-encoding by the writer."""
    value = unquote(unquote(folder.rpartition("=")[2]))
    return None if value == NULL_PARTITION else value


def _filter_current_revisions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    flagged = rows.withColumn("_current", F.expr(is_current_revision(keys)))
    return flagged.filter("_current").drop("_current", REVISION, WITHDRAWN)


@dataclass(frozen=True)
class WriteResult:
    """The row count and partitions of a single write."""

    rows: int
    partitions: frozenset[str | None]


def upsert_rows(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``updates`` plus the ``stored`` rows whose keys are not in ``updates``."""
    return updates.unionByName(
        join_lookup(stored, updates.select(*keys).distinct(), keys, "left_anti")
    )


class Table:
    """A versioned Parquet or CSV table, optionally partitioned by one day or month column.

    Partitions are identified by that column's value as a string. Their number is bounded by the
    date range, so they are the only thing a job ever lists or collects to the driver.
    """

    keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
        order_by: Sequence[Column | str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_format = file_format
        self.partition_by = partition_by
        self.order_by = order_by

    @property
    def _layout(self) -> tuple[FileFormat, str | None]:
        return self.file_format, self.partition_by

    def _version(self) -> dict[str, Any]:
        version = self.folder.last_number(_VERSION)
        if version == 0:
            return {"number": 0, "folders": [], "marks": {}}
        return self.folder.read_json(_VERSION.format(version))

    @property
    def exists(self) -> bool:
        return self.folder.has(_VERSION.format(1))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self.folder.last_number(_VERSION)

    @property
    def marks(self) -> dict[str, Any]:
        return self._version()["marks"]

    @property
    def last_write(self) -> WriteResult:
        write_stats = self._version()["last_write"]
        return WriteResult(write_stats["rows"], frozenset(write_stats["partitions"]))

    @property
    def partitions(self) -> set[str | None]:
        return set(self.writes_by_partition)

    @property
    def writes_by_partition(self) -> dict[str | None, str]:
        """The ID of the latest write to each partition, which readers can use to detect changes."""
        return {
            _parse_partition_value(folder): _parse_write_id(folder)
            for folder in self._version()["folders"]
        }

    @property
    def paths(self) -> list[str]:
        """The folders that hold the table's current files, for readers outside this library."""
        return [f"{self.folder.path}/{folder}" for folder in self._version()["folders"]]

    def paths_of(self, partitions: Partitions) -> list[str]:
        """Return the current folders of the given partitions as path patterns for Spark readers."""
        return [
            self.folder.pattern(f)
            for f in self._version()["folders"]
            if _parse_partition_value(f) in partitions
        ]

    def committed_folders(self) -> dict[str, bool]:
        """Map every folder ever committed to whether it is part of the current version."""
        latest = self._version()
        history = (
            self.folder.read_json(_VERSION.format(version))
            for version in range(1, latest["number"])
        )
        previous_folders = {
            folder: False for manifest in history for folder in manifest["folders"]
        }
        return previous_folders | dict.fromkeys(latest["folders"], True)

    def superseded_folders(self) -> list[str]:
        """List folders the table no longer references. A retention job may delete them while no job is running."""
        active = set(self._version()["folders"])
        active_parents = set(map(_parse_write_id, active)) - active
        write_ids = {
            name
            for name in self.folder.names_in()
            if name.startswith(f"{WRITE_COLUMN}=")
        }
        subfolders = {
            f"{write_id}/{name}"
            for write_id in active_parents
            for name in self.folder.names_in(write_id)
            if "=" in name
        }
        return [
            f"{self.folder.path}/{folder}"
            for folder in sorted((write_ids - active_parents | subfolders) - active)
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        manifest = self._version()
        if manifest["number"] == 0:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        folders = [
            f
            for f in manifest["folders"]
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        if not manifest.get("keys"):
            return self._read_folders(manifest, folders)
        write_counts = Counter(map(_parse_partition_value, folders))
        compacted = self._read_folders(
            manifest,
            [f for f in folders if write_counts[_parse_partition_value(f)] == 1],
        )
        uncompacted = self._read_folders(
            manifest,
            [f for f in folders if write_counts[_parse_partition_value(f)] > 1],
        )
        current = compacted.filter(~F.col(WITHDRAWN)).drop(REVISION, WITHDRAWN)
        return current.unionByName(
            _filter_current_revisions(uncompacted, manifest["keys"])
        )

    def changed_since(self, version: int) -> DataFrame | None:
        """Read the folders added or removed since ``version``, or return None if any have been deleted."""
        current = self._version()
        previous = self.folder.read_json(_VERSION.format(version))
        changed_folders = sorted(set(current["folders"]) ^ set(previous["folders"]))
        return (
            self._read_folders(current, changed_folders)
            if all(map(self.folder.has, changed_folders))
            else None
        )

    def read_or(self, fallback: DataFrame) -> DataFrame:
        """Read the table, or return ``fallback`` if it does not exist yet."""
        return self.read() if self.exists else fallback

    def partitions_in(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``rows``."""
        partition_values = rows.select(
            F.col(self.partition_by).cast("string")
        ).distinct()
        return {value for (value,) in partition_values.collect()}

    def replace(
        self,
        rows: DataFrame,
        marks: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> WriteResult:
        """Overwrite the whole table. ``check`` validates the written data and may raise to abort the commit."""
        return self._commit(
            rows, keep=lambda partition, written: False, marks=marks, check=check
        )

    def append(
        self, rows: DataFrame, marks: CommitMetadata | None = None
    ) -> WriteResult:
        return self._commit(rows, keep=lambda partition, written: True, marks=marks)

    def replace_partitions(
        self,
        rows: DataFrame,
        also: Partitions = (),
        marks: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows``, plus those in ``also`` even if they receive no rows.

        In a CSV table an empty partition is written as a header-only file.
        """

        def is_unaffected(partition: str | None, written: Partitions) -> bool:
            return partition not in written and partition not in also

        return self._commit(rows, is_unaffected, marks, check, also)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        marks: CommitMetadata | None = None,
    ) -> WriteResult:
        """Replace all rows of each key in ``changes`` by rewriting its partition. A key must not span partitions."""
        if not self.exists:
            return self.replace(changes, marks)
        changes = materialize(changes)
        if not self.partition_by:
            return self.replace(upsert_rows(self.read(), changes, keys), marks)
        affected_partitions = self.partitions_in(changes)
        return self.replace_partitions(
            upsert_rows(self.read(affected_partitions), changes, keys),
            affected_partitions,
            marks,
        )

    def lookup(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match a row of ``keys_df`` on the partition column and the ``on`` columns.

        Other partitions are pruned, and in files sorted by these columns only the requested key range
        is read. Matching is null-safe.
        """
        key_columns = list(dict.fromkeys([*on, self.partition_by]))
        join_key = F.struct(*key_columns).alias("_key")
        partition_col = F.col(f"_key.{self.partition_by}").cast("string")

        def key_bounds(name: str) -> Column:
            value = F.col(f"_key.{name}")
            return F.when(
                F.every(value.isNotNull()),
                F.array(F.min(value), F.max(value)).cast("array<string>"),
            )

        metrics = {name: key_bounds(name) for name in on} | {
            "_partitions": F.collect_set(F.array(partition_col))
        }
        lookup_keys = checkpoint_and_measure(
            keys_df.select(join_key).distinct(),
            **{name: F.to_json(value) for name, value in metrics.items()},
        )
        partitions = {
            value for (value,) in json.loads(lookup_keys.figures["_partitions"])
        }
        manifest = self._version()
        stored = self._read_folders(
            manifest,
            [f for f in manifest["folders"] if _parse_partition_value(f) in partitions],
        )
        for name in filter(lookup_keys.figures.get, on):
            lower, upper = (
                F.lit(bound).cast(stored.schema[name].dataType)
                for bound in json.loads(lookup_keys.figures[name])
            )
            stored = stored.filter(F.col(name).between(lower, upper))
        matched = join_lookup(stored.select("*", join_key), lookup_keys, ["_key"]).drop(
            "_key"
        )
        return _filter_current_revisions(matched, self.keys) if self.keys else matched

    def compact(
        self,
        max_folders: int = 32,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite the partitions that appends have fragmented into more than ``max_folders`` folders.

        ``condense`` optionally aggregates their rows during the rewrite, for example to merge partial sums.
        """
        folder_counts = Counter(map(_parse_partition_value, self._version()["folders"]))
        fragmented = {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }
        if fragmented:
            rows = self.read(fragmented)
            self.replace_partitions(condense(rows) if condense else rows, fragmented)

    def update_view(self) -> bool:
        """Point this Parquet table's view at its current files. Return False if no view database is configured."""
        database = self.spark.conf.get(DATABASE_SETTING, None)
        if database and self.exists:
            manifest = self._version()
            partitions_by_write = defaultdict(list)
            for folder in manifest["folders"]:
                partitions_by_write[
                    self.folder.pattern(_parse_write_id(folder))
                ].append(_parse_partition_value(folder))
            schema = StructType.fromJson(manifest["schema"])
            query = build_view_query(
                schema,
                manifest["partition_by"],
                partitions_by_write,
                manifest.get("keys", ()),
            )
            view_name = self.folder.path.rpartition("/")[2]
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(view_name)} AS {query}"
            )
        return bool(database)

    def _commit(
        self,
        rows: DataFrame,
        keep: Callable[[str | None, Partitions], bool],
        marks: CommitMetadata | None,
        check: Check | None = None,
        expected_partitions: Partitions = (),
    ) -> WriteResult:
        previous = self._version()
        row_count, added_folders = self._write(rows, expected_partitions)
        written = frozenset(
            map(_parse_partition_value, added_folders) if self.partition_by else ()
        )
        retained_folders = [
            folder
            for folder in previous["folders"]
            if keep(_parse_partition_value(folder), written)
        ]
        if (
            retained_folders
            and (FileFormat(*previous["format"]), previous["partition_by"])
            != self._layout
        ):
            raise ValueError(
                f"{self.folder.path} is stored in another layout, so it can only be replaced whole"
            )
        manifest = {
            "number": previous["number"] + 1,
            "schema": rows.schema.toNullable().jsonValue(),
            "format": self.file_format,
            "partition_by": self.partition_by,
            "keys": list(self.keys),
            "folders": retained_folders + added_folders,
            "marks": {**previous["marks"], **(marks or {})},
            "last_write": {"rows": row_count, "partitions": list(written)},
        }
        if check:
            check(self._read_folders(manifest, added_folders))
        self.folder.add_json(_VERSION.format(manifest["number"]), manifest)
        log.info("wrote %d rows to %s", row_count, self.folder.path)
        return WriteResult(row_count, written)

    def _write(
        self, rows: DataFrame, expected_partitions: Partitions
    ) -> tuple[int, list[str]]:
        write_id = f"{WRITE_COLUMN}=w{uuid.uuid4().hex[:16]}"
        path = f"{self.folder.path}/{write_id}"
        observation = Observation()
        observed = self._arrange(rows).observe(
            observation, F.count(F.lit(1)).alias("rows")
        )
        write_files(observed, path, self.file_format, self.partition_by)
        if not self.partition_by:
            return observation.get["rows"], [write_id]
        subfolders = [
            name
            for name in self.folder.names_in(write_id)
            if name.startswith(f"{self.partition_by}=")
        ]
        if self.file_format.name == "csv":
            for partition in set(expected_partitions) - set(
                map(_parse_partition_value, subfolders)
            ):
                subfolders.append(f"{self.partition_by}={partition or NULL_PARTITION}")
                write_files(
                    rows.limit(0).drop(self.partition_by),
                    f"{path}/{subfolders[-1]}",
                    self.file_format,
                )
        return observation.get["rows"], [f"{write_id}/{name}" for name in subfolders]

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Cluster and sort rows to write few files per partition. Rebalancing splits those too large for a task."""
        if self.partition_by:
            rebalanced = rows.hint("rebalance", self.partition_by)
            return rebalanced.sortWithinPartitions(self.partition_by, *self.order_by)
        return rows.orderBy(*self.order_by) if self.order_by else rows

    def _read_folders(
        self, manifest: Mapping[str, Any], folders: Sequence[str]
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = list(map(self.folder.pattern, folders))
        file_format = FileFormat(*manifest["format"])
        rows = read_files(
            self.spark,
            paths,
            schema,
            file_format,
            manifest["partition_by"],
            basePath=self.folder.path,
        )
        return rows.selectExpr(*map(quoted, schema.names))


class KeyedTable(Table):
    """A merge-on-read Parquet table whose update cost is proportional to the rows of the affected ``keys``.

    Changes are appended as a new revision, and a partition is compacted into one folder after many revisions.
    Only uncompacted partitions are shuffled on read. A key must not span partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], partition_by: str
    ):
        super().__init__(spark, path, PARQUET, partition_by, order_by=keys)
        self.keys = keys

    def _commit(self, rows: DataFrame, *args: Any, **kwargs: Any) -> WriteResult:
        is_tombstone = (
            F.col(WITHDRAWN).eqNullSafe(True)
            if WITHDRAWN in rows.columns
            else F.lit(False)
        )
        revision = rows.withColumns(
            {WITHDRAWN: is_tombstone, REVISION: F.lit(self.version + 1)}
        )
        return super()._commit(revision, *args, **kwargs)

    def revise(
        self, rows: DataFrame, marks: CommitMetadata | None = None
    ) -> WriteResult:
        """Upsert ``rows`` by key. A ``WITHDRAWN`` row is a tombstone that only deletes its key's stored rows."""
        result = self.append(rows, marks)
        self.compact()
        return result

    def merge(
        self, changes: DataFrame, combine: Combine, marks: CommitMetadata | None = None
    ) -> WriteResult:
        """Upsert the result of ``combine(stored, changes)``, where ``stored`` holds the rows of the changed keys."""
        if not self.exists:
            return self.revise(combine(changes.limit(0), changes), marks)
        changes = materialize(changes)
        return self.revise(combine(self.lookup(changes, self.keys), changes), marks)


class Warehouse:
    """The root folder in which jobs store their tables, landed files, reports and progress.

    Without a ``root``, a new folder in the shared scratch space is used, which suits a one-off run.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(
        self,
        name: str,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
        order_by: Sequence[Column | str] = (),
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", file_format, partition_by, order_by
        )

    def keyed_table(
        self, name: str, keys: Sequence[str], partition_by: str
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", keys, partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def rows_written(self, name: str) -> int:
        """Return the row count recorded during the table's last write."""
        return self.table(name).last_write.rows

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Overwrite a Parquet table, register it as the view ``name``, and return its rows.

        The view is created in the database set by ``spark.bloomtide.database``, where dashboards
        can query it. Without that setting it is a session-scoped temporary view.
        """
        table = self.table(name, partition_by=partition_by)
        table.replace(rows, check=check)
        published = table.read()
        if not table.update_view():
            published.createOrReplaceTempView(name)
        return published

    def report(self, name: str, findings: DataFrame) -> int:
        """Write this run's findings under ``reports/`` for review, then log and return the row count."""
        row_count = self.table(f"reports/{name}").replace(findings).rows
        log.log(
            logging.WARNING if row_count else logging.INFO,
            "%s: %d rows",
            name,
            row_count,
        )
        return row_count

    def note(self, job: str, **metrics: Any) -> None:
        """Log a run's metrics and save them as the next numbered file in ``reports/<job>.runs``."""
        run_log = Folder(self.spark, f"{self.root}/reports/{job}.runs")
        run_log.add_json(f"{run_log.last_number('{}.json') + 1}.json", metrics)
        log.info("%s: %s", job, metrics)

    @contextmanager
    def restartable(self, job: str, *parameters: object) -> Iterator[Stage]:
        """Yield a ``run_stage(name, func)`` function that checkpoints each stage's JSON-serialisable result.

        An interrupted run restarted with the same ``parameters`` skips its completed stages. A successful
        run records all results and is marked finished, so the next one starts from scratch.
        """
        run_id = hashlib.sha256(
            json.dumps(parameters, default=str).encode()
        ).hexdigest()[:12]
        run_folder = Folder(self.spark, f"{self.root}/_runs/{job}/{run_id}")
        attempt = run_folder.last_number("{}.finished.json") + 1
        results: dict[str, Any] = {}

        def run_stage(name: str, func: Callable[[], Any]) -> Any:
            result_file = f"{attempt}.stage.{name}.json"
            if run_folder.has(result_file):
                log.info("%s: stage %s is already finished", job, name)
            else:
                run_folder.add_json(result_file, func())
            results[name] = run_folder.read_json(result_file)
            return results[name]

        yield run_stage
        self.note(job, **results)
        run_folder.add_json(f"{attempt}.finished.json", {})

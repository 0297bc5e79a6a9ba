"""Spark session setup, and the shared scratch space that jobs use to truncate lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task needs about 150 MB to group and sort this many narrow rows.
ROWS_PER_TASK = 400_000

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Response bodies can reach a megabyte, so the default of 4096 rows would put gigabytes in one batch.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Chained and streaming jobs run more distinct plans than fit in Spark's default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("bloomtide")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if ``n_rows`` would exceed ``ROWS_PER_TASK`` per task."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // ROWS_PER_TASK + 1
    )


def scaled_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily scale shuffle partitions for ``n_rows``. AQE coalesces but never splits aggregation partitions."""
    return scoped_settings(
        spark, {"spark.sql.shuffle.partitions": str(get_partition_count(spark, n_rows))}
    )


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory, and set it on the SparkContext if unset.

    Only a local session may fall back to a temporary directory, since all its tasks share one filesystem.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="bloomtide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{get_scratch_root(spark)}/bloomtide/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly write a narrow DataFrame to a reliable checkpoint, which survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a large DataFrame to scratch Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, this allows column pruning and gives the planner size statistics.
    Spark cleans up the upstream shuffle files as soon as the write finishes, so a multi-step job
    only needs enough disk for its largest step.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    with scoped_settings(df.sparkSession, {_RELEASE_SHUFFLES_SETTING: "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

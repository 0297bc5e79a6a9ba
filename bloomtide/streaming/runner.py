"""Read raw tables as streams and apply each micro-batch to warehouse tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomtide.schemas import RAW_TABLES, RESPONSE_LOGS
from bloomtide.session import scoped_settings
from bloomtide.sources.files import Folder
from bloomtide.sources.tables import published_table, resolve_table_name
from bloomtide.sources.warehouse import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval for a streaming job.

    Each micro-batch reads at most ``files_per_batch`` new files. With an ``interval`` such as
    ``"1 minute"`` the job runs indefinitely; without one it stops after processing all available data.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


CATCH_UP = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its batch ID. On restart, Spark replays an unfinished batch with the same ID.

    Each table commits the batch ID in its ``marks`` together with the data, so a job that writes several
    tables can tell which of them have already applied the batch.
    """

    rows: DataFrame
    number: int

    @property
    def marks(self) -> dict[str, int]:
        return {"last_batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.marks.get("last_batch")
        if last_batch_id is not None and last_batch_id > self.number:
            raise RuntimeError(
                f"{table.folder.path} is ahead of its stream, whose checkpoint must have been lost"
            )
        return last_batch_id != self.number


def _stream_files(
    spark: SparkSession,
    folder: Folder,
    subpaths: Sequence[str],
    schema: str,
    pace: TriggerConfig,
) -> DataFrame:
    """Stream the Parquet files at or under ``subpaths``. Spark tracks processed files, so the list may grow between runs."""
    if (
        len(subpaths) == 1
        and subpaths[0].endswith(".parquet")
        and not folder.has_file(subpaths[0])
    ):
        path = folder.pattern(subpaths[0])
    else:
        path = f"{folder.pattern('')}{{{','.join(subpaths) or '_nothing'}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # By default Spark skips files a week older than the latest file seen, even if they were only just added.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Stream the seed data and committed writes of raw table ``name`` using its declared schema.

    Response logs are append-only. Rows in any other table can be overwritten by a job, so they carry a
    ``sign`` column: 1 for an insert, and -1 for a retraction emitted when their file has been superseded.
    """
    folder = Folder(spark, data_dir)
    table = published_table(spark, data_dir, name)
    table_name = resolve_table_name(spark, name)
    is_current = (
        {f"{table_name}.parquet": not table.exists}
        if folder.has(f"{table_name}.parquet")
        else {}
    )
    if not is_current and not table.exists:
        raise FileNotFoundError(f"{folder.path} holds no table named {table_name}")
    is_current |= {
        f"{table_name}/{subpath}": current
        for subpath, current in table.committed_folders().items()
    }
    inserts_df = _stream_files(spark, folder, list(is_current), RAW_TABLES[name], pace)
    if name in RESPONSE_LOGS:
        return inserts_df
    retractions_df = _stream_files(
        spark,
        folder,
        [subpath for subpath in is_current if not is_current[subpath]],
        RAW_TABLES[name],
        pace,
    )
    return inserts_df.withColumn("sign", F.lit(1)).unionByName(
        retractions_df.withColumn("sign", F.lit(-1))
    )


def run_stream(
    read_source: Callable[[], DataFrame],
    target_table: Table,
    process_batch: Callable[[MicroBatch], None],
    pace: TriggerConfig,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch of the source and return the contents of ``target_table``.

    A long-running job calls ``read_source`` again after each interval to pick up newly committed writes.
    """
    spark = target_table.spark

    def process_and_update_view(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(MicroBatch(batch_df, batch_id))
        target_table.update_view()

    def run_available_now(stream_df: DataFrame) -> None:
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(availableNow=True)
            .foreachBatch(process_and_update_view)
        )
        with scoped_settings(spark, settings or {}):
            query = writer.start(
                checkpointLocation=f"{target_table.folder.path}/_stream"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not target_table.exists:
            # No data has arrived yet. Process an empty batch to initialize the table schemas.
            process_and_update_view(spark.createDataFrame([], stream_df.schema), -1)

    run_available_now(read_source())
    while pace.interval:
        sleep(
            spark.sql(
                "SELECT double(timestamp_seconds(0) + CAST(? AS interval))",
                [pace.interval],
            ).first()[0]
        )
        run_available_now(read_source())
    return target_table.read()

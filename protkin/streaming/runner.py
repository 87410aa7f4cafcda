"""Read incoming files as a stream and commit each micro-batch exactly once."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from protkin.schemas import TABLE_SCHEMAS
from protkin.scratch import temporary_tables
from protkin.sources.store import Commit, TableStore
from protkin.sources.tables import read_parquet


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay(
    history: DataFrame, table_name: str, num_batches: int, store: TableStore
) -> DataFrame:
    """Replay a table as a stream of about ``num_batches`` micro-batches to backfill ``store``.

    The file source never splits a file across batches, so the rows are first staged unchanged
    in files of at most one batch each. They are staged once and kept in the store, so a
    restarted backfill finds the same files and resumes where it stopped.
    """
    if num_batches < 1:
        raise ValueError("the number of batches must be at least 1")
    staging_name = f"{table_name}_history"
    if not store.snapshot().has(staging_name):
        with store.commit() as commit:
            rows_per_batch = math.ceil(history.count() / num_batches)
            writer = history.write.option("maxRecordsPerFile", rows_per_batch)
            writer.parquet(commit.new_location(staging_name))
    path = store.snapshot().location(staging_name)
    num_files = len(read_parquet(store.spark, path, table_name).inputFiles())
    return read_file_stream(
        store.spark, path, table_name, math.ceil(num_files / num_batches)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that applies each micro-batch to a store.

    The batch ID is committed atomically with the batch's changes, so a committed batch is
    skipped if Spark replays it after a restart. The checkpoint is kept inside the store, so
    a checkpoint and a store from different runs cannot be mixed up.
    """

    name: str
    rows: DataFrame
    store: TableStore
    apply_batch: Callable[[DataFrame, Commit], None]

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime='1 minute'``."""
        return (
            self.rows.writeStream.foreachBatch(self._commit_once)
            .option("checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"{self.name}.last_batch"
        if batch_id <= self.store.snapshot().notes.get(progress_key, -1):
            return
        with temporary_tables(), self.store.commit() as commit:
            self.apply_batch(batch_df, commit)
            commit.notes[progress_key] = batch_id

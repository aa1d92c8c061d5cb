"""Read a folder as a stream, and commit each micro-batch to an archive exactly once."""

import logging
import random
import time
from collections.abc import Callable
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from samplelake.sources.archive import Archive, ConcurrentUpdateError, WrittenPaths
from samplelake.sources.scratch import scratch_location, scratch_scope
from samplelake.sources.tables import TABLES

# Writes a batch's changes without committing them.
BatchStep = Callable[[DataFrame], WrittenPaths]

# The stream fails after a batch hits this many consecutive commit conflicts.
_MAX_ATTEMPTS = 10


def read_inbox(
    spark: SparkSession, table_names: str, inbox: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a folder, using the combined schema of the space-separated ``table_names``."""
    column_types = {
        column: dtype
        for table in table_names.split()
        for column, dtype in TABLES[table].types.items()
    }
    reader = spark.readStream.schema(", ".join(map(" ".join, column_types.items())))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(inbox)


def replay(archive: Archive, table: str, batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of a few micro-batches, to backfill a new streaming job."""
    df = archive.read(table)
    inbox = scratch_location(archive.spark, "replay")
    df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(inbox)
    n_files = archive.spark.read.format("binaryFile").load(inbox).count()
    return read_inbox(archive.spark, table, inbox, max(1, round(n_files / batches)))


def commit_each_batch(
    archive: Archive,
    name: str,
    stream_df: DataFrame,
    *steps: BatchStep,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that runs each step on each micro-batch and commits its output with a sequence number.

    Spark replays a batch if it stopped before checkpointing it. The sequence number identifies which of that batch's
    steps are already committed. The checkpoint is stored in the archive because the two are only valid together.
    """
    progress_key = f"stream {name}"
    checkpoint = f"_streams/{name}"
    archive.refresh()
    if progress_key in archive.notes and not archive.folder.exists(checkpoint):
        raise FileNotFoundError(
            f"Batches of {name} were committed, but its checkpoint {checkpoint} is gone"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.refresh()
        for sequence_number, step in enumerate(steps, batch_id * len(steps)):
            if sequence_number > archive.notes.get(progress_key, -1):
                _commit_with_retry(
                    archive, step, batch_df, {progress_key: sequence_number}
                )
            else:
                # A stateful stream saves its state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", archive.folder.uri_of(checkpoint))
        .trigger(**trigger)
        .start()
    )


def _commit_with_retry(
    archive: Archive, step: BatchStep, batch_df: DataFrame, notes: dict[str, int]
) -> None:
    """Run and commit a step. On a write conflict, back off and recompute it against the updated tables."""
    for attempt in count(1):
        try:
            with scratch_scope(archive.spark):
                return archive.commit(step(batch_df), notes)
        except ConcurrentUpdateError as conflict:
            if attempt == _MAX_ATTEMPTS:
                raise
            logging.getLogger("samplelake").warning(
                "%s; attempt %d of the batch is discarded", conflict, attempt
            )
            time.sleep(random.uniform(0, 2**attempt / 10))

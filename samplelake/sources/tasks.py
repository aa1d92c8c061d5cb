"""Partitioning and Arrow batching helpers for tasks that bypass Spark's built-in readers and writers."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Buffer thresholds at which a task flushes a batch to Spark.
_BATCH_BYTES = 32 << 20
_BATCH_ROWS = 10_000

# Work is split into as many partitions as a shuffle, up to this many tasks per core, to keep task retries cheap.
_TASKS_PER_CORE = 8


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, which Spark would otherwise coalesce into few tasks."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(
        min(n_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        *keys,
    )


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema | None = None
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches bounded by row count and total ``content`` bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content") or b"")
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of a task's record batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def blocks(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into Arrow tables of about ``target_rows`` rows, always fewer than twice that."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, len(batch), target_rows):
            buffer.append(batch.slice(offset, target_rows))
            buffered_rows += len(buffer[-1])
            if buffered_rows >= target_rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)

"""A content-addressed file store that is written, listed and read on executors.

Spark's ``binaryFile`` source is not used because it skips empty files and collects the full listing on the driver.
"""

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from samplelake.functions.digests import is_digest, object_key
from samplelake.sources.folders import WORKSPACE_PREFIX, Folder, is_safe_relative_path
from samplelake.sources.scratch import ObservedMetrics
from samplelake.sources.tables import TABLES, scan_table
from samplelake.sources.tasks import (
    to_record_batches,
    iter_batch_rows,
    repartition_for_parallelism,
)

_LISTING_SCHEMA = pa.schema({"key": pa.string(), "size": pa.int64()})
_CONTENTS_SCHEMA = pa.schema({"key": pa.string(), "content": pa.binary()})


def filter_storable_blobs(blobs_df: DataFrame) -> DataFrame:
    """Return the blobs that have non-null content and a valid SHA-256 hash to derive an object key from."""
    return blobs_df.filter("content IS NOT NULL").filter(is_digest("sha256", "sha256"))


def write_blobs(blobs_df: DataFrame, store: Folder) -> int:
    """Write each ``content`` under the object key for its ``sha256``, and return the number of files written.

    Existing files are skipped, so the write is idempotent across duplicate rows, task retries and reruns.
    Content is written by the task that reads it, without a shuffle.
    """
    files_df = blobs_df.select(object_key("sha256").alias("key"), "content")
    with store.workspace() as staging_dir:

        def put_if_missing(key: str, content: pa.Buffer) -> bool:
            if is_missing := store.size(key) != len(content):
                store.put(staging_dir, key, content)
            return is_missing

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(store.parallel_calls) as pool:
                for batch in batches:
                    deduped = dict(
                        zip(
                            batch["key"].to_pylist(),
                            (value.as_buffer() for value in batch["content"]),
                        )
                    )
                    yield pa.record_batch(
                        {
                            "written": [
                                sum(pool.map(put_if_missing, deduped, deduped.values()))
                            ]
                        }
                    )

        metrics = ObservedMetrics(
            files_df.mapInArrow(write, "written BIGINT"),
            total="coalesce(sum(written), 0)",
        )
        metrics.rows.write.format("noop").mode("append").save()
    return metrics.values["total"]


def list_objects(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the ``key`` and ``size`` of every file under a directory.

    Top-level subdirectories are distributed across tasks, and each is listed with one recursive call.
    """
    if not folder.exists():
        return scan_table(spark, "objects")

    def list_top_level(
        seed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            {"key": key, "size": size}
            for _ in seed_batches
            for key, size in folder.entries()
        )
        return to_record_batches(
            (
                entry
                for entry in entries
                if not entry["key"].startswith(WORKSPACE_PREFIX)
            ),
            _LISTING_SCHEMA,
        )

    def expand_entry(entry: dict) -> list[tuple[str, int | None]]:
        return (
            folder.entries(entry["key"], recursive=True)
            if entry["size"] is None
            else [tuple(entry.values())]
        )

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listing = (
            file for entry in iter_batch_rows(batches) for file in expand_entry(entry)
        )
        return to_record_batches(
            ({"key": key, "size": size} for key, size in listing if size is not None),
            _LISTING_SCHEMA,
        )

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, TABLES["objects"].ddl
    )
    return repartition_for_parallelism(top_level_df, "key").mapInArrow(
        list_recursively, TABLES["objects"].ddl
    )


def read_objects(keys_df: DataFrame, *folders: Folder) -> DataFrame:
    """Return each ``key`` with its ``content`` from the first directory where it is readable, or null if none."""

    def fetch_content(row: dict) -> dict:
        for folder in folders:
            with suppress(OSError):
                return {**row, "content": b"".join(folder.chunks(row["key"]))}
        return row

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            map(fetch_content, iter_batch_rows(batches)), _CONTENTS_SCHEMA
        )

    return repartition_for_parallelism(keys_df.select("key"), "key").mapInArrow(
        read, "key STRING, content BINARY"
    )


def read_blobs(hashes_df: DataFrame, *stores: Folder) -> DataFrame:
    """Return the ``sha256`` and ``content`` for each valid hash, fetched by key without listing a store."""
    keys_df = hashes_df.filter(is_digest("sha256", "sha256")).select(
        object_key("sha256").alias("key")
    )
    return read_objects(keys_df, *stores).selectExpr(
        "substring_index(key, '/', -1) AS sha256", "content"
    )


def digest_objects(df: DataFrame, folder: Folder, key_col: str = "key") -> DataFrame:
    """Add the SHA-256 ``digest`` of the file at each row's key, or null if missing. Streams files of any size."""

    def hash_file(path: str) -> str | None:
        if not is_safe_relative_path(path) or folder.size(path) is None:
            return None
        hasher = hashlib.sha256()
        for chunk in folder.chunks(path):
            hasher.update(chunk)
        return hasher.hexdigest()

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "digest",
                pa.array(map(hash_file, batch[key_col].to_pylist()), pa.string()),
            )

    return repartition_for_parallelism(df, key_col).mapInArrow(
        add_digests, f"{df.schema.toDDL()}, digest STRING"
    )

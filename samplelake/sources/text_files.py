"""Write sorted text files with exact file names, in sets that each have a checksum manifest.

One set may hold a third of all rows, so no task ever sorts or buffers a whole set. Rows are range-partitioned
across all sets; each task sorts its partition, formats the lines and writes them to a spool file. Only the
inherently serial step runs in a single task per file: streaming its segments through SHA-256 and into the file.
"""

import hashlib
import posixpath
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from samplelake.sources.folders import Folder, unique_name
from samplelake.sources.scratch import materialize
from samplelake.sources.tasks import (
    to_record_batches,
    iter_batch_rows,
    repartition_for_parallelism,
)

MANIFEST_NAME = "hashes.txt"

_SEGMENTS_SCHEMA = (
    "label STRING, path STRING, task BIGINT, spool STRING, start BIGINT, n_bytes BIGINT, n_lines BIGINT, "
    "first_line STRING, last_line STRING"
)
_FILES_SCHEMA = (
    "label STRING, path STRING, draft STRING, n_lines BIGINT, n_bytes BIGINT, first_line STRING, "
    "last_line STRING, digest STRING"
)


def write_text_files(
    df: DataFrame,
    folder: Folder,
    label_expr: str,
    order_by: Sequence[str],
    line_exprs: Mapping[str, str],
    existing: Collection[str] = (),
) -> DataFrame:
    """Write rows as sorted text files, with a manifest in each output subfolder.

    Each subfolder's manifest is published first, then its rewritten files, then its new files. A subfolder
    that has all its files is therefore complete even if the job was interrupted.

    Args:
        df: One row per output line.
        folder: Root folder for the output paths.
        label_expr: SQL expression for the label that routes a row to its files. Must follow the sort order.
        order_by: Columns to sort the lines by.
        line_exprs: Maps each path template, with a ``{label}`` placeholder, to the SQL expression for a line.
        existing: Paths that already exist and are being rewritten.

    Returns:
        One row per file, excluding manifests: ``label``, ``path``, ``n_lines``, ``n_bytes``, ``first_line``,
        ``last_line`` and the SHA-256 ``digest``.
    """
    line_columns = [
        f"concat({expr}, '\\n') AS line_{index}"
        for index, expr in enumerate(line_exprs.values())
    ]
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with folder.workspace() as workspace:
        segments_df = sorted_df.selectExpr(
            f"{label_expr} AS label", *line_columns
        ).mapInArrow(
            partial(_write_spool_file, folder, workspace, list(line_exprs)),
            _SEGMENTS_SCHEMA,
        )
        staged_df = (
            repartition_for_parallelism(segments_df, "path")
            .sortWithinPartitions("path", "task", "start")
            .mapInArrow(
                partial(_assemble_staged_files, folder, workspace), _FILES_SCHEMA
            )
            .selectExpr("*", "regexp_replace(path, '/?[^/]*$', '') AS parent")
        )
        published_df = (
            repartition_for_parallelism(staged_df, "parent")
            .sortWithinPartitions("parent")
            .mapInArrow(
                partial(
                    _publish_staged_files,
                    folder,
                    workspace,
                    list(line_exprs),
                    frozenset(existing),
                ),
                _FILES_SCHEMA,
            )
        )
        return materialize(published_df.drop("draft"))


def copy_files(copies_df: DataFrame, folder: Folder) -> DataFrame:
    """Copy the file at each row's ``original`` to its ``path``, and add ``n_lines``, ``n_bytes`` and ``digest``."""
    with folder.workspace() as workspace:

        def copy_file(row: dict) -> dict:
            stats = {"n_lines": 0, "n_bytes": 0}

            def update_stats(chunk: bytes) -> bytes:
                stats["n_lines"] += chunk.count(b"\n")
                stats["n_bytes"] += len(chunk)
                return chunk

            staged_path, digest = _stage_with_digest(
                folder, workspace, map(update_stats, folder.chunks(row["original"]))
            )
            folder.publish(staged_path, row["path"])
            return row | stats | {"digest": digest}

        def copy_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return to_record_batches(map(copy_file, iter_batch_rows(batches)))

        schema = (
            f"{copies_df.schema.toDDL()}, n_lines BIGINT, n_bytes BIGINT, digest STRING"
        )
        return materialize(
            repartition_for_parallelism(copies_df, "path")
            .mapInArrow(copy_partition, schema)
            .drop("original")
        )


def _write_spool_file(
    folder: Folder, workspace: str, paths: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's lines to one spool file and yield the byte ranges of each output file's segments."""
    spool_path = unique_name(f"{workspace}/")
    partition_id = TaskContext.get().partitionId()
    with folder.create(spool_path) as spool_file:
        for batch in batches:
            label_runs = pc.run_end_encode(batch["label"])
            label_ranges = list(
                zip(
                    label_runs.values.to_pylist(),
                    pairwise([0, *label_runs.run_ends.to_pylist()]),
                )
            )
            segments = []
            for path, lines in zip(paths, batch.columns[1:]):
                offsets = (
                    spool_file.tell() + np.cumsum(np.append(0, pc.binary_length(lines)))
                ).tolist()
                line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
                spool_file.write(
                    pc.binary_join(line_list, pa.scalar("", lines.type))[0].as_buffer()
                )
                segments += [
                    {
                        "label": label,
                        "path": path.replace("{label}", label),
                        "task": partition_id,
                        "spool": spool_path,
                        "start": offsets[start],
                        "n_bytes": offsets[end] - offsets[start],
                        "n_lines": end - start,
                        "first_line": lines[start].as_py().removesuffix("\n"),
                        "last_line": lines[end - 1].as_py().removesuffix("\n"),
                    }
                    for label, (start, end) in label_ranges
                ]
            yield pa.RecordBatch.from_pylist(segments)


def _assemble_staged_files(
    folder: Folder, workspace: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's segments into a staged file. The segments must already be sorted."""

    def assemble_file(path: str, segments: Iterable[dict]) -> dict:
        summary = {
            "label": None,
            "path": path,
            "draft": None,
            "n_lines": 0,
            "n_bytes": 0,
        }

        def iter_chunks() -> Iterator[bytes]:
            for segment in segments:
                summary["n_lines"] += segment["n_lines"]
                summary["n_bytes"] += segment["n_bytes"]
                summary.setdefault("first_line", segment["first_line"])
                summary.update(label=segment["label"], last_line=segment["last_line"])
                yield from folder.chunks(
                    segment["spool"], segment["start"], segment["n_bytes"]
                )

        summary["draft"], summary["digest"] = _stage_with_digest(
            folder, workspace, iter_chunks()
        )
        return summary

    return to_record_batches(
        assemble_file(path, segments)
        for path, segments in groupby(iter_batch_rows(batches), itemgetter("path"))
    )


def _publish_staged_files(
    folder: Folder,
    workspace: str,
    paths: list[str],
    existing: frozenset[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each subfolder's manifest, then move its staged files to their final paths."""

    def manifest_sort_key(file: dict) -> tuple[str, int]:
        return file["label"], [
            path.replace("{label}", file["label"]) for path in paths
        ].index(file["path"])

    published_files = []
    for parent, group in groupby(iter_batch_rows(batches), itemgetter("parent")):
        files = sorted(group, key=manifest_sort_key)
        manifest = "".join(
            f"{file['digest']}  {posixpath.basename(file['path'])}\n" for file in files
        )
        folder.put(workspace, posixpath.join(parent, MANIFEST_NAME), manifest.encode())
        for file in sorted(files, key=lambda file: file["path"] not in existing):
            try:
                folder.publish(file["draft"], file["path"])
            except OSError:
                # An earlier attempt of this task may have moved the staged file already.
                if (
                    folder.exists(file["draft"])
                    or folder.size(file["path"]) != file["n_bytes"]
                ):
                    raise
        published_files += files
    return (
        batch.drop_columns("parent") for batch in to_record_batches(published_files)
    )


def _stage_with_digest(
    folder: Folder, workspace: str, chunks: Iterable[bytes]
) -> tuple[str, str]:
    hasher = hashlib.sha256()

    def hash_chunks() -> Iterator[bytes]:
        for chunk in chunks:
            hasher.update(chunk)
            yield chunk

    return folder.draft(workspace, hash_chunks()), hasher.hexdigest()

"""The job result type and helpers for committing jobs and logging their metrics."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from samplelake.sources.archive import Archive, WrittenPaths

log = logging.getLogger("samplelake")

Counts = Mapping[str, int | float | None]


class JobResult(NamedTuple):
    """A job's lazily evaluated row-level output and its summary metrics."""

    rows: DataFrame
    counts: Counts


def log_counts(job_name: str, counts: Counts) -> None:
    """Log a completed job's metrics."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in counts.items()),
    )


def commit_job(
    archive: Archive,
    job_name: str,
    written: WrittenPaths,
    counts: Counts,
    now: int | None = None,
    notes: Mapping | None = None,
) -> None:
    """Commit a job's tables with its timestamp, metrics and any extra metadata in ``notes``, then log the metrics."""
    archive.commit(
        written, {job_name: {"now": now, "counts": dict(counts)}, **(notes or {})}
    )
    log_counts(job_name, counts)

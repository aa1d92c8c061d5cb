"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in loops, and gives the planner an accurate size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from samplelake.sources.folders import Folder, unique_name

# Thread-local Spark property that holds the directory of the innermost scratch scope.
_SCOPE = "samplelake.scratch.scope"

_EVENT_WAIT_SECONDS = 60


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="samplelake-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory. It is only cleaned up if created in a ``scratch_scope``."""
    sc = spark.sparkContext
    parent = (
        sc.getLocalProperty(_SCOPE)
        or f"{shared_folder(spark)}/samplelake-{sc.applicationId}"
    )
    return unique_name(f"{parent}/{label}-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a block's scratch data in a temporary directory that is deleted on exit. Read results inside the block."""
    sc = spark.sparkContext
    checkpoint_dir = Folder.at(spark, shared_folder(spark))
    outer_scope = sc.getLocalProperty(_SCOPE)
    with checkpoint_dir.workspace() as scratch_dir:
        sc.setLocalProperty(_SCOPE, checkpoint_dir.uri_of(scratch_dir))
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back."""
    location = scratch_location(rows.sparkSession, "table")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class ObservedMetrics:
    """Named SQL aggregates over ``rows``, collected by an ``Observation`` during the write action.

    There must be no shuffle between ``rows`` and the write: Spark counts each task of an action's final stage
    exactly once, but may double-count an earlier stage that is recomputed after executor loss.
    """

    def __init__(self, rows: DataFrame, **aggregates: str):
        self._columns = [
            expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
        ]
        self._unobserved = rows
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._columns)

    @cached_property
    def values(self) -> dict[str, Any]:
        """The metric values, available once ``rows`` has been written.

        They arrive in a listener event, which an overloaded cluster may drop. On timeout, a query recomputes them.
        """
        result_queue = SimpleQueue()
        Thread(
            target=lambda: result_queue.put(self._observation.get), daemon=True
        ).start()
        try:
            return result_queue.get(timeout=_EVENT_WAIT_SECONDS)
        except Empty:
            return self._unobserved.agg(*self._columns).first().asDict()


def materialize_with_metric(rows: DataFrame, aggregate: str) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute one SQL aggregate over them in the same pass."""
    metrics = ObservedMetrics(rows, value=aggregate)
    return materialize(metrics.rows), metrics.values["value"]

"""A directory of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and overwriting it loses data if the job fails. Instead, jobs write new
directories and then commit a small JSON manifest that lists the directories of every table::

    samples.parquet               a table that no job has modified yet
    samples/<unique>/             rows written by one job
    store/aaa/bbb/ccc/<sha256>    files ingested by intake
    _commits/000000000007.json    the latest manifest lists the active directories

A job that fails before committing has no effect, and a run only deletes data that it wrote itself. Concurrent jobs
use optimistic concurrency control: a commit is rejected if its tables have changed since they were read. For two
simultaneous commits, this is only guaranteed on a mounted file system.
"""

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from samplelake.sources.folders import Folder
from samplelake.sources.scratch import (
    ObservedMetrics,
    materialize,
    materialize_with_metric,
)
from samplelake.sources.tables import CORE_TABLES, TABLES, conform_to_schema, scan_table

# Cluster values are taken modulo this limit, which bounds the manifest size regardless of key cardinality.
MAX_CLUSTERS = 1024

# Number of salt buckets per cluster. Adaptive query execution coalesces small partitions and splits large ones.
_WRITERS_PER_CLUSTER = 32

_COMMITS_DIR = "_commits"
_CLUSTER_COLUMN = "cluster_no"


class ConcurrentUpdateError(RuntimeError):
    """Another job modified a table after this job read it. Nothing was committed; rerun the job."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` by key, or combine them with existing rows using ``merge(existing_df, rows)`` if given."""

    table: str
    rows: DataFrame
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None


Change = Replace | Append | Upsert

# Maps each modified table to the directories it will consist of after the commit.
WrittenPaths = dict[str, list[str]]


def upsert_by_key(
    existing_df: DataFrame, updates_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return ``updates_df`` plus the existing rows with no matching key. Key comparison is null-safe."""
    keys_df = updates_df.selectExpr(
        *(f"{column} AS new_{column}" for column in key_columns)
    )
    keys_match = reduce(
        and_,
        (
            existing_df[column].eqNullSafe(keys_df[f"new_{column}"])
            for column in key_columns
        ),
    )
    return existing_df.join(keys_df, keys_match, "left_anti").unionByName(updates_df)


class Archive:
    """A snapshot of the tables at ``location``.

    If ``base`` is given, it is a read-only fallback for tables that do not exist at ``location`` yet. This
    gives a job separate input and output locations, and means that a rerun with the same two locations
    resumes from its own output. ``store`` overrides the location of the file store.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        base: str | None = None,
        store: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.store = (
            self.folder.child("store") if store is None else Folder.at(spark, store)
        )
        self.base = None if base is None else Archive(spark, base)
        if self.base is not None and self.base.folder.uri == self.folder.uri:
            self.base = None
        self._version = 0
        self._tables = {}
        self.notes = {}
        self.refresh()

    def refresh(self) -> None:
        """Advance this snapshot to the latest commit. Versions are contiguous, so exponential search finds it."""
        latest, step = self._version, 1
        while step:
            exists = self.folder.exists(_commit_path(latest + step))
            latest, step = (latest + step, 2 * step) if exists else (latest, step // 2)
        if latest > self._version:
            manifest = json.loads(b"".join(self.folder.chunks(_commit_path(latest))))
            self._version, self._tables, self.notes = (
                latest,
                manifest["tables"],
                manifest["notes"],
            )

    def stores(self) -> list[Folder]:
        """Return the existing file stores in lookup order: this archive's, then its base's."""
        own_stores = [self.store] if self.store.exists() else []
        return own_stores + (self.base.stores() if self.base else [])

    def has(self, table_name: str) -> bool:
        """Return whether the table exists in this archive or its base."""
        return self._own_folders(table_name) is not None or (
            self.base is not None and self.base.has(table_name)
        )

    def locations(self, table_name: str) -> list[str]:
        """Return the URIs of a table's data files or directories."""
        paths = self._own_folders(table_name)
        if paths is not None:
            return list(map(self.folder.uri_of, paths))
        if self.base is not None:
            return self.base.locations(table_name)
        if table_name in CORE_TABLES:
            raise FileNotFoundError(f"{self.folder.uri} holds no table {table_name!r}")
        return []

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return scan_table(self.spark, table_name, *self.locations(table_name))

    def read_keys(self, table_name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows of a clustered table that match ``keys_df``, pruning clusters that no key maps to."""
        (clusters,) = keys_df.selectExpr(
            f"collect_set({_cluster_sql(table_name)})"
        ).first()
        uris = [
            uri
            for uri in self.locations(table_name)
            if _parse_cluster_number(uri) in {None, *clusters}
        ]
        return scan_table(self.spark, table_name, *uris).join(
            keys_df, list(TABLES[table_name].key), "left_semi"
        )

    def read_all_files(self, table_name: str) -> DataFrame:
        """Read all of a table's files in this archive's own directory, including those outside the snapshot."""
        uris = [
            self.folder.uri_of(path)
            for path in (table_name, f"{table_name}.parquet")
            if self.folder.exists(path)
        ]
        return self.spark.read.schema(TABLES[table_name].ddl).parquet(
            *uris, recursiveFileLookup=True
        )

    def write(self, *changes: Change) -> WrittenPaths:
        """Write changes to different tables concurrently. They become visible only once the result is committed."""
        write_change = inheritable_thread_target(self.spark)(self._write)
        with ThreadPoolExecutor(len(changes)) as pool:
            return dict(
                zip(
                    (change.table for change in changes),
                    pool.map(write_change, changes),
                )
            )

    def commit(
        self, written_paths: WrittenPaths, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the written tables, along with ``notes`` that record job progress."""
        snapshot, is_committed = self._tables, False
        with self.folder.workspace() as staging_dir:
            while not is_committed:
                self.refresh()
                if conflicts := [
                    name
                    for name in written_paths
                    if self._tables.get(name) != snapshot.get(name)
                ]:
                    raise ConcurrentUpdateError(
                        f"Another job changed {', '.join(conflicts)} in {self.folder.uri}"
                    )
                manifest = {
                    "version": self._version + 1,
                    "tables": {**self._tables, **written_paths},
                    "notes": {**self.notes, **(notes or {})},
                }
                manifest_path = _commit_path(manifest["version"])
                is_committed = self.folder.put_if_absent(
                    staging_dir, manifest_path, json.dumps(manifest).encode()
                )
        self.refresh()

    def superseded(self) -> list[str]:
        """Return the URIs of unreferenced table data, which the owner can delete while no job is running."""
        return list(map(self.folder.uri_of, self._superseded()))

    def erase_own_superseded(self) -> int:
        """Delete the superseded directories written by this instance and return the number deleted."""
        return sum(map(self.folder.discard, self._superseded()))

    def _superseded(self) -> list[str]:
        stale_paths = []
        for table_name, paths in self._tables.items():
            partition_roots = {
                path.rpartition("/")[0]
                for path in paths
                if _parse_cluster_number(path) is not None
            }
            candidates = [
                path for path in [f"{table_name}.parquet"] if self.folder.exists(path)
            ]
            for parent in (table_name, *partition_roots):
                candidates += [
                    path for path, size in self.folder.entries(parent) if size is None
                ]
            stale_paths += set(candidates) - set(paths) - partition_roots
        return sorted(stale_paths)

    def _write(self, change: Change) -> list[str]:
        """Write one change and return the table's resulting list of directories."""
        table_name = change.table
        df = conform_to_schema(change.rows, change.table)
        paths = self._own_folders(table_name)
        if isinstance(change, Replace):
            return [self._write_folder(table_name, df)]
        if isinstance(change, Upsert):
            merge = change.merge or (
                lambda existing, updates: upsert_by_key(
                    existing, updates, TABLES[table_name].key
                )
            )
            return self._upsert(table_name, df, merge)
        if paths is None:
            # Put the new rows first in the union so the write runs in their session, where they may be observed.
            return [
                self._write_folder(table_name, df.unionByName(self.read(table_name)))
            ]
        metrics = ObservedMetrics(df, n_rows="count(*)")
        new_path = self._write_folder(table_name, metrics.rows)
        if metrics.values["n_rows"]:
            return [*paths, new_path]
        self.folder.discard(new_path)
        return paths

    def _upsert(self, name: str, df: DataFrame, merge: Callable) -> list[str]:
        if TABLES[name].cluster_by is None:
            return [self._write_folder(name, merge(self.read(name), materialize(df)))]

        cluster = _cluster_sql(name)
        df, affected_clusters = materialize_with_metric(df, f"collect_set({cluster})")
        paths = self._own_folders(name)
        unchanged = [
            path
            for path in paths or []
            if _parse_cluster_number(path) not in {None, *affected_clusters}
        ]
        existing_df = (
            self.read(name)
            if paths is None
            else self._scan(name, sorted(set(paths) - set(unchanged)))
        )

        target = self.folder.new_name(f"{name}/")
        salt = f"pmod(xxhash64({', '.join(TABLES[name].key)}), {_WRITERS_PER_CLUSTER})"
        merged_df = merge(existing_df, df).selectExpr(
            "*", f"{cluster} AS {_CLUSTER_COLUMN}", f"{salt} AS writer_no"
        )
        rebalanced_df = merged_df.hint("rebalance", _CLUSTER_COLUMN, "writer_no").drop(
            "writer_no"
        )
        rebalanced_df.write.partitionBy(_CLUSTER_COLUMN).parquet(
            self.folder.uri_of(target)
        )
        return unchanged + [
            path
            for path, _ in self.folder.entries(target)
            if _parse_cluster_number(path) is not None
        ]

    def _write_folder(self, table_name: str, df: DataFrame) -> str:
        target = self.folder.new_name(f"{table_name}/")
        df.write.parquet(self.folder.uri_of(target))
        return target

    def _own_folders(self, table_name: str) -> list[str] | None:
        if table_name in self._tables:
            return self._tables[table_name]
        return (
            [f"{table_name}.parquet"]
            if self.folder.exists(f"{table_name}.parquet")
            else None
        )

    def _scan(self, table_name: str, paths: list[str]) -> DataFrame:
        return scan_table(self.spark, table_name, *map(self.folder.uri_of, paths))


def _commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:012d}.json"


def _cluster_sql(table_name: str) -> str:
    return f"pmod({TABLES[table_name].cluster_by}, {MAX_CLUSTERS})"


def _parse_cluster_number(path: str) -> int | None:
    """Return the cluster number in a partition path, or None if the path may contain rows from any cluster."""
    _, separator, number = path.rpartition(f"/{_CLUSTER_COLUMN}=")
    return int(number) if separator else None

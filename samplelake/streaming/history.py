"""Look up a micro-batch's keys in a large table without a full table scan per batch.

When a stream starts, the columns it needs are copied once into a Parquet snapshot, hash-partitioned by key.
Each batch reads only the partitions for its keys, plus any folders appended to the table since. Those are later
cached too, and snapshots of similar size are compacted, so their number grows logarithmically with the stream's age.
"""

from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat, greatest, lit, pmod, xxhash64

from samplelake.operators.skew import is_broadcastable
from samplelake.sources.archive import Archive
from samplelake.sources.folders import Folder
from samplelake.sources.scratch import ObservedMetrics, scratch_location
from samplelake.sources.tables import scan_table

# Target rows per partition, which is roughly what a single-key lookup reads.
PARTITION_ROWS = 250_000

# Maximum number of uncached folders to read directly before caching them in a partitioned snapshot.
_MAX_LOOSE_FOLDERS = 32


class _CachedSnapshot(NamedTuple):
    name: str
    n_rows: int
    n_parts: int
    filled_parts: set[int]
    highest_id: int | None


class AppendOnlyTableCache:
    """Lookup cache for selected ``columns`` of a table that is append-only with respect to those columns.

    Columns may be ``derived``, and ``file`` is the path of a row's Parquet file. Lookups may return duplicate
    rows. If a job overwrites the whole table, the cache is rebuilt.
    """

    def __init__(
        self, archive: Archive, table: str, key: str, *columns: str, **derived: Column
    ):
        self._archive = archive
        self._table = table
        self._key = key
        self._columns = [key, *columns]
        self._derived = derived
        self._folder = Folder.at(
            archive.spark, scratch_location(archive.spark, "history")
        )
        self._copies: list[_CachedSnapshot] = []
        self._copied: set[str] = set()

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match the keys. The result is valid until the table next changes."""
        uncached_df = self._loose_rows()
        partition_dfs = []
        if self._copies:
            parts_per_snapshot = keys_df.select(
                *(
                    collect_set(self._part(snapshot.n_parts))
                    for snapshot in self._copies
                )
            ).first()
            for snapshot, parts in zip(self._copies, parts_per_snapshot):
                location = self._folder.uri_of(snapshot.name)
                if paths := [
                    f"{location}/part={part}"
                    for part in snapshot.filled_parts.intersection(parts)
                ]:
                    partition_dfs.append(
                        uncached_df.sparkSession.read.schema(
                            uncached_df.schema
                        ).parquet(*paths)
                    )
        return reduce(DataFrame.union, partition_dfs, uncached_df)

    def highest_id(self) -> DataFrame:
        """Return a single row with the maximum ``id``, which is null for an empty table."""
        uncached_df = self._loose_rows()
        max_cached_id = max(
            (snapshot.highest_id for snapshot in self._copies), default=None
        )
        return uncached_df.agg(greatest(F.max("id"), lit(max_cached_id)).alias("id"))

    def _loose_rows(self) -> DataFrame:
        """Cache new folders if they are too large or too many, then return any rows that remain uncached."""
        current_locations = set(self._archive.locations(self._table))
        if self._copied.isdisjoint(current_locations):
            self._keep_only([])
            self._copied = set()
        uncached_locations = current_locations - self._copied
        uncached_df = self._scan(uncached_locations)
        if not uncached_locations or (
            is_broadcastable(uncached_df)
            and len(uncached_locations) <= _MAX_LOOSE_FOLDERS
        ):
            return uncached_df
        if n_rows := uncached_df.count():
            self._copy(uncached_df, n_rows)
        self._copied = current_locations
        return self._scan(set())

    def _copy(self, rows: DataFrame, n_rows: int) -> None:
        """Write rows to a partitioned snapshot, merging in recent ones so each stays over twice the size of the next."""
        retained = list(self._copies)
        reader = rows.sparkSession.read.schema(rows.schema)
        while retained and retained[-1].n_rows <= 2 * n_rows:
            snapshot = retained.pop()
            rows = rows.union(
                reader.parquet(
                    self._folder.uri_of(snapshot.name), recursiveFileLookup=True
                )
            )
            n_rows += snapshot.n_rows
        name = self._folder.new_name("copy-")
        n_parts = ceil(n_rows / PARTITION_ROWS)
        partitioned_df = rows.withColumn("part", self._part(n_parts)).hint(
            "rebalance", "part"
        )
        metrics = ObservedMetrics(
            partitioned_df,
            parts="collect_set(part)",
            highest="max(id)" if "id" in rows.columns else "max(0)",
        )
        metrics.rows.write.partitionBy("part").parquet(self._folder.uri_of(name))
        self._keep_only(
            [
                *retained,
                _CachedSnapshot(
                    name,
                    n_rows,
                    n_parts,
                    set(metrics.values["parts"]),
                    metrics.values["highest"],
                ),
            ]
        )

    def _keep_only(self, snapshots: list[_CachedSnapshot]) -> None:
        previous_snapshots, self._copies = self._copies, snapshots
        for snapshot in previous_snapshots:
            if snapshot not in snapshots:
                self._folder.discard(snapshot.name)

    def _scan(self, locations: set[str]) -> DataFrame:
        df = scan_table(self._archive.spark, self._table, *sorted(locations))
        file_path = concat("_metadata.file_path") if locations else lit("")
        return df.withColumns({"file": file_path, **self._derived}).select(
            *self._columns
        )

    def _part(self, n_parts: int) -> Column:
        return pmod(xxhash64(self._key), lit(n_parts))

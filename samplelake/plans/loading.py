"""Jobs that initialize an archive and bulk import or export its tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from samplelake.plans.result import JobResult, commit_job, log, log_counts
from samplelake.sources.archive import Archive, Replace
from samplelake.sources.database import DATABASE_TABLES, scan_database_table
from samplelake.sources.dump import read_dump, write_dump
from samplelake.sources.scratch import ObservedMetrics, materialize
from samplelake.sources.store import (
    digest_objects,
    list_objects,
    filter_storable_blobs,
    write_blobs,
)
from samplelake.sources.tables import CORE_TABLES

# Row count and an order-independent checksum.
_FINGERPRINT_AGGREGATES = {
    "n_rows": "count(*)",
    "checksum": "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(38)))",
}


class UnstableDatabaseError(RuntimeError):
    """Raised when the source database changed during every import attempt. Nothing is committed."""


def create_archive(archive: Archive) -> JobResult:
    """Create an empty table for each core table missing from the archive."""
    missing_tables = {name: [] for name in CORE_TABLES if not archive.has(name)}
    counts = {"tables_created": len(missing_tables)}
    commit_job(archive, "create_archive", missing_tables, counts)
    return JobResult(archive.read("samples"), counts)


def dump_table(archive: Archive, dump_folder: str, table: str = "samples") -> JobResult:
    """Export a table to a new folder as a tab-separated text dump."""
    metrics = ObservedMetrics(archive.read(table), records="count(*)")
    write_dump(metrics.rows, dump_folder)
    log_counts("dump_table", metrics.values)
    return JobResult(archive.read(table), metrics.values)


def load_dump(archive: Archive, dump_folder: str, table: str = "samples") -> JobResult:
    """Overwrite a table from a text dump, quarantining records that do not match its schema."""
    parsed_df = read_dump(archive.spark, dump_folder, table)
    metrics = ObservedMetrics(
        parsed_df.withColumn("record", expr("if(size(faults) > 0, record, NULL)")),
        loaded="count_if(record IS NULL)",
        quarantined="count(record)",
    )
    records_df = materialize(metrics.rows)
    invalid_df = records_df.filter("record IS NOT NULL")
    if "id" not in invalid_df.columns:
        invalid_df = invalid_df.withColumn("id", lit(None))
    written = archive.write(
        Replace(table, records_df.filter("record IS NULL")),
        Replace("quarantined_records", invalid_df),
    )
    commit_job(archive, "load_dump", written, metrics.values)

    quarantined_df = archive.read("quarantined_records").selectExpr(
        "id", "'quarantined' AS status"
    )
    loaded_df = archive.read(table).selectExpr("*", "'loaded' AS status")
    return JobResult(
        quarantined_df.unionByName(loaded_df, allowMissingColumns=True), metrics.values
    )


def import_database(
    archive: Archive,
    jdbc_options: Mapping[str, str],
    connections: int = 8,
    attempts: int = 3,
) -> JobResult:
    """Import the catalog, queue, user and log tables over JDBC as one consistent snapshot.

    Parallel connections cannot share a transaction, so all tables are re-read once the copy completes. If every
    fingerprint matches, the copy reflects the state of the database between the two reads. A database under
    continuous writes fails this check; import from a paused replica instead.
    """
    source_dfs = {
        name: scan_database_table(archive.spark, name, jdbc_options, connections)
        for name in DATABASE_TABLES
    }
    for attempt in range(1, attempts + 1):
        table_metrics = {
            name: ObservedMetrics(df, **_FINGERPRINT_AGGREGATES)
            for name, df in source_dfs.items()
        }
        written = {}
        for name, metrics in table_metrics.items():
            written |= archive.write(Replace(name, metrics.rows))
        if changed_tables := [
            name
            for name, df in source_dfs.items()
            if _fingerprint(df) != table_metrics[name].values
        ]:
            log.warning(
                "import_database: %s changed during attempt %d",
                ", ".join(changed_tables),
                attempt,
            )
            continue
        counts = {
            name: metrics.values["n_rows"] for name, metrics in table_metrics.items()
        }
        commit_job(archive, "import_database", written, counts)
        counts_df = archive.spark.createDataFrame(
            list(counts.items()), "table_name STRING, n_rows BIGINT"
        )
        return JobResult(counts_df, counts)
    raise UnstableDatabaseError(
        f"The database changed during each of {attempts} attempts"
    )


def _fingerprint(df: DataFrame) -> dict[str, object]:
    return (
        df.selectExpr(
            *(
                f"{aggregate} AS {name}"
                for name, aggregate in _FINGERPRINT_AGGREGATES.items()
            )
        )
        .first()
        .asDict()
    )


def store_blobs(archive: Archive) -> JobResult:
    """Write the ``blobs`` table as one object per hash. The result lists every stored object with its digest."""
    counts = {
        "files_stored": write_blobs(
            filter_storable_blobs(archive.read("blobs")), archive.store
        )
    }
    log_counts("store_blobs", counts)
    digests_df = digest_objects(
        list_objects(archive.spark, archive.store), archive.store
    )
    return JobResult(digests_df.withColumnRenamed("digest", "content_sha256"), counts)


def list_store(archive: Archive) -> JobResult:
    """Overwrite the ``objects`` table with the current object store listing."""
    if not archive.store.is_folder():
        raise FileNotFoundError(f"The file store {archive.store.uri} does not exist")
    metrics = ObservedMetrics(
        list_objects(archive.spark, archive.store), objects_seen="count(*)"
    )
    written = archive.write(Replace("objects", metrics.rows))
    commit_job(archive, "list_store", written, metrics.values)
    return JobResult(archive.read("objects"), metrics.values)

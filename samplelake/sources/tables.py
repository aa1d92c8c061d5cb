"""Schema definitions for every table in an archive. ``BIGINT`` timestamps are epoch seconds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from samplelake.settings import DAY


@dataclass(frozen=True)
class Table:
    """A table's schema and upsert configuration.

    Attributes:
        ddl: Column names and types.
        required: Non-nullable columns.
        key: Key columns used to match rows in an upsert.
        cluster_by: An integer expression over the key. Rows with equal values are stored together, and an
            upsert rewrites only the affected clusters. If unset, an upsert rewrites the whole table.
    """

    ddl: str
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    cluster_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in column order."""
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)


_ID_BUCKET_SQL = "shiftright(id, 17)"

# Tables shared by the site and its workers.
CORE_TABLES = {
    "samples": Table(
        "id BIGINT, md5 STRING, sha1 STRING, sha256 STRING, added BIGINT, counter INT, pending INT, "
        "ftype STRING, ssdeep STRING, size BIGINT",
        required=("id", "md5", "sha1", "sha256", "added", "counter", "pending"),
        key=("id",),
        cluster_by=_ID_BUCKET_SQL,
    ),
    "sample_sources": Table(
        "id BIGINT, source STRING, added BIGINT", required=("id", "source", "added")
    ),
    "blobs": Table("sha256 STRING, content BINARY", required=("sha256",)),
    "objects": Table("key STRING, size BIGINT", required=("key", "size")),
    "submissions": Table(
        "seq BIGINT, content BINARY, source_url STRING, submitted_at BIGINT",
        required=("seq", "submitted_at"),
    ),
    "url_tasks": Table(
        "id BIGINT, url STRING, created_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, "
        "finished_at TIMESTAMP_NTZ, fetchall INT",
        required=("id", "url"),
        key=("id",),
        cluster_by=_ID_BUCKET_SQL,
    ),
    "responses": Table(
        "task_id BIGINT, status INT, content BINARY, error STRING",
        required=("task_id",),
    ),
    "users": Table(
        "id BIGINT, last_login BIGINT, last_login_ip_address STRING", required=("id",)
    ),
    "api_calls": Table("ts BIGINT, endpoint STRING, user_id BIGINT"),
    "api_calls_daily": Table(
        "day DATE, endpoint STRING, user_id BIGINT, call_count BIGINT",
        required=("day", "call_count"),
        key=("day", "endpoint", "user_id"),
        cluster_by="unix_date(day) div 7",
    ),
    "stats_cache": Table(
        "name STRING, value STRING, updated_at BIGINT",
        required=("name",),
        key=("name",),
    ),
    "export_files": Table(
        "path STRING, modified_at BIGINT",
        required=("path", "modified_at"),
        key=("path",),
    ),
}

# Optional external datasets that an archive may store alongside its own files.
DONATED_TABLES = {
    "signatures": Table(
        "id BIGINT, description STRING, tests ARRAY<STRUCT<position:BIGINT,magic:BINARY,slack:BIGINT>>",
        required=("id", "description"),
    ),
    "specimens": CORE_TABLES["blobs"],
}

_CALL_WINDOWS = Table(
    "user_id BIGINT, window_start BIGINT, n_calls BIGINT, first_ts BIGINT, last_ts BIGINT",
    key=("user_id", "window_start"),
    cluster_by=f"window_start div {DAY}",
)

# Tables written only by jobs. They are empty until first written.
DERIVED_TABLES = {
    "submission_log": Table(
        "seq BIGINT, novelty STRING, sha256 STRING, sample_id BIGINT, source_added BOOLEAN"
    ),
    "download_log": Table(
        "task_id BIGINT, url STRING, outcome STRING, novelty STRING, sha256 STRING, sample_id BIGINT, "
        "source_added BOOLEAN, run STRING"
    ),
    "enrichments": Table(
        "id BIGINT, outcome STRING, pending INT, ftype STRING, ssdeep STRING, size BIGINT",
        key=("id",),
        cluster_by=_ID_BUCKET_SQL,
    ),
    "catalog_figures": Table(
        "yr INT, ftype STRING, n_samples BIGINT, n_pending BIGINT, n_bytes BIGINT, earliest_upload BIGINT, "
        "latest_upload BIGINT",
        key=("yr", "ftype"),
    ),
    "window_calls": _CALL_WINDOWS,
    "burst_alerts": _CALL_WINDOWS,
    "new_host_sightings": Table(
        "seq BIGINT, host STRING, source_url STRING, submitted_at BIGINT, sha256 STRING"
    ),
    "new_hosts": Table(
        "host STRING, first_seen BIGINT, first_url STRING, n_submissions BIGINT, n_files BIGINT, first_seq BIGINT",
        key=("host",),
        cluster_by="pmod(xxhash64(host), 32)",
    ),
    "undated_api_calls": CORE_TABLES["api_calls"],
    "sound_samples": CORE_TABLES["samples"],
    "quarantined_samples": Table(f"{CORE_TABLES['samples'].ddl}, rules ARRAY<STRING>"),
    "quarantined_records": Table("id BIGINT, record STRING, faults ARRAY<STRING>"),
    "merged_sample_ids": Table("removed_id BIGINT, surviving_id BIGINT"),
    "maintenance_report": Table("metric STRING, n BIGINT"),
    "daily_user_sketches": Table(
        "day DATE, endpoint STRING, calls BIGINT, sketch BINARY",
        key=("day", "endpoint"),
    ),
    "known_hash_filter": Table("shard BIGINT, n_shards BIGINT, words ARRAY<BIGINT>"),
    "user_cluster_means": Table("cluster INT, endpoint STRING, share DOUBLE"),
    "file_type_model": Table(
        "trait STRING, predicted STRING, precedence INT, confidence DOUBLE"
    ),
    "file_strings": Table(
        "text_hash BIGINT, text STRING, sha256 STRING, n_times BIGINT"
    ),
}

TABLES = CORE_TABLES | DONATED_TABLES | DERIVED_TABLES


def scan_table(spark: SparkSession, table_name: str, *locations: str) -> DataFrame:
    """Read Parquet locations with a table's declared schema. Return an empty DataFrame if none are given."""
    table = TABLES[table_name]
    if locations:
        df = spark.read.schema(table.ddl).parquet(*locations)
        # Spark puts partition columns last, so restore the declared column order.
        return df if df.columns == table.columns else df.select(*table.columns)
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in table.types.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select only a table's declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype})"
            for column, dtype in TABLES[table_name].types.items()
        )
    )

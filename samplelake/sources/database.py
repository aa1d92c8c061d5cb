"""Range-partitioned JDBC reads from the site's relational database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from samplelake.sources.tables import conform_to_schema

# Maps each table to its name in the database and the numeric or date partition column used for parallel reads.
DATABASE_TABLES = {
    "samples": ("tbl_samples", "id"),
    "sample_sources": ("tbl_sample_sources", "added"),
    "url_tasks": ("tbl_url_download_tasks", "id"),
    "users": ("tbl_users", "id"),
    "api_calls": ("tbl_api_calls", "ts"),
    "api_calls_daily": ("tbl_api_calls_daily", "day"),
    "stats_cache": ("tbl_stats_cache", "updated_at"),
}


def scan_database_table(
    spark: SparkSession, name: str, jdbc_options: Mapping[str, str], n_partitions: int
) -> DataFrame:
    """Read a database table with its declared schema. ``jdbc_options`` contains the ``url`` and any credentials."""
    db_table, partition_col = DATABASE_TABLES[name]

    def load(**options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(preferTimestampNTZ=True, **jdbc_options, **options)
            .load()
        )

    low, high = load(
        query=f"SELECT MIN({partition_col}) AS lo, MAX({partition_col}) AS hi FROM {db_table}"
    ).first()
    range_opts = {
        "partitionColumn": partition_col,
        "lowerBound": low,
        "upperBound": high,
        "numPartitions": n_partitions,
    }
    return conform_to_schema(
        load(dbtable=db_table, fetchsize=10_000, **({} if low is None else range_opts)),
        name,
    )

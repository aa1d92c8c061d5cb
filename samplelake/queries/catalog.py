"""Catalog statistics and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.functions.times import with_calendar_columns
from samplelake.operators import quality, statistics
from samplelake.plans import maintenance, repair
from samplelake.queries.common import (
    AS_OF,
    sql_day,
    sql_lower,
    table,
    tables,
    trial_archive,
)


def scan_table(
    spark: SparkSession, folder: str, table_name: str = "samples"
) -> DataFrame:
    """Read a table as of the latest commit, using its declared schema."""
    return table(spark, folder, table_name)


SCAN_TABLE_SQL = "SELECT * FROM samples"


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's ``added`` timestamp as a UTC date, a year and formatted strings."""
    return with_calendar_columns(
        table(spark, folder, "samples").select("id", "added"), "added"
    )


CALENDAR_COLUMNS_SQL = f"""
SELECT id, added, {sql_day("added")} AS day, year(day)::INTEGER AS yr, day::VARCHAR AS day_text,
       strftime(make_timestamp(added * 1000000), '%Y-%m-%d %H:%M:%S') AS time_text
FROM samples
"""


def catalog_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample count, earliest and latest upload times, and total size in bytes."""
    return statistics.catalog_totals(
        statistics.catalog_figures(table(spark, folder, "samples"))
    )


CATALOG_TOTALS_SQL = """
SELECT count(*) AS total_samples, coalesce(min(added), 0) AS earliest_upload,
       coalesce(max(added), 0) AS latest_upload, coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM samples
"""


def uploads_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count samples per UTC year."""
    return statistics.uploads_by_year(
        statistics.catalog_figures(table(spark, folder, "samples"))
    )


UPLOADS_BY_YEAR_SQL = f"SELECT year({sql_day('added')})::INTEGER AS yr, count(*) AS cnt FROM samples GROUP BY yr"


def file_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count samples for the most common file types, grouping generic and remaining types under ``Other``."""
    return statistics.file_type_breakdown(
        statistics.catalog_figures(table(spark, folder, "samples"))
    )


FILE_TYPE_BREAKDOWN_SQL = """
WITH named AS (
    SELECT row_number() OVER (ORDER BY cnt DESC, ftype NULLS LAST)::INTEGER AS position, ftype, cnt
    FROM (SELECT ftype, count(*) AS cnt FROM samples GROUP BY ftype ORDER BY cnt DESC, ftype NULLS LAST LIMIT 8)
    WHERE ftype IS NULL OR ftype NOT IN ('', '-', 'data', 'Other')
)
SELECT * FROM named
UNION ALL
SELECT (count(*) + 1)::INTEGER, 'Other', ((SELECT count(*) FROM samples) - coalesce(sum(cnt), 0))::BIGINT
FROM named
"""


def api_calls_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time API call count."""
    return statistics.api_calls_all_time(
        *tables(spark, folder, "api_calls", "api_calls_daily")
    )


API_CALLS_ALL_TIME_SQL = """
SELECT ((SELECT count(*) FROM api_calls) + coalesce(sum(call_count), 0))::BIGINT AS api_calls_all_time
FROM api_calls_daily
"""


def refresh_stats_cache(
    spark: SparkSession, folder: str, now: int = AS_OF
) -> DataFrame:
    """Recompute the seven catalog statistics and return the updated cache."""
    return maintenance.refresh_stats_cache(trial_archive(spark, folder), now).rows


# Only valid for ASCII file type names, since DuckDB's to_json does not escape non-ASCII characters.
REFRESH_STATS_CACHE_SQL = f"""
WITH stats AS (
    SELECT name, value::VARCHAR AS value FROM (UNPIVOT ({CATALOG_TOTALS_SQL}) ON COLUMNS(*))
    UNION ALL SELECT 'api_calls_all_time', api_calls_all_time::VARCHAR FROM ({API_CALLS_ALL_TIME_SQL})
    UNION ALL SELECT 'uploads_by_year', concat('{{', string_agg('"' || yr || '": ' || cnt, ', ' ORDER BY yr), '}}')
              FROM ({UPLOADS_BY_YEAR_SQL})
    UNION ALL SELECT 'file_type_breakdown',
                     '{{' || string_agg(to_json(coalesce(ftype, 'null')) || ': ' || cnt, ', ' ORDER BY position) || '}}'
              FROM ({FILE_TYPE_BREAKDOWN_SQL})
)
SELECT name, value, {AS_OF}::BIGINT AS updated_at FROM stats
UNION ALL FROM stats_cache WHERE name NOT IN (SELECT name FROM stats)
"""


def catalog_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and cumulative sample counts and bytes per file type."""
    return statistics.catalog_growth(table(spark, folder, "samples"))


CATALOG_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', {sql_day("added")})::DATE AS month,
           CASE WHEN ftype NOT IN ('', '-', 'data') THEN ftype END AS ftype, count(*) AS n_samples,
           count(*) - count(size) AS n_unsized, coalesce(sum(size), 0)::BIGINT AS n_bytes
    FROM samples GROUP BY 1, 2
)
SELECT *, sum(n_samples) OVER so_far::BIGINT AS total_samples, sum(n_bytes) OVER so_far::BIGINT AS total_bytes,
       n_samples / sum(n_samples) OVER (PARTITION BY month) AS share
FROM monthly WINDOW so_far AS (PARTITION BY ftype ORDER BY month)
"""


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate file size quantiles per file type, for capacity planning."""
    return statistics.size_quantiles(table(spark, folder, "samples"))


def validate_catalog(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Quarantine invalid catalog rows and return one row per rule violation."""
    return repair.validate_catalog(trial_archive(spark, folder), now).rows


VALIDATE_CATALOG_SQL = f"""
WITH checks AS (
    SELECT id,
           NOT regexp_full_match(md5, '[0-9a-f]{{32}}') AS bad_md5,
           NOT regexp_full_match(sha1, '[0-9a-f]{{40}}') AS bad_sha1,
           NOT regexp_full_match(sha256, '[0-9a-f]{{64}}') AS bad_sha256,
           id > min(id) OVER (PARTITION BY {sql_lower("sha256")}) AS duplicate_sha256,
           added > {AS_OF} AS future_added, pending NOT IN (0, 1) AS bad_pending, size < 0 AS negative_size,
           NOT regexp_full_match(ssdeep, '|[0-9]{{1,10}}(:[A-Za-z0-9+/]{{0,64}}){{2}}') AS bad_ssdeep
    FROM samples
)
SELECT id, name AS rule FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE id)) WHERE value
"""


def merge_duplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Merge catalog rows for the same file and return the deduplicated catalog with source counts."""
    return repair.merge_duplicate_samples(trial_archive(spark, folder)).rows


MERGE_DUPLICATE_SAMPLES_SQL = f"""
WITH lowered AS (SELECT * REPLACE ({sql_lower("sha256")} AS sha256) FROM samples)
SELECT min(id) AS id, sha256, count(*) AS n_rows, min(added) AS added, min(pending) AS pending,
       any_value(ftype ORDER BY pending, id) AS ftype, any_value(ssdeep ORDER BY pending, id) AS ssdeep,
       any_value(size ORDER BY pending, id) AS size,
       (SELECT count(DISTINCT source) FROM sample_sources JOIN lowered m USING (id)
        WHERE m.sha256 = l.sha256) AS n_sources
FROM lowered l GROUP BY sha256
"""


def weak_hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return MD5 and SHA-1 digests shared by more than one distinct file."""
    return quality.weak_hash_collisions(table(spark, folder, "samples"))


WEAK_HASH_COLLISIONS_SQL = f"""
WITH digests AS (
    SELECT id, sha256, 'md5' AS kind, lower(md5) AS digest
    FROM samples WHERE regexp_full_match(md5, '[0-9a-fA-F]{{32}}')
    UNION ALL
    SELECT id, sha256, 'sha1', lower(sha1) FROM samples WHERE regexp_full_match(sha1, '[0-9a-fA-F]{{40}}')
)
SELECT kind, digest, count(DISTINCT {sql_lower("sha256")}) AS n_files, count(*) AS n_rows,
       min(id) AS first_id, max(id) AS last_id
FROM digests GROUP BY kind, digest HAVING n_files > 1
"""

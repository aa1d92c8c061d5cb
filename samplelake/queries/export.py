"""Queries for the published hash lists."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.operators import export
from samplelake.plans import export as jobs
from samplelake.queries.common import (
    AS_OF,
    create_temp_folder,
    sql_day,
    table,
    tables,
    trial_archive,
)
from samplelake.settings import SITE_NAME
from samplelake.sources.archive import Archive

# The year 2024 in UTC.
DEFAULT_RANGE = (1_704_067_200, 1_735_689_600)

SQL_DAILY_LISTS = f"""
WITH dated AS (
    FROM (SELECT *, {sql_day("added - (added - min(added) OVER ()) % 86400")} AS day FROM samples)
    WHERE day < DATE '2025-08-23'
), lines AS (
    SELECT day, added, id, unnest(['.all.txt', '.txt', '.sha1.txt', '.sha256.txt']) AS ending,
           unnest([md5 || chr(9) || sha1 || chr(9) || sha256, md5, sha1, sha256]) AS line
    FROM dated
), texts AS (
    SELECT day, ending, count(*) AS n_samples, string_agg(line || chr(10), '' ORDER BY added, id) AS text
    FROM lines GROUP BY day, ending
), lists AS (
    SELECT day || '/{SITE_NAME}_fileList.' || day || ending AS path, day, ending, n_samples,
           strlen(text) AS n_bytes, sha256(text) AS digest
    FROM texts
)"""


def _with_export_day(samples: DataFrame, now: int) -> DataFrame:
    return export.assign_export_day(samples, export.get_first_added_time(samples), now)


def samples_added_between(
    spark: SparkSession,
    folder: str,
    since: int = DEFAULT_RANGE[0],
    until: int = DEFAULT_RANGE[1],
) -> DataFrame:
    """Return the hashes of samples added between ``since`` (inclusive) and ``until`` (exclusive)."""
    return export.filter_added_between(
        table(spark, folder, "samples"), since, until
    ).select("md5", "sha1", "sha256")


SAMPLES_ADDED_BETWEEN_SQL = """
SELECT md5, sha1, sha256 FROM samples WHERE added >= 1704067200 AND added < 1735689600
"""


def assign_export_day(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Assign an export day to each sample that is due for export."""
    return _with_export_day(table(spark, folder, "samples"), now).select(
        "id", "added", "day"
    )


ASSIGN_EXPORT_DAY_SQL = f"{SQL_DAILY_LISTS} SELECT id, added, day FROM dated"


def hash_list_lines(spark: SparkSession, folder: str, now: int = AS_OF) -> DataFrame:
    """Return one row per line of each daily hash list."""
    return export.hash_list_lines(
        _with_export_day(table(spark, folder, "samples"), now)
    )


HASH_LIST_LINES_SQL = f"{SQL_DAILY_LISTS} SELECT * FROM lines"


def export_daily_hash_lists(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Export the full catalog to an empty folder and return metadata for each list and ``current`` copy."""
    return jobs.export_daily_lists(
        Archive(spark, folder), create_temp_folder(spark).uri, now, site
    ).rows


EXPORT_DAILY_HASH_LISTS_SQL = f"""{SQL_DAILY_LISTS}
SELECT path, day, n_samples, n_bytes, digest FROM lists
UNION ALL
SELECT '{SITE_NAME}.current' || ending, day, n_samples, n_bytes, digest
FROM lists WHERE day = (SELECT max(day) FROM lists)
"""


def write_manifests(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Write each day's hash lists and manifest to an empty folder, then read back the manifest entries."""
    output_folder = create_temp_folder(spark)
    jobs.write_daily_lists(
        _with_export_day(table(spark, folder, "samples"), now), output_folder, site
    )
    return jobs.read_manifests(spark, output_folder)


WRITE_MANIFESTS_SQL = f"{SQL_DAILY_LISTS} SELECT path, digest AS expected FROM lists"


def resume_daily_export(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Export the days missing or incomplete in ``export_files`` and return metadata for each list written."""
    return jobs.resume_daily_export(
        trial_archive(spark, folder), create_temp_folder(spark).uri, now, site
    ).rows


RESUME_DAILY_EXPORT_SQL = f"""{SQL_DAILY_LISTS}
SELECT path, day, n_samples, digest, modified_at IS NOT NULL AS replaced
FROM lists LEFT JOIN export_files USING (path)
QUALIFY count(modified_at) OVER (PARTITION BY day) < 4
"""


def unexported_days(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Return the days that the next export will write, with their sample counts."""
    samples, export_files = tables(spark, folder, "samples", "export_files")
    calendar = export.export_calendar(
        _with_export_day(samples, now), export.exported_days(export_files, site)
    )
    return calendar.filter("is_due").select("day", "n_samples")


UNEXPORTED_DAYS_SQL = f"SELECT DISTINCT day, n_samples FROM ({RESUME_DAILY_EXPORT_SQL})"


def latest_export_day(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Return the latest day before today with all its hash lists, which the ``current`` copies should match."""
    return export.latest_export_day(
        export.exported_days(table(spark, folder, "export_files"), site), now
    )


LATEST_EXPORT_DAY_SQL = f"""
SELECT max(day) AS day FROM (
    SELECT TRY_CAST(path[1:10] AS DATE) AS day FROM export_files
    WHERE replace(path, day || '/{SITE_NAME}_fileList.' || day, '')
          IN ('.all.txt', '.txt', '.sha1.txt', '.sha256.txt')
    GROUP BY day HAVING count(*) = 4 AND day < DATE '2025-08-23'
)
"""


def audit_export_folder(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Classify each export day as absent, incomplete, missing its manifest, stale or complete."""
    samples, export_files = tables(spark, folder, "samples", "export_files")
    return export.audit_export(
        _with_export_day(samples, now), export.exported_days(export_files, site)
    )


AUDIT_EXPORT_FOLDER_SQL = f"""{SQL_DAILY_LISTS}, present AS (
    SELECT day, count(modified_at) AS n_lists, min(modified_at) AS written_at
    FROM lists LEFT JOIN export_files USING (path) GROUP BY day
), days AS (
    SELECT day, n_lists, count(*) AS n_samples, count(*) FILTER (n_lists = 0 OR added > written_at) AS n_missed
    FROM dated JOIN present USING (day) GROUP BY day, n_lists
)
SELECT day,
       CASE WHEN n_lists = 0 THEN 'absent' WHEN n_lists < 4 THEN 'incomplete'
            WHEN day || '/hashes.txt' NOT IN (SELECT path FROM export_files) THEN 'no_manifest'
            WHEN n_missed > 0 THEN 'stale' ELSE 'complete' END AS status,
       n_samples, n_lists, n_missed
FROM days
"""


def export_full_hash_index(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all known sha256 values as sorted shards with a manifest and return metadata for each shard."""
    return jobs.export_hash_index(
        Archive(spark, folder), create_temp_folder(spark).uri
    ).rows


EXPORT_FULL_HASH_INDEX_SQL = """
SELECT 'index/' || hash[1:2] || '.txt' AS path, count(*) AS n_hashes, min(hash) AS first_hash,
       max(hash) AS last_hash, sha256(string_agg(hash || chr(10), '' ORDER BY hash)) AS digest
FROM (SELECT DISTINCT lower(sha256) AS hash FROM samples WHERE regexp_full_match(sha256, '[0-9a-fA-F]{64}'))
GROUP BY path
"""

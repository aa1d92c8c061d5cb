"""Queries for submitted files."""

from pyspark.sql import DataFrame, SparkSession

from samplelake.functions.digests import with_digests
from samplelake.operators import intake, sketches
from samplelake.plans import intake as jobs
from samplelake.plans import summaries
from samplelake.queries.common import (
    SQL_FILE_TYPE,
    sql_day,
    table,
    tables,
    trial_archive,
)

_RECEIPTS_CTE = f"""
WITH arrivals AS (
    SELECT seq, source_url, submitted_at, {SQL_FILE_TYPE} AS ftype,
           md5(content) AS md5, sha1(content) AS sha1, sha256(content) AS sha256
    FROM (SELECT DISTINCT * REPLACE (nullif(content, ''::BLOB) AS content) FROM submissions)
), contents AS (
    SELECT sha256, min(seq) AS first_seq, (SELECT min(id) FROM samples s WHERE s.sha256 = a.sha256) AS known_id
    FROM arrivals a WHERE sha256 IS NOT NULL GROUP BY sha256
), numbered AS (
    SELECT *, coalesce(known_id, (SELECT coalesce(max(id), 0) FROM samples)
                                 + row_number() OVER (PARTITION BY known_id IS NULL ORDER BY first_seq)) AS sample_id
    FROM contents
), receipts AS (
    SELECT a.*, sample_id,
           CASE WHEN a.sha256 IS NULL THEN 'empty' WHEN known_id IS NOT NULL THEN 'known'
                WHEN seq = first_seq THEN 'new' ELSE 'repeat' END AS outcome,
           sample_id IS NOT NULL AND coalesce(source_url, '') <> ''
               AND seq = min(seq) OVER (PARTITION BY sample_id, source_url)
               AND NOT EXISTS (FROM sample_sources s WHERE s.id = sample_id AND s.source = source_url)
               AS source_added
    FROM arrivals a LEFT JOIN numbered n ON a.sha256 = n.sha256
)"""


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    submissions, samples, sources = tables(
        spark, folder, "submissions", "samples", "sample_sources"
    )
    return intake.resolve_arrivals(
        intake.build_submission_arrivals(submissions), samples, sources
    )


def ingest_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest submitted files and return the outcome of each: empty, known, new or repeat."""
    return jobs.ingest_submissions(trial_archive(spark, folder)).rows


INGEST_SUBMISSIONS_SQL = f"{_RECEIPTS_CTE} SELECT seq, outcome, sample_id, md5, sha1, sha256, source_added FROM receipts"


def new_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog rows that ingesting the submissions would insert, including their assigned IDs."""
    return intake.new_samples(_receipts(spark, folder))


NEW_SAMPLES_SQL = f"""{_RECEIPTS_CTE}
SELECT sample_id AS id, md5, sha1, sha256, submitted_at AS added, 0 AS counter, 1 AS pending, ftype,
       NULL::VARCHAR AS ssdeep, NULL::BIGINT AS size
FROM receipts WHERE outcome = 'new'
"""


def new_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows that ingesting the submissions would insert for both new and known samples."""
    return intake.new_sources(_receipts(spark, folder))


NEW_SOURCES_SQL = f"""{_RECEIPTS_CTE}
SELECT sample_id AS id, source_url AS source, submitted_at AS added FROM receipts WHERE source_added
"""


def drop_empty_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-empty submissions without the ``content`` column."""
    return intake.drop_empty_payloads(table(spark, folder, "submissions")).drop(
        "content"
    )


DROP_EMPTY_PAYLOADS_SQL = "SELECT seq, source_url, submitted_at FROM submissions WHERE octet_length(content) > 0"


def content_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the md5, sha1, sha256 and size of each submission received."""
    return with_digests(table(spark, folder, "submissions")).select(
        "seq", "md5", "sha1", "sha256", "size"
    )


CONTENT_DIGESTS_SQL = """
SELECT seq, md5(content) AS md5, sha1(content) AS sha1, sha256(content) AS sha256, octet_length(content) AS size
FROM submissions
"""


def lookup_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the catalog ID of each submitted file by md5 and by sha256."""
    return intake.identify_submissions(*tables(spark, folder, "submissions", "samples"))


LOOKUP_SAMPLE_IDS_SQL = """
SELECT *, (SELECT min(id) FROM samples s WHERE s.md5 = p.md5) AS id_by_md5,
          (SELECT min(id) FROM samples s WHERE s.sha256 = p.sha256) AS id_by_sha256
FROM (SELECT DISTINCT seq, md5(content) AS md5, sha256(content) AS sha256 FROM submissions) p
"""


def intake_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily volume of new content submitted and the storage saved by deduplication."""
    return intake.intake_savings(*tables(spark, folder, "submissions", "samples"))


INTAKE_SAVINGS_SQL = f"""
WITH judged AS (
    SELECT {sql_day("submitted_at")} AS day, octet_length(content) AS size,
           CASE WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
                WHEN seq = min(seq) OVER (PARTITION BY content)
                     AND sha256(content) NOT IN (SELECT sha256 FROM samples) THEN 'new'
                ELSE 'duplicate' END AS kind
    FROM (SELECT DISTINCT * FROM submissions)
)
SELECT day, count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'new') AS n_new,
       count(*) FILTER (kind = 'duplicate') AS n_duplicate,
       sum(if(kind = 'new', size, 0))::BIGINT AS bytes_stored,
       sum(if(kind = 'duplicate', size, 0))::BIGINT AS bytes_saved
FROM judged GROUP BY day
"""


def known_hash_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a Bloom filter of known hashes and check submitted files using only the filter."""
    archive = trial_archive(spark, folder)
    summaries.publish_hash_filter(archive)
    content_counts = intake.count_contents(archive.read("submissions"))
    return sketches.probe_hash_filter(content_counts, archive.read("known_hash_filter"))

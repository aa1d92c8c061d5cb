"""Queries for the download queue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplelake.functions.times import date_to_epoch
from samplelake.operators import downloads, queue_history
from samplelake.plans import intake, repair
from samplelake.queries.common import (
    AS_OF,
    SQL_UNSET_TIMESTAMP,
    table,
    tables,
    trial_archive,
)
from samplelake.settings import SITE_NAME

# The archive's launch date.
FIRST_DAY = date(2023, 11, 6)

SQL_RESPONSE_OUTCOME = """CASE
    WHEN error IS NOT NULL OR status IS NULL THEN 'fetch_error'
    WHEN status BETWEEN 400 AND 599 THEN 'http_error'
    WHEN octet_length(content) > 40000000 THEN 'too_large'
    WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
    ELSE 'accepted' END"""


def process_url_tasks(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Process the download queue and return the outcome of each task."""
    return intake.process_url_tasks(trial_archive(spark, folder), now, site).rows


PROCESS_URL_TASKS_SQL = f"""
WITH judged AS (
    SELECT t.*,
           CASE WHEN started_at IS DISTINCT FROM {SQL_UNSET_TIMESTAMP} THEN 'not_pending'
                WHEN contains(url, '{SITE_NAME}') THEN 'self' WHEN task_id IS NULL THEN 'awaiting'
                ELSE {SQL_RESPONSE_OUTCOME} END AS outcome,
           CASE WHEN outcome = 'accepted' THEN sha256(content) END AS sha256
    FROM url_tasks t LEFT JOIN (SELECT DISTINCT * FROM responses) ON task_id = id
), contents AS (
    SELECT sha256, min(id) AS first_task, (SELECT min(id) FROM samples s WHERE s.sha256 = j.sha256) AS known_id
    FROM judged j WHERE sha256 IS NOT NULL GROUP BY sha256
), numbered AS (
    SELECT sha256, coalesce(known_id, (SELECT coalesce(max(id), 0) FROM samples)
                            + row_number() OVER (PARTITION BY known_id IS NULL ORDER BY first_task)) AS sample_id
    FROM contents
)
SELECT id, outcome,
       if(outcome IN ('not_pending', 'awaiting'), started_at, TIMESTAMP '2025-08-23 12:00:00') AS started_at,
       if(outcome IN ('not_pending', 'awaiting'), finished_at, TIMESTAMP '2025-08-23 12:00:00') AS finished_at,
       sha256, sample_id,
       outcome = 'accepted' AND url <> '' AND id = min(id) OVER (PARTITION BY sample_id, url)
           AND NOT EXISTS (FROM sample_sources s WHERE s.id = sample_id AND s.source = url) AS source_added
FROM judged LEFT JOIN numbered USING (sha256)
"""


def url_to_enriched_samples(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Run ingestion and enrichment end to end and return the enriched catalog rows for downloaded samples."""
    return intake.process_and_enrich_downloads(
        trial_archive(spark, folder), now, site
    ).rows


def pending_url_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tasks that no worker has started."""
    return downloads.get_pending_url_tasks(table(spark, folder, "url_tasks"))


PENDING_URL_TASKS_SQL = (
    f"SELECT * FROM url_tasks WHERE started_at = {SQL_UNSET_TIMESTAMP}"
)


def next_url_tasks(
    spark: SparkSession, folder: str, site: str = SITE_NAME
) -> DataFrame:
    """Return pending tasks in dequeue order."""
    return downloads.next_url_tasks(table(spark, folder, "url_tasks"), site)


NEXT_URL_TASKS_SQL = f"""
SELECT id, row_number() OVER (ORDER BY id) AS position, url, contains(url, '{SITE_NAME}') AS is_self
FROM url_tasks WHERE started_at = {SQL_UNSET_TIMESTAMP}
"""


def flag_self_references(
    spark: SparkSession, folder: str, site: str = SITE_NAME
) -> DataFrame:
    """Flag tasks whose URL may point to the site itself."""
    return downloads.flag_self_references(
        table(spark, folder, "url_tasks").select("id", "url"), site
    )


FLAG_SELF_REFERENCES_SQL = (
    f"SELECT id, url, contains(url, '{SITE_NAME}') AS is_self FROM url_tasks"
)


def triage_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Label each download response as accepted or with its rejection reason."""
    return downloads.classify_responses(table(spark, folder, "responses")).select(
        "task_id", "status", "outcome"
    )


TRIAGE_RESPONSES_SQL = (
    f"SELECT task_id, status, {SQL_RESPONSE_OUTCOME} AS outcome FROM responses"
)


def requeue_stranded_tasks(
    spark: SparkSession, folder: str, now: int = AS_OF
) -> DataFrame:
    """Requeue tasks left unfinished by a stopped worker and return the timestamps of all tasks."""
    return repair.requeue_stranded_tasks(trial_archive(spark, folder), now).rows


REQUEUE_STRANDED_TASKS_SQL = f"""
SELECT id, if(requeued, {SQL_UNSET_TIMESTAMP}, started_at) AS started_at,
       if(requeued, {SQL_UNSET_TIMESTAMP}, finished_at) AS finished_at, requeued
FROM (SELECT *, (started_at > {SQL_UNSET_TIMESTAMP} AND started_at < TIMESTAMP '2025-08-23 11:00:00'
                 AND (finished_at IS NULL OR finished_at = {SQL_UNSET_TIMESTAMP})) IS TRUE AS requeued
      FROM url_tasks)
"""


def url_task_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each finished task produced a new sample, a new source for a known sample, or nothing."""
    return queue_history.task_yield(
        *tables(spark, folder, "url_tasks", "sample_sources", "samples")
    )


URL_TASK_YIELD_SQL = f"""
SELECT t.id AS task_id,
       CASE WHEN count(s.id) = 0 THEN 'nothing' WHEN count(c.id) > 0 THEN 'new_sample'
            ELSE 'new_source' END AS result,
       count(DISTINCT s.id) AS n_samples, min(s.id) AS sample_id
FROM url_tasks t
LEFT JOIN sample_sources s ON s.source = t.url AND s.added BETWEEN epoch(started_at) AND epoch(finished_at)
LEFT JOIN samples c ON c.id = s.id AND c.added BETWEEN epoch(started_at) AND epoch(finished_at)
WHERE started_at > {SQL_UNSET_TIMESTAMP} AND finished_at > {SQL_UNSET_TIMESTAMP}
GROUP BY t.id
"""


def url_queue_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily median and 95th percentile of task wait time and run time."""
    return queue_history.queue_latency(table(spark, folder, "url_tasks"))


URL_QUEUE_LATENCY_SQL = f"""
WITH durations AS (
    SELECT created_at::DATE AS day, date_diff('second', created_at, started_at) AS wait,
           date_diff('second', started_at, finished_at) AS run,
           started_at > {SQL_UNSET_TIMESTAMP} AND wait >= 0 AND run >= 0 AS timed
    FROM url_tasks WHERE created_at IS NOT NULL
), days AS (
    SELECT day, count(*) AS n_tasks, count(*) FILTER (timed) AS n_timed,
           list(wait ORDER BY wait) FILTER (timed) AS waits, list(run ORDER BY run) FILTER (timed) AS runs
    FROM durations GROUP BY day
)
SELECT day, n_tasks, n_timed,
       waits[(50 * n_timed + 99) // 100] AS wait_p50, waits[(95 * n_timed + 99) // 100] AS wait_p95,
       runs[(50 * n_timed + 99) // 100] AS run_p50, runs[(95 * n_timed + 99) // 100] AS run_p95
FROM days
"""


def url_queue_backlog(
    spark: SparkSession, folder: str, start: date = FIRST_DAY, now: int = AS_OF
) -> DataFrame:
    """Count pending and in-progress tasks at the start of each hour."""
    return queue_history.queue_backlog(
        table(spark, folder, "url_tasks"), date_to_epoch(start), now
    )


URL_QUEUE_BACKLOG_SQL = f"""
WITH tasks AS (FROM url_tasks WHERE created_at IS NOT NULL AND started_at IS NOT NULL)
SELECT hour,
       (SELECT count(*) FROM tasks
        WHERE created_at <= hour AND (started_at = {SQL_UNSET_TIMESTAMP} OR started_at > hour)) AS n_waiting,
       (SELECT count(*) FROM tasks
        WHERE started_at <> {SQL_UNSET_TIMESTAMP} AND started_at <= hour
          AND (finished_at IS NULL OR finished_at = {SQL_UNSET_TIMESTAMP} OR finished_at > hour)) AS n_open
FROM generate_series(TIMESTAMP '2023-11-06', TIMESTAMP '2025-08-23 12:00:00', INTERVAL 1 HOUR) hours(hour)
"""

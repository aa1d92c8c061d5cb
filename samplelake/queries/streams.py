"""Queries that replay a stored table through a streaming job and return the job's output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct
from pyspark.sql.streaming import StreamingQuery

from samplelake.operators.downloads import logged_outcomes
from samplelake.operators.intake import logged_contents
from samplelake.plans import enrichment
from samplelake.queries.common import AS_OF, SQL_USAGE, sql_day, sql_host, trial_archive
from samplelake.settings import SITE_NAME
from samplelake.sources.archive import Archive
from samplelake.streaming import intake, monitoring
from samplelake.streaming.runner import replay


def _replay_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    job: Callable[..., StreamingQuery],
    **options: object,
) -> Archive:
    archive = trial_archive(spark, folder)
    job(archive, replay(archive, table), **options).awaitTermination()
    return archive


def stream_ingest_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest submissions in micro-batches and return each distinct file with its ID and new sources."""
    archive = _replay_stream(spark, folder, "submissions", intake.ingest_submissions)
    return logged_contents(archive.read("submission_log"))


def stream_url_intake(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Ingest download responses in micro-batches and return the outcome of each task that has a response."""
    archive = _replay_stream(
        spark, folder, "responses", intake.ingest_downloads, site=site, now=now
    )
    return logged_outcomes(archive.read("download_log"), archive.read("sample_sources"))


def stream_enrich_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich pending samples from a stream of catalog rows and return the result for each."""
    return _replay_stream(spark, folder, "samples", intake.enrich_pending).read(
        "enrichments"
    )


def apply_enrichments(spark: SparkSession, folder: str) -> DataFrame:
    """Run streaming enrichment, merge the results into the catalog and return it with updated rows flagged."""
    archive = _replay_stream(spark, folder, "samples", intake.enrich_pending)
    applied = enrichment.apply_enrichments(archive).rows.selectExpr(
        "id", "true AS applied"
    )
    return archive.read("samples").join(applied, "id", "left").fillna(False, "applied")


def stream_intake_to_catalog(
    spark: SparkSession, folder: str, now: int = AS_OF, site: str = SITE_NAME
) -> DataFrame:
    """Run the streaming pipeline on all submissions and downloads and return the catalog with source counts."""
    archive = trial_archive(spark, folder)
    start_ids = archive.read("samples").selectExpr("id", "id AS start_id")
    submissions, responses = (
        replay(archive, table, batches=2) for table in ("submissions", "responses")
    )
    input_stream = submissions.unionByName(responses, allowMissingColumns=True)
    intake.run_live_archive(
        archive, input_stream, site=site, now=now
    ).awaitTermination()
    sources = (
        archive.read("sample_sources")
        .groupBy("id")
        .agg(count_distinct("source").alias("n_sources"))
    )
    catalog = (
        archive.read("samples")
        .join(start_ids, "id", "left")
        .join(sources, "id", "left")
        .fillna(0, "n_sources")
    )
    return catalog.select(
        "sha256", "start_id", "id", "pending", "ftype", "ssdeep", "size", "n_sources"
    )


def stream_api_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate raw API calls into the daily table and return it."""
    return _replay_stream(spark, folder, "api_calls", monitoring.count_api_calls).read(
        "api_calls_daily"
    )


STREAM_API_DAILY_COUNTS_SQL = f"""
WITH {SQL_USAGE} SELECT day, endpoint, user_id, sum(calls)::BIGINT AS call_count FROM usage GROUP BY ALL
"""


def stream_catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update catalog statistics per year and file type and return them."""
    return _replay_stream(
        spark, folder, "samples", monitoring.track_catalog_figures
    ).read("catalog_figures")


STREAM_CATALOG_STATS_SQL = f"""
SELECT year({sql_day("added")})::INTEGER AS yr, ftype, count(*) AS n_samples,
       count(*) FILTER (pending = 1) AS n_pending, coalesce(sum(size), 0)::BIGINT AS n_bytes,
       min(added) AS earliest_upload, max(added) AS latest_upload
FROM samples GROUP BY yr, ftype
"""


def stream_api_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw API calls and return each user's ten-minute sliding windows with more than 100 calls."""
    return _replay_stream(spark, folder, "api_calls", monitoring.alert_on_bursts).read(
        "burst_alerts"
    )


STREAM_API_BURST_ALERTS_SQL = """
SELECT user_id, window_start, count(*) AS n_calls, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, ts // 300 * 300 - unnest([0, 300]) AS window_start FROM api_calls)
WHERE ts IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id, window_start HAVING n_calls > 100
"""


def stream_new_source_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream submissions and return the source hosts not previously recorded in the archive."""
    return (
        _replay_stream(spark, folder, "submissions", monitoring.watch_new_hosts)
        .read("new_hosts")
        .drop("first_seq")
    )


STREAM_NEW_SOURCE_HOSTS_SQL = f"""
SELECT host, min(submitted_at) AS first_seen, first(source_url ORDER BY submitted_at, seq) AS first_url,
       count(DISTINCT seq) AS n_submissions, count(DISTINCT content) AS n_files
FROM (SELECT *, {sql_host("source_url")} AS host FROM submissions WHERE octet_length(content) > 0)
ANTI JOIN (SELECT {sql_host("source")} AS host FROM sample_sources) USING (host)
WHERE host IS NOT NULL GROUP BY host
"""

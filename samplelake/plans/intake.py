"""Jobs that ingest new files into the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from samplelake.operators import downloads, intake
from samplelake.operators.skew import skew_join
from samplelake.plans.enrichment import enrich_pending_samples
from samplelake.plans.result import Counts, JobResult, commit_job
from samplelake.settings import SITE_NAME
from samplelake.sources.archive import Append, Archive, Change, Replace, WrittenPaths
from samplelake.sources.folders import unique_name
from samplelake.sources.scratch import ObservedMetrics
from samplelake.sources.store import write_blobs
from samplelake.sources.web import Downloader, download_urls

# Key in ``archive.notes`` for the ID of a run whose downloads are ingested but not yet enriched.
_OPEN_RUN_KEY = "open download run"


def ingest_files(
    archive: Archive, resolved: DataFrame, contents: DataFrame, *changes: Change
) -> tuple[WrittenPaths, Counts]:
    """Store the new files in ``contents``, then write their catalog rows, new sources and any extra ``changes``.

    Files are written first so that no committed row references a missing file. The caller commits the written tables.
    """
    n_stored = sum(
        write_blobs(batch, archive.store)
        for batch in intake.new_blobs(resolved, contents)
    )
    samples = ObservedMetrics(intake.new_samples(resolved), samples_added="count(*)")
    sources = ObservedMetrics(intake.new_sources(resolved), sources_added="count(*)")
    written_paths = archive.write(
        Append("samples", samples.rows),
        Append("sample_sources", sources.rows),
        *changes
    )
    return written_paths, {"files_stored": n_stored, **samples.values, **sources.values}


def log_downloads(resolved: DataFrame, run_id: str | None = None) -> Append:
    """Build an append that logs each completed task's outcome and run ID, since the queue does not store outcomes."""
    handled = resolved.filter(downloads.IS_HANDLED).withColumnRenamed("id", "task_id")
    return Append("download_log", handled.withColumn("run", lit(run_id)))


def ingest_submissions(archive: Archive) -> JobResult:
    """Deduplicate submitted files by content, store and catalog the new ones, and record their sources."""
    submissions, samples, sources = map(
        archive.read, ("submissions", "samples", "sample_sources")
    )
    resolved = intake.resolve_arrivals(
        intake.build_submission_arrivals(submissions), samples, sources
    )
    written_paths, counts = ingest_files(archive, resolved, submissions)
    commit_job(archive, "ingest_submissions", written_paths, counts)
    result_df = resolved.selectExpr(
        "seq",
        "novelty AS outcome",
        "sample_id",
        "md5",
        "sha1",
        "sha256",
        "source_added",
    )
    return JobResult(result_df, counts)


def process_url_tasks(archive: Archive, now: int, site: str = SITE_NAME) -> JobResult:
    """Validate the response to each pending download task, ingest accepted bodies, and mark the tasks finished."""
    return _process_url_tasks(archive, now, site, archive.notes.get(_OPEN_RUN_KEY))


def _process_url_tasks(
    archive: Archive, now: int, site: str, run_id: str | None
) -> JobResult:
    tasks, responses, samples, sources = map(
        archive.read, ("url_tasks", "responses", "samples", "sample_sources")
    )
    resolved = intake.resolve_arrivals(
        downloads.build_download_arrivals(tasks, responses, now, site), samples, sources
    )
    queue = downloads.apply_task_outcomes(tasks, resolved, now)
    bodies = responses.selectExpr("task_id AS seq", "content")
    written_paths, counts = ingest_files(
        archive,
        resolved,
        bodies,
        Replace("url_tasks", queue),
        log_downloads(resolved, run_id),
    )
    commit_job(
        archive,
        "process_url_tasks",
        written_paths,
        counts,
        now,
        {_OPEN_RUN_KEY: run_id},
    )
    result_df = queue.select(
        "id",
        "outcome",
        "started_at",
        "finished_at",
        "sha256",
        "sample_id",
        "source_added",
    )
    return JobResult(result_df.fillna(False, "source_added"), counts)


def process_and_enrich_downloads(
    archive: Archive, now: int, site: str = SITE_NAME
) -> JobResult:
    """Process the download queue, then enrich the new samples from the stored files.

    The two steps commit separately, and a restart resumes the interrupted run. The result is read from the committed
    tables and lists every sample ingested by this run's downloads, with the number of URLs that served it.
    """
    run_id = archive.notes.get(_OPEN_RUN_KEY) or unique_name("")
    ingest_result = _process_url_tasks(archive, now, site, run_id)
    enrich_result = enrich_pending_samples(archive, store_only=True)
    archive.commit({}, {_OPEN_RUN_KEY: None})
    run_log = archive.read("download_log").filter(col("run") == run_id)
    result_df = archive.read("samples").join(
        downloads.get_downloaded_samples(run_log), "id"
    )
    return JobResult(
        result_df.drop("counter"), {**ingest_result.counts, **enrich_result.counts}
    )


def fetch_task_urls(
    archive: Archive, download: Downloader, site: str = SITE_NAME
) -> JobResult:
    """Download the URL of every pending task that has no response yet, and record status, body or error.

    URLs that point at the site itself are not fetched. Tasks stay pending until their response is processed.
    """
    pending = downloads.tasks_to_fetch(
        archive.read("url_tasks"), archive.read("responses"), site
    )
    responses = skew_join(
        pending, download_urls(pending, download), ["url"], "task_id", "inner"
    ).drop("url")
    observed = ObservedMetrics(
        responses, responses_added="count(*)", failures="count(error)"
    )
    written_paths = archive.write(Append("responses", observed.rows))
    commit_job(archive, "fetch_task_urls", written_paths, observed.values)
    return JobResult(responses, observed.values)

"""Jobs that publish compact sketches, filters and indexes, and query them without scanning the source tables."""

from pyspark.sql import DataFrame

from samplelake.operators import intake, sketches, strings
from samplelake.operators.usage import combined_usage
from samplelake.plans.result import JobResult, commit_job, log_counts
from samplelake.sources.archive import Archive, Replace, Upsert
from samplelake.sources.scratch import ObservedMetrics, materialize


def summarize_api_users(archive: Archive) -> JobResult:
    """Upsert daily user sketches per endpoint, and use them to estimate monthly distinct users.

    New sketches are merged into the stored ones, so the estimates are preserved after user IDs are removed.
    """
    usage_df = combined_usage(
        archive.read("api_calls"), archive.read("api_calls_daily")
    )
    metrics = ObservedMetrics(
        sketches.daily_user_sketches(usage_df), sketches_updated="count(*)"
    )
    written = archive.write(
        Upsert("daily_user_sketches", metrics.rows, sketches.merge_user_sketches)
    )
    commit_job(archive, "summarize_api_users", written, metrics.values)
    return JobResult(
        sketches.monthly_distinct_users(archive.read("daily_user_sketches")),
        metrics.values,
    )


def publish_hash_filter(archive: Archive) -> JobResult:
    """Write a compact membership filter of all known hashes, for screening files without a catalog lookup."""
    metrics = ObservedMetrics(
        sketches.build_hash_filter(archive.read("samples")), shards="count(*)"
    )
    written = archive.write(Replace("known_hash_filter", metrics.rows))
    commit_job(archive, "publish_hash_filter", written, metrics.values)
    return JobResult(archive.read("known_hash_filter"), metrics.values)


def screen_submissions(archive: Archive) -> JobResult:
    """Probe the published hash filter to classify submitted content as possibly known or definitely new."""
    if not archive.has("known_hash_filter"):
        raise FileNotFoundError("No hash filter has been published in this archive")
    metrics = ObservedMetrics(
        sketches.probe_hash_filter(
            intake.count_contents(archive.read("submissions")),
            archive.read("known_hash_filter"),
        ),
        maybe_known="count_if(maybe_known)",
        certainly_new="count_if(NOT maybe_known)",
    )
    screened_df = materialize(metrics.rows)
    log_counts("screen_submissions", metrics.values)
    return JobResult(screened_df, metrics.values)


def index_file_strings(archive: Archive) -> JobResult:
    """Write an index of the printable strings in stored files, and return per-string statistics."""
    metrics = ObservedMetrics(
        strings.file_strings(archive.read("blobs")), pairs_indexed="count(*)"
    )
    written = archive.write(Replace("file_strings", metrics.rows))
    commit_job(archive, "index_file_strings", written, metrics.values)
    return JobResult(
        strings.summarize_strings(
            archive.read("file_strings"), archive.read("samples")
        ),
        metrics.values,
    )


def find_string(archive: Archive, text: str) -> DataFrame:
    """Return the files containing a string, using only the persisted index."""
    return strings.files_with_string(archive.read("file_strings"), text)

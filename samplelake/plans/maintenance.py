"""Maintenance jobs: PII cleanup, size backfill, log rollup and statistics, run individually or as a nightly batch."""

import pyarrow as pa

from samplelake.operators import inventory, retention, statistics
from samplelake.plans.result import JobResult, commit_job, log
from samplelake.settings import DAY, PER_USER_CALL_DAYS, RAW_CALL_DAYS
from samplelake.sources.archive import Archive, Replace, Upsert
from samplelake.sources.scratch import ObservedMetrics, materialize


def scrub_inactive_users(archive: Archive, now: int) -> JobResult:
    """Clear the stored IP address of users who have not logged in for 90 days."""
    users_df = retention.scrub_inactive_users(archive.read("users"), now)
    metrics = ObservedMetrics(users_df, users_scrubbed="count_if(scrubbed)")
    written = archive.write(Replace("users", metrics.rows))
    commit_job(archive, "scrub_inactive_users", written, metrics.values, now)
    return JobResult(users_df, metrics.values)


def backfill_sample_sizes(archive: Archive, now: int | None = None) -> JobResult:
    """Backfill null sample sizes from the object store listing, without reading file contents."""
    samples_df = archive.read("samples")
    objects_df = archive.read("objects")
    metrics = ObservedMetrics(
        inventory.fill_size_gaps(samples_df, objects_df),
        sizes_filled="count(size)",
        sizes_still_null="count_if(size IS NULL)",
    )
    catalog_df = inventory.apply_sizes(samples_df, materialize(metrics.rows))
    counts = {"objects_seen": objects_df.count(), **metrics.values}
    commit_job(
        archive,
        "backfill_sample_sizes",
        archive.write(Replace("samples", catalog_df)),
        counts,
        now,
    )
    return JobResult(catalog_df.select("id", "size", "outcome"), counts)


def roll_up_api_calls(
    archive: Archive,
    now: int,
    raw_days: int = RAW_CALL_DAYS,
    per_user_days: int = PER_USER_CALL_DAYS,
) -> JobResult:
    """Aggregate expired raw calls into daily counts, and drop the per-user breakdown from older counts.

    Both tables are computed from one snapshot and committed atomically, so no call is lost or double-counted.
    The result unions the new daily table with daily counts of the remaining raw calls, labeled by ``tier``.
    """
    calls_df = archive.read("api_calls")
    raw_cutoff = now - raw_days * DAY
    metrics = ObservedMetrics(
        retention.roll_up(
            calls_df,
            archive.read("api_calls_daily"),
            raw_cutoff,
            now - per_user_days * DAY,
        ),
        tier1_removed="coalesce(sum(n_raw_calls), 0)",
        tier1_summaries="coalesce(sum(n_summaries), 0)",
        tier2_removed="coalesce(sum(n_collapsed), 0)",
        tier2_summaries="count_if(n_collapsed > 0)",
    )
    written = archive.write(
        Replace("api_calls_daily", metrics.rows),
        Replace("api_calls", retention.drop_expired_raw_calls(calls_df, raw_cutoff)),
    )
    commit_job(archive, "roll_up_api_calls", written, metrics.values, now)

    daily_df = archive.read("api_calls_daily").selectExpr("'daily' AS tier", "*")
    raw_counts_df = retention.count_calls_daily(archive.read("api_calls")).selectExpr(
        "'raw' AS tier", "*"
    )
    return JobResult(daily_df.unionByName(raw_counts_df), metrics.values)


def refresh_stats_cache(archive: Archive, now: int) -> JobResult:
    """Recompute and upsert the seven catalog statistics, preserving other applications' cache entries."""
    stats_df = statistics.encode_stats(
        *map(archive.read, ("samples", "api_calls", "api_calls_daily"))
    )
    metrics = ObservedMetrics(
        stats_df.selectExpr("*", f"{now} AS updated_at"), stats_refreshed="count(*)"
    )
    written = archive.write(Upsert("stats_cache", metrics.rows))
    commit_job(archive, "refresh_stats_cache", written, metrics.values, now)
    return JobResult(archive.read("stats_cache"), metrics.values)


NIGHTLY_JOBS = (
    scrub_inactive_users,
    backfill_sample_sizes,
    roll_up_api_calls,
    refresh_stats_cache,
)


def nightly_maintenance(archive: Archive, now: int) -> JobResult:
    """Run PII cleanup, size backfill, log rollup and statistics refresh, and report each job's metrics.

    Each job commits its metrics with its tables. A rerun with the same ``now`` skips jobs that have already
    committed and reuses their recorded metrics.
    """
    counts = {}
    for job in NIGHTLY_JOBS:
        if archive.notes.get(job.__name__, {}).get("now") == now:
            log.info("%s: already done", job.__name__)
        else:
            job(archive, now)
        counts |= archive.notes[job.__name__]["counts"]

    metrics_df = archive.spark.createDataFrame(
        pa.table({"metric": list(counts), "n": list(counts.values())})
    )
    totals_df = archive.read("stats_cache").filter(
        "name IN ('total_bytes', 'api_calls_all_time')"
    )
    report_df = metrics_df.unionByName(
        totals_df.selectExpr("name AS metric", "bigint(value) AS n")
    )
    commit_job(
        archive,
        "nightly_maintenance",
        archive.write(Replace("maintenance_report", report_df)),
        counts,
        now,
    )
    return JobResult(archive.read("maintenance_report"), counts)


def anonymize_deleted_users(archive: Archive) -> JobResult:
    """Remove the IDs of deleted accounts from both usage tables without dropping any calls."""
    calls_df = archive.read("api_calls")
    daily_df = archive.read("api_calls_daily")
    metrics = ObservedMetrics(
        retention.deleted_user_ids(calls_df, daily_df, archive.read("users")),
        accounts_removed="count(*)",
    )
    deleted_df = materialize(metrics.rows)
    calls_df = retention.anonymize_user_ids(calls_df, deleted_df)
    daily_df = retention.anonymize_user_ids(daily_df, deleted_df)
    written = archive.write(
        Replace("api_calls", calls_df), Replace("api_calls_daily", daily_df)
    )
    commit_job(archive, "anonymize_deleted_users", written, metrics.values)
    return JobResult(retention.anonymized_per_day(calls_df, daily_df), metrics.values)


def purge_expired_data(archive: Archive, now: int) -> JobResult:
    """Scrub IP addresses, anonymize deleted users, roll up the call log, and delete this run's superseded files.

    A separate output folder ends up with only the retained rows, each exactly once. Input files and files from
    earlier runs are never deleted: ``folders_left`` counts the folders still listed by ``superseded``, which the
    archive's owner must remove. The result counts rows across all files of the three tables, current or superseded.
    """
    counts = {
        **scrub_inactive_users(archive, now).counts,
        **anonymize_deleted_users(archive).counts,
        **roll_up_api_calls(archive, now).counts,
        "folders_erased": archive.erase_own_superseded(),
        "folders_left": len(archive.superseded()),
    }
    commit_job(archive, "purge_expired_data", {}, counts, now)
    stored_dfs = map(archive.read_all_files, ("users", "api_calls", "api_calls_daily"))
    return JobResult(retention.pii_rows_per_day(*stored_dfs), counts)


def compact_table(archive: Archive, table: str) -> JobResult:
    """Rewrite a table to compact the small files left by repeated appends."""
    metrics = ObservedMetrics(
        archive.read(table).hint("rebalance"), rows_written="count(*)"
    )
    written = archive.write(Replace(table, metrics.rows))
    commit_job(archive, "compact_table", written, metrics.values)
    return JobResult(archive.read(table), metrics.values)

"""Jobs that repair inconsistencies left by concurrent writers and interrupted workers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from samplelake.functions.digests import object_key
from samplelake.operators import downloads, inventory, quality
from samplelake.plans.maintenance import backfill_sample_sizes
from samplelake.plans.result import JobResult, commit_job, log_counts
from samplelake.sources.archive import Append, Archive, Replace
from samplelake.sources.scratch import ObservedMetrics, materialize
from samplelake.sources.store import list_objects, read_blobs
from samplelake.sources.tables import scan_table


def validate_catalog(archive: Archive, now: int) -> JobResult:
    """Split the catalog into valid and quarantined samples using the data quality rules that jobs rely on."""
    checked_df = quality.with_rule_violations(archive.read("samples"), now)
    valid_metrics = ObservedMetrics(
        checked_df.filter("size(rules) = 0"), sound="count(*)"
    )
    invalid_metrics = ObservedMetrics(
        checked_df.filter("size(rules) > 0"), quarantined="count(*)"
    )
    written = archive.write(
        Replace("sound_samples", valid_metrics.rows),
        Replace("quarantined_samples", invalid_metrics.rows),
    )
    counts = valid_metrics.values | invalid_metrics.values
    commit_job(archive, "validate_catalog", written, counts, now)
    return JobResult(
        archive.read("quarantined_samples").selectExpr("id", "explode(rules) AS rule"),
        counts,
    )


def merge_duplicate_samples(archive: Archive) -> JobResult:
    """Merge duplicate catalog rows for the same file, remap their sources, and record the ID mapping."""
    samples_df = archive.read("samples")
    duplicates_df = quality.find_duplicate_ids(samples_df)
    metrics = ObservedMetrics(duplicates_df, rows_removed="count(*)")
    written = archive.write(
        Replace("samples", quality.merge_samples(samples_df, duplicates_df)),
        Replace(
            "sample_sources",
            quality.remap_source_ids(archive.read("sample_sources"), duplicates_df),
        ),
        Append("merged_sample_ids", metrics.rows),
    )
    commit_job(archive, "merge_duplicate_samples", written, metrics.values)
    summary_df = quality.summarize_merge(
        archive.read("samples"), archive.read("sample_sources"), duplicates_df
    )
    return JobResult(summary_df, metrics.values)


def hash_stored_files(archive: Archive) -> DataFrame:
    """Hash every file in the archive's object stores, plus any found only in the ``blobs`` table."""
    blobs_df = (
        archive.read("blobs")
        if archive.has("blobs")
        else scan_table(archive.spark, "blobs")
    )
    if not archive.stores():
        return inventory.compute_blob_digests(blobs_df)
    stored_df = _hash_listed_objects(archive, _list_stores(archive))
    return (
        inventory.compute_blob_digests(blobs_df)
        .join(stored_df, "stored_as", "left_anti")
        .unionByName(stored_df)
    )


def adopt_orphan_blobs(archive: Archive, now: int) -> JobResult:
    """Add pending catalog rows for valid files that were stored but never cataloged."""
    return _register_orphan_blobs(archive, hash_stored_files(archive), now)


def recover_from_store(archive: Archive, now: int) -> JobResult:
    """Reconcile the catalog with the object store: verify every file, register valid orphans and backfill sizes.

    Each file is read once and never modified. The steps commit separately and are idempotent, so an interrupted
    run can be restarted safely. Each result row reports a file's status before the repair and the fixes applied.
    """
    archive.commit(archive.write(Replace("objects", _list_stores(archive))))
    digests_df = _hash_listed_objects(archive, archive.read("objects"))
    integrity_df = inventory.verify_blob_integrity(digests_df, archive.read("samples"))
    orphan_result = _register_orphan_blobs(archive, digests_df, now)
    null_sizes_df = (
        archive.read("samples")
        .filter("size IS NULL")
        .groupBy("sha256")
        .agg(expr("count(*) AS n_filled"))
    )
    counts = {**orphan_result.counts, **backfill_sample_sizes(archive).counts}
    log_counts("recover_from_store", counts)
    report_df = integrity_df.join(
        orphan_result.rows.select("sha256", "id"), "sha256", "left"
    ).join(null_sizes_df, "sha256", "left")
    columns = [
        "sha256",
        "n_bytes AS size",
        "status",
        "id AS adopted_id",
        "coalesce(n_filled, 0) AS n_filled",
    ]
    return JobResult(report_df.selectExpr(*columns), counts)


def _list_stores(archive: Archive) -> DataFrame:
    """List objects across all stores, deduplicated by key. Earlier stores take precedence."""

    def merge_listings(merged_df: DataFrame, next_df: DataFrame) -> DataFrame:
        return merged_df.union(next_df.join(merged_df, "key", "left_anti"))

    return reduce(
        merge_listings,
        (
            list_objects(archive.spark, store)
            for store in archive.stores() or [archive.store]
        ),
    )


def _hash_listed_objects(archive: Archive, objects_df: DataFrame) -> DataFrame:
    canonical_df = inventory.parse_object_keys(objects_df).filter(
        col("key") == object_key("sha256")
    )
    return materialize(
        inventory.compute_blob_digests(read_blobs(canonical_df, *archive.stores()))
    )


def _register_orphan_blobs(
    archive: Archive, digests_df: DataFrame, now: int
) -> JobResult:
    new_samples_df = inventory.adopt_orphan_blobs(
        digests_df, archive.read("samples"), now
    )
    metrics = ObservedMetrics(new_samples_df, adopted="count(*)")
    written = archive.write(Append("samples", metrics.rows))
    commit_job(archive, "adopt_orphan_blobs", written, metrics.values, now)
    return JobResult(
        new_samples_df.select("id", "md5", "sha1", "sha256", "added", "pending"),
        metrics.values,
    )


def requeue_stranded_tasks(archive: Archive, now: int) -> JobResult:
    """Requeue download tasks that started over an hour ago and never finished."""
    tasks_df = downloads.requeue_stranded_tasks(archive.read("url_tasks"), now)
    metrics = ObservedMetrics(tasks_df, requeued="count_if(requeued)")
    written = archive.write(Replace("url_tasks", metrics.rows))
    commit_job(archive, "requeue_stranded_tasks", written, metrics.values, now)
    return JobResult(
        tasks_df.select("id", "started_at", "finished_at", "requeued"), metrics.values
    )

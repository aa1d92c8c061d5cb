"""Jobs that export the catalog as text files for mirrors, and verify those exports."""

from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from samplelake.functions.times import date_to_epoch
from samplelake.operators import export
from samplelake.plans.result import Counts, JobResult, commit_job, log_counts
from samplelake.settings import DAY, SITE_NAME
from samplelake.sources.archive import Archive, Upsert
from samplelake.sources.folders import Folder
from samplelake.sources.scratch import ObservedMetrics, materialize
from samplelake.sources.store import digest_objects, list_objects, read_objects
from samplelake.sources.text_files import MANIFEST_NAME, copy_files, write_text_files


def export_daily_lists(
    archive: Archive,
    export_folder: str,
    now: int,
    site: str = SITE_NAME,
    from_midnight: bool = False,
    closed_only: bool = False,
) -> JobResult:
    """Write four hash lists and a manifest for each day with a missing list, and refresh the current copies.

    Args:
        export_folder: An existing folder. Its contents determine which days are already exported.
        from_midnight: Start daily windows at midnight UTC instead of at the first sample's time of day.
        closed_only: Skip the last day if its window is still open.
    """
    folder = _require_folder(archive.spark, export_folder)
    samples = archive.read("samples")
    listing = list_objects(archive.spark, folder).selectExpr(
        "key AS path", "bigint(NULL) AS modified_at"
    )
    anchor = 0 if from_midnight else export.get_first_added_time(samples)
    files, counts = _export_missing_days(
        export.assign_export_day(samples, anchor, now, closed_only),
        listing,
        folder,
        now,
        site,
    )
    log_counts("export_daily_lists", counts)
    return JobResult(files.drop("is_copy"), counts)


def resume_daily_export(
    archive: Archive, export_folder: str, now: int, site: str = SITE_NAME
) -> JobResult:
    """Resume the daily export from the ``export_files`` table instead of listing the folder, and update the table."""
    folder = _require_folder(archive.spark, export_folder)
    samples = archive.read("samples")
    listing = archive.read("export_files")
    dated_samples = export.assign_export_day(
        samples, export.get_first_added_time(samples), now
    )
    files, counts = _export_missing_days(dated_samples, listing, folder, now, site)

    hash_lists = files.filter("NOT is_copy")
    paths = files.select("path").union(
        hash_lists.selectExpr(f"concat(day, '/{MANIFEST_NAME}')").distinct()
    )
    written_paths = archive.write(
        Upsert("export_files", paths.selectExpr("path", f"{now} AS modified_at"))
    )
    commit_job(archive, "resume_daily_export", written_paths, counts, now)
    result_df = hash_lists.join(listing, "path", "left").selectExpr(
        "path", "day", "n_samples", "digest", "modified_at IS NOT NULL AS replaced"
    )
    return JobResult(result_df, counts)


def write_daily_lists(
    samples: DataFrame,
    folder: Folder,
    site: str = SITE_NAME,
    existing: Collection[str] = (),
) -> DataFrame:
    """Write the hash lists and manifest for each ``day`` in ``samples``, and return the lists' metadata."""
    files = {
        export.hash_list_path("{label}", suffix, site): line
        for suffix, line in export.HASH_LISTS.items()
    }
    hashes = samples.select("day", *export.LINE_ORDER, "md5", "sha1", "sha256")
    written_files = write_text_files(
        hashes, folder, "string(day)", export.LINE_ORDER, files, existing
    )
    return written_files.selectExpr(
        "path", "date(label) AS day", "n_lines AS n_samples", "n_bytes", "digest"
    )


def publish_current(
    spark: SparkSession, folder: Folder, day: date, site: str = SITE_NAME
) -> DataFrame:
    """Copy a day's hash lists to the fixed paths that mirrors poll, and return the copies' metadata."""
    copies = {
        "original": [
            export.hash_list_path(str(day), suffix, site)
            for suffix in export.HASH_LISTS
        ],
        "path": [
            export.current_hash_list_path(suffix, site) for suffix in export.HASH_LISTS
        ],
    }
    return copy_files(spark.createDataFrame(pa.table(copies)), folder).withColumn(
        "day", lit(day)
    )


def _export_missing_days(
    samples: DataFrame, listing: DataFrame, folder: Folder, now: int, site: str
) -> tuple[DataFrame, Counts]:
    """Export the days missing from ``listing``, refresh the current copies, and return file metadata and counts."""
    exported = export.filter_before_today(export.exported_days(listing, site), now)
    # Safe to collect: there is only one row per date.
    calendar = export.export_calendar(samples, exported).collect()
    due = [day for day in calendar if day.is_due]
    files = write_daily_lists(
        _filter_by_export_days(samples, due),
        folder,
        site,
        [path for day in due for path in day.lists],
    )
    files = files.selectExpr("*", "false AS is_copy")

    latest = max(
        (day for day in calendar if day.is_due or day.is_finished), default=None
    )
    if latest and all(folder.exists(path) for path in latest.lists):
        copies = publish_current(samples.sparkSession, folder, latest.day, site)
        # An earlier export may lack late-arriving samples, so use its line count.
        # Take the minimum, since a corrupt digest can span several lines.
        n_samples = (
            lit(latest.n_samples)
            if latest.is_due
            else copies.agg(F.min("n_lines")).scalar()
        )
        files = files.unionByName(
            copies.withColumns({"n_samples": n_samples, "is_copy": lit(True)}).drop(
                "n_lines"
            )
        )
    return files, {
        "days_written": len(due),
        "samples_listed": sum(day.n_samples for day in due),
    }


def _filter_by_export_days(samples: DataFrame, days: list[Row]) -> DataFrame:
    """Filter samples to the given export days. The range predicate on ``added`` enables data skipping in the scan."""
    if not days:
        return samples.limit(0)
    date_literals = ", ".join(f"DATE '{day.day}'" for day in days)
    start = date_to_epoch(min(days).day)
    end = date_to_epoch(max(days).day) + 2 * DAY
    return export.filter_added_between(samples, start, end).filter(
        f"day IN ({date_literals})"
    )


def export_hash_index(archive: Archive, export_folder: str) -> JobResult:
    """Export every known sha256 in sorted shards, one per two-character prefix, with a manifest."""
    folder = _require_folder(archive.spark, export_folder)
    hashes = export.indexable_hashes(archive.read("samples"))
    shards = write_text_files(
        hashes, folder, "left(sha256, 2)", ["sha256"], {"index/{label}.txt": "sha256"}
    )
    result_df = shards.selectExpr(
        "path",
        "n_lines AS n_hashes",
        "first_line AS first_hash",
        "last_line AS last_hash",
        "digest",
    )
    counts = (
        result_df.selectExpr(
            "count(*) AS shards", "coalesce(sum(n_hashes), 0) AS hashes"
        )
        .first()
        .asDict()
    )
    log_counts("export_hash_index", counts)
    return JobResult(result_df, counts)


def read_manifests(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the ``path`` and ``expected`` digest of every file listed in an export folder's manifests."""
    manifests = list_objects(spark, folder).filter(f"endswith(key, '/{MANIFEST_NAME}')")
    return export.parse_manifest_entries(read_objects(manifests, folder))


def verify_export(spark: SparkSession, export_folder: str) -> JobResult:
    """Verify the checksum of every file listed in the manifests of an export folder or mirror."""
    folder = _require_folder(spark, export_folder)
    digests = digest_objects(
        read_manifests(spark, folder), folder, "path"
    ).withColumnRenamed("digest", "actual")
    observed = ObservedMetrics(
        digests.selectExpr(
            "*",
            """CASE WHEN actual IS NULL THEN 'missing' WHEN actual = expected THEN 'ok'
                    ELSE 'mismatch' END AS status""",
        ),
        **{
            status: f"count_if(status = '{status}')"
            for status in ("ok", "missing", "mismatch")
        },
    )
    result_df = materialize(observed.rows)
    log_counts("verify_export", observed.values)
    return JobResult(result_df, observed.values)


def _require_folder(spark: SparkSession, location: str) -> Folder:
    """Return the folder at ``location``, raising if it does not exist.

    A missing folder usually means a missing mount, so fail instead of exporting all history to the wrong place.
    """
    folder = Folder.at(spark, location)
    if not folder.is_folder():
        raise FileNotFoundError(f"The export folder {folder.uri} does not exist")
    return folder

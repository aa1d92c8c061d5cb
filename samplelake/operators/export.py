"""Assign samples to export days, build their hash lists and inspect existing exports.

An export day is a 24-hour window identified by its UTC start date. Windows are aligned to an anchor, which defaults
to the first sample's timestamp to match how existing mirrors were partitioned. An anchor of 0 gives calendar days.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, replace

from samplelake.functions.digests import is_digest
from samplelake.functions.text import ascii_lower
from samplelake.functions.times import epoch_to_date, utc_day
from samplelake.settings import DAY, SITE_NAME
from samplelake.sources.text_files import MANIFEST_NAME

# Maps each hash list's filename suffix to the SQL expression for its lines, in manifest order.
HASH_LISTS = {
    ".all.txt": r"concat(md5, '\t', sha1, '\t', sha256)",
    ".txt": "md5",
    ".sha1.txt": "sha1",
    ".sha256.txt": "sha256",
}

LINE_ORDER = ("added", "id")


def hash_list_path(day: str, suffix: str, site: str = SITE_NAME) -> str:
    """Return the path of a daily hash list, relative to the export directory."""
    return f"{day}/{site}_fileList.{day}{suffix}"


def current_hash_list_path(suffix: str, site: str = SITE_NAME) -> str:
    """Return the path for the copy of the latest day's hash list."""
    return f"{site}.current{suffix}"


def filter_added_between(samples: DataFrame, start: int, end: int) -> DataFrame:
    """Return samples first seen between ``start`` (inclusive) and ``end`` (exclusive)."""
    return samples.filter(f"added >= {start} AND added < {end}")


def get_first_added_time(samples: DataFrame) -> int:
    """Return the earliest ``added`` timestamp (the default anchor), or 0 for an empty catalog."""
    return samples.agg(expr("coalesce(min(added), 0)")).first()[0]


def assign_export_day(
    samples: DataFrame, anchor: int, now: int, closed_only: bool = False
) -> DataFrame:
    """Add the export ``day``, keeping only samples whose window started before today.

    Such a window may still be open. ``closed_only`` excludes it until it closes, so that its hash lists do
    not miss samples that arrive later.
    """
    window_start = f"added - pmod(added - {anchor}, {DAY})"
    dated_samples = filter_before_today(
        samples.withColumn("day", utc_day(window_start)), now
    )
    return (
        dated_samples.filter(f"{window_start} + {DAY} <= {now}")
        if closed_only
        else dated_samples
    )


def hash_list_lines(dated_samples: DataFrame) -> DataFrame:
    """Return one ``line`` per sample and hash list, with the list identified by ``day`` and suffix (``ending``)."""
    pairs = ", ".join(
        f"'{suffix}', {line_expr}" for suffix, line_expr in HASH_LISTS.items()
    )
    return dated_samples.selectExpr(
        "day", *LINE_ORDER, f"stack({len(HASH_LISTS)}, {pairs}) AS (ending, line)"
    )


def exported_days(listing: DataFrame, site: str = SITE_NAME) -> DataFrame:
    """Summarize a listing of the export directory by day.

    Returns ``day``, ``lists`` (hash list paths), ``is_finished`` (all lists exist), ``has_manifest`` and
    ``written_at`` (the oldest list's modification time). Misplaced and unrelated files are ignored.
    """
    dated_files = listing.selectExpr(
        "*", "try_cast(substring_index(path, '/', 1) AS DATE) AS day"
    )
    stem = replace(
        lit(hash_list_path("{day}", "", site)),
        lit("{day}"),
        expr("CAST(day AS STRING)"),
    )
    expected_paths = ", ".join(f"concat(stem, '{suffix}')" for suffix in HASH_LISTS)
    return (
        dated_files.filter("day IS NOT NULL")
        .withColumn("stem", stem)
        .selectExpr("*", f"path IN ({expected_paths}) AS is_list")
        .groupBy("day")
        .agg(
            expr("collect_set(path) FILTER (WHERE is_list) AS lists"),
            expr(f"bool_or(path = concat(day, '/{MANIFEST_NAME}')) AS has_manifest"),
            expr("min(modified_at) FILTER (WHERE is_list) AS written_at"),
        )
        .selectExpr("*", f"size(lists) = {len(HASH_LISTS)} AS is_finished")
    )


def export_calendar(dated_samples: DataFrame, exported: DataFrame) -> DataFrame:
    """Return every ``day`` that has samples or files, with its ``n_samples`` and existing ``lists``.

    A day ``is_finished`` if it has all its lists, and ``is_due`` if it has samples and is not finished.
    """
    daily_counts = dated_samples.groupBy("day").agg(expr("count(*) AS n_samples"))
    return (
        daily_counts.join(exported, "day", "full")
        .fillna({"n_samples": 0, "is_finished": False})
        .selectExpr(
            "day",
            "n_samples",
            "coalesce(lists, array()) AS lists",
            "is_finished",
            "n_samples > 0 AND NOT is_finished AS is_due",
        )
    )


def filter_before_today(df: DataFrame, now: int) -> DataFrame:
    """Keep rows whose ``day`` is before today. Today and later days are excluded even if they have exported files."""
    return df.filter(f"day < DATE '{epoch_to_date(now)}'")


def latest_export_day(exported: DataFrame, now: int) -> DataFrame:
    """Return one row with the latest finished ``day`` before today, which is null if there is none."""
    return (
        filter_before_today(exported, now)
        .filter("is_finished")
        .agg(expr("max(day) AS day"))
    )


def audit_export(dated_samples: DataFrame, exported: DataFrame) -> DataFrame:
    """Report the export status of each day with samples, and count samples added after its lists were written."""
    # Safe to broadcast: there is only one row per date.
    export_summary = broadcast(
        exported.selectExpr(
            "day", "size(lists) AS n_lists", "has_manifest", "written_at"
        )
    )
    return (
        dated_samples.join(export_summary, "day", "left")
        .groupBy("day")
        .agg(
            expr("count(*) AS n_samples"),
            expr("CAST(coalesce(max(n_lists), 0) AS BIGINT) AS n_lists"),
            expr("count_if(written_at IS NULL OR added > written_at) AS n_missed"),
            expr("bool_or(has_manifest) AS has_manifest"),
        )
        .selectExpr(
            "day",
            f"""CASE WHEN n_lists = 0 THEN 'absent' WHEN n_lists < {len(HASH_LISTS)} THEN 'incomplete'
                     WHEN NOT has_manifest THEN 'no_manifest' WHEN n_missed > 0 THEN 'stale'
                     ELSE 'complete' END AS status""",
            "n_samples",
            "n_lists",
            "n_missed",
        )
    )


def parse_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Parse manifests, given as ``key`` and ``content``, into one ``path`` and ``expected`` digest per line."""
    lines = manifests.selectExpr(
        "regexp_replace(key, '[^/]*$', '') AS parent",
        r"explode(split(CAST(content AS STRING), r'\r?\n')) AS line",
    )
    return lines.filter("line <> ''").selectExpr(
        "concat(parent, regexp_extract(line, '  (.*)', 1)) AS path",
        "substring_index(line, '  ', 1) AS expected",
    )


def indexable_hashes(samples: DataFrame) -> DataFrame:
    """Return the catalog's valid ``sha256`` values, lowercased and deduplicated."""
    return (
        samples.select(ascii_lower("sha256").alias("sha256"))
        .filter(is_digest("sha256", "sha256"))
        .distinct()
    )

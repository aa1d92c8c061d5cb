from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from samplelake.operators.export import assign_export_day
from samplelake.plans import export
from samplelake.queries.export import latest_export_day
from samplelake.settings import DAY
from samplelake.sources.archive import Append
from samplelake.sources.folders import Folder
from samplelake.sources.store import list_objects, write_blobs
from samplelake.sources.tables import TABLES
from tests.helpers import read_files, reopen_archive, rows_of, sample, sha256

# 2024-01-01 15:00:00 UTC
FIRST_DAY_START = 1_704_121_200
LATER_TIMESTAMP = FIRST_DAY_START + 10 * DAY

FIRST_DAY_SAMPLES = [
    sample(9, added=FIRST_DAY_START),
    *(sample(id, added=FIRST_DAY_START + DAY - 1) for id in range(10, 70)),
]
THIRD_DAY_SAMPLES = [sample(1, added=FIRST_DAY_START + 2 * DAY, md5="É", sha1="")]


def build_hash_lists(rows):
    lines_by_suffix = {
        ".all.txt": ["\t".join(row[1:4]) for row in rows],
        ".txt": [row[1] for row in rows],
        ".sha1.txt": [row[2] for row in rows],
        ".sha256.txt": [row[3] for row in rows],
    }
    return {
        suffix: "".join(f"{line}\n" for line in lines).encode()
        for suffix, lines in lines_by_suffix.items()
    }


def build_daily_export_files(day, rows):
    files = {
        f"hashdepot_fileList.{day}{suffix}": data
        for suffix, data in build_hash_lists(rows).items()
    }
    files["hashes.txt"] = "".join(
        f"{sha256(data)}  {name}\n" for name, data in files.items()
    ).encode()
    return {f"{day}/{name}": data for name, data in files.items()}


EXPECTED_EXPORT_FILES = {
    **build_daily_export_files("2024-01-01", FIRST_DAY_SAMPLES),
    **build_daily_export_files("2024-01-03", THIRD_DAY_SAMPLES),
    **{
        f"hashdepot.current{suffix}": data
        for suffix, data in build_hash_lists(THIRD_DAY_SAMPLES).items()
    },
}


@pytest.fixture
def archive(make_archive):
    return make_archive(samples=(FIRST_DAY_SAMPLES + THIRD_DAY_SAMPLES)[::-1])


@pytest.fixture
def site(tmp_path):
    (tmp_path / "site").mkdir()
    return tmp_path / "site"


def make_failing_folder(location, should_fail):
    """Return a folder that fails the Spark task right after publishing a file if ``should_fail(name, attempt)``."""

    class FailingFolder(Folder):
        def publish(self, temp_file, name):
            Folder.publish(self, temp_file, name)
            if should_fail(name, TaskContext.get().attemptNumber()):
                raise RuntimeError("the task was lost")

    return FailingFolder(f"file:{location}")


def test_export_merges_partitions_into_sorted_files_and_skips_empty_days(
    like_a_cluster, archive, site
):
    export.export_daily_lists(archive, site, LATER_TIMESTAMP)
    assert read_files(site) == EXPECTED_EXPORT_FILES
    assert sorted(path.name for path in site.iterdir() if path.is_dir()) == [
        "2024-01-01",
        "2024-01-03",
    ]


def test_rerun_rewrites_only_incomplete_days_and_refreshes_current_lists(
    spark, archive, site
):
    export.export_daily_lists(archive, site, LATER_TIMESTAMP)
    late_df = spark.createDataFrame(
        [sample(2, added=FIRST_DAY_START + 2 * DAY)], TABLES["samples"].ddl
    )
    archive.commit(archive.write(Append("samples", late_df)))
    (site / "2024-01-01/hashdepot_fileList.2024-01-01.txt").unlink()
    (site / "2024-01-01/hashdepot_fileList.2024-01-01.sha1.txt").write_text("cut sho")
    (site / "hashdepot.current.txt").write_text("stale")

    assert (
        export.export_daily_lists(archive, site, LATER_TIMESTAMP).counts["days_written"]
        == 1
    )
    assert read_files(site) == EXPECTED_EXPORT_FILES
    assert (
        export.export_daily_lists(archive, site, LATER_TIMESTAMP).counts["days_written"]
        == 0
    )


def test_export_raises_on_missing_folder(archive, tmp_path):
    with pytest.raises(FileNotFoundError):
        export.export_daily_lists(archive, tmp_path / "unmounted", LATER_TIMESTAMP)
    assert not (tmp_path / "unmounted").exists()


def test_task_retry_after_publish_failure_is_idempotent(archive, site):
    folder = make_failing_folder(
        site, lambda name, attempt: attempt == 0 and name.endswith(".sha1.txt")
    )
    assert (
        export.write_daily_lists(
            assign_export_day(
                archive.read("samples"), FIRST_DAY_START, LATER_TIMESTAMP
            ),
            folder,
        ).count()
        == 8
    )
    assert read_files(site) == {
        name: data for name, data in EXPECTED_EXPORT_FILES.items() if "/" in name
    }


def test_day_is_fully_written_once_all_list_files_exist(archive, site):
    missing, *existing = [
        name
        for name in build_daily_export_files("2024-01-03", THIRD_DAY_SAMPLES)
        if "fileList" in name
    ]
    (site / "2024-01-03").mkdir()
    for name in existing:
        (site / name).write_text("stale")
    samples_df = assign_export_day(
        archive.read("samples").filter("id = 1"), FIRST_DAY_START, LATER_TIMESTAMP
    )
    with pytest.raises(Exception, match="the task was lost"):
        folder = make_failing_folder(
            site, lambda name, attempt: attempt > 0 or name == missing
        )
        export.write_daily_lists(samples_df, folder, existing=existing)
    assert read_files(site) == build_daily_export_files("2024-01-03", THIRD_DAY_SAMPLES)


def test_assign_export_day_supports_midnight_anchor_and_closed_only(archive):
    def get_export_days(anchor, now, **options):
        samples_df = assign_export_day(archive.read("samples"), anchor, now, **options)
        return [day.day for day, in rows_of(samples_df.select("day").distinct())]

    assert get_export_days(0, LATER_TIMESTAMP) == [1, 2, 3]
    assert get_export_days(FIRST_DAY_START, FIRST_DAY_START + 3 * DAY - 1) == [1, 3]
    assert get_export_days(
        FIRST_DAY_START, FIRST_DAY_START + 3 * DAY - 1, closed_only=True
    ) == [1]


@pytest.mark.parametrize("finished", ["2024-01-01", "2024-01-03"])
def test_resume_writes_only_unlisted_days_and_is_idempotent(
    make_archive, site, finished
):
    listing = [
        (name, 1)
        for name in EXPECTED_EXPORT_FILES
        if name.startswith(f"{finished}/hashdepot")
    ]
    archive = make_archive(
        samples=FIRST_DAY_SAMPLES + THIRD_DAY_SAMPLES, export_files=listing
    )
    skipped_prefixes = (
        (finished, "hashdepot.current") if finished == "2024-01-03" else (finished,)
    )

    assert export.resume_daily_export(archive, site, LATER_TIMESTAMP).rows.count() == 4
    assert read_files(site) == {
        name: data
        for name, data in EXPECTED_EXPORT_FILES.items()
        if not name.startswith(skipped_prefixes)
    }
    assert (
        export.resume_daily_export(
            reopen_archive(archive), site, LATER_TIMESTAMP
        ).rows.count()
        == 0
    )


def test_verify_export_detects_missing_and_modified_lists(spark, site):
    for name, data in EXPECTED_EXPORT_FILES.items():
        (site / name).parent.mkdir(exist_ok=True)
        (site / name).write_bytes(data)
    deleted, truncated = (
        f"2024-01-03/hashdepot_fileList.2024-01-03{suffix}"
        for suffix in (".all.txt", ".txt")
    )
    (site / deleted).unlink()
    (site / truncated).write_bytes(b"")

    result_df, counts = export.verify_export(spark, site)
    assert counts == {"ok": 6, "missing": 1, "mismatch": 1}
    assert rows_of(result_df.filter("status <> 'ok'"), "path", "actual") == [
        (deleted, None),
        (truncated, sha256(b"")),
    ]


def test_verify_export_prevents_manifest_path_traversal(spark, site):
    (site.parent / "private").write_bytes(b"x")
    (site / "day").mkdir()
    (site / "day/hashes.txt").write_text(
        f"{sha256(b'x')}  ../../private\nno digest here\n"
    )
    assert export.verify_export(spark, site).counts == {
        "ok": 0,
        "missing": 2,
        "mismatch": 0,
    }


def test_hash_index_writes_deduplicated_sorted_shards(
    like_a_cluster, make_archive, site
):
    hashes = [f"ab{i:062x}" for i in range(40)] + ["0" * 64]
    raw_hashes = [*hashes[::-1], hashes[0].upper(), "ab", ""]
    export.export_hash_index(
        make_archive(
            samples=[sample(id, sha256=text) for id, text in enumerate(raw_hashes)]
        ),
        site,
    )

    shards = {
        "00.txt": f"{hashes[-1]}\n".encode(),
        "ab.txt": "".join(f"{text}\n" for text in hashes[:-1]).encode(),
    }
    shards["hashes.txt"] = "".join(
        f"{sha256(data)}  {name}\n" for name, data in shards.items()
    ).encode()
    assert read_files(site / "index") == shards


def test_blob_store_tolerates_task_failures_and_lists_empty_files(
    spark, make_archive, site
):
    blobs_df = make_archive(
        blobs=[(sha256(data), data) for data in (b"", b"a", b"bc")]
    ).read("blobs")
    write_blobs(blobs_df, make_failing_folder(site, lambda name, attempt: attempt == 0))
    assert {Path(name).name: data for name, data in read_files(site).items()} == dict(
        rows_of(blobs_df)
    )
    assert write_blobs(blobs_df, Folder.at(spark, site)) == 0
    assert rows_of(list_objects(spark, Folder.at(spark, site)), "size") == [
        (0,),
        (1,),
        (2,),
    ]


def test_current_list_counts_match_exported_lines(spark, make_archive, site):
    archive = make_archive(samples=[sample(1, added=FIRST_DAY_START)])
    export.export_daily_lists(archive, site, LATER_TIMESTAMP)
    late_df = spark.createDataFrame(
        [sample(2, added=FIRST_DAY_START + 5)], TABLES["samples"].ddl
    )
    archive.commit(archive.write(Append("samples", late_df)))
    current_lists_df = export.export_daily_lists(archive, site, LATER_TIMESTAMP).rows
    assert rows_of(current_lists_df, "day", "n_samples") == [(date(2024, 1, 1), 1)] * 4


def test_latest_export_day_excludes_today_and_future_dates(spark, make_archive):
    listing = [
        (path, 0)
        for day in ("2025-08-22", "2025-08-23", "2031-01-01")
        for path in build_daily_export_files(day, THIRD_DAY_SAMPLES)
    ]
    assert rows_of(
        latest_export_day(spark, make_archive(export_files=listing).folder.uri)
    ) == [(date(2025, 8, 22),)]

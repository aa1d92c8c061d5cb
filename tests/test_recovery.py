"""Tests for recovery from interrupted ingestion, purging of expired data, and the file string index."""

import pytest

from samplelake import cli
from samplelake.plans import intake, maintenance, repair, summaries
from samplelake.queries import contents
from samplelake.settings import DAY
from samplelake.sources.archive import Archive
from tests.helpers import (
    NOW,
    SimulatedJobFailure,
    read_files,
    reopen_archive,
    rows_of,
    sample,
    sha256,
    snapshot,
    fail_at_commit,
)


@pytest.fixture
def stopped_intake(make_archive, monkeypatch):
    archive = make_archive(samples=[sample(1)], submissions=[(1, b"orphan", None, 5)])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        fail_at_commit(patch)
        intake.ingest_submissions(archive)
    return reopen_archive(archive)


def test_integrity_check_and_adoption_detect_orphan_blob_in_store(
    spark, stopped_intake
):
    integrity_df = contents.verify_blob_integrity(spark, stopped_intake.folder.uri)
    assert rows_of(integrity_df, "sha256", "status") == [
        (sha256(b"orphan"), "uncatalogued")
    ]
    assert rows_of(
        repair.adopt_orphan_blobs(stopped_intake, NOW).rows, "id", "sha256"
    ) == [(2, sha256(b"orphan"))]


def test_recovery_adopts_orphan_and_backfills_size_idempotently(stopped_intake):
    files_before = read_files(stopped_intake.store)
    rows, counts = repair.recover_from_store(stopped_intake, NOW)
    assert rows_of(rows) == [(sha256(b"orphan"), 6, "uncatalogued", 2, 1)]
    assert counts == {
        "adopted": 1,
        "objects_seen": 1,
        "sizes_filled": 1,
        "sizes_still_null": 1,
    }
    assert rows_of(repair.recover_from_store(stopped_intake, NOW).rows) == [
        (sha256(b"orphan"), 6, "ok", None, 0)
    ]
    assert read_files(stopped_intake.store) == files_before


@pytest.fixture
def with_expired_data(make_archive):
    users = [(1, 5, "192.0.2.1"), (2, NOW, "198.51.100.2")]
    return make_archive(
        users=users, api_calls=[(NOW - 400 * DAY, "x", 1), (NOW, "x", 2), (NOW, "x", 3)]
    )


def test_purged_output_excludes_expired_data(spark, with_expired_data, tmp_path):
    files_before = read_files(with_expired_data.folder)
    purged = Archive(spark, tmp_path / "purged", base=with_expired_data.folder.uri)
    rows, counts = maintenance.purge_expired_data(purged, NOW)
    assert rows_of(rows.drop("day")) == [
        ("api_calls", 2, 1, 2),
        ("api_calls_daily", 1, 0, 1),
        ("users", 1, 0, 0),
        ("users", 1, 1, 0),
    ]
    assert counts["folders_left"] == 0 and not any(
        b"192.0.2.1" in data for data in read_files(purged.folder).values()
    )
    assert read_files(with_expired_data.folder) == files_before


def test_purge_reports_files_from_previous_runs_without_deleting_them(
    with_expired_data,
):
    maintenance.purge_expired_data(with_expired_data, NOW)
    files = read_files(with_expired_data.folder)
    tables = snapshot(with_expired_data, "users", "api_calls_daily")
    assert (
        maintenance.purge_expired_data(reopen_archive(with_expired_data), NOW).counts[
            "folders_left"
        ]
        == 6
    )
    assert files.items() <= read_files(with_expired_data.folder).items()
    assert snapshot(with_expired_data, *tables) == tables


def test_string_index_stores_maximal_printable_runs_and_supports_lookup(make_archive):
    archive = make_archive(
        blobs=[("b", b"abcd\0abcd\x7fabc\nabcde"), ("a", b"\xffabcd"), ("c", None)],
        samples=[sample(1, sha256="b", added=9), sample(2, sha256="b", added=7)],
    )
    assert rows_of(summaries.index_file_strings(archive).rows) == [
        ("abcd", 2, 3, "a", 7),
        ("abcde", 1, 1, "b", 7),
    ]
    assert sorted(cli.files_with_string(archive, "abcd")) == ["a", "b"]

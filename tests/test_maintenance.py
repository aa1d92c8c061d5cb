import json
from datetime import date

import pytest

from samplelake.operators import statistics
from samplelake.plans import enrichment, maintenance, repair
from samplelake.settings import DAY
from samplelake.sources.archive import Archive
from tests.helpers import (
    NOW,
    SimulatedJobFailure,
    reopen_archive,
    rows_of,
    sample,
    snapshot,
    fail_at_commit,
)

USAGE_TABLES = ("api_calls", "api_calls_daily")
RAW_CUTOFF = NOW - 30 * DAY


@pytest.mark.parametrize(
    "job, arguments, table, may_change",
    [
        (maintenance.scrub_inactive_users, [NOW], "users", ["last_login_ip_address"]),
        (maintenance.backfill_sample_sizes, [], "samples", ["size"]),
        (maintenance.anonymize_deleted_users, [], "api_calls", ["user_id"]),
        (maintenance.anonymize_deleted_users, [], "api_calls_daily", ["user_id"]),
        (
            repair.requeue_stranded_tasks,
            [NOW],
            "url_tasks",
            ["started_at", "finished_at"],
        ),
        (enrichment.retype_catalog, [], "samples", ["ftype"]),
        (
            enrichment.enrich_pending_samples,
            [],
            "samples",
            ["pending", "ftype", "ssdeep", "size"],
        ),
    ],
)
def test_updates_change_only_target_columns_and_are_idempotent(
    odd_archive, job, arguments, table, may_change
):
    before = odd_archive.read(table)
    job(odd_archive, *arguments)
    after = odd_archive.read(table)
    assert rows_of(after) != rows_of(before)
    assert rows_of(after.drop(*may_change)) == rows_of(before.drop(*may_change))
    job(reopen_archive(odd_archive), *arguments)
    assert snapshot(odd_archive, table) == {table: rows_of(after)}


@pytest.mark.parametrize(
    "job, arguments, tables",
    [
        (maintenance.roll_up_api_calls, [NOW], USAGE_TABLES),
        (maintenance.refresh_stats_cache, [NOW], ["stats_cache"]),
        (repair.adopt_orphan_blobs, [NOW], ["samples"]),
        (
            repair.merge_duplicate_samples,
            [],
            ["samples", "sample_sources", "merged_sample_ids"],
        ),
    ],
)
def test_jobs_are_idempotent(odd_archive, job, arguments, tables):
    before = snapshot(odd_archive, *tables)
    job(odd_archive, *arguments)
    after = snapshot(odd_archive, *tables)
    job(reopen_archive(odd_archive), *arguments)
    assert snapshot(odd_archive, *tables) == after != before


def test_rollup_merges_partial_days_and_moves_old_calls_through_both_tiers(
    make_archive,
):
    calls = [
        (RAW_CUTOFF - 1, "x", 1),
        (RAW_CUTOFF, "x", 1),
        (None, "x", 1),
        (NOW - 366 * DAY, "x", 1),
    ]
    daily = [(date(2024, 8, 22), "x", None, 4), (date(2024, 8, 23), "x", 1, 2)]
    archive = make_archive(api_calls=calls, api_calls_daily=daily)
    counts = maintenance.roll_up_api_calls(archive, NOW).counts
    assert counts == {
        "tier1_removed": 2,
        "tier1_summaries": 2,
        "tier2_removed": 1,
        "tier2_summaries": 1,
    }
    maintenance.roll_up_api_calls(archive, NOW + 1)
    assert snapshot(archive, *USAGE_TABLES) == {
        "api_calls": [(None, "x", 1)],
        "api_calls_daily": [
            (date(2024, 8, 22), "x", None, 5),
            daily[1],
            (date(2025, 7, 24), "x", 1, 2),
        ],
    }


def test_incremental_rollup_matches_single_run_and_preserves_call_count(
    spark, odd_archive, odd_data, tmp_path
):
    def count_calls(archive):
        return statistics.api_calls_all_time(*map(archive.read, USAGE_TABLES)).first()

    total = count_calls(odd_archive)
    maintenance.roll_up_api_calls(odd_archive, NOW)
    incremental = Archive(spark, tmp_path / "steps", base=odd_data)
    for now in (NOW - 5 * DAY - 1, NOW):
        maintenance.roll_up_api_calls(incremental, now)
    assert snapshot(incremental, *USAGE_TABLES) == snapshot(odd_archive, *USAGE_TABLES)
    assert count_calls(incremental) == total


def test_nightly_maintenance_restarted_after_each_job_matches_single_run(
    spark, odd_archive, odd_data, tmp_path, monkeypatch
):
    maintenance.nightly_maintenance(odd_archive, NOW)
    restarted = Archive(spark, tmp_path / "restarted", base=odd_data)
    for _ in maintenance.NIGHTLY_JOBS:
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            fail_at_commit(patch, after=True)
            maintenance.nightly_maintenance(reopen_archive(restarted), NOW)
    maintenance.nightly_maintenance(reopen_archive(restarted), NOW)
    tables = ("users", "samples", *USAGE_TABLES, "stats_cache", "maintenance_report")
    assert snapshot(restarted, *tables) == snapshot(odd_archive, *tables)


@pytest.mark.parametrize(
    "counts, expected",
    [
        (
            {"data": 10, "A": 9, "B": 8, "": 7, "C": 6, "D": 5, "E": 4, "F": 3, "G": 2},
            {"A": 9, "B": 8, "C": 6, "D": 5, "E": 4, "F": 3, "Other": 19},
        ),
        ({"Other": 5, "A": 3}, {"A": 3, "Other": 5}),
        (
            {None: 2, "😀": 2, "\uffee": 2, "é": 2, "z": 2},
            {"z": 2, "é": 2, "\uffee": 2, "😀": 2, None: 2, "Other": 0},
        ),
    ],
)
def test_stats_cache_file_type_breakdown(make_archive, counts, expected):
    types = [ftype for ftype, count in counts.items() for _ in range(count)]
    archive = make_archive(
        samples=[sample(id, ftype=ftype) for id, ftype in enumerate(types)]
    )
    cache, metrics = maintenance.refresh_stats_cache(archive, NOW)
    assert dict(rows_of(cache, "name", "value"))["file_type_breakdown"] == json.dumps(
        expected
    )
    assert metrics == {"stats_refreshed": 7}


def test_each_row_appears_once_as_valid_or_quarantined(odd_archive):
    counts = repair.validate_catalog(odd_archive, NOW).counts
    valid_df, quarantined_df = map(
        odd_archive.read, ("sound_samples", "quarantined_samples")
    )
    assert rows_of(valid_df.union(quarantined_df.drop("rules"))) == rows_of(
        odd_archive.read("samples")
    )
    assert counts == {
        "sound": valid_df.count(),
        "quarantined": quarantined_df.filter("size(rules) > 0").count(),
    }


def test_merging_duplicates_reassigns_sources_to_lowest_id(make_archive):
    canonical = sample(3, b"same", added=9, pending=1, ftype="-", size=4)
    duplicate = sample(
        5, b"same", sha256=canonical[3].upper(), md5="other", added=2, ftype=""
    )
    archive = make_archive(
        samples=[duplicate, canonical, sample(8)],
        sample_sources=[(3, "a", 7), (5, "a", 6), (5, "b", 1), (99, "c", 1)],
    )
    repair.merge_duplicate_samples(archive)
    assert snapshot(archive, "samples", "sample_sources", "merged_sample_ids") == {
        "samples": [sample(3, b"same", added=2, ftype="", size=4), sample(8)],
        "sample_sources": [(3, "a", 6), (3, "b", 1), (99, "c", 1)],
        "merged_sample_ids": [(5, 3)],
    }

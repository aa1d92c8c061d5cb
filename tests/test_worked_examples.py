"""Edge-case tests for each query, using small synthetic inputs and hand-computed expected results."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from samplelake.queries import (
    catalog,
    contents,
    downloads,
    export,
    intake,
    provenance,
    usage,
)
from samplelake.settings import DAY, HOUR
from tests.helpers import (
    PENDING_TIMESTAMP,
    NOW,
    rows_of,
    sample,
    sha256,
    task,
    epoch_to_datetime,
    write_tables,
)

# 2024-01-01 00:00:00 UTC
T = 1_704_067_200
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def day(offset):
    return JANUARY + timedelta(offset)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: rows_of(
        query(spark, write_tables(tmp_path, **tables))
    )


def test_usage_history_uses_seven_day_rolling_window(answer):
    daily = [(day(0), "x", 1, 10), (day(6), "x", None, 20), (day(7), "x", 1, 40)]
    calls = [(T + DAY - 1, "x", None), (T, None, 1), (None, "x", 1)]
    assert answer(usage.api_usage_history, api_calls=calls, api_calls_daily=daily) == [
        (day(0), None, 1, 0, 1),
        (day(0), "x", 11, 1, 11),
        (day(6), "x", 20, 20, 31),
        (day(7), "x", 40, 0, 60),
    ]


def test_top_users_breaks_user_ties_by_id_and_endpoint_ties_by_code_point(answer):
    daily = [(day(0), None, user, 1) for user in range(1, 12)]
    daily += [(day(1), "a", 50, 2), (day(30), "Z", 50, 2), (day(2), "a", None, 5)]
    expected = [
        (JANUARY, 1, 50, 4, 0.2, "Z"),
        *((JANUARY, user + 1, user, 1, 0.05, None) for user in range(1, 10)),
    ]
    assert answer(usage.top_api_users, api_calls_daily=daily) == expected


def test_peak_rate_minute_and_day_windows_are_half_open(answer):
    calls = [(T + second, "x", 1) for second in (0, 59, 60, 60, DAY, DAY)]
    assert answer(usage.api_peak_rates, api_calls=calls) == [
        (1, 6, 3, T + 59, 5, T + 59)
    ]


def test_session_continues_after_gap_of_exactly_thirty_minutes(answer):
    calls = [
        (T, "x", 1),
        (T + 1_800, "X", 1),
        (T + 1_800, "X", 1),
        (T + 3_601, None, 1),
        (T, "x", None),
    ]
    assert answer(usage.api_sessions, api_calls=calls) == [
        (1, T, T + 1_800, 3, 2),
        (1, T + 3_601, T + 3_601, 1, 0),
    ]


def test_weekly_active_users_expire_after_seven_days(answer):
    daily = [
        (day(0), "x", 1, 1),
        (day(0), "y", 1, 1),
        (day(7), "x", 2, 1),
        (day(9), "x", None, 1),
    ]
    expected = [
        (day(0), 1, 1, 1, 1),
        *((day(n), 0, 1, 1, 0) for n in range(1, 7)),
        (day(7), 1, 1, 2, 1),
    ]
    assert answer(usage.api_active_users, api_calls_daily=daily) == expected


def test_user_stays_in_cohort_after_inactive_month(answer):
    daily = [
        (day(30), "x", 1, 1),
        (day(0), "x", 2, 1),
        (MARCH, "x", 1, 1),
        (FEBRUARY, "x", 3, 1),
    ]
    expected = [(JANUARY, 0, 2, 1.0), (JANUARY, 2, 1, 0.5), (FEBRUARY, 0, 1, 1.0)]
    assert answer(usage.api_retention_cohorts, api_calls_daily=daily) == expected


def test_usage_spike_baseline_is_lower_median(answer):
    totals = {1: [1, 2, 3, 4, 5, 6, 30], 2: [1, 2, 3, 4, 5, 6, 29], 3: [1, 1, 1, 1, 99]}
    daily = [
        (day(n), "x", user, calls)
        for user, history in totals.items()
        for n, calls in enumerate(history)
    ]
    assert answer(usage.api_usage_spikes, api_calls_daily=daily) == [
        (1, day(6), 30, 3, 6)
    ]


def test_shared_addresses_include_login_exactly_ninety_days_old(answer):
    users = [
        (1, NOW - 90 * DAY - 1, "a"),
        (2, NOW - 90 * DAY, "a"),
        (3, NOW, "a"),
        (4, NOW, "a "),
        (5, NOW, ""),
    ]
    calls = [(None, "x", 3), (None, "x", 3), (T, "x", 1)]
    assert answer(
        usage.shared_login_addresses, users=[*users, (6, NOW, "")], api_calls=calls
    ) == [("a", 2, 2, 1, 2)]


SOURCES = [
    (1, "x://a/1", 10),
    (1, "x://A/1", 10),
    (1, "x://b/", 14),
    (1, "x://b/", 99),
    (1, "free", 50),
]
SOURCES += [(2, "x://a/1", 20), (3, "x://b/", 30), (3, "x://a/1", 30)]


def test_first_source_breaks_ties_by_code_point(answer):
    expected = [(1, 4, 2, "x://A/1", 10, 99), (4, 0, 0, None, None, None)]
    assert (
        answer(
            provenance.sample_provenance,
            samples=[sample(1), sample(4)],
            sample_sources=SOURCES,
        )
        == expected
    )


def test_host_profile_counts_distinct_samples_per_file_type(answer):
    samples = [sample(1, ftype="gzip"), sample(2, ftype="Zip"), sample(3, ftype="data")]
    expected = [("a", 2, 3, 1, 10, 30, "Zip"), ("b", 1, 2, 0, 14, 99, "gzip")]
    assert (
        answer(provenance.source_host_profile, samples=samples, sample_sources=SOURCES)
        == expected
    )


def test_payload_history_breaks_timestamp_ties_by_id(answer):
    sources = [(2, "u", 5), (1, "u", 5), (1, "u", 9), (3, "u", 7), (1, "U", 1)]
    expected = [("u", 1, 1, 5, 5), ("u", 2, 2, 5, 7), ("u", 3, 3, 7, None)]
    assert answer(provenance.url_payload_history, sample_sources=sources) == expected


def test_spread_origin_breaks_ties_by_host(answer):
    assert answer(provenance.host_spread_edges, sample_sources=SOURCES) == [
        ("a", "b", 2, 0, 2.0)
    ]


def test_embedded_urls_end_at_quotes_and_preserve_case(answer):
    blobs = [("f", b"'HTTP://A/x'\0HTTP://A/x\xff http:// <https:///y>")]
    expected = [("f", "HTTP://A/x", 2, "a", 3), ("f", "https:///y", 1, None, 0)]
    assert (
        answer(provenance.embedded_urls, blobs=blobs, sample_sources=SOURCES)
        == expected
    )


def test_pending_status_depends_only_on_start_time(answer):
    tasks = [
        task(9, "//hashdepot"),
        task(3, "//HashDepot", finished=epoch_to_datetime(T)),
        task(1, "u", None),
    ]
    expected = [(3, 1, "//HashDepot", False), (9, 2, "//hashdepot", True)]
    assert answer(downloads.next_url_tasks, url_tasks=tasks) == expected


def test_latency_percentiles_use_nearest_rank(answer):
    tasks = [
        task(
            n,
            "u",
            epoch_to_datetime(T + n),
            epoch_to_datetime(T + 3 * n),
            epoch_to_datetime(T),
        )
        for n in range(1, 21)
    ]
    tasks += [
        task(
            21,
            "u",
            epoch_to_datetime(T - 1),
            epoch_to_datetime(T),
            epoch_to_datetime(T),
        ),
        task(22, "u", created=epoch_to_datetime(T + DAY)),
    ]
    expected = [
        (day(0), 21, 20, 10, 19, 20, 38),
        (day(1), 1, 0, None, None, None, None),
    ]
    assert answer(downloads.url_queue_latency, url_tasks=tasks) == expected


def test_backlog_reflects_state_changes_at_hour_boundary(answer):
    tasks = [
        task(
            1,
            "u",
            epoch_to_datetime(T + HOUR),
            epoch_to_datetime(T + 2 * HOUR),
            epoch_to_datetime(T),
        )
    ]
    tasks += [
        task(
            2,
            "u",
            epoch_to_datetime(NOW),
            PENDING_TIMESTAMP,
            epoch_to_datetime(NOW + 5),
        )
    ]
    nonzero_rows = [
        row
        for row in answer(downloads.url_queue_backlog, url_tasks=tasks)
        if row[1:] != (0, 0)
    ]
    assert nonzero_rows == [
        (datetime(2024, 1, 1), 1, 0),
        (datetime(2024, 1, 1, 1), 0, 1),
        (epoch_to_datetime(NOW), 0, 1),
    ]


def test_store_reconciliation_reports_each_status(answer):
    a, b, c, d, e = (letter * 64 for letter in "abcde")
    samples = [
        sample(1, sha256=b.upper()),
        sample(2, sha256=c),
        sample(3, sha256=d, size=4),
        sample(4, sha256=e),
    ]
    objects = [
        (f"aaa/aaa/aaa/{a}", 1),
        (f"x/\u00a0{c}", 2),
        (f"ddd/ddd/ddd/{d}", 3),
        (f"eee/eee/eee/{e}", 5),
        (e, 6),
    ]
    assert answer(contents.reconcile_store, samples=samples, objects=objects) == [
        (a, "orphan", 0, 1, 1, 0),
        (b, "missing", 1, 0, None, 0),
        (c, "misplaced", 1, 1, None, 2),
        (d, "size_mismatch", 1, 1, 3, 0),
        (e, "ok", 1, 2, 5, 6),
    ]


def test_blob_integrity_check_reports_each_status(answer):
    blobs = [("gone", None), ("cut", b""), (sha256(b"1"), b"1"), (sha256(b"22"), b"22")]
    blobs += [(sha256(b"333").upper(), b"333")]
    samples = [sample(1, b"22"), sample(2, b"22", sha1=""), sample(3, b"333")]
    status_by_size = {
        row[2]: row[3]
        for row in answer(contents.verify_blob_integrity, blobs=blobs, samples=samples)
    }
    assert status_by_size == {
        None: "unreadable",
        0: "corrupt",
        1: "uncatalogued",
        2: "catalog_mismatch",
        3: "ok",
    }


def test_export_audit_reports_each_daily_status(answer):
    def make_export_files(day_offset, n_files, written_at):
        names = [
            f"hashdepot_fileList.{day(day_offset)}{suffix}.txt"
            for suffix in (".all", "", ".sha1", ".sha256")
        ]
        return [
            (f"{day(day_offset)}/{name}", written_at)
            for name in [*names, "hashes.txt"][:n_files]
        ]

    files = (
        make_export_files(1, 3, NOW)
        + make_export_files(2, 4, NOW)
        + make_export_files(3, 5, T + 3 * DAY - 1)
        + make_export_files(4, 5, T + 4 * DAY)
    )
    samples = [sample(n, added=T + n * DAY) for n in range(5)]
    assert answer(export.audit_export_folder, samples=samples, export_files=files) == [
        (day(0), "absent", 1, 0, 1),
        (day(1), "incomplete", 1, 3, 0),
        (day(2), "no_manifest", 1, 4, 0),
        (day(3), "stale", 1, 4, 1),
        (day(4), "complete", 1, 4, 0),
    ]


def test_catalog_growth_groups_uninformative_file_types_as_null(answer):
    rows = [(0, "-", 5), (30, "data", None), (0, None, -1), (0, "ELF", 2), (60, "", 10)]
    samples = [
        sample(id, added=T + n * DAY, ftype=ftype, size=size)
        for id, (n, ftype, size) in enumerate(rows)
    ]
    assert answer(catalog.catalog_growth, samples=samples) == [
        (JANUARY, None, 3, 1, 4, 3, 4, 0.75),
        (JANUARY, "ELF", 1, 0, 2, 1, 2, 0.25),
        (MARCH, None, 1, 0, 10, 4, 14, 1.0),
    ]


def test_duplicate_file_is_not_a_hash_collision(answer):
    samples = [
        sample(1, b"a", md5="f" * 32),
        sample(2, b"a", md5="f" * 32),
        sample(5, b"b", md5="F" * 32),
    ]
    samples += [sample(6, md5=""), sample(7, md5="")]
    assert answer(catalog.weak_hash_collisions, samples=samples) == [
        ("md5", "f" * 32, 2, 3, 1, 5)
    ]


def test_md5_and_sha256_lookups_can_return_different_ids(answer):
    md5 = hashlib.md5(b"").hexdigest()
    samples = [
        sample(1, md5=md5.upper()),
        sample(2, md5=md5),
        sample(3, b""),
        sample(4, b""),
    ]
    submissions = [(1, b"", None, T), (1, b"", None, T), (2, None, None, T)]
    expected = [(1, md5, sha256(b""), 2, 3), (2, None, None, None, None)]
    assert (
        answer(intake.lookup_sample_ids, samples=samples, submissions=submissions)
        == expected
    )


def test_lowest_seq_counts_as_new_regardless_of_timestamp(answer):
    submissions = [
        (1, b"new", None, T + DAY),
        (2, b"new", None, T),
        (3, b"known", None, T),
        (4, b"", None, T),
    ] * 2
    expected = [(day(0), 1, 0, 2, 0, 8), (day(1), 0, 1, 0, 3, 0)]
    assert (
        answer(
            intake.intake_savings,
            samples=[sample(1, b"known")],
            submissions=submissions,
        )
        == expected
    )


def test_entropy_in_bits(answer):
    blobs = [("a", b"\t\t\x0b\x7f"), ("b", bytes(range(256))), ("c", b"~"), ("d", b"")]
    expected = [
        ("a", 4, 3, 1.5, 0.5),
        ("b", 256, 256, 8.0, 98 / 256),
        ("c", 1, 1, 0.0, 1.0),
    ]
    assert answer(contents.payload_entropy, blobs=blobs) == [
        pytest.approx(row) for row in expected
    ]

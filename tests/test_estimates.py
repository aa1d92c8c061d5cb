"""Test that approximate results stay within their documented error bounds."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from samplelake.plans import maintenance, summaries
from samplelake.queries import catalog, usage
from samplelake.queries.common import SQL_USAGE
from samplelake.sources.archive import Archive
from tests.helpers import (
    NOW,
    run_query,
    read_files,
    in_order,
    rows_of,
    sample,
    write_tables,
)


@pytest.fixture(scope="module")
def many_keys(tmp_path_factory):
    """Write a dataset with more users, (user, endpoint) pairs and sizes than the sketches can represent exactly."""
    rng = random.Random(10)
    calls = [(NOW - user, "rare", user) for user in range(100, 60_000)]
    calls += [(NOW, "a b", -user) for user in range(1, 40) for _ in range(5 * user)]
    rng.shuffle(calls)
    samples = [
        sample(id, size=int(rng.paretovariate(0.7) * 1_000)) for id in range(60_000)
    ]
    submissions = [
        (seq, f"file {seq}".encode(), None, 0) for seq in range(55_000, 70_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        api_calls=calls,
        samples=samples,
        submissions=submissions,
    )


@pytest.fixture(params=["sample_data", "odd_data", "many_keys"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_users_within_error_bounds(spark, folder):
    exact = run_query(
        folder,
        f"""WITH {SQL_USAGE}
            SELECT date_trunc('month', day)::DATE AS month, endpoint, sum(calls), count(DISTINCT user_id) FROM usage
            WHERE user_id IS NOT NULL AND endpoint IS NOT NULL GROUP BY month, ROLLUP (endpoint)""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in in_order(exact)
    ]
    assert rows_of(usage.approx_distinct_api_users(spark, folder)) == expected


def test_user_estimates_are_preserved_after_anonymization(make_archive):
    old, recent = date(2020, 1, 1), date(2025, 8, 1)
    archive = make_archive(
        api_calls_daily=[
            (day, "x", user, 2) for day in (old, recent) for user in range(5)
        ],
        users=[(1, 0, "")],
    )
    before = rows_of(summaries.summarize_api_users(archive).rows)
    maintenance.roll_up_api_calls(archive, NOW)
    maintenance.anonymize_deleted_users(archive)
    assert rows_of(summaries.summarize_api_users(archive).rows) == before
    assert before == [
        (day, endpoint, 10, 5) for day in (old, recent) for endpoint in (None, "x")
    ]


def test_approx_size_quantiles_within_error_bounds(spark, folder):
    sizes = dict(
        run_query(
            folder,
            "SELECT ftype, list(size ORDER BY size) FROM samples WHERE size >= 0 GROUP BY ftype",
        )
    )
    rows = rows_of(catalog.approx_size_quantiles(spark, folder))
    assert {row[0] for row in rows} == set(sizes)
    for ftype, n, *estimates, max_size in rows:
        assert (n, max_size) == (len(sizes[ftype]), sizes[ftype][-1])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in sizes[ftype][
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )


def test_approx_heavy_callers_within_error_bounds(spark, folder):
    exact = Counter(
        pair
        for pair in run_query(folder, "SELECT user_id, endpoint FROM api_calls")
        if None not in pair
    )
    estimates = {
        (user, endpoint): n
        for user, endpoint, n in rows_of(usage.approx_heavy_callers(spark, folder))
    }
    total = exact.total()
    assert (
        estimates.keys()
        >= {pair for pair, n in exact.items() if n >= 0.002 * total}
        != set()
    )
    assert all(
        exact[pair] >= 0.001 * total and abs(n - exact[pair]) <= 0.0005 * total
        for pair, n in estimates.items()
    )


def test_hash_filter_is_compact_and_has_no_false_negatives(spark, folder, tmp_path):
    archive = Archive(spark, tmp_path, base=folder)
    summaries.publish_hash_filter(archive)
    size = sum(map(len, read_files(tmp_path / "known_hash_filter").values()))
    assert size <= 3 * archive.read("samples").count() + 64_000

    archive.commit({"samples": []})
    screened = rows_of(summaries.screen_submissions(archive).rows)
    exact = run_query(
        folder,
        """SELECT sha256(content) AS hash, count(DISTINCT seq), hash IN (SELECT lower(sha256) FROM samples)
           FROM submissions WHERE octet_length(content) > 0 GROUP BY hash ORDER BY hash""",
    )
    assert [row[:2] for row in screened] == [row[:2] for row in exact]
    confusion_matrix = Counter(
        (actual[2], predicted[2]) for actual, predicted in zip(exact, screened)
    )
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 3

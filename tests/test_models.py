import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from samplelake.plans import learning
from samplelake.queries.common import SQL_UNSET_TIMESTAMP, SQL_USAGE
from samplelake.queries.downloads import URL_TASK_YIELD_SQL
from samplelake.sources.archive import Archive
from tests.helpers import (
    NOW,
    run_query,
    assert_matches_sql,
    rows_of,
    sample,
    sha256,
    task,
    epoch_to_datetime,
)

TEST_START_DATE = date(2025, 3, 1)
FORECAST_START = date(2025, 8, 9)


@pytest.fixture(params=["sample_data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def archive(spark, folder, tmp_path):
    return Archive(spark, tmp_path, base=folder)


def test_file_type_classifier_accuracy_on_held_out_files(archive, folder, sample_data):
    predictions, metrics = learning.learn_file_types(archive)
    assert_matches_sql(
        predictions.drop("predicted"),
        """SELECT sha256, CASE WHEN label IS NULL THEN 'unlabelled' WHEN sha256[-1] IN ('0', '1', '2', '3')
                               THEN 'test' ELSE 'train' END AS split, label
           FROM blobs LEFT JOIN (SELECT sha256, arg_min(ftype, id) AS label FROM samples
                                 WHERE pending = 0 AND ftype NOT IN ('', '-', 'data') GROUP BY 1) USING (sha256)
           WHERE octet_length(content) > 0""",
        folder,
    )
    rows = predictions.collect()
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    accuracy = np.mean(
        [row.predicted == row.label for row in rows if row.split == "test"]
    )
    assert metrics["test_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= 0.7 or folder != sample_data


def test_classifier_learns_unknown_formats_without_label_leakage(make_archive):
    rng = random.Random(11)
    files = [
        magic + rng.randbytes(200)
        for magic in (b"\x80ONE", b"\x81TWO")
        for _ in range(30)
    ]
    labels = [
        "held out" if sha256(data)[-1] in "0123" else data[1:4].decode()
        for data in files
    ]
    archive = make_archive(
        blobs=[(sha256(data), data) for data in files],
        samples=[
            sample(id, data, ftype=label)
            for id, (data, label) in enumerate(zip(files, labels))
        ],
    )
    predictions = rows_of(
        learning.learn_file_types(archive).rows, "sha256", "predicted"
    )
    assert predictions == sorted((sha256(data), data[1:4].decode()) for data in files)


def test_classifier_predicts_hundreds_of_classes(like_a_cluster, make_archive):
    rng = random.Random(14)
    magics = [b"\x90\x91" + rng.randbytes(4) for _ in range(400)]
    files = [
        (magic + rng.randbytes(60), magic.hex()) for magic in magics for _ in range(12)
    ]
    archive = make_archive(
        blobs=[(sha256(data), data) for data, _ in files],
        samples=[
            sample(id, data, ftype=label) for id, (data, label) in enumerate(files)
        ],
    )
    predictions, metrics = learning.learn_file_types(archive)
    assert (
        metrics["test_accuracy"] > 0.99
        and len(set(rows_of(predictions, "predicted"))) == 400
    )


@pytest.mark.parametrize("ftype, expected", [("ELF", "ELF"), ("data", None)])
def test_classifier_handles_single_class_or_no_labels(make_archive, ftype, expected):
    archive = make_archive(
        blobs=[("f", b"x"), ("e", b"y")], samples=[sample(1, sha256="f", ftype=ftype)]
    )
    assert (
        rows_of(learning.learn_file_types(archive).rows, "predicted")
        == [(expected,)] * 2
    )


def test_task_yield_auc_on_held_out_tasks(archive, folder, sample_data):
    scored_df, metrics = learning.predict_task_yield(archive, TEST_START_DATE)
    assert_matches_sql(
        scored_df.drop("score"),
        f"""SELECT id, if(started_at < '{TEST_START_DATE}', 'train', 'test') AS split, n_samples > 0 AS label
            FROM ({URL_TASK_YIELD_SQL}) JOIN url_tasks ON id = task_id
            UNION ALL SELECT id, 'waiting', NULL FROM url_tasks WHERE started_at = {SQL_UNSET_TIMESTAMP}""",
        folder,
    )
    rows = scored_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.split == "test"]
    positive_scores, negative_scores = (
        [row.score for row in held_out if row.label is label] for label in (True, False)
    )
    auc = np.mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )
    assert metrics["test_auc"] == pytest.approx(auc, abs=0.002)
    assert auc >= 0.72 or folder != sample_data


@pytest.mark.parametrize("sources", [[], [(1, "u", 100)]])
def test_task_yield_handles_single_class_training_set(make_archive, sources):
    archive = make_archive(
        url_tasks=[
            task(1, "u", epoch_to_datetime(100), epoch_to_datetime(100)),
            task(2, "u"),
        ],
        sample_sources=sources,
    )
    assert (
        rows_of(learning.predict_task_yield(archive, TEST_START_DATE).rows, "score")
        == [(len(sources),)] * 2
    )


def test_clustering_converges_and_is_no_worse_than_top_endpoint_baseline(
    archive, folder
):
    calls = defaultdict(dict)
    endpoint_calls_sql = f"""WITH {SQL_USAGE} SELECT user_id, endpoint, sum(calls) FROM usage
                       WHERE user_id IS NOT NULL AND endpoint IS NOT NULL GROUP BY ALL"""
    for user, endpoint, n in run_query(folder, endpoint_calls_sql):
        calls[user][endpoint] = n
    totals = {
        user: sum(counts.values())
        for user, counts in sorted(calls.items())
        if sum(counts.values()) >= 20
    }
    endpoints = sorted({endpoint for user in totals for endpoint in calls[user]})
    profiles = np.array(
        [
            [calls[user].get(endpoint, 0) / n for endpoint in endpoints]
            for user, n in totals.items()
        ]
    )

    def compute_centroids(labels):
        return {
            label: profiles[np.array(labels) == label].mean(axis=0)
            for label in set(labels)
        }

    def compute_distances(labels):
        centroids = compute_centroids(labels)
        return np.array(
            [
                math.dist(profile, centroids[label])
                for profile, label in zip(profiles, labels)
            ]
        )

    users, n_calls, clusters, distances = zip(
        *rows_of(learning.cluster_api_users(archive).rows)
    )
    centroids = compute_centroids(clusters)
    assert dict(zip(users, n_calls)) == totals and set(clusters) <= set(range(5))
    assert distances == pytest.approx(compute_distances(clusters), abs=1e-7)
    min_distances = np.array(
        [
            min(math.dist(profile, centroid) for centroid in centroids.values())
            for profile in profiles
        ]
    )
    assert np.mean(min_distances < compute_distances(clusters) - 1e-9) <= 0.01

    top_endpoints = profiles.argmax(axis=1).tolist()
    most_common = [
        top_endpoint
        for top_endpoint, _ in Counter(sorted(top_endpoints)).most_common(4)
    ]
    baseline_labels = [
        top_endpoint if top_endpoint in most_common else -1
        for top_endpoint in top_endpoints
    ]
    assert (
        np.sum(np.square(distances))
        <= np.sum(compute_distances(baseline_labels) ** 2) + 1e-9
    )
    for cluster, endpoint, share in rows_of(archive.read("user_cluster_means")):
        assert share == pytest.approx(centroids[cluster][endpoints.index(endpoint)])


def test_clustering_separates_profiles_with_same_top_endpoint(make_archive):
    secondary_endpoints = {user: "ab"[user % 2] for user in range(60)}
    daily = [
        (TEST_START_DATE, name, user, n)
        for user, secondary in secondary_endpoints.items()
        for name, n in (("x", 30), (secondary, 9))
    ]
    users = learning.cluster_api_users(make_archive(api_calls_daily=daily)).rows
    assert max(rows_of(users, "distance")) < (1e-7,)


def test_endpoint_features_do_not_collide(make_archive):
    endpoints = ["/api/e1035", "/api/e297", "a", "b", "c"]
    archive = make_archive(
        api_calls_daily=[
            (TEST_START_DATE, endpoints[user % 5], user, 20) for user in range(50)
        ]
    )
    users = rows_of(
        learning.cluster_api_users(archive).rows, "user_id", "cluster", "distance"
    )
    assert (
        len({(user % 5, cluster) for user, cluster, _ in users})
        == len({cluster for _, cluster, _ in users})
        == 5
    )
    assert max(distance for *_, distance in users) < 1e-7


def test_forecast_beats_seasonal_naive_baseline(archive, folder, sample_data):
    forecasts, metrics = learning.forecast_api_load(archive, FORECAST_START)
    assert_matches_sql(
        forecasts.drop("forecast"),
        f"""WITH {SQL_USAGE}
            SELECT endpoint, DATE '{FORECAST_START}' + n::INT AS day,
                   sum(if(usage.day = DATE '{FORECAST_START}' + n::INT, calls, 0)) AS actual,
                   sum(if(usage.day = DATE '{FORECAST_START}' + n::INT % 7 - 7, calls, 0)) AS baseline
            FROM usage, range(14) days(n) WHERE endpoint IS NOT NULL
            GROUP BY endpoint, n HAVING min(usage.day) < '{FORECAST_START}'""",
        folder,
    )
    rows = forecasts.collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert metrics["forecast_squared_error"] == pytest.approx(
        sum((row.forecast - row.actual) ** 2 for row in rows)
    )
    assert (
        metrics["forecast_squared_error"] < metrics["baseline_squared_error"]
        or folder != sample_data
    )


def test_forecast_extrapolates_trend_and_weekly_seasonality_without_leakage(
    make_archive,
):
    def get_daily_calls(day_offset):
        return (50 + day_offset // 7) * (0, 1, 5, 5, 4, 4, 3)[day_offset % 7]

    history = [
        (FORECAST_START + timedelta(n), "x", None, get_daily_calls(n))
        for n in range(-140, 0)
        if get_daily_calls(n)
    ]
    archive = make_archive(
        api_calls_daily=history + [(FORECAST_START, "x", None, 10**6)],
        api_calls=[(NOW, "new", 1)],
    )
    forecasts = rows_of(
        learning.forecast_api_load(archive, FORECAST_START).rows, "day", "forecast"
    )
    assert [forecast for _, forecast in forecasts] == pytest.approx(
        [get_daily_calls(n) for n in range(14)]
    )

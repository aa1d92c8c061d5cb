import random

from pyspark.sql.functions import count

from samplelake.operators import queue_history
from samplelake.queries import downloads
from tests.helpers import assert_matches_sql, rows_of, sample, task, epoch_to_datetime

# An epoch timestamp aligned to a time bucket boundary at every bucket size.
BOUNDARY = 2**30


def test_task_yield_matches_sql_for_varied_intervals_near_bucket_boundaries(
    spark, make_archive, tmp_path
):
    rng = random.Random(14)

    def random_epoch():
        return (
            BOUNDARY + rng.randint(-5, 5) * 64 ** rng.randrange(5) + rng.randint(-1, 1)
        )

    archive = make_archive(
        url_tasks=[
            task(
                id,
                rng.choice("aab"),
                epoch_to_datetime(random_epoch()),
                epoch_to_datetime(random_epoch()),
            )
            for id in range(1_500)
        ],
        sample_sources=[
            (rng.randrange(400), rng.choice("aab"), random_epoch()) for _ in range(300)
        ]
        * 2,
        samples=[sample(id, added=random_epoch()) for id in range(0, 400, 9)],
    )
    yields = downloads.url_task_yield(spark, archive.folder.uri)
    assert_matches_sql(yields, downloads.URL_TASK_YIELD_SQL, tmp_path / "archive")


def test_interval_aggregation_bounds_row_count_for_hot_url(spark, make_archive):
    tasks = make_archive(
        url_tasks=[
            task(
                1,
                "u",
                epoch_to_datetime(BOUNDARY + 1),
                epoch_to_datetime(BOUNDARY + 50_000),
            )
        ]
    ).read("url_tasks")
    sources = spark.range(200_000).selectExpr(
        "id", "'u' AS source", f"{BOUNDARY} + id div 2 AS added"
    )
    buckets = queue_history.aggregate_sources_by_interval(
        queue_history.finished_task_intervals(tasks), sources, count("*").alias("n")
    )
    n_rows, n_source_rows = buckets.selectExpr("count(*)", "sum(n)").first()
    assert n_source_rows == 100_000 and n_rows < 200


def test_repeat_aggregation_bounds_row_count_for_many_repeated_samples(
    spark, make_archive
):
    tasks = make_archive(
        url_tasks=[
            task(
                1,
                "u",
                epoch_to_datetime(BOUNDARY + 1),
                epoch_to_datetime(BOUNDARY + 50_000),
            )
        ]
    ).read("url_tasks")
    sources = spark.range(100_000).selectExpr(
        "id % 20000 AS id", "'u' AS source", f"{BOUNDARY} + id AS added"
    )
    repeats = queue_history.count_repeats_by_interval(
        queue_history.finished_task_intervals(tasks), sources
    )
    n_rows, n_repeats = repeats.selectExpr("count(*)", "sum(n_repeats)").first()
    assert n_repeats == 50_000 - 20_000 and n_rows < 200


def test_task_yield_counts_distinct_samples_per_interval(
    spark, like_a_cluster, make_archive
):
    intervals = [
        (0, 10),
        (0, 9),
        (1, 9),
        (10, 100_000),
        (0, 100_000),
        (11, 99_999),
        (10, 0),
    ]
    archive = make_archive(
        url_tasks=[
            task(
                id,
                "u",
                epoch_to_datetime(BOUNDARY + start),
                epoch_to_datetime(BOUNDARY + end),
            )
            for id, (start, end) in enumerate(intervals)
        ],
        sample_sources=[(7, "u", BOUNDARY + offset) for offset in (0, 10, 10, 100_000)]
        + [
            (8, "u", BOUNDARY + 10),
            (8, "u", BOUNDARY + 11),
            (7, "other", BOUNDARY + 5),
        ],
        samples=[sample(7, added=BOUNDARY), sample(8, added=BOUNDARY - 1)],
    )
    assert rows_of(downloads.url_task_yield(spark, archive.folder.uri)) == [
        (0, "new_sample", 2, 7),
        (1, "new_sample", 1, 7),
        (2, "nothing", 0, None),
        (3, "new_source", 2, 7),
        (4, "new_sample", 2, 7),
        (5, "new_source", 1, 8),
        (6, "nothing", 0, None),
    ]

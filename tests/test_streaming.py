"""Test that streaming jobs match batch results regardless of micro-batch boundaries, duplicates or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from samplelake.operators.downloads import logged_outcomes
from samplelake.operators.intake import logged_contents
from samplelake.plans import enrichment
from samplelake.plans import intake as batch_intake
from samplelake.queries import streams
from samplelake.queries.downloads import PROCESS_URL_TASKS_SQL
from samplelake.sources.archive import Archive
from samplelake.streaming import history, intake, monitoring
from samplelake.streaming.runner import read_inbox, replay
from tests import brute_force, odd_rows
from tests.helpers import (
    NOW,
    run_query,
    assert_matches_sql,
    read_files,
    in_order,
    reopen_archive,
    rows_of,
    sample,
    sha256,
    fail_at_commit,
    task,
    write_table,
)


@pytest.fixture
def interrupted(spark, odd_archive, tmp_path, monkeypatch):
    """Stream an edge-case table in two shuffled micro-batches, failing just after one commit and just before the other."""

    def run_with_failures(job, table, **options):
        rows = odd_rows.tables()[table]
        random.Random(9).shuffle(rows)
        for batch_index in range(2):
            write_table(
                tmp_path / "inbox" / f"{batch_index}.parquet",
                table,
                rows[batch_index::2],
            )

        def run_stream():
            stream_df = read_inbox(
                spark, table, str(tmp_path / "inbox"), files_per_batch=1
            )
            job(reopen_archive(odd_archive), stream_df, **options).awaitTermination()

        for after_commit in (True, False):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                fail_at_commit(patch, after=after_commit)
                run_stream()
        run_stream()
        return reopen_archive(odd_archive)

    return run_with_failures


@pytest.fixture
def in_one_batch(spark, odd_data, tmp_path):
    return Archive(spark, tmp_path / "batch", base=odd_data)


def assert_same_contents_and_sources(actual, expected):
    """Assert that two archives match, comparing samples by SHA-256 because IDs depend on arrival order."""

    def collect_state(archive):
        samples = archive.read("samples")
        sources = archive.read("sample_sources")
        assert samples.select("id").distinct().count() == samples.count()
        sources_with_hash = sources.join(samples.select("id", "sha256"), "id", "left")
        return (
            rows_of(samples.drop("id", "added")),
            rows_of(sources_with_hash, "sha256", "source"),
            read_files(archive.store),
        )

    assert collect_state(actual) == collect_state(expected)


def test_submission_stream_matches_batch(interrupted, in_one_batch, odd_data):
    archive = interrupted(intake.ingest_submissions, "submissions")
    batch_intake.ingest_submissions(in_one_batch)
    assert_same_contents_and_sources(archive, in_one_batch)

    contents = logged_contents(archive.read("submission_log"))
    assert_matches_sql(
        contents.drop("sample_id"),
        """SELECT sha256(content) AS sha256, min(seq) AS first_seq, count(DISTINCT seq) AS n_submissions,
                  min(c.id) IS NOT NULL AS known,
                  count(DISTINCT source_url) FILTER (source_url <> '' AND s.id IS NULL) AS n_new_sources
           FROM submissions
           LEFT JOIN (SELECT sha256 AS hash, min(id) AS id FROM samples GROUP BY 1) c ON hash = sha256(content)
           LEFT JOIN sample_sources s ON s.id = c.id AND source = source_url
           WHERE octet_length(content) > 0 GROUP BY content""",
        odd_data,
    )
    min_id_by_hash = dict(rows_of(archive.read("samples").groupBy("sha256").min("id")))
    assert all(
        min_id_by_hash[digest] == id
        for digest, id in rows_of(contents, "sha256", "sample_id")
    )


def test_new_samples_do_not_inherit_sources_of_deleted_samples(make_archive):
    archive = make_archive(
        samples=[sample(1)],
        sample_sources=[(2, "u", 1)],
        submissions=[(1, b"new", "u", 5)],
    )
    intake.ingest_submissions(
        archive, replay(archive, "submissions")
    ).awaitTermination()
    assert rows_of(archive.read("sample_sources")) == [(2, "u", 1), (3, "u", 5)]


def test_download_stream_matches_batch(interrupted, in_one_batch, odd_data):
    archive = interrupted(intake.ingest_downloads, "responses", now=NOW)
    batch_intake.process_url_tasks(in_one_batch, NOW)
    assert_same_contents_and_sources(archive, in_one_batch)

    response_task_ids = {
        id for id, in run_query(odd_data, "SELECT task_id FROM responses")
    }
    tasks_with_response = [
        row
        for row in rows_of(in_one_batch.read("url_tasks"))
        if row[0] in response_task_ids
    ]
    tasks_without_response = [
        row
        for row in run_query(odd_data, "FROM url_tasks")
        if row[0] not in response_task_ids
    ]
    assert rows_of(archive.read("url_tasks")) == in_order(
        tasks_with_response + tasks_without_response
    )
    assert_matches_sql(
        logged_outcomes(
            archive.read("download_log"), archive.read("sample_sources")
        ).drop("sample_id"),
        f"""SELECT id AS task_id, outcome, sha256, known,
                   CASE WHEN outcome = 'accepted' THEN known AND EXISTS (
                       FROM sample_sources s WHERE s.id = sample_id AND source = url) END AS source_known
            FROM (SELECT *, sha256 IN (SELECT sha256 FROM samples) AS known FROM ({PROCESS_URL_TASKS_SQL}))
            JOIN url_tasks USING (id)
            WHERE outcome <> 'not_pending' AND id IN (SELECT task_id FROM responses)""",
        odd_data,
    )


def test_concurrent_ingestion_streams_assign_unique_ids_in_shared_catalog(make_archive):
    archive = make_archive(
        submissions=[(1, b"both", "handed in", 5), (2, b"handed in", None, 5)],
        url_tasks=[task(1, "fetched"), task(2, "fetched")],
        responses=[(1, 200, b"fetched", None), (2, 200, b"both", None)],
    )
    jobs = {
        intake.ingest_submissions: "submissions",
        intake.ingest_downloads: "responses",
    }
    input_streams = {
        job: replay(archive, table, batches=1) for job, table in jobs.items()
    }
    for query in [
        job(reopen_archive(archive), stream_df)
        for job, stream_df in input_streams.items()
    ]:
        query.awaitTermination()
    archive.refresh()
    assert rows_of(archive.read("samples"), "id") == [(1,), (2,), (3,)]
    assert archive.read("sample_sources").distinct().count() == 3


def test_enrichment_stream_matches_batch(interrupted, in_one_batch):
    archive = interrupted(intake.enrich_pending, "samples")
    expected = enrichment.enrich_pending_samples(in_one_batch).rows.filter(
        "outcome <> 'not_pending'"
    )
    assert rows_of(archive.read("enrichments")) == rows_of(expected)
    enrichment.apply_enrichments(archive)
    assert rows_of(archive.read("samples")) == rows_of(in_one_batch.read("samples"))


def test_enrichment_looks_up_blobs_in_table_too_large_to_scan(
    spark, like_a_cluster, make_archive
):
    samples = [
        sample(1, b"one", pending=1),
        sample(2, b"lost", pending=1),
        sample(3, b"one"),
    ]
    folder = make_archive(samples=samples, blobs=[(sha256(b"one"), b"one")]).folder
    result_df = streams.apply_enrichments(spark, folder.uri).select(
        "id", "pending", "size", "applied"
    )
    assert rows_of(result_df) == [
        (1, 0, 3, True),
        (2, 1, None, False),
        (3, 0, None, False),
    ]


def test_live_archive_ingests_and_enriches_both_streams_after_restart(
    spark, make_archive, tmp_path, monkeypatch
):
    archive = make_archive(
        samples=[sample(1, b"old", pending=1), sample(2, b"lost", pending=1)],
        blobs=[(sha256(b"old"), b"old"), (sha256(b"both"), b"cut")],
        url_tasks=[task(1, "fetched"), task(2, "failed")],
    )
    write_table(
        tmp_path / "inbox" / "1.parquet",
        "submissions",
        [(1, b"both", "handed in", 5), (2, b"lost", "", 5)],
    )
    write_table(
        tmp_path / "inbox" / "2.parquet",
        "responses",
        [(1, 200, b"both", None), (2, 404, b"no", None)],
    )

    def run_stream():
        stream_df = read_inbox(spark, "submissions responses", str(tmp_path / "inbox"))
        intake.run_live_archive(
            reopen_archive(archive), stream_df, now=NOW
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_at_commit(patch, number=3, after=True)
        run_stream()
    run_stream()
    archive.refresh()
    assert rows_of(archive.read("samples"), "id", "pending", "ssdeep", "size") == [
        (1, 0, brute_force.fuzzy_hash(b"old"), 3),
        (2, 1, None, None),
        (3, 0, brute_force.fuzzy_hash(b"both"), 4),
    ]
    assert rows_of(archive.read("sample_sources")) == [
        (3, "fetched", NOW),
        (3, "handed in", 5),
    ]
    assert rows_of(archive.read("download_log"), "task_id", "outcome") == [
        (1, "accepted"),
        (2, "http_error"),
    ]


def test_single_row_batch_avoids_full_archive_scan(
    spark, like_a_cluster, make_archive, monkeypatch
):
    monkeypatch.setattr(history, "PARTITION_ROWS", 200)
    ids = range(4_000)
    archive = make_archive(
        samples=list(map(sample, ids)),
        sample_sources=[(id, f"url {id}", 1) for id in ids],
    )
    ingest_batch = intake._BatchIngestor(archive).submissions
    write_parquet = DataFrameWriter.parquet
    files_read = set()

    def write_and_track_inputs(writer, *args, **options):
        files_read.update(writer._df.inputFiles())
        write_parquet(writer, *args, **options)

    for row in ((1, b"new", "url 7", 5), (2, b"file 7", "url 7", 5)):
        archive.commit(
            ingest_batch(
                spark.createDataFrame([row], archive.read("submissions").schema)
            )
        )
        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_track_inputs)
    assert (
        0
        < sum(
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in files_read
        )
        < 600
    )
    log_rows = rows_of(
        archive.read("submission_log"), "seq", "novelty", "sample_id", "source_added"
    )
    assert log_rows == [(1, "new", 4_000, True), (2, "known", 7, False)]


def test_daily_counts_match_sql(interrupted, odd_data):
    archive = interrupted(monitoring.count_api_calls, "api_calls")
    assert_matches_sql(
        archive.read("api_calls_daily"), streams.STREAM_API_DAILY_COUNTS_SQL, odd_data
    )
    assert_matches_sql(
        archive.read("undated_api_calls"), "FROM api_calls WHERE ts IS NULL", odd_data
    )


@pytest.mark.parametrize(
    "job, arriving, table, sql",
    [
        (
            monitoring.track_catalog_figures,
            "samples",
            "catalog_figures",
            streams.STREAM_CATALOG_STATS_SQL,
        ),
        (
            monitoring.alert_on_bursts,
            "api_calls",
            "burst_alerts",
            streams.STREAM_API_BURST_ALERTS_SQL,
        ),
        (
            monitoring.watch_new_hosts,
            "submissions",
            "new_hosts",
            streams.STREAM_NEW_SOURCE_HOSTS_SQL,
        ),
    ],
    ids=["catalog_figures", "burst_alerts", "new_hosts"],
)
def test_monitoring_streams_match_sql(interrupted, odd_data, job, arriving, table, sql):
    result_df = interrupted(job, arriving).read(table).drop("first_seq")
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, sql, odd_data)


def test_replay_produces_multiple_micro_batches(odd_archive):
    query = monitoring.track_catalog_figures(
        odd_archive, replay(odd_archive, "samples")
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [40, 40, 40]


def test_stream_restart_fails_without_checkpoint(spark, odd_archive, tmp_path):
    odd_archive.commit({}, {"stream count_api_calls": 3})
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        monitoring.count_api_calls(
            odd_archive, read_inbox(spark, "api_calls", str(tmp_path))
        )

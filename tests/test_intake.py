import pytest

from samplelake.operators import downloads
from samplelake.plans import enrichment, intake
from samplelake.queries import contents
from samplelake.queries import downloads as download_queries
from samplelake.sources.archive import Archive, Replace
from tests import brute_force
from tests.helpers import (
    PENDING_TIMESTAMP,
    NOW,
    SimulatedJobFailure,
    run_query,
    read_files,
    reopen_archive,
    rows_of,
    sample,
    sha256,
    snapshot,
    fail_at_commit,
    task,
    epoch_to_datetime,
)

CATALOG_TABLES = ("samples", "sample_sources")


def expected_store_files(*files):
    return {
        f"{name[:3]}/{name[3:6]}/{name[6:9]}/{name}": data
        for data in files
        for name in [sha256(data)]
    }


@pytest.fixture
def inbox(make_archive):
    return make_archive(
        samples=[sample(7, b"known"), sample(4, b"known")],
        sample_sources=[(4, "u1", 1)],
        submissions=[
            (5, b"%PDF-", "u1", 50),
            (2, b"%PDF-", "u1", 60),
            (2, b"%PDF-", "u1", 60),
            (6, b"%PDF-", "", 70),
            (3, b"text", None, 10),
            (1, b"", "u3", 10),
            (8, b"known", "u1", 80),
            (9, b"known", "u2", 90),
        ],
    )


def assert_ingested(archive):
    assert snapshot(archive, *CATALOG_TABLES) == {
        "samples": [
            sample(4, b"known"),
            sample(7, b"known"),
            sample(8, b"%PDF-", added=60, pending=1, ftype="PDF"),
            sample(9, b"text", added=10, pending=1),
        ],
        "sample_sources": [(4, "u1", 1), (4, "u2", 90), (8, "u1", 60)],
    }
    assert read_files(archive.store) == expected_store_files(b"%PDF-", b"text")


def test_ingestion_deduplicates_content_and_sources_and_is_idempotent(inbox):
    assert intake.ingest_submissions(inbox).counts == {
        "files_stored": 2,
        "samples_added": 2,
        "sources_added": 2,
    }
    assert_ingested(inbox)
    assert not any(intake.ingest_submissions(reopen_archive(inbox)).counts.values())
    assert_ingested(inbox)


def test_files_are_stored_before_commit_and_failed_run_can_be_retried(
    inbox, monkeypatch
):
    before = snapshot(inbox, *CATALOG_TABLES)
    fail_at_commit(monkeypatch)
    with pytest.raises(SimulatedJobFailure):
        intake.ingest_submissions(inbox)
    assert (snapshot(inbox, *CATALOG_TABLES), len(read_files(inbox.store))) == (
        before,
        2,
    )
    assert intake.ingest_submissions(reopen_archive(inbox)).counts["files_stored"] == 0
    assert_ingested(inbox)


def test_incremental_ingestion_matches_single_batch(
    spark, odd_archive, odd_data, tmp_path
):
    intake.ingest_submissions(odd_archive)
    incremental = Archive(spark, tmp_path / "batches", base=odd_data)
    for predicate in ("seq < 120", "seq >= 120"):
        incremental.commit(
            incremental.write(
                Replace(
                    "submissions", odd_archive.read("submissions").filter(predicate)
                )
            )
        )
        intake.ingest_submissions(incremental)
    assert snapshot(incremental, *CATALOG_TABLES) == snapshot(
        odd_archive, *CATALOG_TABLES
    )
    assert read_files(incremental.store) == read_files(odd_archive.store)


def test_response_body_at_size_limit_is_accepted(make_archive):
    responses = [
        (1, 200, b"123", None),
        (2, 200, b"1234", None),
        (3, 404, b"1234", None),
    ]
    classified_df = downloads.classify_responses(
        make_archive(responses=responses).read("responses"), max_bytes=3
    )
    assert rows_of(classified_df, "task_id", "outcome") == [
        (1, "accepted"),
        (2, "too_large"),
        (3, "http_error"),
    ]


@pytest.fixture
def queue(make_archive):
    return make_archive(
        url_tasks=[
            task(1, "u1"),
            task(2, "u2"),
            task(3, "u3"),
            task(4, "u4"),
            task(5, "//hashdepot"),
        ],
        responses=[
            (2, 200, b"body", None),
            (1, 200, b"body", None),
            (3, 500, b"oops", None),
            (5, 200, b"me", None),
        ],
    )


def test_processed_tasks_are_closed_and_not_retried_even_on_failure(queue):
    intake.process_url_tasks(queue, NOW)
    after = snapshot(queue, *CATALOG_TABLES, "url_tasks", "download_log")
    assert after["samples"] == [sample(1, b"body", added=NOW, pending=1)]
    assert after["sample_sources"] == [(1, "u1", NOW), (1, "u2", NOW)]
    closed = (epoch_to_datetime(NOW),) * 2
    pending = (PENDING_TIMESTAMP,) * 2
    assert [row[3:5] for row in after["url_tasks"]] == [
        closed,
        closed,
        closed,
        pending,
        closed,
    ]

    intake.process_url_tasks(reopen_archive(queue), NOW + 60)
    assert snapshot(queue, *after) == after
    assert read_files(queue.store) == expected_store_files(b"body")


def test_restart_between_intake_and_enrichment_returns_same_rows(queue, monkeypatch):
    fail_at_commit(monkeypatch, after=True)
    with pytest.raises(SimulatedJobFailure):
        intake.process_and_enrich_downloads(queue, NOW)
    rows = rows_of(intake.process_and_enrich_downloads(reopen_archive(queue), NOW).rows)
    assert rows == [
        (
            *sample(1, b"body")[:4],
            NOW,
            0,
            "ASCII",
            brute_force.fuzzy_hash(b"body"),
            4,
            2,
        )
    ]


def test_second_run_returns_only_new_samples(spark, queue):
    intake.process_and_enrich_downloads(queue, NOW)
    late_responses = spark.createDataFrame(
        [(4, 200, b"late", None)], queue.read("responses").schema
    )
    queue.commit(queue.write(Replace("responses", late_responses)))
    rows = intake.process_and_enrich_downloads(reopen_archive(queue), NOW).rows
    assert rows_of(rows, "id", "sha256", "pending", "n_sources") == [
        (2, sha256(b"late"), 0, 1)
    ]


def test_empty_url_is_not_recorded_as_source(make_archive):
    archive = make_archive(url_tasks=[task(1, "")], responses=[(1, 200, b"body", None)])
    assert rows_of(
        intake.process_url_tasks(archive, NOW).rows, "outcome", "source_added"
    ) == [("accepted", False)]
    assert archive.read("sample_sources").isEmpty()


def test_downloads_produce_enriched_catalog_rows(spark, odd_data):
    new_samples = run_query(
        odd_data,
        f"""SELECT sample_id, any_value(content), count(DISTINCT url)
            FROM ({download_queries.PROCESS_URL_TASKS_SQL}) JOIN url_tasks USING (id) JOIN responses ON task_id = id
            WHERE sample_id > (SELECT max(id) FROM samples) GROUP BY 1 ORDER BY 1""",
    )
    expected = [
        (
            *sample(id, body)[:4],
            NOW,
            0,
            brute_force.file_type(body),
            brute_force.fuzzy_hash(body),
            len(body),
            n,
        )
        for id, body, n in new_samples
    ]
    assert (
        expected
        and rows_of(download_queries.url_to_enriched_samples(spark, odd_data))
        == expected
    )


def test_pending_rows_are_enriched_or_stay_pending(spark, like_a_cluster, odd_data):
    expected = []
    query = "SELECT id, pending, ftype, ssdeep, size, content FROM samples LEFT JOIN blobs USING (sha256) ORDER BY id"
    for id, *values, content in run_query(odd_data, query):
        outcome = (
            "not_pending"
            if values[0] != 1
            else {None: "missing", b"": "empty"}.get(content, "enriched")
        )
        if outcome == "enriched":
            values = (
                0,
                brute_force.file_type(content),
                brute_force.fuzzy_hash(content),
                len(content),
            )
        expected.append((id, outcome, *values))
    assert rows_of(contents.enrich_pending_samples(spark, odd_data)) == expected


def test_pending_row_is_enriched_once_its_file_is_stored(make_archive):
    pending = [
        sample(id, content, pending=1)
        for id, content in enumerate([b"here", b"late", b""])
    ]
    archive = make_archive(
        samples=pending, blobs=[(sha256(b"here"), b"here"), (sha256(b""), b"")]
    )
    first_run = enrichment.enrich_pending_samples(archive)
    assert rows_of(first_run.rows, "id", "outcome") == [
        (0, "enriched"),
        (1, "missing"),
        (2, "empty"),
    ]

    with archive.store.workspace() as workspace:
        archive.store.put(workspace, *expected_store_files(b"late"), b"late")
    assert enrichment.enrich_pending_samples(archive).counts == {
        "enriched": 1,
        "still_pending": 1,
    }
    assert rows_of(archive.read("samples"), "id", "pending", "size") == [
        (0, 0, 4),
        (1, 0, 4),
        (2, 1, None),
    ]


def test_enrichment_with_separate_output_folder_finds_ingested_files(
    spark, inbox, tmp_path
):
    intake.ingest_submissions(inbox)
    output_archive = Archive(spark, tmp_path / "enriched", base=inbox.folder.uri)
    assert enrichment.enrich_pending_samples(output_archive).counts == {
        "enriched": 2,
        "still_pending": 0,
    }

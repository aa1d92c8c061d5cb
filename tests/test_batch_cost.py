"""Test that micro-batch I/O scales with batch size, not with archive size or stream age."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from samplelake.settings import DAY
from samplelake.sources.archive import Append, Archive
from samplelake.streaming import history, intake, monitoring
from samplelake.streaming.runner import read_inbox
from tests.helpers import NOW, reopen_archive, rows_of, sample, task, write_table

# Row indices for each large table, and the limit on rows a single-row batch may read and write across all tables.
MANY, FEW = range(2_000), 700


def local_path(uri):
    return Path(uri.removeprefix("file://").removeprefix("file:"))


@pytest.fixture
def last_batch_cost(spark, like_a_cluster, tmp_path, monkeypatch):
    """Return a function that streams batches and counts the rows in all files the last batch's writes read or create."""
    original_parquet = DataFrameWriter.parquet
    original_commit = Archive.commit
    row_counts_by_batch = [{}]

    def write_and_record_io(writer, location, **options):
        original_parquet(writer, location, **options)
        files = [
            *map(local_path, writer._df.inputFiles()),
            *local_path(location).rglob("*.parquet"),
        ]
        row_counts_by_batch[-1].update(
            {file: pq.read_metadata(file).num_rows for file in files}
        )

    def commit_and_end_batch(*args):
        original_commit(*args)
        row_counts_by_batch.append({})

    monkeypatch.setattr(history, "PARTITION_ROWS", 100)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_io)
    monkeypatch.setattr(Archive, "commit", commit_and_end_batch)

    def run(job, archive, table, *batches):
        for i, rows in enumerate(batches):
            write_table(file := tmp_path / "inbox" / f"{i}.parquet", table, rows)
            os.utime(file, (NOW + i, NOW + i))
        job(
            archive,
            read_inbox(spark, table, str(tmp_path / "inbox"), files_per_batch=1),
        ).awaitTermination()
        assert len(row_counts_by_batch) == len(batches) + 1
        return sum(row_counts_by_batch[-2].values())

    return run


def test_single_download_has_bounded_io(last_batch_cost, make_archive):
    archive = make_archive(
        samples=list(map(sample, MANY)),
        sample_sources=[(n, f"url {n}", 1) for n in MANY],
        url_tasks=[task(1_024 * n, f"url {n}") for n in MANY],
    )
    batches = [(0, 200, b"new", None)], [(1_024 * 700, 200, b"file 700", None)]
    assert (
        0
        < last_batch_cost(intake.ingest_downloads, archive, "responses", *batches)
        < FEW
    )
    assert rows_of(
        reopen_archive(archive).read("download_log"), "task_id", "sample_id"
    ) == [(0, 2_000), (1_024 * 700, 700)]


def test_counting_single_api_call_has_bounded_io(last_batch_cost, make_archive):
    archive = make_archive(
        api_calls_daily=[
            (date(1970, 1, 1) + timedelta(n // 20), "/a", n, 5) for n in MANY
        ]
    )
    batches = [(0, "/a", 0)], [(35 * DAY, "/a", 700)]
    assert (
        0
        < last_batch_cost(monitoring.count_api_calls, archive, "api_calls", *batches)
        < FEW
    )
    assert rows_of(
        reopen_archive(archive).read("api_calls_daily").filter("call_count = 6"),
        "user_id",
    ) == [(0,), (700,)]


def test_single_late_call_in_burst_has_bounded_io(last_batch_cost, make_archive):
    """Each call belongs to two sliding windows; at noon, both fall within the same day."""
    archive = make_archive()
    calls = [(n // 125 * DAY + DAY // 2, "/a", n) for n in MANY]
    assert (
        0
        < last_batch_cost(
            monitoring.alert_on_bursts, archive, "api_calls", calls, [calls[700]]
        )
        < FEW
    )
    assert rows_of(
        reopen_archive(archive).read("window_calls").filter("n_calls = 2"), "user_id"
    ) == [(700,), (700,)]


def test_single_submission_from_new_host_has_bounded_io(last_batch_cost, make_archive):
    archive = make_archive(
        sample_sources=[(n, f"http://old{n}.test/", 1) for n in MANY]
    )
    rows = [(n, f"file {n}".encode(), f"http://new{n}.test/", 5) for n in MANY]
    batches = rows[2:], rows[:1], rows[1:2]
    assert (
        0
        < last_batch_cost(monitoring.watch_new_hosts, archive, "submissions", *batches)
        < FEW
    )
    assert reopen_archive(archive).read("new_hosts").count() == len(MANY)


def test_table_cache_limits_copies_and_preserves_rows_across_appends(
    spark, make_archive, monkeypatch
):
    monkeypatch.setattr(history, "_MAX_LOOSE_FOLDERS", 0)
    archive = make_archive(sample_sources=[(n, f"url {n}", 1) for n in range(20)])
    cache = history.AppendOnlyTableCache(archive, "sample_sources", "source", "id")
    for n in range(20, 26):
        assert cache.highest_id().first().id == n - 1
        new_row_df = spark.sql(f"SELECT {n}L AS id, 'url {n}' AS source, 1L AS added")
        archive.commit(archive.write(Append("sample_sources", new_row_df)))

    matched_df = cache.near(archive.read("sample_sources"))
    assert rows_of(matched_df, "id", "source") == [(n, f"url {n}") for n in range(26)]
    cache_dirs = {local_path(file).parents[1] for file in matched_df.inputFiles()}
    assert len(cache_dirs) == 3 and cache_dirs == set(min(cache_dirs).parent.iterdir())

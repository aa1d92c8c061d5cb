from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from samplelake.plans import loading, maintenance
from samplelake.sources import scratch
from samplelake.sources.archive import (
    Append,
    Archive,
    ConcurrentUpdateError,
    Replace,
    Upsert,
)
from samplelake.sources.scratch import ObservedMetrics, materialize, scratch_scope
from samplelake.sources.tables import TABLES
from tests.helpers import read_files, reopen_archive, rows_of, snapshot

OLD, NEW = date(2024, 1, 1), date(2025, 1, 1)


def create_table_df(spark, table, *rows):
    return spark.createDataFrame(list(rows), TABLES[table].ddl)


def change(archive, *changes):
    archive.commit(archive.write(*changes))


def test_writes_become_visible_atomically_on_commit(spark, make_archive):
    archive = make_archive(users=[(1, 1, "a")], api_calls=[(1, "x", 1)])
    before = snapshot(archive, "users", "api_calls")
    staged = archive.write(
        Replace("users", create_table_df(spark, "users", (2, 2, "b"))),
        Append("api_calls", create_table_df(spark, "api_calls", (2, "y", 2))),
    )
    assert snapshot(archive, "users", "api_calls") == before
    archive.commit(staged)
    assert snapshot(archive, "users", "api_calls") == {
        "users": [(2, 2, "b")],
        "api_calls": [(1, "x", 1), (2, "y", 2)],
    }


def test_separate_output_includes_base_rows_and_leaves_input_unchanged(
    spark, make_archive, tmp_path
):
    source = make_archive(users=[(1, 1, "a")]).folder
    before = read_files(source)
    change(
        Archive(spark, tmp_path / "out put", base=source.uri),
        Append("users", create_table_df(spark, "users", (2, 2, "b"))),
    )
    assert rows_of(Archive(spark, tmp_path / "out put").read("users")) == [
        (1, 1, "a"),
        (2, 2, "b"),
    ]
    assert read_files(source) == before


def test_upsert_matches_null_keys_and_rewrites_only_affected_clusters(
    spark, make_archive
):
    table = "api_calls_daily"
    archive = make_archive(
        api_calls_daily=[(OLD, "x", 1, 1), (NEW, None, None, 1), (NEW, "x", 1, 1)]
    )
    change(archive, Upsert(table, create_table_df(spark, table, (NEW, None, None, 5))))
    files = set(archive.read(table).inputFiles())
    change(archive, Upsert(table, create_table_df(spark, table, (NEW, "y", 2, 7))))

    assert rows_of(archive.read(table)) == [
        (OLD, "x", 1, 1),
        (NEW, None, None, 5),
        (NEW, "x", 1, 1),
        (NEW, "y", 2, 7),
    ]
    (replaced_file,) = files - set(archive.read(table).inputFiles())
    assert len(files) == 2
    superseded = [Path(location).name for location in archive.superseded()]
    assert superseded == [f"{table}.parquet", Path(replaced_file).parent.name]


def test_empty_append_creates_no_folder(spark, make_archive):
    archive = make_archive(users=[(1, 1, "a")])
    change(archive, Append("users", create_table_df(spark, "users")))
    assert (
        len(archive.locations("users")) == 1 and archive.folder.entries("users") == []
    )


def test_concurrent_commits_conflict_only_on_same_table(spark, make_archive):
    first = make_archive()
    second = reopen_archive(first)
    third = reopen_archive(first)
    change(first, Append("users", create_table_df(spark, "users", (1, 1, "a"))))
    change(
        second, Append("api_calls", create_table_df(spark, "api_calls", (1, "x", 1)))
    )
    with pytest.raises(ConcurrentUpdateError):
        change(third, Append("users", create_table_df(spark, "users", (1, 2, "b"))))
    assert snapshot(first, "users", "api_calls") == {
        "users": [(1, 1, "a")],
        "api_calls": [(1, "x", 1)],
    }


def test_concurrent_commits_lose_no_updates(make_archive):
    base_archive = make_archive()

    def commit_repeatedly(writer_id):
        archive = reopen_archive(base_archive)
        for i in range(25):
            archive.commit({}, {f"{writer_id} {i}": True})

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit_repeatedly, range(8)))
    assert len(reopen_archive(base_archive).notes) == 200


def test_reads_partitioned_table(spark, tmp_path):
    rows = [(OLD, "x", 1, 1), (NEW, "x", 1, 2)]
    create_table_df(spark, "api_calls_daily", *rows).write.partitionBy("day").parquet(
        str(tmp_path / "api_calls_daily.parquet")
    )
    assert rows_of(Archive(spark, tmp_path).read("api_calls_daily")) == rows


def test_reading_missing_table_raises_until_archive_is_created(spark, tmp_path):
    archive = Archive(spark, tmp_path / "new")
    with pytest.raises(FileNotFoundError):
        archive.read("samples")
    loading.create_archive(archive)
    assert snapshot(archive, "samples", "users") == {"samples": [], "users": []}


def test_compaction_preserves_rows_and_reduces_file_count(spark, make_archive):
    archive = make_archive(users=[(1, 1, "a")])
    change(archive, Append("users", create_table_df(spark, "users", (2, 2, "b"))))
    compacted_df = maintenance.compact_table(archive, "users").rows
    assert (rows_of(compacted_df), len(compacted_df.inputFiles())) == (
        [(1, 1, "a"), (2, 2, "b")],
        1,
    )


def test_scratch_tables_use_checkpoint_dir_and_scope_cleans_up_only_its_own(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    unscoped = materialize(spark.range(3)).inputFiles()
    with scratch_scope(spark):
        scoped = materialize(spark.range(3)).inputFiles()
    assert all(checkpoint_dir in file for file in unscoped + scoped)
    assert [
        Path(files[0].removeprefix("file:")).exists() for files in (unscoped, scoped)
    ] == [True, False]


def test_observed_metrics_fall_back_to_query_on_event_timeout(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_EVENT_WAIT_SECONDS", 0)
    assert ObservedMetrics(spark.range(4), n="count(*)", total="sum(id)").values == {
        "n": 4,
        "total": 6,
    }

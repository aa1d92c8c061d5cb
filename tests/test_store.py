"""Tests for object store request counts and concurrent requests within a Spark task."""

import threading

from samplelake.sources import store
from samplelake.sources.folders import Folder
from tests.helpers import read_files, rows_of, sha256


def test_list_objects_makes_one_call_per_top_level_folder(spark, tmp_path):
    root = tmp_path / "store"
    log_path = tmp_path / "calls"
    keys = [
        f"{top}/{second}/{third}/file"
        for top in "ab"
        for second in "cde"
        for third in "fg"
    ] + ["loose"]
    for key in keys:
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).touch()

    class LoggingFolder(Folder):
        def entries(self, name="", recursive=False):
            with log_path.open("a") as log_file:
                log_file.write(f"/{name}\n")
            return super().entries(name, recursive)

    assert rows_of(store.list_objects(spark, LoggingFolder(f"file:{root}"))) == [
        (key, 0) for key in keys
    ]
    assert sorted(log_path.read_text().split()) == ["/", "/a", "/b"]


def test_single_task_writes_to_remote_store_concurrently(spark, tmp_path):
    class FakeRemoteFolder(Folder):
        """A folder that blocks each write on a barrier until four writes are in flight."""

        parallel_calls = 4

        def put(self, workspace, name, content):
            vars(self).setdefault("gate", threading.Barrier(self.parallel_calls)).wait(
                timeout=10
            )
            super().put(workspace, name, content)

    contents = [f"file {n}".encode() for n in range(8)]
    blobs = spark.createDataFrame(
        [(sha256(content), content) for content in contents],
        "sha256 STRING, content BINARY",
    )
    assert (
        store.write_blobs(blobs.coalesce(1), FakeRemoteFolder(f"file:{tmp_path}")) == 8
    )
    assert sorted(read_files(tmp_path).values()) == contents

"""Helpers for building small test tables and comparing results."""

import hashlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samplelake.queries.common import AS_OF
from samplelake.sources.archive import Archive
from samplelake.sources.tables import CORE_TABLES

NOW = AS_OF
PENDING_TIMESTAMP = datetime(1970, 1, 1, 0, 0, 1)

# Force small tables through large-table code paths: no broadcast joins, and multiple partitions and batches.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "America/St_Johns",
}

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def epoch_to_datetime(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def sample(id, content=None, **columns):
    """Build a catalog row. By default it is not pending and its content is unique to its id."""
    content = f"file {id}".encode() if content is None else content
    digests = {
        algorithm: hashlib.new(algorithm, content).hexdigest()
        for algorithm in ("md5", "sha1", "sha256")
    }
    defaults = {
        "added": NOW - 10**6 + id,
        "counter": 0,
        "pending": 0,
        "ftype": "ASCII",
        "ssdeep": None,
        "size": None,
    }
    return tuple(({"id": id} | digests | defaults | columns).values())


def task(
    id,
    url,
    started=PENDING_TIMESTAMP,
    finished=PENDING_TIMESTAMP,
    created=epoch_to_datetime(NOW - 10**5),
):
    return id, url, created, started, finished, 0


def write_table(path, name, rows):
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in CORE_TABLES[name].types.items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder, **tables):
    for name in CORE_TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables
    return str(folder)


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in a folder."""
    connection = duckdb.connect()
    for name in CORE_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def run_query(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def rows_of(frame, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(frame, sql, folder):
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    assert frame.columns == expected.columns
    actual_rows, expected_rows = rows_of(frame), in_order(expected.fetchall())
    if any(dtype == "double" for _, dtype in frame.dtypes):
        expected_rows = [
            tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in row
            )
            for row in expected_rows
        ]
        assert actual_rows == expected_rows
    else:
        assert Counter(actual_rows) == Counter(expected_rows)


def reopen_archive(archive):
    """Reopen the archive from storage, as a newly started job would."""
    return Archive(
        archive.spark, archive.folder.uri, archive.base and archive.base.folder.uri
    )


def snapshot(archive, *tables):
    return {name: rows_of(reopen_archive(archive).read(name)) for name in tables}


def read_files(folder):
    """Return the bytes of every file under a local folder, keyed by relative path."""
    root = Path(str(getattr(folder, "uri", folder)).removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def fail_at_commit(monkeypatch, number=1, after=False):
    """Inject a job failure just before, or just after, the ``number``-th commit following this call."""
    original_commit, calls = Archive.commit, []

    def failing_commit(self, *args):
        calls.append(args)
        if len(calls) != number or after:
            original_commit(self, *args)
        if len(calls) == number:
            raise SimulatedJobFailure("stopped")

    monkeypatch.setattr(Archive, "commit", failing_commit)

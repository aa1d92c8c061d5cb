"""File-level access to shared storage, for outputs that need exact file names, which Spark's writers cannot set."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

WORKSPACE_PREFIX = ".work-"

_CHUNK_BYTES = 8 << 20
_OBJECT_STORES = ("s3", "gcs")


class Folder:
    """A directory on a mounted file system, HDFS or an object store. Serializable for use in Spark tasks.

    Methods take ``/``-separated paths relative to the directory.
    """

    def __init__(self, uri: str):
        self.uri, self._made = uri, set()
        if uri.startswith("file:"):
            self._files = LocalFileSystem()
            self._root = re.sub("^file:/+", "/", uri)
        else:
            self._files, self._root = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Folder":
        """Resolve ``location`` to a directory as Spark would. It may be relative or lack a scheme."""
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        return cls(
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )

    @property
    def parallel_calls(self) -> int:
        """The number of concurrent I/O calls a task should make. Remote calls are mostly latency-bound."""
        return 1 if isinstance(self._files, LocalFileSystem) else 16

    def child(self, path: str) -> "Folder":
        """Return a subdirectory."""
        return Folder(self.uri_of(path))

    def uri_of(self, path: str) -> str:
        """Return the full URI of a path, for use with Spark's readers and writers."""
        return f"{self.uri}/{path}"

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.get_file_info(self._path(path)).type != FileType.NotFound

    def is_folder(self, path: str = "") -> bool:
        """Return whether ``path`` is a directory."""
        return self._files.get_file_info(self._path(path)).type == FileType.Directory

    def make(self) -> None:
        """Create this directory and its parents."""
        self._files.create_dir(self._root)

    def size(self, path: str) -> int | None:
        """Return a file's size in bytes, or None if there is no such file."""
        return self._files.get_file_info(self._path(path)).size

    def entries(
        self, path: str = "", recursive: bool = False
    ) -> list[tuple[str, int | None]]:
        """List the path and size of each entry in a subdirectory. The size is None for directories."""
        file_infos = self._files.get_file_info(
            FileSelector(self._path(path), True, recursive)
        )
        return [
            (info.path.removeprefix(self._root).lstrip("/"), info.size)
            for info in file_infos
        ]

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(self._path(path))

    def chunks(
        self, path: str, start: int = 0, length: int | None = None
    ) -> Iterator[bytes]:
        """Read a file, or a byte range of it, in chunks of bounded size."""
        with self.open(path) as source:
            end = source.size() if length is None else start + length
            for offset in range(start, end, _CHUNK_BYTES):
                yield source.read_at(min(_CHUNK_BYTES, end - offset), offset)

    def create(self, path: str) -> pa.NativeFile:
        """Open a new file for writing."""
        return self._files.open_output_stream(self._path(path), compression=None)

    def draft(self, staging_dir: str, chunks: Iterable[bytes]) -> str:
        """Write a uniquely named file in ``staging_dir`` and return its path."""
        staged_path = unique_name(f"{staging_dir}/")
        with self.create(staged_path) as target:
            for chunk in chunks:
                target.write(chunk)
        return staged_path

    def publish(self, staged_path: str, path: str) -> None:
        """Atomically move a staged file to its final path so that readers never see a partial file."""
        self._files.create_dir(posixpath.dirname(self._path(path)))
        self._files.move(self._path(staged_path), self._path(path))

    def put(self, staging_dir: str, path: str, content: bytes) -> None:
        """Write a file atomically. Object store writes are already atomic, so they skip staging."""
        if self._files.type_name in _OBJECT_STORES:
            with self.create(path) as target:
                target.write(content)
        else:
            self.publish(self.draft(staging_dir, [content]), path)

    def put_if_absent(self, staging_dir: str, path: str, content: bytes) -> bool:
        """Write a file unless it exists, and return whether it was written.

        On a mounted file system, exactly one concurrent writer succeeds. Elsewhere, more than one may.
        """
        if isinstance(self._files, LocalFileSystem):
            self._files.create_dir(posixpath.dirname(self._path(path)))
            # Linking fails if the path exists, and on the few mounts that do not support hard links.
            with suppress(OSError):
                os.link(
                    self._path(self.draft(staging_dir, [content])), self._path(path)
                )
                return True
        if self.exists(path):
            return False
        self.put(staging_dir, path, content)
        return True

    def new_name(self, prefix: str) -> str:
        """Generate a unique path for a new directory and track it so the caller can ``discard`` it later."""
        self._made.add(path := unique_name(prefix))
        return path

    def discard(self, path: str) -> bool:
        """Delete a directory only if it or its parent came from this instance's ``new_name``; return True if so."""
        is_owned = path in self._made or posixpath.dirname(path) in self._made
        if is_owned:
            self._files.delete_dir(self._path(path))
        return is_owned

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a hidden staging directory and delete it on exit, including any files left by failed tasks."""
        staging_dir = unique_name(WORKSPACE_PREFIX)
        self._files.create_dir(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            with suppress(OSError):
                self._files.delete_dir(self._path(staging_dir))

    def _path(self, path: str) -> str:
        if not is_safe_relative_path(path):
            raise PermissionError(f"{path!r} leads out of {self.uri}")
        return f"{self._root}/{path}" if path else self._root


def is_safe_relative_path(path: str) -> bool:
    """Return whether a possibly untrusted path is free of directory traversal (``..``) and NUL bytes."""
    return ".." not in path.split("/") and "\0" not in path


def unique_name(prefix: str) -> str:
    """Return a name that is unique across runs, tasks and attempts."""
    return prefix + uuid.uuid4().hex

"""Direct file I/O from executor tasks, for formats that Spark cannot write or split."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from fieldpost.storage import HadoopPath

_URI = re.compile(r"([^:/]+):(?://([^/]*))?(/.*)")

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}


@dataclass
class TaskFolder:
    """An executor-side handle to a shared folder. Files are created atomically."""

    uri: str
    attempts: str = ""

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a unique temporary file, then rename it, so that task attempts cannot interleave their output."""
        fs, root = self._location
        temp_path = f"{root}/{self.attempts}/{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        fs, root = self._location
        return fs.open_input_file(f"{root}/{name}")

    def lacks(self, names: Sequence[str]) -> list[bool]:
        fs, root = self._location
        return [
            not info.is_file
            for info in fs.get_file_info([f"{root}/{name}" for name in names])
        ]

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        scheme, authority, path = _URI.fullmatch(self.uri).groups("")
        fs, bucket = FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return fs, bucket.rstrip("/") + path


def open_file(path: str) -> io.BufferedReader:
    """Open a ``path`` returned by a file scan."""
    folder, _, name = path.rpartition("/")
    return io.BufferedReader(TaskFolder(folder).open(name))


def can_open(path: str) -> bool:
    """Return whether ``open_file`` can open ``path``. Some file systems are only accessible through Spark."""
    try:
        open_file(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def get_readable_task_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Return a handle that tasks can use to read files in ``path``."""
    return TaskFolder(str(HadoopPath(spark, path)))


@contextmanager
def open_writable_task_folder(spark: SparkSession, path: str) -> Iterator[TaskFolder]:
    """Yield a handle for tasks to create files in ``path``. Partial files from failed tasks are removed on exit."""
    folder = HadoopPath(spark, path)
    with folder.temporary_child("_attempts") as attempts_dir:
        yield TaskFolder(str(folder), attempts_dir.name)

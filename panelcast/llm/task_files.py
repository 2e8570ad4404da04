"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def partition_file_name(suffix: str) -> str:
    """Return the file name for the current partition. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each task attempt writes to its own hidden temporary file, so retries and speculative execution
    are safe as long as every attempt writes the same bytes.
    """
    file_system, path = _resolve_filesystem(uri)
    parent_dir, file_name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{file_name}.{uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for range reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop prints paths without the percent-encoding that a URI parser requires.
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

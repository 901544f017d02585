"""Streaming binary file I/O between tasks and shared storage, for formats that Spark has no writer for."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shelflake.sources import filesystem


def create_output_dir(spark: SparkSession, output_dir: str) -> None:
    """Create an output directory. Raise `FileExistsError` if it is not empty; existing data is never deleted."""
    if filesystem.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    filesystem.make_folder(spark, output_dir)


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to `path` once the write completes.

    Each task attempt uses a unique hidden file name, so a failed or speculative attempt cannot leave a partial
    file at `path` or interfere with another attempt.
    """
    arrow_fs, resolved_path = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(resolved_path), f".draft-{uuid.uuid4().hex}"
    )
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, resolved_path = _resolve_filesystem(path)
    return arrow_fs.open_input_file(resolved_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(
        f"s3{path.removeprefix(scheme)}" if scheme == "s3a" else path
    )

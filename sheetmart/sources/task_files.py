"""File access from Python tasks, which cannot use the JVM's filesystem API.

Locations are URIs in the form Spark reports them, including the scheme. PyArrow supports local
mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_LOCATION_PATTERN = re.compile(r"(?:(\w+):(?://([^/]*))?)?(.*)", re.DOTALL)


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a location. The path is not percent-decoded."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_location(location)
    return filesystem.open_input_file(path)


def map_file(location: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for reading."""
    filesystem, path = resolve_location(location)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else open_file(location)
    )


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically so that the task is safe to retry."""
    filesystem, path = resolve_location(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)

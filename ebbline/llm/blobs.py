"""Direct file I/O from tasks, for binary formats that Spark has no data source for.

Locations must include a URI scheme; see ``ebbline.sources.files.qualify_path``.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` on success.

    A failed task leaves no visible output, and a retry overwrites the previous attempt's file.
    """
    filesystem, path = _resolve_filesystem(location)
    directory, _, filename = path.rpartition("/")
    temp_path = f"{directory}/_{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_stream(location: str) -> io.BufferedReader:
    """Open a file for sequential reads, decompressing it based on its extension."""
    filesystem, path = _resolve_filesystem(location)
    return io.BufferedReader(filesystem.open_input_stream(path), _BUFFER_BYTES)


def open_seekable(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)

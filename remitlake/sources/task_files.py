"""Executor-side file access for the few reads that Spark's built-in readers do not support.

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 1 << 20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def measure_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``path``, ``size_bytes`` and ``line_count`` for each (``uri``, ``path``) input row."""
    for file in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(file["uri"])
        size_bytes = 0
        newline_count = 0
        has_unterminated_line = False
        with filesystem.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                size_bytes, newline_count = size_bytes + len(
                    chunk
                ), newline_count + chunk.count(b"\n")
                has_unterminated_line = not chunk.endswith(b"\n")
        stats = {
            "path": [file["path"]],
            "size_bytes": [size_bytes],
            "line_count": [newline_count + has_unterminated_line],
        }
        yield pa.record_batch(stats)

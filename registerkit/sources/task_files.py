"""Streaming file access from Spark tasks, for files that may not fit in a single column value."""

from __future__ import annotations

import io
import sys
from typing import IO
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Hadoop URI schemes that tasks can open, mapped to their Arrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfss": "abfss",
}

# Pickle this module by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StorageReadError(Exception):
    """A storage read failed. This does not imply corrupt data, so Spark retries the task."""


class GuardedFile(io.IOBase):
    """A file wrapper that raises :class:`StorageReadError` when a read fails.

    Decompression also raises ``OSError`` for corrupt data, and may mistake I/O errors for that.
    """

    def __init__(self, file: IO[bytes]):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._place = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._place, self._size)[whence]
        if not 0 <= position <= self._size:
            raise OSError("the file points outside itself")
        self._place = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self._place
        try:
            self._file.seek(self._place)
            data = self._file.read(remaining if size < 0 else min(size, remaining))
        except OSError as exc:
            raise StorageReadError(str(exc)) from exc
        self._place += len(data)
        return data


def list_uris(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the file URIs at a path in sorted order, including empty files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return sorted(
        unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()
    )


def can_open(uri: str) -> bool:
    """Return whether :func:`open_uri` supports the URI's scheme."""
    return uri.partition(":")[0] in _SCHEMES


def open_uri(uri: str) -> IO[bytes]:
    """Open a URI from :func:`list_uris` as a read-only, seekable binary file."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return open(rest, "rb")
    fs, path = FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
    return fs.open_input_file(path)

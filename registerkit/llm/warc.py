"""Read and write WARC files (ISO 28500) as DataFrames with one binary ``record`` per row."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from registerkit.llm import tasks
from registerkit.llm.batches import SLICE_BYTES, Batches, rows_to_batches
from registerkit.sources.task_files import can_open, list_uris, open_uri

# Terminates each record in a file. Not included in the ``record`` column.
RECORD_END = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record": pa.binary(),
        "problem": pa.string(),
    }
)


class Message:
    """A WARC record or HTTP message, parsed into a start line, header fields and a body."""

    def __init__(self, data: bytes):
        header, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = _FOLDED_LINE.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        self.first_line = first_line.strip()
        self.body = b"".join(body)
        self.fields: dict[str, str] = {}
        for name, colon, value in (line.partition(":") for line in lines):
            if colon:
                prefix = f"{self.fields[name]}, " if name in self.fields else ""
                self.fields[name] = prefix + value.strip()
        self._by_lower_name = {
            name.lower(): value for name, value in self.fields.items()
        }

    def get(self, name: str, default: str | None = None) -> str | None:
        """Look up a header field case-insensitively. Repeated fields are comma-separated."""
        return self._by_lower_name.get(name.lower(), default)

    def declared_length(self) -> int:
        """Return the block's Content-Length, or raise ValueError if this is not a WARC record."""
        length = self.get("Content-Length", "")
        if not self.first_line.startswith("WARC/") or not length.isdecimal():
            raise ValueError("not a WARC record")
        return int(length)


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return value.rstrip("=") in (actual.hex(), actual_base32)


def build_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None fields and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return f"WARC/1.1\r\n{header}\r\n\r\n".encode() + block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under ``path`` as ``(path, offset, record, problem)``.

    Each file is streamed by its own task regardless of size, and offsets are in uncompressed
    bytes. The last row of a corrupt file has a ``problem`` and a null record. Empty files and
    directories produce no rows. On file systems that only Hadoop can open, Spark loads each file
    in full, which fails for files over 2 GB.
    """
    uris = list_uris(spark, path)
    if all(map(can_open, uris)):
        paths_df = spark.createDataFrame(
            pa.table({"path": pa.array(uris, pa.string())})
        )
        files_df = paths_df.coalesce(1).repartition(len(uris) or 1)
    else:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files_df = reader.load(path).select("path", "content")
    return tasks.map_batches(files_df, _parse_warc_files, _RECORDS)


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null records to a new directory, one WARC file per partition."""
    lines_df = records.filter("record IS NOT NULL").selectExpr("CAST(record AS STRING)")
    lines_df.write.text(path, compression=compression, lineSep=RECORD_END)


def _parse_warc_files(batches: Batches) -> Batches:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with (
            io.BytesIO(file["content"]) if "content" in file else open_uri(file["path"])
        ) as source:
            rows = ({"path": file["path"], **row} for row in _parse_warc_file(source))
            yield from rows_to_batches(rows, _RECORDS, by="record")


def _parse_warc_file(source: IO[bytes]) -> Iterator[dict]:
    stream = io.BufferedReader(source, SLICE_BYTES)
    offset = 0
    if stream.peek(2)[:2] == _GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        while line := stream.readline():
            if line.strip():
                yield {"offset": offset, "record": _read_record(line, stream)}
            offset = stream.tell()
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"offset": offset, "problem": str(error)}


def _read_record(first_line: bytes, stream: io.BufferedIOBase) -> bytes:
    chunks = [first_line]
    while chunks[-1].strip():
        chunks.append(stream.readline())
    remaining = Message(b"".join(chunks)).declared_length()
    while remaining:
        chunks.append(stream.read(min(remaining, SLICE_BYTES)))
        if not chunks[-1]:
            raise ValueError("the record is cut off")
        remaining -= len(chunks[-1])
    return b"".join(chunks)

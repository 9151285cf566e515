"""Streaming decompression and text decoding of HTTP response bodies."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterable, Iterator

from registerkit.llm.warc import Message

BUFFER_BYTES = 1 << 20
# As in a browser, a page must declare its charset within this many leading bytes.
CHARSET_SNIFF_BYTES = 1024
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")
_TRAILERS = re.compile(rb"(?:[\w-]+:[^\n]*\n)*\s*")


class Payload:
    """An HTTP response body. :meth:`texts` sets ``problem`` if dechunking or decompression fails."""

    def __init__(self, response: Message):
        self._response = response
        self.problem: str | None = None

    def texts(self) -> Iterator[str]:
        """Yield decoded text up to any error, using the header or page charset (default UTF-8)."""
        decoder = None
        for chunk in coalesce_chunks(
            self._unpacked(), max(BUFFER_BYTES, CHARSET_SNIFF_BYTES)
        ):
            if decoder:
                yield decoder.decode(chunk)
            else:
                decoder = _get_decoder(
                    self._response.get("Content-Type", ""), chunk[:CHARSET_SNIFF_BYTES]
                )
                yield decoder.decode(chunk).removeprefix("\ufeff")
        if decoder and (remainder := decoder.decode(b"", True)):
            yield remainder

    def _unpacked(self) -> Iterator[bytes]:
        headers = (
            self._response.get(f"{kind}-Encoding", "")
            for kind in ("Content", "Transfer")
        )
        encodings = re.findall(r"[^,\s]+", ",".join(headers).lower())
        body = self._joined_chunks() if "chunked" in encodings else self._response.body
        chunks = (
            body[offset : offset + BUFFER_BYTES]
            for offset in range(0, len(body), BUFFER_BYTES)
        )
        for encoding in reversed(encodings):
            chunks = (
                chunks
                if encoding in ("chunked", "identity")
                else _decompress(chunks, encoding)
            )
        try:
            yield from chunks
        except (ValueError, zlib.error) as error:
            self.problem = str(error)

    def _joined_chunks(self) -> bytes:
        """Decode chunked transfer encoding.

        Some crawlers dechunk the body but keep the header, so an unchunked body is returned as is.
        """
        body, chunks, offset = self._response.body, [], 0
        while header := _CHUNK_SIZE.match(body, offset):
            end = header.end() + int(header[1], 16)
            if end == header.end() and _TRAILERS.fullmatch(body, end):
                return b"".join(chunks)
            if end == header.end() or not (terminator := _CHUNK_END.match(body, end)):
                break
            chunks.append(body[header.end() : end])
            offset = terminator.end()
        if chunks:
            self.problem = "the chunks of the payload are cut off or damaged"
        return b"".join([*chunks, body[offset:]])


def coalesce_chunks(chunks: Iterable[bytes], min_size: int) -> Iterator[bytes]:
    """Merge chunks to at least ``min_size`` bytes each. The last may be smaller, but not empty."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + len(chunk)) >= min_size:
            yield b"".join(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield b"".join(buffer)


def _decompress(chunks: Iterable[bytes], encoding: str) -> Iterator[bytes]:
    """Decompress every member of a gzip or deflate stream, with no limit on total output size."""
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    decompressor = None
    for data in chunks:
        while data := (
            data.lstrip(b"\0\r\n") if decompressor and decompressor.eof else data
        ):
            if decompressor is None or decompressor.eof:
                is_raw = (
                    decompressor is None
                    and encoding == "deflate"
                    and not _has_compression_header(data)
                )
                decompressor = zlib.decompressobj(
                    -zlib.MAX_WBITS if is_raw else zlib.MAX_WBITS | 32
                )
            yield decompressor.decompress(data, BUFFER_BYTES)
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("the compressed payload is cut off")


def _has_compression_header(data: bytes) -> bool:
    """Check for a gzip or zlib header. Many servers send raw deflate data without one."""
    return data[:2] == b"\x1f\x8b" or (
        data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
    )


def _get_decoder(content_type: str, body_prefix: bytes) -> codecs.IncrementalDecoder:
    match = _CHARSET.search(content_type.encode()) or _CHARSET.search(body_prefix)
    charset = match[1].decode() if match else "utf-8"
    try:
        # The first call rejects non-text codecs; the second fails if a required BOM is missing.
        body_prefix.decode(charset, "replace")
        codecs.getincrementaldecoder(charset)("replace").decode(body_prefix)
    except (LookupError, UnicodeError):
        charset = "utf-8"
    return codecs.getincrementaldecoder(charset)("replace")

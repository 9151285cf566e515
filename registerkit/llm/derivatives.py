"""Derive metadata (WAT) and plain-text (WET) records from WARC responses.

Both reference the source response by id and carry its URL, date and payload digest. The metadata
record links to the conversion record through ``WARC-Concurrent-To``. Record ids are derived
deterministically from the response, so a retried task writes identical bytes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from registerkit.llm import tasks
from registerkit.llm.batches import Batches, rows_to_batches
from registerkit.llm.markup import Page, stream_page_text
from registerkit.llm.payloads import Payload, coalesce_chunks
from registerkit.llm.warc import Message, build_record, digest, digest_matches

METADATA = "metadata"
CONVERSION = "conversion"
CONTINUATION = "continuation"
SEGMENT_BYTES = 1 << 24
_HTML_TYPES = ("text/html", "application/xhtml+xml")

_DERIVATIVES_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_digest": pa.string(),
        "source_intact": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(
    records: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build a metadata record for each response, plus a conversion record for HTML or plain text.

    The metadata is JSON containing all WARC and HTTP headers of the source, its digests, and the
    page's title, meta tags and links. Returns ``warc_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``source_digest`` (the payload digest), ``source_intact`` (whether the declared
    digests match; null if there are none), ``problem`` and the serialized ``record``, ready for
    :func:`~registerkit.llm.warc.write_warc`.

    Payloads are decoded in chunks, regardless of their decoded size. Text longer than about
    ``segment_bytes`` is split into continuation records, per the WARC standard. If a payload can be
    only partially decoded, ``problem`` is set on its metadata and its last text record, and that
    text record is marked as truncated. If it cannot be decoded at all, no conversion is emitted.

    Null rows and other record types are skipped. A malformed record produces a row that only
    reports the ``problem``. An empty page produces an empty conversion. Duplicate rows produce
    identical records, and other columns are ignored.
    """

    def derive_batches(batches: Batches) -> Batches:
        sources = (
            Message(record.as_py()) for batch in batches for record in batch["record"]
        )
        rows = (
            row for source in sources for row in _derive_records(source, segment_bytes)
        )
        return rows_to_batches(rows, _DERIVATIVES_SCHEMA, by="record")

    non_null_records = records.select("record").filter("record IS NOT NULL")
    return tasks.map_batches(non_null_records, derive_batches, _DERIVATIVES_SCHEMA)


def _derive_records(source: Message, segment_bytes: int) -> Iterator[dict]:
    try:
        if len(source.body) < (length := source.declared_length()):
            raise ValueError("the record is cut off")
    except ValueError as error:
        yield {"refers_to": source.get("WARC-Record-ID"), "problem": str(error)}
        return
    if source.get("WARC-Type") == "response":
        yield from _DerivativeBuilder(source, source.body[:length]).rows(segment_bytes)


class _DerivativeBuilder:
    """Builds the WAT and WET records for a single response."""

    def __init__(self, source: Message, block: bytes):
        self._source = source
        self._response = Message(block) if block.startswith(b"HTTP/") else None
        self._payload = self._response and Payload(self._response)
        payload = self._response.body if self._response else block
        digest_inputs = {"WARC-Block-Digest": block, "WARC-Payload-Digest": payload}
        self._digests = {
            name: source.get(name) or digest(data)
            for name, data in digest_inputs.items()
        }
        checks = {
            digest_matches(source.get(name), data)
            for name, data in digest_inputs.items()
        } - {None}
        self._summary = {
            "refers_to": source.get("WARC-Record-ID"),
            "target_uri": source.get("WARC-Target-URI"),
            "source_digest": self._digests["WARC-Payload-Digest"],
            "source_intact": all(checks) if checks else None,
        }

    def rows(self, segment_bytes: int) -> Iterator[dict]:
        """Yield the text rows, then the metadata row, which needs all of the page's links."""
        page, conversion_id = Page(), None
        if (chunks := self._texts(page)) is not None:
            for row in self._text_rows(chunks, segment_bytes):
                conversion_id = conversion_id or row["record_id"]
                yield row
        metadata = _build_wat_metadata(
            self._source, self._digests, self._response, conversion_id and page
        )
        fields = {
            "WARC-Concurrent-To": conversion_id,
            "Content-Type": "application/json",
        }
        yield self._row(METADATA, self._id(METADATA), fields, metadata.encode())

    def _texts(self, page: Page) -> Iterator[str] | None:
        """Return text chunks, or None for a non-text response. Content-Type defaults to HTML."""
        if not self._response:
            return None
        content_type = self._response.get("Content-Type") or _HTML_TYPES[0]
        media_type = content_type.partition(";")[0].strip().lower()
        if media_type in _HTML_TYPES:
            return stream_page_text(self._payload.texts(), page)
        return self._payload.texts() if media_type == "text/plain" else None

    def _text_rows(self, chunks: Iterator[str], segment_bytes: int) -> Iterator[dict]:
        segments = coalesce_chunks(
            (chunk.encode(errors="replace") for chunk in chunks), segment_bytes
        )
        if not (first := next(segments, b"")) and self._payload.problem:
            return
        origin_id, total_bytes = self._id(CONVERSION), 0
        for number, (segment, next_segment) in enumerate(
            pairwise(chain([first], segments, [None])), 1
        ):
            total_bytes += len(segment)
            truncation_reason = self._source.get("WARC-Truncated") or (
                self._payload.problem and "unspecified"
            )
            fields = {
                "WARC-Truncated": None if next_segment else truncation_reason,
                "WARC-Segment-Number": (
                    str(number) if next_segment or number > 1 else None
                ),
            }
            if number == 1:
                fields["Content-Type"] = "text/plain; charset=utf-8"
                yield self._row(CONVERSION, origin_id, fields, segment)
            else:
                fields["WARC-Segment-Origin-ID"] = origin_id
                fields["WARC-Segment-Total-Length"] = (
                    None if next_segment else str(total_bytes)
                )
                yield self._row(
                    CONTINUATION, self._id(f"segment {number}"), fields, segment
                )

    def _id(self, name: str) -> str:
        uuid_name = (
            f"{name} {self._summary['refers_to']} {self._digests['WARC-Block-Digest']}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"

    def _row(
        self, warc_type: str, record_id: str, extra_fields: dict, content: bytes
    ) -> dict:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self._source.get("WARC-Date"),
            "WARC-Target-URI": self._summary["target_uri"],
            "WARC-Refers-To": self._summary["refers_to"],
            "WARC-Source-Payload-Digest": self._summary["source_digest"],
            **extra_fields,
        }
        return {
            "warc_type": warc_type,
            "record_id": record_id,
            **self._summary,
            "problem": self._payload and self._payload.problem,
            "record": build_record(fields, content),
        }


def _build_wat_metadata(
    source: Message, digests: dict, response: Message | None, page: Page | None
) -> str:
    """Build the JSON body of a metadata record, using the standard WAT keys."""
    metadata = {"Block-Digest": digests["WARC-Block-Digest"]}
    if response:
        status_line = response.first_line.split(None, 2)
        metadata["HTTP-Response-Metadata"] = {
            "Response-Message": dict(zip(["Version", "Status", "Reason"], status_line)),
            "Headers": response.fields,
            "Entity-Length": len(response.body),
            "Entity-Digest": digests["WARC-Payload-Digest"],
        }
    if page:
        head = {"Title": page.title, "Metas": page.metas}
        metadata["HTTP-Response-Metadata"]["HTML-Metadata"] = {
            "Head": head,
            "Links": page.links,
        }
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": metadata,
    }
    return json.dumps({"Envelope": envelope})

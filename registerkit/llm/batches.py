"""Helpers for rebatching a task's stream of Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registerkit.llm import arrays

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time, sized so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 64


def slices_by_size(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that each cover about ``size`` bytes of a column, or one oversized row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = arrays.lengths_to_offsets(
        length_fn(column).fill_null(0).to_numpy() + _ROW_BYTES
    )[:-1]
    for start, count in zip(*arrays.run_bounds(arrays.changes(offsets // size))):
        yield slice(start, start + count)


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str, size: int = SLICE_BYTES
) -> Batches:
    """Split each batch by applying :func:`slices_by_size` to column ``by``."""
    for batch in batches:
        for row_slice in slices_by_size(batch[by], size):
            yield batch[row_slice]


def rows_to_batches(rows: Iterable[dict], schema: pa.Schema, by: str) -> Batches:
    """Buffer rows, in order, into batches with about :data:`SLICE_BYTES` in column ``by``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        if (size := size + len(row.get(by) or b"") + _ROW_BYTES) >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def align_batches_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no key spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(arrays.changes(batch[key].to_numpy()))[-1]
        if last_group_start or (buffer and buffer[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)

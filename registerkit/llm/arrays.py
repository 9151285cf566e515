"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def padded(values: np.ndarray, pad_width: int) -> np.ndarray:
    """Right-pad the values with ``pad_width`` zeros."""
    return np.concatenate((values, np.zeros(pad_width, values.dtype)))


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_len: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``max_len`` elements.

    Returns the source range index, start and length of each chunk.
    """
    chunk_counts = -(-lengths // max_len)
    range_ids = segment_ids(chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * max_len
    return (
        range_ids,
        starts[range_ids] + offsets,
        np.minimum(lengths[range_ids] - offsets, max_len),
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys.

    Much faster when each key and its index can be packed into one int64.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def group_min(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum value in each of ``size`` groups."""
    minima = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes, ``step`` apart, starting at each position."""
    combined = hashes.copy()
    for shift in range(step, width * step, step):
        combined *= GOLDEN
        combined[:-shift] += hashes[shift:]
    return mix(combined)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the sliding window of ``width`` values starting at each position."""
    minima = padded(values, width - 1)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return minima


def window_runs(
    labels: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and length of each run of windows with the same label.

    ``labels`` has one entry per element. Windows that extend past their segment are excluded.
    """
    offsets = lengths_to_offsets(lengths)
    stops = offsets[:-1] + np.maximum(lengths - width + 1, 0)
    is_run_start = np.append(changes(labels), True)
    is_run_start[offsets] = is_run_start[stops] = True
    run_starts, run_lengths = run_bounds(is_run_start[:-1])
    run_segments = segment_ids(np.diff(np.searchsorted(run_starts, offsets)))
    in_bounds = run_starts < stops[run_segments]
    return run_segments[in_bounds], run_starts[in_bounds], run_lengths[in_bounds]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", padded(data, 8), strides=(1,))


def unpack_strings(
    strings: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null Arrow strings into a flat ``dtype`` array and per-string element counts."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.empty(0, dtype), np.zeros(len(strings), np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    elements = np.frombuffer(data[bounds[0] : bounds[-1]], dtype)
    return elements, np.diff(bounds) // elements.itemsize


def pack_strings(elements: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack a flat array into an Arrow binary array; the inverse of :func:`unpack_strings`."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * elements.itemsize),
        pa.py_buffer(elements),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping byte ranges into an Arrow binary array."""
    buffer = data.tobytes()
    return pa.array(
        [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()

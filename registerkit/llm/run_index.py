"""Run-length compressed Burrows-Wheeler transform (BWT) with suffix samples at run boundaries.

Implements the r-index of Gagie, Navarro and Prezza, with matching statistics computed from longest
common extensions as described by Boucher et al. The suffix array is needed only at build time. The
index stores the text and a few integers per run, and repetitive texts have few runs.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from registerkit.llm import arrays

# Bytes are stored as value + 1, reserving zero as the terminator. Terminators never compare equal.
_TERMINATOR = 0
_SYMBOL_BITS = 9
_INITIAL_DEPTH = 5
_FOLLOW_EVERY = 12


class RunLengthIndex:
    """An index over one or more byte strings that finds matches of up to ``width`` bytes."""

    def __init__(self, texts: pa.Array, width: int):
        data, self._lengths = arrays.unpack_strings(texts)
        self._width = width
        self._offsets = arrays.lengths_to_offsets(self._lengths + 1)
        self._size = size = int(self._offsets[-1])
        symbols = np.zeros(size + width, np.int16)
        symbols[arrays.concat_ranges(self._offsets[:-1], self._lengths)] = (
            data.astype(np.int16) + 1
        )
        self._symbols = symbols
        self._windows = sliding_window_view(symbols, width + 1)

        suffixes = _build_suffix_array(symbols[:size])
        bwt = symbols[suffixes - 1]
        force_new_run = (bwt == _TERMINATOR) | (suffixes == size - 1)
        rows, lengths = arrays.run_bounds(arrays.changes(bwt) | force_new_run)
        # Store each run's first sample in text order, with its row and the previous row's sample.
        self._rows_in_text = rows[arrays.stable_argsort(suffixes[rows])]
        self._samples_in_text = suffixes[self._rows_in_text]
        self._preceding_in_text = suffixes[self._rows_in_text - 1]
        # Sort runs by symbol, then row, to match their order in the first column.
        order = np.argsort(bwt[rows], kind="stable")
        rows = rows[order]
        self._run_lengths = lengths[order]
        self._run_keys = bwt[rows].astype(np.int64) * size + rows
        self._first_column = arrays.lengths_to_offsets(self._run_lengths)
        self._first_samples = suffixes[rows]
        self._last_samples = suffixes[rows + self._run_lengths - 1]

    @property
    def run_count(self) -> int:
        """The number of BWT runs, which determines the index size."""
        return len(self._run_keys)

    def matching_statistics(self, patterns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and text index of the longest match starting at each pattern byte.

        Lengths are capped at the index width. All patterns are streamed through the index in
        parallel, from last byte to first. Long matches are extended by direct comparison with the
        text, skipping to the furthest sample they reach.
        """
        data, sizes = arrays.unpack_strings(patterns)
        symbols = data.astype(np.int16) + 1
        lengths, positions = np.zeros((2, len(data)), np.int32)
        cursor = np.cumsum(sizes)
        zeros = np.zeros_like(sizes)
        streams = np.stack(
            [cursor, cursor - sizes, zeros, zeros + self._offsets[1] - 1, zeros]
        )
        for step in count(1):
            if not (is_active := streams[0] > streams[1]).all():
                streams = streams.compress(is_active, axis=1)
            cursor, start, row, position, length = streams
            if not len(cursor):
                return lengths, arrays.segment_ids(self._lengths + 1)[positions]
            cursor -= 1
            self._step(symbols[cursor].astype(np.int64), row, position, length)
            lengths[cursor], positions[cursor] = length, position
            if step % _FOLLOW_EVERY == 0:
                extension = self._reach(
                    symbols,
                    cursor,
                    position,
                    (cursor - start) * (length >= _FOLLOW_EVERY),
                )
                sample_idx = self._samples_in_text.searchsorted(position - extension)
                sample_distance = (position - self._samples_in_text[sample_idx]).clip(0)
                n_skipped = np.where(
                    extension == cursor - start, extension, sample_distance
                )
                stream_idx = arrays.segment_ids(n_skipped)
                offset = arrays.concat_ranges(1, n_skipped)
                lengths[cursor[stream_idx] - offset] = np.minimum(
                    length[stream_idx] + offset, self._width
                )
                positions[cursor[stream_idx] - offset] = position[stream_idx]
                row[n_skipped > 0] = self._rows_in_text[sample_idx[n_skipped > 0]]
                cursor -= n_skipped
                position -= n_skipped
                length += n_skipped

    def lowest_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label among the texts containing the window at each indexed byte.

        Identical windows are adjacent in suffix order. Each suffix's predecessor is derived from
        the nearest sample in the text, so all occurrences are found without the suffix array.
        """
        window_starts = arrays.concat_ranges(
            self._offsets[:-1], np.maximum(self._lengths - self._width + 1, 0)
        )
        sample_idx = self._samples_in_text.searchsorted(window_starts, "right") - 1
        predecessor = (
            self._preceding_in_text[sample_idx]
            + window_starts
            - self._samples_in_text[sample_idx]
        )
        is_match = self._common(window_starts, predecessor) == self._width
        parent = np.arange(self._size)
        parent[window_starts[is_match]] = predecessor[is_match]
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        min_labels = arrays.group_min(
            parent, np.repeat(labels, self._lengths + 1), self._size
        )
        return np.delete(min_labels[parent], self._offsets[1:] - 1)

    def _step(self, symbol, row, position, length) -> None:
        """Prepend a symbol to each match in place, shortening matches that cannot be extended."""
        key = symbol * self._size + row
        run_idx = self._run_keys.searchsorted(key, "right") - 1
        run_offset = key - self._run_keys[run_idx]
        row[:] = self._first_column[run_idx] + run_offset
        (mismatches,) = (run_offset >= self._run_lengths[run_idx]).nonzero()
        if len(mismatches):
            # The best row with this symbol ends the previous run or starts the next one.
            prev_run = run_idx[mismatches]
            next_run = np.minimum(prev_run + 1, self.run_count - 1)
            samples = np.array(
                [self._last_samples[prev_run], self._first_samples[next_run]]
            )
            prefix_lengths = self._common(samples, position[mismatches])
            prefix_lengths[self._symbols[samples - 1] != symbol[mismatches]] = -1
            use_next = prefix_lengths[1] > prefix_lengths[0]
            row[mismatches] = self._first_column[prev_run + 1] - 1 + use_next
            position[mismatches] = np.where(use_next, samples[1], samples[0])
            length[mismatches] = np.minimum(
                length[mismatches], np.maximum(*prefix_lengths)
            )
        position -= 1
        np.minimum(length + 1, self._width, out=length)

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length for each pair of positions, capped at the index width."""
        is_mismatch = self._windows[left] != self._windows[right]
        is_mismatch[..., -1] = True
        return is_mismatch.argmax(axis=-1)

    def _reach(self, symbols, cursor, position, max_length) -> np.ndarray:
        """Count matching symbols backwards from pattern ``cursor`` and text ``position``."""
        max_length = np.minimum(max_length, position.clip(0))
        pattern_idx, text_idx = (
            arrays.concat_ranges(end - max_length, max_length)
            for end in (cursor, position)
        )
        mismatches = np.append(
            -1, np.flatnonzero(symbols[pattern_idx] != self._symbols[text_idx])
        )
        ends = np.cumsum(max_length)
        return np.minimum(
            ends - 1 - mismatches[mismatches.searchsorted(ends) - 1], max_length
        )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting only the tied suffixes in each pass."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _INITIAL_DEPTH))
    keys = np.zeros(size, np.int64)
    is_active = np.ones(size, bool)
    for offset in range(_INITIAL_DEPTH):
        is_active &= padded[offset : offset + size] != _TERMINATOR
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size] * is_active
    suffixes = tied = arrays.stable_argsort(keys)
    is_group_start = arrays.changes(keys[tied]) | ~is_active[tied]
    rows = np.arange(size)
    rank = np.empty(size, np.int32)
    depth = _INITIAL_DEPTH
    while len(rows):
        starts, sizes = arrays.run_bounds(is_group_start)
        group_ranks = np.repeat(rows[starts], sizes)
        rank[tied] = group_ranks
        unresolved_idx = np.flatnonzero(np.repeat(sizes > 1, sizes))
        rows = rows[unresolved_idx]
        tied = tied[unresolved_idx]
        keys = group_ranks[unresolved_idx] * size + rank[tied + depth]
        order = arrays.stable_argsort(keys)
        suffixes[rows] = tied = tied[order]
        is_group_start = arrays.changes(keys[order])
        depth *= 2
    return suffixes

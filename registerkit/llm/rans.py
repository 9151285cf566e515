"""Static range asymmetric numeral system (rANS) codec for token ids, based on Duda and Giesen.

Blocks share one frequency table but are encoded independently. Within a block, ids are assigned
round-robin to interleaved *lanes*. Each lane is a coder with a 64-bit state that writes 32-bit
words to a shared stream. A checkpoint at the start of each *segment* stores the lane states and
the stream offset, so all lanes and segments decode in parallel and readers can skip segments.

Block layout (little-endian):

    header       magic, id count, lane count, segment count, CRC-32 of the frequency table
    states       one uint64 per segment and lane
    checkpoints  two uint32 per segment: offset of its first word, CRC-32 of its ids
    words        uint32 stream
    trailer      CRC-32 of all the above
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from registerkit.llm import arrays

# Frequencies sum to 2 ** PRECISION.
PRECISION = 20
MAX_LANES = 512
SEGMENT_STEPS = 256
# Each lane costs eight bytes per checkpoint, so short blocks use fewer lanes.
_IDS_PER_LANE = 128
_STATE_LOWER_BOUND = 1 << 31
_MAGIC = b"rAN1"
_HEADER_FORMAT = "<4sQIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TRAILER_BYTES = 4


class CorruptBlockError(ValueError):
    """A block is not what was written, or was written with another frequency table."""


class FrequencyTable:
    """Encodes and decodes blocks using per-id ``frequencies`` that sum to ``2 ** PRECISION``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, "<u4")
        if self.frequencies.sum(dtype=np.int64) != 1 << PRECISION:
            raise ValueError(f"the frequencies must add up to {1 << PRECISION}")
        self._widths = self.frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._widths) - self._widths
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, self.frequencies)
        self._checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table with one slot per observed id, allocating the rest by largest remainder."""
        counts = counts if counts.any() else np.arange(len(counts)) == 0
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"at most {1 << PRECISION} different ids can be coded")
        remainders, quotas = np.modf(counts / counts.sum() * free_slots)
        quotas[
            np.argsort(-remainders, kind="stable")[: free_slots - int(quotas.sum())]
        ] += 1
        return cls(quotas + (counts > 0))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a non-empty array of ids as one block. Every id must have a nonzero frequency."""
        n_lanes = min(len(ids) // _IDS_PER_LANE + 1, MAX_LANES)
        n_segments = -(-len(ids) // (n_lanes * SEGMENT_STEPS))
        grid = np.pad(ids, (0, -len(ids) % (n_lanes * n_segments)), "edge").reshape(
            n_segments, -1, n_lanes
        )
        if not self.frequencies.take(grid).all():
            raise ValueError("an id has no frequency")

        # rANS is last-in, first-out, so encode the ids in reverse order.
        state = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        states = []
        segment_words = []
        for segment in grid[::-1, ::-1]:
            words = []
            freqs = self._widths.take(segment)
            cum_freqs = self._starts.take(segment)
            limits = freqs << (63 - PRECISION)
            complements = (1 << PRECISION) - freqs
            for freq, cum_freq, limit, complement in zip(
                freqs, cum_freqs, limits, complements
            ):
                renorm_lanes = (state >= limit).nonzero()[0]
                words.append(state[renorm_lanes])
                state[renorm_lanes] = words[-1] >> 32
                state += state // freq * complement
                state += cum_freq
            states.insert(0, state.astype("<u8"))
            segment_words.insert(0, np.concatenate(words[::-1]).astype("<u4"))

        word_offsets = arrays.lengths_to_offsets(list(map(len, segment_words)))[:-1]
        checkpoints = np.array(list(zip(word_offsets, map(_checksum, grid))), "<u4")
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(ids), n_lanes, n_segments, self._checksum
        )
        block = header + b"".join(
            part.tobytes() for part in (*states, checkpoints, *segment_words)
        )
        return block + _crc_trailer(block)

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, decoding only the segments needed."""
        n_ids, states, checkpoints, words = self._parts(block)
        n_lanes = states.shape[1]
        n_steps = -(-n_ids // states.size)
        stop = n_ids if stop is None else min(stop, n_ids)
        segment_size = n_steps * n_lanes
        segments = slice(start // segment_size, -(-stop // segment_size))
        state, (cursors, checksums) = states[segments].flatten(), checkpoints[
            segments
        ].T.astype(int)

        ids = np.empty((len(cursors), n_steps, n_lanes), "<u4")
        lane_bounds = np.arange(len(cursors) + 1) * n_lanes
        indices = np.arange(len(state))
        for step in range(n_steps):
            slot = state & ((1 << PRECISION) - 1)
            symbols = self._id_of_slot.take(slot.view(np.int64)).astype(np.intp)
            ids[:, step] = symbols.reshape(-1, n_lanes)
            state = (
                self._widths[symbols] * (state >> PRECISION)
                + slot
                - self._starts[symbols]
            )
            renorm_lanes = (state < _STATE_LOWER_BOUND).nonzero()[0]
            renorm_offsets = renorm_lanes.searchsorted(lane_bounds)
            words_read = renorm_offsets[1:] - renorm_offsets[:-1]
            word_idx = (cursors - renorm_offsets[:-1]).repeat(words_read) + indices[
                : len(renorm_lanes)
            ]
            state[renorm_lanes] = state[renorm_lanes] << 32 | words[word_idx]
            cursors += words_read
        if list(map(_checksum, ids)) != checksums.tolist():
            raise CorruptBlockError("the decoded ids do not have their checksum")
        n_skipped = segments.start * segment_size
        return ids.ravel()[start - n_skipped : stop - n_skipped]

    def _parts(self, block: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Validate a block and return its id count, states, checkpoints and words."""
        body = memoryview(block)[:-_TRAILER_BYTES]
        if len(body) < _HEADER_BYTES or not block.endswith(_crc_trailer(body)):
            raise CorruptBlockError("the block does not have its checksum")
        magic, n_ids, n_lanes, n_segments, table_checksum = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if (magic, table_checksum) != (_MAGIC, self._checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        states = np.frombuffer(body, "<u8", n_segments * n_lanes, _HEADER_BYTES)
        payload = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + states.nbytes)
        checkpoints, words = np.split(payload, [2 * n_segments])
        return n_ids, states.reshape(-1, n_lanes), checkpoints.reshape(-1, 2), words


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _crc_trailer(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")

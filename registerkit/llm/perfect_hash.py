"""A minimal perfect hash for 128-bit digests, with vectorised construction and lookup.

Based on BBHash (Limasset, Rizk, Chikhi and Peterlongo). At each level, keys are hashed into a bit
array, and each collision-free key sets its bit. Colliding keys are rehashed into the next, smaller
level. A key's slot is the rank of its bit (the number of set bits before it), so ``n`` keys map to
slots ``0`` to ``n - 1``.
"""

from __future__ import annotations

import numpy as np

from registerkit.llm import arrays

_BITS_PER_KEY = 2
# Each level places about 60% of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 64


class PerfectHash:
    """A minimal perfect hash over distinct ``keys``, each given as a row of two 64-bit words."""

    def __init__(self, keys: np.ndarray):
        levels, pending = [], keys
        while len(pending):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            width = -(-_BITS_PER_KEY * len(pending) // 64) * 64
            positions = _hash_positions(pending, len(levels), width)
            levels.append(np.bincount(positions, minlength=width) == 1)
            pending = pending[~levels[-1][positions]]
        self._widths = [len(level) for level in levels]
        bits = np.concatenate([np.empty(0, bool), *levels])
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._ranks = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.keys = np.zeros_like(keys)
        self.keys[self._first_set_bit(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, verified against the stored key, or -1 for an unknown key."""
        slots = self._first_set_bit(keys)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[(self.keys[slots[hits]] != keys[hits]).any(axis=1)]] = -1
        return slots

    def _first_set_bit(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, width in enumerate(self._widths):
            word_idx, bit_idx = np.divmod(
                level_offset + _hash_positions(keys[pending], level, width), 64
            )
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = self._words[word_idx] & bit_mask != 0
            ranks = self._ranks[word_idx] + np.bitwise_count(
                self._words[word_idx] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + width
        return slots


def _hash_positions(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return (arrays.mix(keys[:, 0] + arrays.mix(keys[:, 1] + level)) % width).astype(
        np.int64
    )

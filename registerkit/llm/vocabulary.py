"""An array-backed BPE vocabulary for vectorized token lookups.

Finds the tokens that end at a given byte and checks whether two tokens can be adjacent in an
encoding.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from registerkit.llm import arrays


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        fields = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in fields}


class Vocabulary:
    """BPE tokens indexed by rank.

    ``lengths`` holds each token's length in bytes, and ``shorter`` holds the rank of the longest
    token that is a proper suffix of it.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self.lengths = arrays.unpack_strings(self.tokens.fill_null(b""))[1]

        merges = {
            ranks[token]: _find_last_merge(token, ranks)
            for token in ranks
            if len(token) > 1
        }
        merged = np.array([rank for rank, pair in merges.items() if pair], int)
        self._halves = np.full((2, len(self.tokens)), -1)
        self._halves[:, merged] = (
            np.array([merges[rank] for rank in merged], int).reshape(-1, 2).T
        )
        self._merged_at = np.full(len(self.tokens), -1)
        self._merged_at[merged] = merged
        if (self._merged_at[self._halves[:, merged]] > merged).any():
            raise ValueError("a token must rank after the two that it is merged from")
        pair_keys = self._pair_keys(*self._halves[:, merged])
        self._pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(merged[np.argsort(pair_keys)], 0)
        # No merge produces these tokens, so they can only match an entire piece.
        self.unmerged = np.array(
            [rank for rank, pair in merges.items() if not pair], int
        )
        self._index_endings(
            {t: r for t, r in ranks.items() if len(t) == 1 or merges.get(r)}
        )

    def longest_ending(self, data: np.ndarray, max_lookback: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each byte, at most ``max_lookback`` bytes back."""
        longest = np.zeros(len(data), np.int32)
        positions = np.arange(len(data))
        nodes, depth = np.zeros_like(positions), 0
        while len(positions):
            word, bit = np.divmod(nodes << 8 | data[positions - depth], 32)
            shifted_edges = self._edges[word] << (31 - bit).astype(np.uint32)
            (matched,) = (shifted_edges >> 31).nonzero()
            positions = positions[matched]
            nodes = self._edges_before[word[matched]] + np.bitwise_count(
                shifted_edges[matched]
            )
            longest[positions] = self._longest[nodes]
            depth += 1
            (active,) = (max_lookback[positions] >= depth).nonzero()
            positions = positions[active]
            nodes = nodes[active]
        return longest

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated bytes.

        Undoes the merges that produced the two tokens in reverse order. A pair is valid unless,
        at some step, the subtokens on either side of the boundary would have been merged first.
        """
        pairs, inverse = arrays.distinct(pa.array(self._pair_keys(left, right)))
        left, right = np.divmod(pairs.to_numpy(), len(self.tokens))
        is_valid = np.ones(len(pairs), bool)
        pair_ids = np.arange(len(pairs))
        limit = len(self.tokens)
        while len(pair_ids):
            idx = self._pairs.searchsorted(keys := self._pair_keys(left, right))
            conflict = (self._pairs[idx] == keys) & (self._pair_ranks[idx] < limit)
            is_valid[pair_ids[conflict]] = False
            active = ~conflict & (
                np.maximum(self._merged_at[left], self._merged_at[right]) >= 0
            )
            pair_ids = pair_ids[active]
            left = left[active]
            right = right[active]
            # When two merges have the same rank, BPE applies the leftmost first.
            undo_left = self._merged_at[left] > self._merged_at[right]
            limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._halves[1][left], left)
            right = np.where(undo_left, right, self._halves[0][right])
        return is_valid[inverse]

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.tokens) + right

    def _index_endings(self, ranks: Mapping[bytes, int]) -> None:
        """Build a trie of the reversed tokens, stored as a bitmap with one bit per possible edge.

        Nodes are numbered breadth-first, so an edge's rank in the bitmap is its target node's ID.
        """
        suffixes = {token[start:] for token in ranks for start in range(len(token))}
        node_ids, edges, longest = {b"": 0}, [], [-1]
        self.shorter = np.full(len(self.tokens), -1, np.int32)
        for suffix in sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1])):
            parent, node_ids[suffix] = node_ids[suffix[1:]], len(node_ids)
            edges.append(parent << 8 | suffix[0])
            longest.append(ranks.get(suffix, longest[parent]))
            if suffix in ranks:
                self.shorter[ranks[suffix]] = longest[parent]
        word, bit = np.divmod(edges, 32)
        self._edges = np.bincount(word, 1 << bit, 8 * len(node_ids)).astype(np.uint32)
        self._edges_before = arrays.lengths_to_offsets(np.bitwise_count(self._edges))
        self._longest = np.array(longest, np.int32)


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the ranks of the last pair BPE merges to form ``token``, or None if unreachable."""
    get_rank, no_merge = ranks.get, float("inf")
    parts = [token[i : i + 1] for i in range(len(token))]
    pair_ranks = [get_rank(token[i : i + 2], no_merge) for i in range(len(token) - 1)]
    while len(parts) > 2:
        if (min_rank := min(pair_ranks)) == no_merge:
            return None
        i = pair_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del pair_ranks[i]
        if i:
            pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
    return ranks[parts[0]], ranks[parts[1]]

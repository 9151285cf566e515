"""Vectorized word tokenization and shingling for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registerkit.llm import arrays

SHINGLE_WORDS = 5
_OTHER_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"


@dataclass
class Words:
    """Words stored as byte ranges of ``data``, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` bytes."""
        lengths = (self.ends - self.starts).clip(0, prefix_length)
        windows = arrays.uint64_windows(self.data)
        hashes = arrays.mix(
            _keep_leading_bytes(windows[self.starts], np.minimum(lengths, 8))
        )
        long_words = np.flatnonzero(lengths > 8)
        word_ids, starts, sizes = arrays.split_ranges(
            self.starts[long_words] + 8, lengths[long_words] - 8, 8
        )
        position_salt = (starts - self.starts[long_words][word_ids]).astype(
            np.uint64
        ) * arrays.GOLDEN
        np.add.at(
            hashes,
            long_words[word_ids],
            arrays.mix(_keep_leading_bytes(windows[starts], sizes) + position_salt),
        )
        return hashes + lengths.astype(np.uint64)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it."""
        mask_deltas = np.zeros(len(self.data) + 1, np.int8)
        mask_deltas[self.ends + 1] = -1
        mask_deltas[self.starts] += 1
        buffer = self.data[np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)]
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        buffer[offsets[1:] - 1] = ord(" ")
        return buffer, offsets


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing them."""
    data, lengths = _join_with_newlines(texts)
    return _words(data, lengths, (data != 32) & (data - 9 > 4))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric terms."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    data, lengths = _join_with_newlines(casefolded)
    # U+00C0 to U+02BF are all letters except × and ÷, so Latin text can often skip the regex.
    if ((data == 0xC2) | (data > 0xCA) | (data | 0x20 == 0xB7)).any():
        data, lengths = _join_with_newlines(
            pc.replace_substring_regex(casefolded, _OTHER_SEPARATOR, " ")
        )
    return _words(
        data, lengths, (data > 127) | (data - ord("a") < 26) | (data - ord("0") < 10)
    )


def compute_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles, and the count per text.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces one
    shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    offsets = arrays.lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = arrays.window_hashes(padded, width)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    text_ids = arrays.segment_ids(counts)
    is_first = arrays.changes(hashes) | arrays.changes(text_ids)
    return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(counts))


def _join_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each, so that no word spans two texts."""
    return arrays.unpack_strings(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )


def _words(data: np.ndarray, lengths: np.ndarray, word_mask: np.ndarray) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(
        data,
        starts,
        ends,
        np.diff(np.searchsorted(starts, arrays.lengths_to_offsets(lengths))),
    )


def _keep_leading_bytes(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return windows << (64 - 8 * sizes).astype(np.uint64)

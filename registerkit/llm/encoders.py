"""Encode batches of text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from registerkit.llm import arrays

# Per-worker cache limits: number of words and bytes per word. Uses at most about 150 MB.
REMEMBERED_WORDS = 1 << 20
_REMEMBERED_BYTES = 32
_WORDS_PER_CALL = 200
# Hash slots per cached word, and the maximum number of linear probes.
_SLOTS_PER_WORD = 4
_PROBES = 4

# Config of a tokenizer that drops whitespace and encodes each run of letters independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def read_encoder(path: str, specials_as_text: bool = False) -> Encoder:
    """Load an encoder from a tokenizer JSON file. The encoder does not add special tokens.

    A special token's string in the input is encoded as that token, unless ``specials_as_text`` is
    set.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder_cls = (
        WordEncoder
        if _encodes_words_independently(json.loads(tokenizer_json))
        else Encoder
    )
    return encoder_cls(tokenizer_json, specials_as_text)


class Encoder:
    """Tokenizes whole texts without truncation or padding."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._specials_as_text = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        return self._flat_ids(texts.to_pylist())

    def _flat_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._ids(texts)
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # Neither setting is serialized with the tokenizer. Parallelism defaults to off because
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = self._specials_as_text
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class WordEncoder(Encoder):
    """Produces the same ids several times faster by tokenizing each distinct word only once."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        super().__init__(tokenizer_json, specials_as_text)
        self._memory = _WordCache(REMEMBERED_WORDS, np.min_scalar_type(self.size - 1))
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(self.size, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        added_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        delimiters = set(string.punctuation) - {
            "_",
            *added_chars,
            *unicodedata.normalize("NFC", added_chars),
        }
        self._is_mark = bytes(chr(byte) in delimiters for byte in range(256))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _words(texts, self._is_mark)
        distinct, inverse = arrays.distinct(words)
        distinct = pc.ascii_ltrim(distinct.view(pa.string()), " \n")
        ids, lengths = arrays.unpack_strings(
            self._packed_ids(distinct).take(inverse), np.uint32
        )
        return ids, np.diff(arrays.lengths_to_offsets(lengths)[word_offsets])

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Only cache misses become Python strings."""
        is_cached, cached_ids = self._memory.recall(words)
        miss_idx = np.flatnonzero(~is_cached)
        is_alpha = np.asarray(pc.utf8_is_alpha(words.take(miss_idx)))
        miss_idx = np.concatenate((miss_idx[is_alpha], miss_idx[~is_alpha]))
        uncached_words = words.take(miss_idx)
        ids, lengths = self._asked(np.asarray(uncached_words).tolist(), is_alpha.sum())
        self._memory.add(uncached_words, ids, lengths)

        order = np.cumsum(is_cached) - 1
        order[miss_idx] = np.arange(len(cached_ids), len(words))
        return pa.concat_arrays([cached_ids, arrays.pack_strings(ids, lengths)]).take(
            order
        )

    def _asked(self, words: list[str], num_alpha: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word. The first ``num_alpha`` words must be purely alphabetic."""
        alpha_words = words[:num_alpha]
        other_words = words[num_alpha:]
        batches = (
            alpha_words[i : i + _WORDS_PER_CALL]
            for i in range(0, num_alpha, _WORDS_PER_CALL)
        )
        ids, lengths = zip(*map(self._joined, batches), self._flat_ids(other_words))
        return np.concatenate(ids), np.concatenate(lengths)

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize alphabetic words as a single space-joined string.

        Falls back to per-word encoding unless there is exactly one end-of-word token per word.
        """
        ids = np.array(self._ids([" ".join(words)])[0], np.uint32)
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._flat_ids(words)
        return ids, np.diff(word_ends, prepend=-1)


class _WordCache:
    """Vectorized hash table that caches the token ids of the first ``size`` short words.

    Lookups compare the full key, so a hash collision can cause a cache miss but never returns
    another word's ids.
    """

    def __init__(self, size: int, dtype: np.dtype):
        # Empty slots point to row 0, which holds the empty word.
        self._size, self._count = size, 0
        self._row_of_slot = np.zeros(size * _SLOTS_PER_WORD + _PROBES, np.int32)
        self._keys = np.zeros((size + 1, _REMEMBERED_BYTES // 8), np.uint64)
        self._offsets = np.zeros(size + 2, np.int32)
        self._ids = np.zeros(size * _REMEMBERED_BYTES, dtype)

    def __reduce__(self) -> tuple:
        """Pickle as an empty cache; each worker populates its own."""
        return type(self), (self._size, self._ids.dtype)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask and the token ids of each hit as bytes."""
        keys, is_short = _keys(words)
        hit_rows = np.full(len(keys), -1)
        slots = self._slots(keys)
        pending = np.flatnonzero(is_short)
        for probe in range(_PROBES):
            rows = self._row_of_slot.take(slots[pending] + probe)
            differences = self._keys.take(rows, axis=0) ^ keys.take(pending, axis=0)
            is_match = reduce(np.bitwise_or, differences.T) == 0
            hit_rows[pending] = np.where(is_match, rows, -1)
            pending = pending[~is_match & (rows > 0)]
        is_cached = hit_rows >= 0
        starts = self._offsets.take(rows := hit_rows[is_cached])
        lengths = self._offsets.take(rows + 1) - starts
        ids = self._ids.take(arrays.concat_ranges(starts, lengths))
        return is_cached, arrays.pack_strings(ids.astype(np.uint32), lengths)

    def add(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Cache the token ids of short words, up to the remaining capacity."""
        keys, is_short = _keys(words)
        insert_idx = np.flatnonzero(is_short & (lengths <= _REMEMBERED_BYTES))[
            : self._size - self._count
        ]
        ids = ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(lengths)[insert_idx], lengths[insert_idx]
            )
        ]
        rows = self._count + 1 + np.arange(len(insert_idx))
        start = self._offsets[self._count + 1]
        self._keys[rows], self._offsets[rows + 1] = keys[insert_idx], start + np.cumsum(
            lengths[insert_idx]
        )
        self._ids[start : start + len(ids)] = ids
        self._count += len(insert_idx)
        slots = self._slots(keys[insert_idx])
        for _ in range(_PROBES):
            is_free = self._row_of_slot[slots] == 0
            self._row_of_slot[slots[is_free]] = rows[is_free]
            pending = self._row_of_slot[slots] != rows
            slots, rows = slots[pending] + 1, rows[pending]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = arrays.mix(reduce(lambda acc, x: arrays.mix(acc) + x, keys.T))
        return (hashes % (self._size * _SLOTS_PER_WORD)).astype(np.intp)


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fixed-width key of each word's leading bytes, and a mask of words that fit entirely.

    The bytes are inverted. UTF-8 never uses 0xFF, so the zero padding cannot collide with text.
    """
    data, sizes = arrays.unpack_strings(words)
    width = _REMEMBERED_BYTES
    windows = np.ndarray(
        len(data) + 1, f"V{width}", arrays.padded(~data, width), strides=(1,)
    )
    keys = (
        windows[arrays.lengths_to_offsets(sizes)[:-1]].view(np.uint8).reshape(-1, width)
    )
    keys *= np.tri(width + 1, width, -1, np.uint8).take(sizes, axis=0, mode="clip")
    return keys.view(np.uint64), sizes <= width


def _encodes_words_independently(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and not any(set(token) & set(" \n.,") for token in added_tokens)
    )


def _words(texts: pa.Array, delimiter_table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and per-text offsets.

    A word ends at a space or line feed, or between a Latin-1 or Cyrillic letter and a byte flagged
    in ``delimiter_table``. This is safe because no match of the split pattern continues from a
    letter into a delimiter.
    """
    data, lengths = arrays.unpack_strings(texts)
    offsets = arrays.lengths_to_offsets(lengths)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = (data | 32) - ord("a") < 26
    # U+00C0 to U+00FF (except U+00D7 and U+00F7) and U+0400 to U+047F are all letters.
    is_letter[1:] |= ((data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)) | (
        data[:-1] | 1 == 0xD1
    )
    is_delimiter = np.frombuffer(data.tobytes().translate(delimiter_table), bool)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_delimiter[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True
    starts, sizes = arrays.run_bounds(is_boundary[:-1])
    return arrays.pack_strings(data, sizes), np.searchsorted(starts, offsets)

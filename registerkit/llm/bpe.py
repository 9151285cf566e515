"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair in it is. Of all tokens
ending at a given byte, exactly one is therefore compatible with the encoding of the preceding
bytes: every prefix has a unique *last token*. Backtracking through a *prefix table* of these tokens
gives the encoding of any prefix. Entries never depend on later bytes, so appending text only adds
entries, and an edit only changes entries in the pre-tokenized pieces it touches. Running time is
linear regardless of piece length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.vocabulary import Vocabulary

# The GPT-2 pre-tokenization pattern.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text per batch. Pieces are deduplicated within a batch and encoded once.
_ENCODE_BATCH_BYTES = 2 << 20
# Below this many pieces, a scalar loop is faster than the vectorized one.
_MIN_VECTORIZED_PIECES = 8

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema({"token_ids": _TOKEN_IDS_TYPE})
_DECODED_SCHEMA = pa.schema({"decoded": pa.binary()})
_PREFIX_TABLE_SCHEMA = pa.schema(
    {"token_ids": _TOKEN_IDS_TYPE, "last_tokens": _TOKEN_IDS_TYPE}
)
_EDITED_SCHEMA = pa.schema([pa.field("text", pa.string()), *_PREFIX_TABLE_SCHEMA])


class Tokenizer:
    """Encodes and decodes DataFrame columns with a single vocabulary and no special tokens.

    Each match of ``pattern`` is encoded independently. Null text is treated as empty, and invalid
    UTF-8 is replaced with U+FFFD. Rows are processed independently, so ids and duplicates do not
    matter. Other columns pass through unless an output column has the same name.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN):
        self._coder = PrefixCoder(ranks, pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into a ``token_ids`` column."""
        return _map_batches(
            docs,
            lambda texts: [self._coder.encode(texts)],
            _ENCODED_SCHEMA,
            tasks.sanitize_utf8(),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded`` bytes; null input or an unknown id gives null."""
        return _map_batches(
            encoded,
            lambda ids: [self._coder.decode(ids)],
            _DECODED_SCHEMA,
            F.col("token_ids"),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and :meth:`decode` in a single pass."""

        def encode_and_decode(texts: pa.Array) -> list:
            return [ids := self._coder.encode(texts), self._coder.decode(ids)]

        return _map_batches(
            docs,
            encode_and_decode,
            pa.schema([*_ENCODED_SCHEMA, *_DECODED_SCHEMA]),
            tasks.sanitize_utf8(),
        )

    def encode_for_edits(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but also add ``last_tokens``, the per-byte prefix table."""
        return _map_batches(
            docs,
            self._coder.encode_with_tables,
            _PREFIX_TABLE_SCHEMA,
            tasks.sanitize_utf8(),
        )

    def edit(self, encoded: DataFrame, new_text: Column) -> DataFrame:
        """Replace ``text`` and incrementally update ``token_ids`` and ``last_tokens``.

        ``encoded`` comes from :meth:`encode_for_edits` or a previous edit. Rows whose prefix table
        is null or has the wrong length are re-encoded from scratch.
        """

        def update_batch(*columns: pa.Array) -> list:
            column_values = (column.to_pylist() for column in columns)
            tables = pa.array(
                list(map(self._coder.table, *column_values)), _TOKEN_IDS_TYPE
            )
            return [columns[0], self._coder.walk_back(tables), tables]

        new_text = F.make_valid_utf8(F.coalesce(new_text, F.lit("")))
        return _map_batches(
            encoded,
            update_batch,
            _EDITED_SCHEMA,
            new_text,
            tasks.sanitize_utf8(),
            F.col("last_tokens"),
        )

    def append(self, encoded: DataFrame, suffix: Column) -> DataFrame:
        """Append ``suffix`` to each text using :meth:`edit`; a null suffix is treated as empty."""
        return self.edit(encoded, F.concat_ws("", "text", suffix))


class PrefixCoder:
    """Implements the dynamic programming algorithm, vectorized across pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = PATTERN):
        self._vocabulary = Vocabulary(ranks)
        self._pattern = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        tables, *layout = self._piece_tables(texts)
        return _concat_per_text(self.walk_back(tables), *layout)

    def encode_with_tables(self, texts: pa.Array) -> list[pa.Array]:
        """Return the token ids and prefix table of each text."""
        tables, *layout = self._piece_tables(texts)
        return [
            _concat_per_text(lists, *layout)
            for lists in (self.walk_back(tables), tables)
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._vocabulary.tokens
        parts = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, parts, mask=ids.is_null()), b""
        )

    def table(
        self, text: str, old_text: str = "", old_table: list[int] | None = None
    ) -> list[int]:
        """Build the prefix table for ``text``, reusing entries of ``old_table`` where possible."""
        if old_table is None or len(old_table) != len(old_text.encode()):
            old_text, old_table = "", []
        old, new = (self._split(value).to_pylist() for value in (old_text, text))
        head = len(commonprefix([old, new]))
        tail = len(commonprefix([old[head:][::-1], new[head:][::-1]]))
        start, end = (sum(map(len, old[:count])) for count in (head, len(old) - tail))
        changed = new[head : len(new) - tail]
        # A piece's final entry may be an unmerged token, which longer prefixes cannot build on.
        prefix = commonprefix([b"".join(old[head : head + 1]), b"".join(changed[:1])])[
            :-1
        ]
        precomputed = old_table[start : start + len(prefix)]
        changed_tables = self.last_tokens(pa.array(changed, pa.binary()), precomputed)
        return old_table[:start] + changed_tables.values.to_pylist() + old_table[end:]

    def last_tokens(
        self, pieces: pa.Array, precomputed: Sequence[int] = ()
    ) -> pa.Array:
        """Build each piece's prefix table, optionally starting from ``precomputed`` entries.

        Each entry is the longest token ending at that byte that is compatible with the last token
        of the preceding bytes.
        """
        vocab, (data, sizes) = self._vocabulary, arrays.unpack_strings(pieces)
        offsets = arrays.lengths_to_offsets(sizes)
        pos_in_piece = arrays.concat_ranges(0, sizes)
        table = vocab.longest_ending(data, pos_in_piece)
        table[: len(precomputed)] = precomputed
        cursors = np.maximum(offsets[:-1], len(precomputed))
        ends = offsets[1:]
        while len(cursors) > _MIN_VECTORIZED_PIECES:
            pending = cursors
            while len(
                pending := pending[
                    vocab.lengths[table[pending]] <= pos_in_piece[pending]
                ]
            ):
                candidates = table[pending]
                pending = pending[
                    ~vocab.fit(table[pending - vocab.lengths[candidates]], candidates)
                ]
                table[pending] = vocab.shorter[table[pending]]
                # Exactly one token is compatible, so the last remaining candidate needs no check.
                pending = pending[vocab.lengths[table[pending]] > 1]
            cursors, ends = cursors[cursors + 1 < ends] + 1, ends[cursors + 1 < ends]
        self._finish(table, pos_in_piece, arrays.concat_ranges(cursors, ends - cursors))

        unmerged_idx = pc.index_in(pieces, vocab.tokens.take(vocab.unmerged)).fill_null(
            -1
        )
        unmerged_idx = unmerged_idx.to_numpy()
        table[offsets[1:][unmerged_idx >= 0] - 1] = vocab.unmerged[
            unmerged_idx[unmerged_idx >= 0]
        ]
        return pa.ListArray.from_arrays(offsets, table)

    def walk_back(self, tables: pa.Array) -> pa.Array:
        """Backtrack through each prefix table to recover its token ids."""
        entries = tables.values.to_numpy()
        offsets = tables.offsets.to_numpy()
        selected = np.zeros(len(entries), bool)
        starts = offsets[:-1]
        ends = offsets[1:]
        while (active := starts < ends).any():
            starts, ends = starts[active], ends[active]
            selected[ends - 1] = True
            ends = ends - self._vocabulary.lengths[entries[ends - 1]]
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(selected)[offsets], entries[selected]
        )

    def _finish(
        self, table: np.ndarray, pos_in_piece: np.ndarray, positions: np.ndarray
    ) -> None:
        """Fill the remaining ``positions`` in place using the scalar form of the recurrence."""
        vocab = self._vocabulary

        @cache
        def is_compatible(left: int, right: int) -> bool:
            return vocab.fit(np.array([left]), np.array([right]))[0]

        for pos in positions.tolist():
            while (length := vocab.lengths[table[pos]]) <= pos_in_piece[pos]:
                if is_compatible(table[pos - length], table[pos]):
                    break
                table[pos] = vocab.shorter[table[pos]]

    def _piece_tables(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
        """Return the distinct pieces' tables, each piece's table index, and pieces per text."""
        pieces_per_text = [self._split(text) for text in texts.to_pylist()]
        unique_pieces, piece_indices = arrays.distinct(
            pa.concat_arrays(pieces_per_text)
        )
        return (
            self.last_tokens(unique_pieces),
            piece_indices,
            list(map(len, pieces_per_text)),
        )

    def _split(self, text: str) -> pa.Array:
        if self._pattern.groups:
            return pa.array(
                [match[0] for match in self._pattern.finditer(text)], pa.binary()
            )
        return pa.array(self._pattern.findall(text, concurrent=False), pa.binary())


def _concat_per_text(
    lists: pa.Array, piece_indices: np.ndarray, counts: Sequence[int]
) -> pa.Array:
    """Concatenate the per-piece lists into one list per text."""
    per_piece = lists.take(piece_indices)
    offsets = per_piece.offsets.to_numpy()[arrays.lengths_to_offsets(counts)]
    return pa.ListArray.from_arrays(offsets, per_piece.values)


def _map_batches(
    df: DataFrame, function: Callable, schema: pa.Schema, *inputs: Column
) -> DataFrame:
    return tasks.with_batch_columns(
        df, function, schema, *inputs, size=_ENCODE_BATCH_BYTES
    )

"""Spelling variant detection: find rare words at edit distance 1 from a much more frequent word.

A single edit changes a word's letter-count vector by a squared distance of at most two, and its
length by at most one. Words of two adjacent lengths are therefore grouped into a block, pairwise
distances are computed from the Gram matrix of the block's letter counts, and only the resulting
candidate pairs are compared character by character.

Blocking on length alone would make the matrix too large. Each block therefore covers only the pairs
whose first mismatch falls within a range of positions, and holds the words that match outside that
range. Oversized blocks are split by repeatedly halving the range. Every pair belongs to exactly one
block.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.batches import Batches, align_batches_by_key
from registerkit.operators.relational import skew_join, union_all

LETTERS = "A-Za-zÀ-ÿ"
MIN_WORD_LENGTH = 7
MIN_OCCURRENCES = 2
FORM_RATIO = 10
# Blocks with more words than this are split. The value does not affect results.
BLOCK_WORDS = 512
_TILE_ROWS = 128
_TILE_COLUMNS = 4096
# Number of hash buckets for letter counts. Collisions may add candidates but never drop a match.
_LETTER_COLUMNS = 61

_PAIR_SCHEMA = pa.schema(
    {"a": pa.string(), "n_a": pa.int64(), "b": pa.string(), "n_b": pa.int64()}
)


def extract_letter_runs(
    docs: DataFrame, shortest: int = MIN_WORD_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``shortest`` letters.

    Only ASCII letters are lowercased. ``letters`` is the body of a regex character class. Null or
    empty texts produce no rows. Rows with null or duplicate ids are still processed, and other
    columns are ignored.
    """
    runs = F.regexp_extract_all(
        tasks.raw_text(), F.lit(f"[{letters}]{{{shortest},}}+"), 0
    )
    lowercased = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.col("run").rlike("[A-Z]"), lowercased).otherwise(F.col("run"))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", word.alias("word")
    )


class SpellingVariants:
    """Finds spelling variants in ``words``, which has one row per occurrence of a ``word``.

    ``vocabulary`` holds ``(word, n)`` for words of at least ``shortest`` code points that occur at
    least ``min_occurrences`` times. Long words are never truncated. Null and empty words and other
    columns are ignored, and empty input gives empty results.
    """

    def __init__(
        self,
        words: DataFrame,
        shortest: int = MIN_WORD_LENGTH,
        min_occurrences: int = MIN_OCCURRENCES,
        block_words: int = BLOCK_WORDS,
    ):
        self._block_words = block_words
        counts = words.groupBy(tasks.sanitize_utf8("word").alias("word")).agg(
            F.expr("count(*) AS n")
        )
        self.vocabulary = tasks.settle(
            counts.filter(
                f"IF(n >= {min_occurrences}, length(word), 0) >= {max(shortest, 1)}"
            )
        )

    def near_pairs(self) -> DataFrame:
        """Return ``(a, n_a, b, n_b)`` for each unordered pair of words at edit distance 1."""
        blocks = self.blocks().repartition("block").sortWithinPartitions("block")
        return tasks.map_batches(blocks, _find_similar_pairs, _PAIR_SCHEMA)

    def groups(self, ratio: int = FORM_RATIO) -> DataFrame:
        """Return ``(word, form, root, n, n_near, form_n)`` for every word in the vocabulary.

        ``form`` is the most frequent of the word's ``n_near`` neighbours, with ties broken by code
        point order, provided it is at least ``ratio`` times as frequent as the word. ``root`` is
        found by following ``form`` transitively; a word without a form is its own root.
        """
        if ratio <= 1:
            raise ValueError(
                "the ratio must be above 1, or forms could run in a circle"
            )
        symmetric_pairs = self.near_pairs().selectExpr(
            "stack(2, a, b, n_b, b, a, n_a) AS (word, near, m)"
        )
        neighbour_stats = symmetric_pairs.groupBy("word").agg(
            F.expr("count(*) AS n_near"),
            F.expr("min(struct(-m AS rarity, near)) AS best"),
        )
        meets_ratio = f"-best.rarity >= {ratio} * n"
        with_forms = self.vocabulary.join(neighbour_stats, "word", "left").selectExpr(
            "word",
            f"IF({meets_ratio}, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({meets_ratio}, -best.rarity, NULL) AS form_n",
        )
        with_forms = tasks.settle(with_forms)
        roots = _resolve_roots(
            with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
        )
        return with_forms.join(roots, "word", "left").selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )

    def blocks(self) -> DataFrame:
        """Return ``(block, word, n, size, first, stop)`` for the blocks that may contain a pair.

        Words in a block have ``size`` or ``size + 1`` code points. The block covers the pairs that
        include a word of length ``size`` and whose first mismatch is in ``[first, stop)``.
        """
        by_length = self.vocabulary.selectExpr(
            "*", "explode(array(length(word), length(word) - 1)) AS size"
        )
        pending = by_length.selectExpr("*", "0 AS first", "size + 1 AS stop")
        completed = []
        needs_split = f"words > {self._block_words} AND stop - first > 1"
        while not completed or not pending.isEmpty():
            sub_blocks = _split_blocks(pending)
            counts = sub_blocks.groupBy("block").agg(
                F.expr("count(*) AS words"),
                F.expr("bool_or(length(word) = size) AS has_short"),
            )
            candidates = skew_join(
                sub_blocks, counts.filter("words > 1 AND has_short"), ["block"]
            )
            candidates = tasks.settle(candidates)
            completed.append(candidates.filter(f"NOT ({needs_split})"))
            pending = candidates.filter(needs_split)
        return union_all(completed).select(
            "block", "word", "n", "size", "first", "stop"
        )


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Halve each word's position range and assign the word to one block per half."""
    midpoint = "int((first + stop) div 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, first, {midpoint}, {midpoint}, stop) AS (first, stop)",
    )
    prefix_and_suffix = "left(word, first), right(word, size - stop)"
    return halves.selectExpr(
        "*", f"xxhash64(size, first, stop, {prefix_and_suffix}) AS block"
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(word, root)`` edges by pointer jumping, doubling the distance on each pass."""
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        joined = tasks.settle(skew_join(edges, next_hops, ["root"], "left"))
        edges = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges


def _find_similar_pairs(batches: Batches) -> Batches:
    for batch in align_batches_by_key(batches, "block"):
        words = _BlockedWords(batch)
        matches = [words.edits(a, b) for a, b in words.close_pairs()]
        pair_indices = np.concatenate([np.empty((2, 0), np.int64), *matches], axis=1)
        columns = [
            batch[name].take(indices)
            for indices in pair_indices
            for name in ("word", "n")
        ]
        yield pa.record_batch(columns, schema=_PAIR_SCHEMA)


class _BlockedWords:
    """Code points and letter counts for the words in a batch of complete, consecutive blocks."""

    def __init__(self, batch: pa.RecordBatch):
        self._block, self._size, self._first, self._stop = (
            batch[name].to_numpy() for name in ("block", "size", "first", "stop")
        )
        self._codes = np.frombuffer(
            "".join(batch["word"].to_pylist()).encode("utf-32-le"), "<u4"
        )
        self._lengths = pc.utf8_length(batch["word"]).to_numpy()
        self._starts = arrays.lengths_to_offsets(self._lengths)
        bins = (
            arrays.segment_ids(self._lengths) * _LETTER_COLUMNS
            + self._codes % _LETTER_COLUMNS
        )
        counts = np.bincount(bins, minlength=len(batch) * _LETTER_COLUMNS).reshape(
            len(batch), -1
        )
        # float32 represents the dot products exactly unless a word is very long.
        self._counts = counts.astype(
            np.float32 if self._lengths.max() < 2048 else np.float64
        )

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per tile, same-block row index pairs whose letter counts allow a single edit."""
        sq_norms = (self._counts**2).sum(axis=1)
        short_rows = np.flatnonzero(self._lengths == self._size)
        for row_start in range(0, len(short_rows), _TILE_ROWS):
            rows = short_rows[row_start : row_start + _TILE_ROWS]
            begin = np.searchsorted(self._block, self._block[rows[0]], "left")
            end = np.searchsorted(self._block, self._block[rows[-1]], "right")
            for column_start in range(begin, end, _TILE_COLUMNS):
                columns = slice(column_start, min(column_start + _TILE_COLUMNS, end))
                gram = self._counts[rows] @ self._counts[columns].T
                row, column = np.nonzero(
                    sq_norms[rows, None] + sq_norms[columns] - 2 * gram <= 2
                )
                a, b = rows[row], column_start + column
                key_matches = [
                    key[a] == key[b] for key in (self._block, self._size, self._first)
                ]
                in_order = (self._lengths[a] < self._lengths[b]) | (a < b)
                is_candidate = np.all(key_matches, axis=0) & in_order
                yield a[is_candidate], b[is_candidate]

    def edits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the pairs at edit distance 1 whose first mismatch is in their block's range."""
        size = self._lengths[a]
        length_diff = self._lengths[b] - size
        pair = arrays.segment_ids(size)
        pos = arrays.concat_ranges(0, size)
        a_codes = self._codes[self._starts[a][pair] + pos]
        b_offsets = self._starts[b][pair] + pos
        left_mismatches = np.where(a_codes != self._codes[b_offsets], pos, size[pair])
        right_mismatches = np.where(
            a_codes != self._codes[b_offsets + length_diff[pair]], pos, -1
        )
        pair_offsets = arrays.lengths_to_offsets(size)[:-1]
        first = np.minimum.reduceat(left_mismatches, pair_offsets)
        last = np.maximum.reduceat(right_mismatches, pair_offsets)
        is_match = (
            (last + length_diff <= first)
            & (self._first[a] <= first)
            & (first < self._stop[a])
        )
        return np.stack([a[is_match], b[is_match]])

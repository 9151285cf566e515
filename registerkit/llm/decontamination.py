"""Benchmark decontamination by latent semantic retrieval.

Corpus and benchmark passages are embedded in the same latent space. A passage is a candidate for an
item if their cosine similarity reaches a given fraction of what a verbatim copy would score. This
requires no shared n-grams, so it also finds paraphrases. Each candidate is then verified lexically,
by its IDF-weighted longest common subsequence (LCS) with the item and by whether the item's answer
appears nearby.

The embedding is lossy. An *exact* search generates candidates from an inverted index of the items'
terms instead, and returns the same result as checking every passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registerkit.llm import arrays, latent, tasks
from registerkit.llm.latent import (
    PASSAGE_WORDS,
    SLOTS,
    TILE_WORDS,
    LatentSpace,
    Passages,
    TermWeights,
)
from registerkit.operators.relational import distinct_on, union_all

# Bytes of benchmark text searched per pass; the broadcast is about twelve times this size.
# Larger benchmarks take one pass per block, all in the same latent space.
BLOCK_BYTES = 1 << 23
_BENCHMARK_BYTES = "sum(greatest(octet_length(text) + octet_length(answer), 100))"
_QUERIES_AT_ONCE = 1024
_PASSAGES_AT_ONCE = 384
_LOOKUPS_AT_ONCE = 1 << 20
# An item without an answer is treated as a completion task whose last words are the answer.
_CLOSING_WORDS = 5
# Fraction of the minimum overlap credited to every passage, to avoid looking up common words.
_GRANTED = 0.5
# Weights are rounded up to multiples of this step so that cumulative sums are exact.
_WEIGHT_STEP = 2.0**-20
_NO_LENGTH = 1e-9

_MATCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting candidate passages and classifying them as leaks.

    A candidate must reach ``cosine_share`` of the cosine similarity a verbatim copy would score. It
    is a leak if the weighted LCS covers ``overlap`` of the item's weight, or ``overlap_with_answer``
    when the answer appears nearby. Common words align by chance, so the LCS must also weigh as much
    as ``rare_words`` words with a document frequency of one, unless the match is a contiguous copy
    of at least ``copied_words`` words.
    """

    overlap: float = 0.6
    overlap_with_answer: float = 0.4
    cosine_share: float = 0.25
    rare_words: float = 2.0
    copied_words: int = 8

    @property
    def least(self) -> float:
        """The minimum overlap required for any leak."""
        return min(self.overlap, self.overlap_with_answer)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    thresholds: LeakThresholds = LeakThresholds(),
    rank: int = latent.RANK,
    fit_passages: int | None = None,
    corpus_terms: int = latent.CORPUS_TERMS,
    exact: bool = False,
) -> DataFrame:
    """Find documents that contain a copy or paraphrase of a benchmark item ``(item_id, text)``.

    Returns the best match per ``doc_id`` and ``item_id``, with its ``first_word``, ``cosine``,
    ``overlap`` and ``has_answer``. Ties on overlap are broken by presence of the answer, then
    highest cosine, then earliest position. ``answer`` names the benchmark's answer column, if any.

    Matching ignores case and punctuation. Texts that are null or have no words, rows with a null id,
    and items too short and common to be evidence (see :class:`LeakThresholds`) never match. Rows
    with the same id count as one, and other columns are ignored. Term weights and the latent space
    are computed from all documents, and all passages are searched. For ``rank``, ``fit_passages``
    and ``corpus_terms``, see :func:`.latent.fit_latent_space`; they do not affect which leaks an
    ``exact`` search finds.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), tasks.sanitize_utf8().alias("text")
    )
    items = benchmark.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("long"),
        tasks.sanitize_utf8().alias("text"),
        (tasks.sanitize_utf8(answer) if answer else F.lit("")).alias("answer"),
    )
    items = tasks.settle(items.distinct())
    num_blocks = math.ceil(
        (items.selectExpr(_BENCHMARK_BYTES).first()[0] or 0) / BLOCK_BYTES
    )
    weights = latent.compute_term_weights(texts)
    space = latent.fit_latent_space(
        texts, items, weights, rank, fit_passages, corpus_terms
    )
    match_dfs = [
        docs.sparkSession.createDataFrame(
            _MATCHES.empty_table(), from_arrow_schema(_MATCHES)
        )
    ]
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        if queries := Passages(block["text"].combine_chunks()):
            matcher = tasks.share(
                texts,
                _BenchmarkMatcher(block, queries, weights, space, thresholds, exact),
            )
            match_dfs.append(
                tasks.map_slices(texts, partial(_find_matches, matcher), _MATCHES)
            )
    order_by = ["overlap DESC", "has_answer DESC", "cosine DESC", "first_word"]
    return distinct_on(union_all(match_dfs), ["doc_id", "item_id"], order_by)


def weighted_lcs(item: np.ndarray, weights: np.ndarray, window: np.ndarray) -> float:
    """Return the maximum weight of a common subsequence of ``item`` and ``window``."""
    is_match = item[:, None] == window
    scores = np.zeros(len(window) + 1)
    for word_idx in np.flatnonzero(is_match.any(axis=1)):
        extended = (scores[:-1] + weights[word_idx]) * is_match[word_idx]
        scores[1:] = np.maximum.accumulate(np.maximum(scores[1:], extended))
    return scores[-1]


def _find_matches(search: Broadcast, docs: pa.RecordBatch) -> list:
    return search.value.matches(docs)


class _TermIndex:
    """Inverted index from terms to benchmark items, used to compute an upper bound on overlap.

    The weight of a common subsequence cannot exceed the total weight of the item's words that occur
    within its margin around the passage, regardless of word order or intervening words.
    """

    def __init__(
        self, items: Passages, weights: TermWeights, margins: np.ndarray, overlap: float
    ):
        self._reach = margins
        self._needed = np.empty(len(margins), np.int64)
        postings = []
        for item in range(len(margins)):
            slots, counts = np.unique(items.words(item) % SLOTS, return_counts=True)
            idf_order = np.argsort(weights.idf[slots], kind="stable")
            slots = slots[idf_order].astype(np.int64)
            counts = counts[idf_order]
            scaled_weights = weights.idf[slots].astype(float) * counts / _WEIGHT_STEP
            min_weight = overlap * scaled_weights.sum()
            indexed = np.cumsum(scaled_weights) > _GRANTED * min_weight
            self._needed[item] = max(
                math.floor(min_weight - scaled_weights[~indexed].sum()), 1
            )
            postings.append(
                (
                    slots[indexed],
                    np.full(indexed.sum(), item),
                    np.ceil(scaled_weights[indexed]),
                )
            )
        slots, item_idx, scaled_weights = map(np.concatenate, zip(*postings))
        self._by_item = (
            slots,
            scaled_weights,
            np.bincount(item_idx, minlength=len(margins)),
        )
        order = arrays.stable_argsort(slots)
        self._items = item_idx[order]
        self._steps = scaled_weights[order].astype(np.int64)
        self._terms, self._counts = np.unique(slots, return_counts=True)

    def sift(
        self, passages: Passages, pairs: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Filter batches of (passage, item) pairs to those whose upper bound meets the threshold."""
        slots, scaled_weights, counts = self._by_item
        item_offsets = arrays.lengths_to_offsets(counts)
        word_offsets = passages.word_offsets
        word_keys = np.sort(
            passages.word_slots.astype(np.int64) << 32 | np.arange(word_offsets[-1])
        )
        word_keys = np.append(word_keys, SLOTS << 32)
        for batch in pairs:
            num_chunks = counts[batch[1]].sum() // _LOOKUPS_AT_ONCE + 1
            for passage, item in np.array_split(batch, num_chunks, axis=1):
                doc_idx = passages.text[passage]
                margin = self._reach[item]
                start = word_offsets[doc_idx] + passages.first_word[passage]
                window_start = np.maximum(start - margin, word_offsets[doc_idx])
                window_end = np.minimum(
                    start + PASSAGE_WORDS + margin, word_offsets[doc_idx + 1]
                )
                pair = arrays.segment_ids(counts[item])
                posting = arrays.concat_ranges(item_offsets[item], counts[item])
                term = slots[posting] << 32
                in_window = (
                    word_keys[np.searchsorted(word_keys, term + window_start[pair])]
                    < term + window_end[pair]
                )
                is_candidate = (
                    np.bincount(pair, in_window * scaled_weights[posting], len(item))
                    >= self._needed[item]
                )
                yield np.stack([passage[is_candidate], item[is_candidate]])

    def candidates(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and item indices of all pairs whose upper bound meets the threshold."""
        posting, start, end = self._sightings(passages)
        stride = len(passages) + 1
        scaled_weights = self._steps[posting]
        endpoints = (self._items[posting] * stride + np.stack([start, end])).ravel()
        order = arrays.stable_argsort(endpoints)
        endpoints = endpoints[order]
        upper_bounds = np.cumsum(np.append(scaled_weights, -scaled_weights)[order])
        selected = np.flatnonzero(upper_bounds >= self._needed[endpoints // stride])
        pairs = arrays.concat_ranges(
            endpoints[selected], endpoints[selected + 1] - endpoints[selected]
        )
        return pairs % stride, pairs // stride

    def _sightings(self, passages: Passages) -> tuple[np.ndarray, ...]:
        """Return postings with the disjoint passage ranges ``[start, end)`` near their term."""
        slots, doc_idx, first_word, last_word = self._occurrences(passages)
        term = np.searchsorted(self._terms, slots)
        posting = arrays.concat_ranges(
            arrays.lengths_to_offsets(self._counts)[term], self._counts[term]
        )
        order = arrays.stable_argsort(posting)
        posting = posting[order]
        run_idx = arrays.segment_ids(self._counts[term])[order]
        margin = self._reach[self._items[posting]]
        doc_start, doc_end = (
            np.searchsorted(passages.text, doc_idx + offset)[run_idx]
            for offset in (0, 1)
        )
        start = doc_start + np.maximum(
            (first_word[run_idx] - PASSAGE_WORDS - margin) // TILE_WORDS + 1, 0
        )
        end = np.minimum(
            doc_start + (last_word[run_idx] + margin) // TILE_WORDS + 1, doc_end
        )
        dup_idx = np.flatnonzero(~arrays.changes(posting))
        start[dup_idx] = np.maximum(start[dup_idx], end[dup_idx - 1])
        return posting, start, end

    def _occurrences(self, passages: Passages) -> tuple[np.ndarray, ...]:
        """Group nearby occurrences of each indexed term into runs.

        Returns each run's hash slot, document index, and first and last word positions.
        """
        positions = np.flatnonzero(
            np.isin(passages.word_slots, self._terms, kind="table")
        )
        positions = positions[arrays.stable_argsort(passages.word_slots[positions])]
        slots = passages.word_slots[positions]
        doc_idx = np.searchsorted(passages.word_offsets, positions, "right") - 1
        positions -= passages.word_offsets[doc_idx]
        has_gap = np.diff(positions, prepend=0) > PASSAGE_WORDS
        starts, counts = arrays.run_bounds(
            arrays.changes(slots) | arrays.changes(doc_idx) | has_gap
        )
        return (
            slots[starts],
            doc_idx[starts],
            positions[starts],
            positions[starts + counts - 1],
        )


class _BenchmarkMatcher:
    """Matches one block of benchmark items against batches of documents."""

    def __init__(
        self,
        items: pa.Table,
        queries: Passages,
        weights: TermWeights,
        space: LatentSpace,
        thresholds: LeakThresholds,
        exact: bool,
    ):
        self._ids = items["item_id"].to_pylist()
        self._exact = exact
        self._queries = queries
        self._answers = Passages(items["answer"].combine_chunks())
        self._weights = weights
        self._space = space
        self._thresholds = thresholds
        self._reach = (
            np.diff(queries.word_offsets + self._answers.word_offsets) * 5 // 4
        )
        self._index = _TermIndex(queries, weights, self._reach, thresholds.least)
        vectors = space.embed(queries)
        self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), _NO_LENGTH)
        self._directions = vectors / self._lengths[:, None]
        self._first_query = np.searchsorted(queries.text, range(len(items) + 1))

    def matches(self, docs: pa.RecordBatch) -> list:
        """Return the candidates that pass verification, as ``_MATCHES`` columns."""
        passages = Passages(docs["text"])
        rows = []
        fully_matched = set()
        candidates = self._candidates(passages)
        for passage, item in sorted(
            sorted(candidates), key=candidates.get, reverse=True
        ):
            doc_idx = passages.text[passage]
            start = int(passages.first_word[passage])
            if (doc_idx, item) in fully_matched:
                continue
            if result := self._check(item, passages.words(doc_idx), start):
                location = docs["doc_id"][doc_idx].as_py(), self._ids[item], start
                values = *location, candidates[passage, item], *result
                rows.append(dict(zip(_MATCHES.names, values)))
                if result == (1, True):
                    fully_matched.add((doc_idx, item))
        return pa.RecordBatch.from_pylist(rows, _MATCHES).columns

    def _candidates(self, passages: Passages) -> dict[tuple[int, int], float]:
        """Map each candidate (passage, item) pair to its maximum cosine over the item's passages."""
        vectors = self._space.embed(passages)
        if self._exact:
            passage, item = self._index.candidates(passages)
        else:
            passage, item = np.hstack(
                list(self._index.sift(passages, self._near(vectors)))
            )
        norms = np.linalg.norm(vectors[passage], axis=1)
        cosines = np.empty(len(item))
        for start, count in zip(*arrays.run_bounds(arrays.changes(item))):
            item_slice = slice(start, start + count)
            query_offsets = self._first_query[item[start] :]
            unit_vectors = self._directions[query_offsets[0] : query_offsets[1]]
            cosines[item_slice] = (vectors[passage[item_slice]] @ unit_vectors.T).max(
                axis=1
            )
        cosines /= np.maximum(norms, _NO_LENGTH)
        return dict(
            zip(zip(passage.tolist(), item.tolist()), cosines.round(4).tolist())
        )

    def _near(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (passage, item) pairs found by cosine similarity search.

        A passage ``p`` containing a copy of ``q`` among other words has cosine ``|q| / |p|``. The
        threshold is relative to that value, so a copy is found regardless of the surrounding text.
        """
        for query_start in range(0, len(self._queries), _QUERIES_AT_ONCE):
            query_slice = slice(query_start, query_start + _QUERIES_AT_ONCE)
            min_scores = self._thresholds.cosine_share * self._lengths[query_slice]
            is_similar = np.empty((len(vectors), len(min_scores)), bool)
            for start in range(0, len(vectors), _PASSAGES_AT_ONCE):
                batch = slice(start, start + _PASSAGES_AT_ONCE)
                np.greater_equal(
                    vectors[batch] @ self._directions[query_slice].T,
                    min_scores,
                    out=is_similar[batch],
                )
            passage, query = np.divmod(np.flatnonzero(is_similar), len(min_scores))
            pairs = np.sort(self._queries.text[query_slice][query] << 32 | passage)
            yield np.stack(np.divmod(pairs[arrays.changes(pairs)], 1 << 32)[::-1])

    def _check(
        self, item: int, words: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the passage's window leaks the item, else None."""
        thresholds = self._thresholds
        item_words = self._queries.words(item)
        answer = self._answers.words(item)
        margin = self._reach[item]
        window = words[max(start - margin, 0) : start + PASSAGE_WORDS + margin]
        weights = self._weights.idf[item_words % SLOTS].astype(float)
        upper_bound = weights @ (item_words[:, None] == window).any(axis=1)
        if upper_bound < thresholds.least * weights.sum():
            return None
        lcs_weight = weighted_lcs(item_words, weights, window)
        if lcs_weight < thresholds.rare_words * self._weights.rare:
            if len(item_words) < thresholds.copied_words or not _occurs_contiguously(
                item_words, window
            ):
                return None
        overlap = lcs_weight / weights.sum()
        has_answer = _occurs_contiguously(
            answer if len(answer) else item_words[-_CLOSING_WORDS:], window
        )
        is_leak = overlap >= (
            thresholds.overlap_with_answer if has_answer else thresholds.overlap
        )
        return (round(overlap, 4), has_answer) if is_leak else None


def _occurs_contiguously(words: np.ndarray, window: np.ndarray) -> bool:
    ngrams = sliding_window_view(np.pad(window, (0, len(words))), len(words))
    return bool((ngrams == words).all(axis=1).any())

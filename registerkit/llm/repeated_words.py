"""Substring deduplication: remove long word sequences that also occur in an earlier document.

The *minimiser* of a window is its fixed-length word sequence with the lowest hash. Identical
windows share a minimiser, as do most adjacent windows. Each run of consecutive windows with the
same minimiser (a super-k-mer) is therefore shuffled to that minimiser's bucket as one packed
string, so each word is shuffled about three times instead of once per window. Each bucket unpacks
its windows and sorts them by content, so counts and matches are exact.

Two techniques limit bucket size. Identical strings are deduplicated before and after the shuffle,
which handles clusters of duplicates. Windows with a hot minimiser (one with many distinct strings,
such as part of a stock phrase) fall back to longer minimisers, and finally to the whole window.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.batches import Batches, split_batches
from registerkit.llm.spans import (
    SPAN_COLUMNS,
    SPAN_LIST,
    attach_spans,
    find_gaps,
    select_texts_with_ids,
    merged,
)
from registerkit.llm.words import Words, split_words

WINDOW_WORDS = 50
# A minimiser is hot if it has this many distinct strings in a 1-in-SAMPLE_EVERY document sample.
# Sampling only affects load balancing: the result does not depend on which minimisers it finds.
CROWDED_STRINGS = 24
SAMPLE_EVERY = 128
_MOST_CROWDED = 1_000_000

# ``packed`` is null for spans that are known duplicates.
_SUPER_KMERS = pa.schema(
    {
        **SPAN_COLUMNS,
        "minimiser": pa.int64(),
        "copies": pa.int64(),
        "packed": pa.binary(),
    }
)
_SPANS = pa.schema(SPAN_COLUMNS)
_COUNTS = pa.schema(
    {"words": pa.binary(), "occurrences": pa.int64(), "first_doc_id": pa.int64()}
)
_RESULT = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPAN_LIST,
        "kept": pa.binary(),
    }
)
_WORD_AND_SPACE_BEFORE = re.compile(rb"\s*\S+")


def remove_repeated_words(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove every ``width``-word window that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``n_words``,
    ``n_removed``, ``spans`` (the maximal removed word ranges) and ``kept`` (the original text if
    nothing is removed, otherwise the remaining words with their preceding whitespace, trimmed).
    Matches are computed on the original input. Null text is treated as empty. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Other columns pass through unless they share a name with an output column.
    """
    with_spans = attach_spans(docs, tasks.settle(find_repeated_word_spans(docs, width)))
    deduped = tasks.with_batch_columns(
        with_spans,
        _remove_spans,
        _RESULT,
        tasks.raw_text().cast("binary"),
        with_spans.spans,
    )
    return deduped.withColumn("kept", F.col("kept").cast("string"))


def find_repeated_word_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return duplicate word ranges as ``(doc_id, variant, start, end)``. Ranges may overlap."""

    def find_spans(batches: Batches) -> Batches:
        for duplicates, buckets in _iter_deduplicated_buckets(batches):
            yield duplicates.select(_SPANS.names)
            yield _find_duplicate_windows(
                _filter_multi_document_buckets(buckets), width
            )

    return _map_minimiser_buckets(docs, width, find_spans, _SPANS)


def count_windows(
    docs: DataFrame, width: int = WINDOW_WORDS, min_count: int = 2
) -> DataFrame:
    """Return ``(words, occurrences, first_doc_id)`` for windows seen at least ``min_count`` times.

    Counts all occurrences in rows with a non-null id, including repeats within a text and in
    duplicate rows.
    """

    def count_partition(batches: Batches) -> Batches:
        for _, buckets in _iter_deduplicated_buckets(batches):
            yield _find_frequent_windows(buckets, width, min_count)

    counts = _map_minimiser_buckets(docs, width, count_partition, _COUNTS)
    return counts.withColumn("words", F.col("words").cast("string"))


def _map_minimiser_buckets(
    docs: DataFrame, width: int, func: Callable, schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to the super-k-mers of ``docs``, partitioned and sorted by minimiser."""
    if width < 1:
        raise ValueError("a window must have at least one word")
    texts = select_texts_with_ids(docs)
    hot_minimisers = _find_hot_minimisers(texts, width)

    def extract_super_kmers(rows: pa.RecordBatch) -> list:
        words = split_words(rows["text"])
        labels = _assign_buckets(words.hashes(), width, hot_minimisers)
        return pa.concat_batches(
            _deduplicate_super_kmers(_build_super_kmers(rows, words, labels, width))
        ).columns

    super_kmers = tasks.map_slices(texts, extract_super_kmers, _SUPER_KMERS)
    buckets = super_kmers.repartition("minimiser").sortWithinPartitions("minimiser")
    return tasks.map_batches(buckets, func, schema)


def _get_minimiser_lengths(width: int) -> list[int]:
    return sorted({max(width * tenths // 10, 1) for tenths in (1, 4, 8, 10)})


def _compute_minimisers(hashes: np.ndarray, width: int, length: int) -> np.ndarray:
    min_hashes = arrays.window_minima(
        arrays.window_hashes(hashes, length), width - length + 1
    )
    return min_hashes.view(np.int64)


def _assign_buckets(
    hashes: np.ndarray, width: int, hot_minimisers: np.ndarray
) -> np.ndarray:
    """Return each window's bucket label: its shortest minimiser that is not hot."""
    min_length, *fallback_lengths = _get_minimiser_lengths(width)
    labels = _compute_minimisers(hashes, width, min_length)
    for length in fallback_lengths if len(hot_minimisers) else ():
        run_starts, counts = arrays.run_bounds(arrays.changes(labels))
        candidates = hot_minimisers.take(
            np.searchsorted(hot_minimisers, labels[run_starts]), mode="clip"
        )
        if not (is_hot := candidates == labels[run_starts]).any():
            break
        labels = np.where(
            np.repeat(is_hot, counts),
            _compute_minimisers(hashes, width, length),
            labels,
        )
    return labels


def _find_hot_minimisers(texts: DataFrame, width: int) -> np.ndarray:
    """Return the sorted hot minimisers in a sample, checking every length but the longest."""
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_EVERY)) == 0)
    super_kmers = tasks.map_slices(
        sample, partial(_build_super_kmers_at_all_lengths, width=width), _SUPER_KMERS
    )
    distinct_hashes = super_kmers.select("minimiser", F.xxhash64("packed")).distinct()
    bucket_sizes = distinct_hashes.groupBy("minimiser").count()
    hot_buckets = bucket_sizes.filter(F.col("count") >= CROWDED_STRINGS).orderBy(
        F.desc("count")
    )
    return np.sort(hot_buckets.limit(_MOST_CROWDED).toArrow()["minimiser"].to_numpy())


def _build_super_kmers_at_all_lengths(rows: pa.RecordBatch, width: int) -> list:
    words = split_words(rows["text"])
    lengths = _get_minimiser_lengths(width)
    labels_per_length = map(
        partial(_compute_minimisers, words.hashes(), width), lengths[:-1] or lengths
    )
    return pa.concat_batches(
        [_build_super_kmers(rows, words, labels, width) for labels in labels_per_length]
    ).columns


def _build_super_kmers(
    rows: pa.RecordBatch, words: Words, labels: np.ndarray, width: int
) -> pa.RecordBatch:
    """Pack each run of windows with the same label into a string of space-separated words."""
    row_idx, run_starts, counts = arrays.window_runs(labels, words.counts, width)
    run_idx, run_starts, counts = arrays.split_ranges(run_starts, counts, width)
    row_idx = row_idx[run_idx]
    sizes = counts + width - 1
    joined_text, offsets = words.joined()
    starts = run_starts - arrays.lengths_to_offsets(words.counts)[row_idx]
    span_cols = [
        *rows.select(["doc_id", "variant"]).take(row_idx).columns,
        starts,
        starts + sizes,
    ]
    packed = arrays.extract_byte_ranges(
        joined_text, offsets[run_starts], offsets[run_starts + sizes] - 1
    )
    return pa.record_batch(
        [*span_cols, labels[run_starts], np.ones_like(row_idx), packed],
        schema=_SUPER_KMERS,
    )


def _deduplicate_super_kmers(rows: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split super-k-mers into duplicate spans and retained rows.

    Keeps the rows with the lowest ``doc_id`` for each string, and adds the duplicates' counts to
    the first of them.
    """
    doc_ids = rows["doc_id"].to_numpy()
    weights = rows["copies"].to_numpy().copy()
    strings, string_idx = arrays.distinct(rows["packed"])
    is_duplicate = (
        doc_ids > arrays.group_min(string_idx, doc_ids, len(strings))[string_idx]
    )
    canonical_idx = arrays.group_min(
        string_idx[~is_duplicate], np.flatnonzero(~is_duplicate), len(strings)
    )
    np.add.at(weights, canonical_idx[string_idx[is_duplicate]], weights[is_duplicate])
    span_cols = rows.select(_SPANS.names).columns
    # Known duplicates can go to any bucket, so hash their ids to distribute them evenly.
    id_hashes = arrays.mix(doc_ids).view(np.int64)
    duplicates = pa.record_batch(
        [*span_cols, id_hashes, weights, pa.nulls(len(rows))], schema=_SUPER_KMERS
    )
    retained = pa.record_batch(
        [*span_cols, rows["minimiser"], weights, rows["packed"]], schema=_SUPER_KMERS
    )
    return [duplicates.filter(is_duplicate), retained.filter(~is_duplicate)]


def _iter_deduplicated_buckets(batches: Batches):
    """Yield pairs of duplicate spans and complete buckets, without buffering duplicates."""
    buffered = empty_batch = pa.RecordBatch.from_pylist([], _SUPER_KMERS)
    for batch in split_batches(batches, "packed"):
        is_duplicate = batch["packed"].is_null()
        duplicates, buffered = _deduplicate_super_kmers(
            pa.concat_batches([buffered, batch.filter(pc.invert(is_duplicate))])
        )
        n_complete = np.searchsorted(
            buffered["minimiser"].to_numpy(), batch["minimiser"][-1].as_py()
        )
        yield pa.concat_batches([batch.filter(is_duplicate), duplicates]), buffered[
            :n_complete
        ]
        buffered = buffered[n_complete:]
    yield empty_batch, buffered


def _filter_multi_document_buckets(buckets: pa.RecordBatch) -> pa.RecordBatch:
    """Drop buckets whose strings all come from a single document."""
    doc_ids = buckets["doc_id"].to_numpy()
    starts, sizes = arrays.run_bounds(arrays.changes(buckets["minimiser"].to_numpy()))
    has_multiple_docs = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    return buckets.filter(np.repeat(has_multiple_docs, sizes))


class _SortedWindows:
    """Windows unpacked from complete buckets in row order, each with a dense rank by content."""

    def __init__(self, buckets: pa.RecordBatch, width: int):
        strings, string_idx = arrays.distinct(buckets["packed"])
        word_lists = pc.split_pattern(strings, " ")
        self.vocabulary, word_ids = arrays.distinct(word_lists.flatten())
        offsets = word_lists.offsets.to_numpy()
        counts = np.diff(offsets) - width + 1
        windows = sliding_window_view(np.pad(word_ids, (0, width)), width)
        windows = windows[arrays.concat_ranges(offsets[:-1], counts)]
        keys = windows.view(f"V{windows.itemsize * width}").ravel()
        _, unique_idx, ranks = np.unique(keys, return_index=True, return_inverse=True)
        self.distinct = windows[unique_idx]
        self.per_row = counts[string_idx]
        self.ranks = ranks[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(counts)[string_idx], self.per_row
            )
        ]
        self.ids = np.repeat(buckets["doc_id"].to_numpy(), self.per_row)
        self.first_ids = arrays.group_min(self.ranks, self.ids, len(unique_idx))


def _find_duplicate_windows(buckets: pa.RecordBatch, width: int) -> pa.RecordBatch:
    windows = _SortedWindows(buckets, width)
    is_repeated = windows.first_ids[windows.ranks] < windows.ids
    row_idx, run_starts, counts = arrays.window_runs(is_repeated, windows.per_row, 1)
    starts = (
        buckets["start"].to_numpy()[row_idx]
        + run_starts
        - arrays.lengths_to_offsets(windows.per_row)[row_idx]
    )
    key_cols = buckets.select(["doc_id", "variant"]).take(row_idx).columns
    spans = pa.record_batch(
        [*key_cols, starts, starts + counts + width - 1], schema=_SPANS
    )
    return spans.filter(is_repeated[run_starts])


def _find_frequent_windows(
    buckets: pa.RecordBatch, width: int, min_count: int
) -> pa.RecordBatch:
    windows = _SortedWindows(buckets, width)
    weights = np.repeat(buckets["copies"].to_numpy(), windows.per_row)
    totals = np.bincount(windows.ranks, weights).astype(np.int64)
    frequent_idx = np.flatnonzero(totals >= min_count)
    words = windows.vocabulary.take(windows.distinct[frequent_idx].ravel())
    offsets = np.arange(len(frequent_idx) + 1) * width
    window_texts = pc.binary_join(pa.ListArray.from_arrays(offsets, words), b" ")
    return pa.record_batch(
        [window_texts, totals[frequent_idx], windows.first_ids[frequent_idx]],
        schema=_COUNTS,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    deduped_texts = texts.to_pylist()
    removed_spans = [merged(raw_spans) for raw_spans in spans.to_pylist()]
    for row_idx, row_spans in enumerate(removed_spans):
        if row_spans:
            words = _WORD_AND_SPACE_BEFORE.findall(deduped_texts[row_idx].rstrip())
            parts = (
                b"".join(words[start:end])
                for start, end in find_gaps(row_spans, len(words))
            )
            deduped_texts[row_idx] = b"".join(parts).lstrip()
    n_removed = [
        sum(end - start for start, end in row_spans) for row_spans in removed_spans
    ]
    return [split_words(texts).counts, n_removed, removed_spans, deduped_texts]

"""Suffix-array deduplication: remove long byte strings that also occur in an earlier document.

A corpus-wide index is too large for one task, and streaming every shard through every other
shard's index takes quadratic time. The index is therefore sharded by content:

1. Each window of ``width`` bytes has an *anchor*: its fixed-length substring with the lowest hash.
   A window can repeat only if its anchor does.
2. A counting pass assigns each repeated anchor a *home*, the text region where it first occurs.
   Consecutive windows with the same home are shuffled as one passage, which co-locates all copies
   of a window. An exact duplicate of a passage from an earlier document in the same block is
   marked immediately, and its bytes are not shuffled.
3. Each shard deduplicates its passages, builds a run-length index over those from the earliest
   document, and streams the later ones through it. Windows whose matching statistic reaches
   ``width`` are marked. Unmatched passages go into a second index, which finds the earliest
   document containing each window.
4. Hot anchors are salted to spread their passages over several shards. The windows left unmatched
   in each shard, one per distinct string, are then compared across shards.

Hashes are used only for partitioning. Matching compares the actual bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from registerkit.llm import arrays, tasks
from registerkit.llm.batches import Batches, split_batches, align_batches_by_key
from registerkit.llm.census import KeyCounts, with_key_counts
from registerkit.llm.run_index import RunLengthIndex
from registerkit.llm.spans import (
    SPAN_COLUMNS,
    SPAN_LIST,
    attach_spans,
    find_gaps,
    select_texts_with_ids,
    merged,
)
from registerkit.operators.relational import skew_join

MATCH_BYTES = 50
_HOME_BYTES = 2048
_SHARD_BYTES = 1 << 20
# Anchors with more occurrences than this are hot, and are salted into groups of about this size.
# Each occurrence can carry a whole home region of text, and a shard is indexed all at once.
SHARE_COPIES = _SHARD_BYTES // _HOME_BYTES
SEGMENT_BYTES = 1 << 16
_HASHED_AT_ONCE = 1 << 14
_MATCHED_AT_ONCE = 3 << 19
_STRETCH_BITS = 16
_PASSAGE_WINDOWS = 256

# A passage with empty ``bytes`` is a known duplicate.
_PASSAGES = pa.schema(
    {**SPAN_COLUMNS, "bytes": pa.binary(), "shard": pa.int64(), "hot": pa.bool_()}
)
# A duplicate span or, if ``bytes`` is set, a hot window with no match in its own shard.
_FINDINGS = pa.schema({**SPAN_COLUMNS, "bytes": pa.binary()})
_RESULT = pa.schema(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPAN_LIST,
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(docs: DataFrame, width: int = MATCH_BYTES) -> DataFrame:
    """Remove every ``width``-byte window that also occurs in a document with a lower id.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges of the UTF-8 text) and
    ``kept`` (the remaining bytes; removal may split a character). Matches are computed on the
    original input and never cross document boundaries. Null text is treated as empty. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns pass through unless they share a name with an output column.
    """
    with_spans = attach_spans(docs, repeated_byte_spans(docs, width))
    return tasks.with_batch_columns(
        with_spans,
        _remove_spans,
        _RESULT,
        tasks.raw_text().cast("binary"),
        with_spans.spans,
    )


def repeated_byte_spans(docs: DataFrame, width: int = MATCH_BYTES) -> DataFrame:
    """Return duplicate byte ranges as ``(doc_id, variant, start, end)``. Ranges may overlap."""
    if width < 8:
        raise ValueError("matches must be at least 8 bytes long")
    start_expr = (
        f"explode(sequence(0, length(text) - {width}, {SEGMENT_BYTES})) AS start"
    )
    segment_expr = f"substring(text, start + 1, {SEGMENT_BYTES + width - 1}) AS text"
    segments = (
        select_texts_with_ids(docs)
        .filter(f"length(text) >= {width}")
        .selectExpr("*", start_expr)
        .selectExpr("doc_id", "variant", "start", segment_expr)
    )

    def match_shards(batches: Batches) -> Batches:
        for shards in align_batches_by_key(
            split_batches(batches, "bytes", _MATCHED_AT_ONCE), "shard"
        ):
            yield from _match_shards(shards, width)

    max_id_magnitude = (
        docs.selectExpr("max(greatest(bigint(doc_id), ~bigint(doc_id)))").first()[0]
        or 0
    )
    locate_anchors = partial(
        _anchor_positions, width=width, id_bits=max_id_magnitude.bit_length()
    )
    passages = with_key_counts(
        segments,
        locate_anchors,
        partial(_extract_candidate_passages, width=width),
        _PASSAGES,
    )
    sharded = passages.repartition("shard").sortWithinPartitions("shard", "doc_id")
    shard_results = tasks.settle(tasks.map_batches(sharded, match_shards, _FINDINGS))
    unmatched = shard_results.filter("bytes IS NOT NULL")
    min_doc_ids = unmatched.groupBy("bytes").min("doc_id").toDF("bytes", "earliest")
    cross_shard_matches = skew_join(unmatched, min_doc_ids, ["bytes"]).filter(
        "earliest < doc_id"
    )
    local_matches = shard_results.filter("bytes IS NULL")
    return local_matches.select(*SPAN_COLUMNS).union(
        cross_shard_matches.select(*SPAN_COLUMNS)
    )


def _find_anchors(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, text index, start and window count of each same-anchor run."""
    data, lengths = arrays.unpack_strings(texts)
    min_hashes = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _HASHED_AT_ONCE):
        end = start + _HASHED_AT_ONCE
        min_hashes[start:end] = _window_min_hashes(data[start : end + width], width)[
            :_HASHED_AT_ONCE
        ]
    row_idx, starts, counts = arrays.window_runs(min_hashes, lengths, width)
    return arrays.mix(min_hashes[starts]), row_idx, starts, counts


def _window_min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum substring hash in each window.

    The substring length starts at 8 bytes and doubles while it fits in two thirds of the window.
    """
    hashes = arrays.uint64_windows(data) * arrays.GOLDEN
    length = 8
    hashes ^= hashes >> 32
    while 3 * length <= width:
        hashes[:-length] += hashes[length:] * pow(arrays.GOLDEN, length, 1 << 64)
        length *= 2
    return arrays.window_minima(hashes, width - length + 1)


def _anchor_positions(
    block: pa.RecordBatch, width: int, id_bits: int
) -> tuple[np.ndarray, ...]:
    """Return a block's anchors and their text region ids, which increase with ``doc_id``."""
    anchors, row_idx, starts, _ = _find_anchors(block["text"], width)
    shifts = (
        block["start"].to_numpy()
        - arrays.lengths_to_offsets(arrays.unpack_strings(block["text"])[1])[:-1]
    )
    id_prefixes = block["doc_id"].to_numpy() >> max(id_bits + _STRETCH_BITS - 62, 0)
    return (
        anchors,
        (id_prefixes[row_idx] << _STRETCH_BITS)
        + (starts + shifts[row_idx]) // _HOME_BYTES,
    )


def _extract_candidate_passages(
    block: pa.RecordBatch, census: KeyCounts, width: int
) -> list:
    """Extract a block's passages with repeated anchors and assign each a shard key."""
    anchor_runs = _find_anchors(block["text"], width)
    freqs = census.counts(anchor_runs[0])
    anchors, row_idx, starts, counts, freqs = (
        column[freqs > 1] for column in (*anchor_runs, freqs)
    )
    # Use powers of two so adjacent anchors usually get the same salt count and stay in one passage.
    n_salts = 1 << np.ceil(np.log2(freqs / SHARE_COPIES)).clip(0).astype(np.uint64)
    segment_hash = arrays.mix(block["doc_id"].to_numpy() ^ block["start"].to_numpy())[
        row_idx
    ]
    shard = arrays.mix(
        arrays.mix(census.homes(anchors)) + n_salts + segment_hash % n_salts
    )

    is_passage_start = arrays.changes(shard)
    is_passage_start[1:] |= starts[1:] != (starts + counts)[:-1]
    first_runs, n_runs = arrays.run_bounds(is_passage_start)
    n_windows = (starts + counts)[first_runs + n_runs - 1] - starts[first_runs]
    passage_idx, starts, counts = arrays.split_ranges(
        starts[first_runs], n_windows, _PASSAGE_WINDOWS
    )
    first_runs = first_runs[passage_idx]
    passage_cols = _extract_ranges(
        block, "text", row_idx[first_runs], starts, counts + width - 1
    )
    *span_cols, content = passage_cols
    is_duplicate = _is_duplicate_passage(
        pa.record_batch(passage_cols, schema=_FINDINGS)
    )
    shard = np.where(is_duplicate, segment_hash[first_runs], shard[first_runs])
    return [
        *span_cols,
        pc.if_else(is_duplicate, b"", content),
        shard.view(np.int64),
        n_salts[first_runs] > 1,
    ]


def _match_shards(passages: pa.RecordBatch, width: int) -> Batches:
    """Yield duplicate spans and unmatched hot windows.

    ``passages`` must contain complete shards, each sorted by ``doc_id``.
    """
    is_duplicate = _is_duplicate_passage(passages) | (
        arrays.unpack_strings(passages["bytes"])[1] == 0
    )
    yield _find_marked_spans(passages.filter(is_duplicate))
    passages = passages.filter(~is_duplicate)
    has_earlier_doc, has_other_docs = _shard_peer_flags(passages)
    earliest = passages.filter(~has_earlier_doc)
    remaining = passages.filter(has_earlier_doc)
    if len(remaining):
        is_repeated = _match_earlier_windows(
            passages.filter(has_other_docs & ~has_earlier_doc), remaining, width
        )
        duplicate_spans, remaining = _split_by_repeats(remaining, is_repeated, width)
        yield duplicate_spans
    _, has_other_docs = _shard_peer_flags(remaining)
    single_doc_passages = remaining.filter(~has_other_docs)
    remaining = remaining.filter(has_other_docs)
    if len(remaining):
        duplicate_spans, remaining = _split_by_repeats(
            remaining, _match_windows_within(remaining, width), width
        )
        yield duplicate_spans
    unmatched = pa.concat_batches([earliest, single_doc_passages, remaining])
    yield _extract_single_windows(unmatched.filter(unmatched["hot"]), width)


def _is_duplicate_passage(passages: pa.RecordBatch) -> np.ndarray:
    """Return a mask of passages that are identical to one with a lower ``doc_id``."""
    _, text_idx, min_doc_ids = _distinct_passages(passages)
    return min_doc_ids[text_idx] < passages["doc_id"].to_numpy()


def _shard_peer_flags(passages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each passage's shard has a lower ``doc_id``, and whether it has any other."""
    doc_ids = passages["doc_id"].to_numpy()
    starts, sizes = arrays.run_bounds(arrays.changes(passages["shard"].to_numpy()))
    min_doc_ids = doc_ids[starts]
    max_doc_ids = doc_ids[starts + sizes - 1]
    return doc_ids > np.repeat(min_doc_ids, sizes), np.repeat(
        min_doc_ids < max_doc_ids, sizes
    )


def _match_earlier_windows(
    earlier: pa.RecordBatch, passages: pa.RecordBatch, width: int
) -> np.ndarray:
    """Flag each byte of ``passages`` whose window occurs in ``earlier`` with a lower ``doc_id``."""
    texts, _, min_doc_ids = _distinct_passages(earlier)
    patterns, pattern_idx, _ = _distinct_passages(passages)
    lengths, source_idx = RunLengthIndex(texts, width).matching_statistics(patterns)
    match_doc_ids = np.where(
        lengths == width, min_doc_ids[source_idx], np.iinfo(np.int64).max
    )
    return _has_earlier_occurrence(passages, patterns, pattern_idx, match_doc_ids)


def _match_windows_within(passages: pa.RecordBatch, width: int) -> np.ndarray:
    """Flag each byte whose window occurs elsewhere in ``passages`` with a lower ``doc_id``."""
    texts, text_idx, min_doc_ids = _distinct_passages(passages)
    match_doc_ids = RunLengthIndex(texts, width).lowest_labels(min_doc_ids)
    return _has_earlier_occurrence(passages, texts, text_idx, match_doc_ids)


def _distinct_passages(
    passages: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each passage's text index, and each text's minimum ``doc_id``."""
    texts, text_idx = arrays.distinct(passages["bytes"])
    return (
        texts,
        text_idx,
        arrays.group_min(text_idx, passages["doc_id"].to_numpy(), len(texts)),
    )


def _has_earlier_occurrence(
    passages, texts: pa.Array, text_idx: np.ndarray, match_doc_ids: np.ndarray
) -> np.ndarray:
    """Map matches from distinct texts back to passages and flag those with a lower ``doc_id``."""
    sizes = arrays.unpack_strings(texts)[1]
    byte_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(sizes)[text_idx], sizes[text_idx]
    )
    return match_doc_ids[byte_idx] < np.repeat(
        passages["doc_id"].to_numpy(), sizes[text_idx]
    )


def _split_by_repeats(
    passages: pa.RecordBatch, is_repeated: np.ndarray, width: int
) -> list[pa.RecordBatch]:
    """Split passages into spans of duplicate windows and shorter passages of unmatched windows."""
    row_idx, starts, counts = arrays.window_runs(
        is_repeated, arrays.unpack_strings(passages["bytes"])[1], width
    )
    passage_cols = _extract_ranges(
        passages, "bytes", row_idx, starts, counts + width - 1
    )
    shard_cols = passages.select(["shard", "hot"]).take(row_idx).columns
    parts = pa.record_batch([*passage_cols, *shard_cols], schema=_PASSAGES)
    return [
        _find_marked_spans(parts.filter(is_repeated[starts])),
        parts.filter(~is_repeated[starts]),
    ]


def _find_marked_spans(passages: pa.RecordBatch) -> pa.RecordBatch:
    span_cols = passages.select(list(SPAN_COLUMNS)).columns
    return pa.record_batch([*span_cols, pa.nulls(len(passages))], schema=_FINDINGS)


def _extract_single_windows(passages: pa.RecordBatch, width: int) -> pa.RecordBatch:
    sizes = arrays.unpack_strings(passages["bytes"])[1]
    row_idx, starts, _ = arrays.split_ranges(
        arrays.lengths_to_offsets(sizes)[:-1], sizes - width + 1, 1
    )
    return pa.record_batch(
        _extract_ranges(passages, "bytes", row_idx, starts, width), schema=_FINDINGS
    )


def _extract_ranges(
    batch: pa.RecordBatch, column: str, row_idx, offsets, sizes
) -> list:
    """Return span columns and bytes for ranges at ``offsets`` in a column's concatenated data."""
    data, lengths = arrays.unpack_strings(batch[column])
    starts = (
        batch["start"].to_numpy()[row_idx]
        + offsets
        - arrays.lengths_to_offsets(lengths)[row_idx]
    )
    key_cols = batch.select(["doc_id", "variant"]).take(row_idx).columns
    return [
        *key_cols,
        starts,
        starts + sizes,
        arrays.extract_byte_ranges(data, offsets, offsets + sizes),
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    results = []
    for text, removed_spans in zip(texts.to_pylist(), map(merged, spans.to_pylist())):
        deduped_text = b"".join(
            text[start:end] for start, end in find_gaps(removed_spans, len(text))
        )
        results.append(
            (len(text), len(text) - len(deduped_text), removed_spans, deduped_text)
        )
    return [list(column) for column in zip(*results)]

"""Compute corpus-wide frequencies for each text's keys, such as its shingles.

Shuffling one row per key would move several times the size of the text. Instead, texts are
hash-partitioned into blocks, and each block sends its distinct keys to their buckets as packed
arrays, at about five bytes per key. Each bucket sums the counts and replies only for duplicate
keys. Even a hot key takes just one entry per block, which limits skew.

With many buckets, a block's messages would shrink to one key each. In that case the block writes
only to a few *spans* (ranges of buckets). A relay merges the requests of several blocks for one
span, forwards them to its sub-spans, and routes the replies back. This keeps messages large at any
corpus size.

A key is identified by its bucket and 32 more hash bits. Keys that collide on both are consistently
counted as one, so counts may be overestimated but are never underestimated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registerkit.llm import arrays

BLOCK_BYTES = 1 << 20
BUCKET_KEYS = 1 << 20
# Maximum number of messages sent by a block or relay.
FAN_OUT = 512
_BYTES_PER_KEY = 8

# ``block`` is the requesting block or relay; ``bucket`` is the responding bucket or span.
_MESSAGES = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
        "places": pa.binary(),
    }
)
_COUNTS_AND_PLACES = ("counts", np.uint32), ("places", np.int64)


class KeyCounts:
    """Lookup of corpus-wide key counts and first positions, built from the replies to one block."""

    def __init__(self, replies: pa.Table, num_buckets: int, span: int = 1):
        self._buckets = num_buckets
        self._keys = pa.array(_unpack_keys(replies, span)[0])
        self._counts = np.append(_unpack_column(replies, "counts", np.uint32)[0], 1)
        self._homes = np.append(_unpack_column(replies, "places", np.int64)[0], -1)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each of the block's keys."""
        return self._counts[self._find(hashes)]

    def homes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum position of each duplicate key, or -1 for a unique key."""
        return self._homes[self._find(hashes)]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(_keys(hashes, self._buckets), self._keys)
            .fill_null(-1)
            .to_numpy()
        )


def with_key_counts(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | None]],
    build_columns: Callable[[pa.RecordBatch, KeyCounts], Sequence],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``build_columns`` to each block of ``texts`` and its corpus-wide key counts.

    ``texts`` has a ``text`` column plus id columns. ``extract_keys`` returns the 64-bit hashes of a
    block's keys and, if :meth:`KeyCounts.homes` is needed, their positions, which must increase in
    row order.
    """
    total_bytes = (
        texts.select(F.sum(F.octet_length("text") + _BYTES_PER_KEY)).first()[0] or 1
    )
    num_buckets = math.ceil(total_bytes / _BYTES_PER_KEY / BUCKET_KEYS)
    fan_out, span = plan_routing(num_buckets)
    id_cols = [name for name in texts.columns if name != "text"]
    block_id = F.pmod(F.xxhash64(*id_cols), F.lit(math.ceil(total_bytes / BLOCK_BYTES)))
    blocks = texts.withColumn("block", block_id)

    def sort_by_id(rows: pa.Table) -> pa.RecordBatch:
        return pa.concat_batches(
            rows.sort_by([(c, "ascending") for c in id_cols]).to_batches()
        )

    def request_counts(rows):
        hashes, positions = extract_keys(sort_by_id(rows))
        return _build_requests(
            rows["block"][0].as_py(), _keys(hashes, num_buckets), None, positions, span
        )

    def finalize_block(rows, replies):
        key_counts = KeyCounts(replies, num_buckets, span)
        return pa.table(
            list(build_columns(sort_by_id(rows), key_counts)), schema=schema
        )

    requests = blocks.groupBy("block").applyInArrow(
        request_counts, from_arrow_schema(_MESSAGES)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        _resolve_requests(requests, fan_out, span).groupBy("block")
    )
    return cogrouped.applyInArrow(finalize_block, from_arrow_schema(schema))


def plan_routing(num_buckets: int) -> tuple[int, int]:
    """Return the fan-out per routing level and the number of buckets in a top-level span."""
    depth = next(depth for depth in count(1) if FAN_OUT**depth >= num_buckets)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**depth >= num_buckets)
    return fan_out, fan_out ** (depth - 1)


def _resolve_requests(asked: DataFrame, fan_out: int, span: int) -> DataFrame:
    """Recursively route requests that each target ``span`` buckets, and return the replies."""
    if span == 1:
        return asked.groupBy("bucket").applyInArrow(_aggregate_requests, asked.schema)
    sub_span = span // fan_out

    def forward_requests(requests):
        counts, positions = (
            _unpack_column(requests, *column)[0] for column in _COUNTS_AND_PLACES
        )
        relay = requests["relay"][0].as_py()
        keys = _unpack_keys(requests, span)[0]
        return _build_requests(
            relay, keys, counts, positions if len(positions) else None, sub_span
        )

    def route_replies(requests, replies):
        keys, lengths = _unpack_keys(requests, span)
        reply_idx = (
            pc.index_in(keys, pa.array(_unpack_keys(replies, sub_span)[0]))
            .fill_null(-1)
            .to_numpy()
        )
        counts, min_positions = (
            _unpack_column(replies, *column)[0] for column in _COUNTS_AND_PLACES
        )
        dup_idx = np.flatnonzero(reply_idx >= 0)
        min_positions = (
            min_positions[reply_idx[dup_idx]] if len(min_positions) else None
        )
        return _build_replies(
            requests,
            lengths,
            dup_idx,
            keys[dup_idx],
            counts[reply_idx[dup_idx]],
            min_positions,
            span,
        )

    relayed = asked.selectExpr("*", f"block div {fan_out} AS relay", "bucket AS span")
    sub_requests = relayed.groupBy("span", "relay").applyInArrow(
        forward_requests, asked.schema
    )
    sub_replies = _resolve_requests(sub_requests, fan_out, sub_span)
    sub_replies = sub_replies.selectExpr(
        "*", "block AS relay", f"bucket div {fan_out} AS span"
    )
    cogrouped = relayed.groupBy("span", "relay").cogroup(
        sub_replies.groupBy("span", "relay")
    )
    return cogrouped.applyInArrow(route_replies, asked.schema)


def _keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes % (num_buckets << 32)).view(np.int64)


def _unpack_column(
    messages: pa.Table, column: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    return arrays.unpack_strings(messages[column].combine_chunks(), dtype)


def _unpack_keys(messages: pa.Table, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full keys and the number of keys per message.

    Single-bucket messages omit the bucket id from their keys, so it is restored here.
    """
    if span > 1:
        return _unpack_column(messages, "keys", np.int64)
    low_bits, lengths = _unpack_column(messages, "keys", np.uint32)
    return np.repeat(messages["bucket"].to_numpy(), lengths) << 32 | low_bits, lengths


def _build_requests(
    block: int,
    keys: np.ndarray,
    counts: np.ndarray | None,
    places: np.ndarray | None,
    span: int,
) -> pa.Table:
    """Build one request per span with its distinct keys, summed counts and minimum positions."""
    order = arrays.stable_argsort(keys)
    run_starts, run_lengths = arrays.run_bounds(arrays.changes(keys[order]))
    distinct_idx = order[run_starts]
    counts = (
        run_lengths
        if counts is None
        else np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    )
    if places is not None:
        # Sort in text order so that positions compress to one or two bytes each.
        text_order = arrays.stable_argsort(
            (keys[distinct_idx] >> 32) // span << 32 | distinct_idx
        )
        distinct_idx = distinct_idx[text_order]
        counts = counts[text_order]
        places = np.minimum.reduceat(places[order], run_starts)[text_order]
    keys = keys[distinct_idx]
    spans = (keys >> 32) // span
    starts, lengths = arrays.run_bounds(arrays.changes(spans))
    blocks = np.full(len(starts), block)
    return _build_messages(blocks, spans[starts], lengths, keys, counts, places, span)


def _aggregate_requests(asked: pa.Table) -> pa.Table:
    """Return one reply per block with its duplicate keys, total counts and minimum positions."""
    keys, lengths = _unpack_column(asked, "keys", np.uint32)
    positions = _unpack_column(asked, "places", np.int64)[0]
    order = arrays.stable_argsort(keys)
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = np.cumsum(arrays.changes(keys[order])) - 1
    totals = np.bincount(group_ids, _unpack_column(asked, "counts", np.uint32)[0])
    dup_idx = np.flatnonzero((totals > 1)[group_ids])
    group_ids = group_ids[dup_idx]
    min_positions = None
    if len(positions):
        min_positions = arrays.group_min(group_ids, positions[dup_idx], len(totals))[
            group_ids
        ]
    return _build_replies(
        asked, lengths, dup_idx, keys[dup_idx], totals[group_ids], min_positions, span=1
    )


def _build_replies(
    asked: pa.Table, lengths, dup_idx, keys, counts, homes, span: int
) -> pa.Table:
    """Build replies to the requesting blocks. ``dup_idx`` indexes the unpacked keys of ``asked``."""
    blocks = np.repeat(asked["block"].to_numpy(), lengths)[dup_idx]
    starts, lengths = arrays.run_bounds(arrays.changes(blocks))
    bucket = asked["bucket"][: len(starts)]
    return _build_messages(blocks[starts], bucket, lengths, keys, counts, homes, span)


def _build_messages(
    blocks, buckets, lengths, keys, counts, places, span: int
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    keys = keys if span > 1 else keys.astype(np.uint32)
    packed = [arrays.pack_strings(column, lengths) for column in (keys, counts)]
    packed.append(
        [b""] * len(lengths) if places is None else arrays.pack_strings(places, lengths)
    )
    return pa.table([blocks, buckets, *packed], schema=_MESSAGES)

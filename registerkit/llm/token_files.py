"""Store a corpus as a single compressed sequence of token ids, in document order.

A token file directory contains two tables. ``frequencies`` holds the frequency table used to encode
all blocks, computed over every document. ``blocks`` holds files in ascending order, with one row
per :mod:`~registerkit.llm.rans` block: its offset in the sequence, its document ids and lengths,
and its encoded bytes. Parquet is only the container, so the files can be stored anywhere Spark can
write, failed tasks leave no partial files, and readers can split and skip at block granularity.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registerkit.llm import arrays, tasks
from registerkit.llm.batches import Batches, split_batches
from registerkit.llm.encoders import Encoder
from registerkit.llm.rans import CorruptBlockError, FrequencyTable
from registerkit.session import scratch_scope

# Approximate bytes of text per block. Documents are never split across blocks.
BLOCK_BYTES = 1 << 20

_CONTENTS = {
    "doc_ids": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()),
    "data": pa.binary(),
}
_BLOCKS = pa.schema({"part": pa.int32(), "start": pa.int64(), **_CONTENTS})
_FREQUENCIES = pa.schema(
    {"token_id": pa.int32(), "count": pa.int64(), "frequency": pa.int32()}
)
_STOP = "aggregate(lengths, start, (total, length) -> total + length)"


class BrokenSequenceError(ValueError):
    """Raised when a directory's blocks do not cover the token sequence contiguously."""


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, end_id: int
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory.

    Documents are sorted by ``doc_id``, nulls first. Every row is written, and rows with the same id
    are ordered by a hash of their text. A null or empty text produces only the end id, and a very
    long text produces an oversized block. Other columns are ignored. Empty input writes no blocks.
    """
    vocab_size = max(encoder.size, end_id + 1)
    dtype = np.min_scalar_type(vocab_size - 1)

    def add_counts(counts: np.ndarray, blocks: pa.RecordBatch) -> None:
        for data in blocks["data"]:
            counts += np.bincount(
                np.frombuffer(data.as_buffer(), dtype), minlength=vocab_size
            )

    with scratch_scope(docs.sparkSession):
        tokenise = partial(_tokenise_batches, tasks.share(docs, encoder), end_id, dtype)
        raw_blocks = tasks.settle(
            tasks.map_batches(_sort_documents(docs), tokenise, _BLOCKS)
        )
        counts = tasks.tree_sum(
            raw_blocks.select("data"), add_counts, (vocab_size,)
        ).astype(np.int64)
        table = FrequencyTable.from_counts(counts)
        offsets = _compute_partition_offsets(raw_blocks)
        encoded = tasks.map_slices(
            raw_blocks,
            partial(_encode_blocks, table, offsets, dtype),
            _BLOCKS,
            by="data",
        )
        partitioned = encoded.repartitionById(
            len(offsets), "part"
        ).sortWithinPartitions("start")
        bounds = (
            f"{_STOP} AS stop",
            "array_min(doc_ids) AS lowest",
            "array_max(doc_ids) AS highest",
        )
        blocks = partitioned.selectExpr("start", *bounds, *_CONTENTS)
        blocks.write.parquet(f"{path}/blocks", compression="none")
    # Write the frequencies last, so that their presence marks the directory as complete.
    frequencies = pa.table(
        [np.arange(vocab_size), counts, table.frequencies], schema=_FREQUENCIES
    )
    docs.sparkSession.createDataFrame(frequencies).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
    places: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)``, where ``start`` is the global token offset.

    ``between`` filters on an inclusive range of document ids. ``places`` filters on a half-open
    range of start offsets, so adjacent ranges shard the corpus by token offset. Only the segments
    of matching documents are decoded. With ``packed``, token ids are returned as the bytes of
    little-endian 32-bit integers instead of an array. A corrupt block fails the job. A missing or
    duplicate block raises :class:`BrokenSequenceError` immediately, even if it is outside the
    requested range.
    """
    table, total_tokens = _read_frequency_table(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    if not _is_contiguous(blocks, total_tokens):
        raise BrokenSequenceError(
            f"{path} has lost or repeated blocks; check_token_files says where"
        )
    if between:
        blocks = blocks.where(
            (F.col("highest") >= between[0]) & (F.col("lowest") <= between[1])
        )
    if places:
        blocks = blocks.where(
            (F.col("stop") > places[0]) & (F.col("start") < places[1])
        )
    int_fields = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
    schema = pa.schema(
        {**int_fields, "token_ids": pa.binary() if packed else pa.list_(pa.int32())}
    )

    def decode(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in batch.to_pylist()):
            doc_range = _get_requested_range(block, between, places)
            yield pa.record_batch(
                _decode_documents(table, block, *doc_range, packed), schema=schema
            )

    return tasks.map_batches(blocks.select("start", *_CONTENTS), decode, schema)


def check_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(start, problem)`` for each token offset at which the files fail an integrity check.

    Every block is decoded and verified against its checksums; failures are reported as ``damaged``.
    If no block starts where another ends or where the sequence begins, as after losing a whole
    file, the offset is reported as ``missing``; if several start there, as ``repeated``. Unreadable
    files count as missing. Valid files produce no rows, including those written from empty input.
    """
    table, total_tokens = _read_frequency_table(spark, path)
    read_schema = from_arrow_schema(pa.schema({"start": pa.int64(), **_CONTENTS}))
    blocks = (
        spark.read.schema(read_schema)
        .option("ignoreCorruptFiles", True)
        .parquet(f"{path}/blocks")
    )
    schema = pa.schema({"start": pa.int64(), "stop": pa.int64(), "sound": pa.bool_()})
    spans = tasks.map_slices(
        blocks, partial(_compute_block_spans, table), schema, by="data"
    )

    # Each block's stop offset is the next block's start, so grouping by offset avoids a sort.
    endpoints = spans.selectExpr(
        "stack(2, start, 1, sound, stop, 0, true) AS (start, starts, sound)"
    )
    bounds = spark.sql(f"VALUES (0L, 0, true), ({total_tokens}L, 1, true)")
    problem = """CASE WHEN NOT bool_and(sound) THEN 'damaged' WHEN sum(starts) = 0 THEN 'missing'
                      WHEN sum(starts) > 1 THEN 'repeated' END AS problem"""
    return (
        endpoints.union(bounds)
        .groupBy("start")
        .agg(F.expr(problem))
        .where("problem IS NOT NULL")
    )


def _read_frequency_table(spark: SparkSession, path: str) -> tuple[FrequencyTable, int]:
    """Return a directory's frequency table and total token count."""
    entries = spark.read.schema(from_arrow_schema(_FREQUENCIES)).parquet(
        f"{path}/frequencies"
    )
    entries = entries.toArrow().sort_by("token_id")
    return (
        FrequencyTable(entries["frequency"].to_numpy()),
        pc.sum(entries["count"]).as_py(),
    )


def _is_contiguous(blocks: DataFrame, total_tokens: int) -> bool:
    """Check that the blocks cover the token sequence without gaps or overlaps.

    If each block stops where the next starts, the hashes of all interior boundaries cancel under
    XOR. Only ``start`` and ``stop`` are read, and no sort is needed.
    """
    token_count = "coalesce(sum(stop - start), 0)"
    boundary_hash = "coalesce(bit_xor(xxhash64(start) ^ xxhash64(stop)), 0)"
    is_complete = f"{token_count} = {total_tokens} AND {boundary_hash} = (xxhash64(0L) ^ xxhash64({total_tokens}L))"
    return blocks.selectExpr(is_complete).first()[0]


def _compute_block_spans(table: FrequencyTable, blocks: pa.RecordBatch) -> list:
    def compute_span(block: dict) -> tuple[int, int, bool]:
        token_count = sum(block["lengths"])
        try:
            is_valid = len(table.decode(block["data"])) == token_count
        except CorruptBlockError:
            is_valid = False
        return block["start"], block["start"] + token_count, is_valid

    return list(zip(*map(compute_span, blocks.to_pylist())))


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Sort documents by id, then by text hash.

    The source partition is the final tiebreaker, so that many identical rows can still be split
    across partitions.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        tasks.raw_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    ordered = texts.orderBy("doc_id", F.xxhash64("text"), "origin")
    return ordered.select("doc_id", tasks.sanitize_utf8().alias("text"))


def _tokenise_batches(
    encoder: Broadcast, end_id: int, dtype: np.dtype, batches: Batches
) -> Batches:
    """Yield uncompressed token blocks whose ``start`` is relative to their partition, ``part``."""
    partition_id = TaskContext.get().partitionId()
    start = 0
    for docs in split_batches(batches, "text", BLOCK_BYTES):
        ids, lengths = encoder.value.encode(docs["text"])
        ids = np.insert(ids.astype(dtype), np.cumsum(lengths), end_id)
        block = [
            partition_id,
            start,
            docs["doc_id"].to_pylist(),
            lengths + 1,
            ids.tobytes(),
        ]
        yield pa.record_batch([[value] for value in block], schema=_BLOCKS)
        start += len(ids)


def _compute_partition_offsets(blocks: DataFrame) -> np.ndarray:
    """Return each partition's global token offset. Collects one value per partition."""
    sizes = dict(blocks.groupBy("part").agg(F.max(F.expr(_STOP))).collect())
    return arrays.lengths_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=0))]
    )


def _encode_blocks(
    table: FrequencyTable, firsts: np.ndarray, dtype: np.dtype, rows: pa.RecordBatch
) -> list:
    starts = firsts[rows["part"].to_numpy()] + rows["start"].to_numpy()
    data = [table.encode(np.frombuffer(ids.as_buffer(), dtype)) for ids in rows["data"]]
    return [rows["part"], starts, rows["doc_ids"], rows["lengths"], data]


def _get_requested_range(
    block: dict, between: tuple[int, int] | None, places: tuple[int, int] | None
) -> tuple[int, int]:
    """Return the half-open index range of the requested documents within a block."""
    start, stop = 0, len(block["lengths"])
    if between:
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        start = pc.less(doc_ids, between[0]).fill_null(True).true_count
        stop = pc.less_equal(doc_ids, between[1]).fill_null(True).true_count
    if places:
        doc_offsets = block["start"] + arrays.lengths_to_offsets(block["lengths"])[:-1]
        lower, upper = np.searchsorted(doc_offsets, places).tolist()
        start, stop = max(start, lower), min(stop, upper)
    return start, max(start, stop)


def _decode_documents(
    table: FrequencyTable, block: dict, start: int, stop: int, packed: bool
) -> list:
    doc_ids = pa.array(block["doc_ids"][start:stop], pa.int64())
    offsets = arrays.lengths_to_offsets(block["lengths"])[start : stop + 1]
    ids = table.decode(block["data"], offsets[0], offsets[-1])
    lengths = np.diff(offsets)
    if len(ids) != lengths.sum():
        raise CorruptBlockError("the block is shorter than its documents")
    if packed:
        token_ids = arrays.pack_strings(ids, lengths)
    else:
        token_ids = pa.ListArray.from_arrays(offsets - offsets[0], ids.view("<i4"))
    return [doc_ids, block["start"] + offsets[:-1], lengths, token_ids]

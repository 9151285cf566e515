"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomised SVD.

Each text is split into 16-word tiles. A passage is a sliding window of two adjacent tiles, so
consecutive passages overlap by 50%.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.batches import Batches, split_batches
from registerkit.llm.words import split_terms
from registerkit.session import scratch_scope

TILE_WORDS = 16
PASSAGE_WORDS = 2 * TILE_WORDS
RANK = 128
CORPUS_TERMS = 4096
# Number of feature hashing slots. One extra zero-weight slot is used to pad short passages.
SLOTS = 1 << 18
_SPARE_DIMENSIONS = 16
_POWER_STEPS = 2
_BLOCK_BYTES = 1 << 21
# Each task shuffles a dense product regardless of its row count. This many input rows per element
# of the product keeps it to about a tenth of the input size.
_ROWS_PER_NUMBER = 2
# Number of vectors gathered per chunk, sized to fit in the CPU cache.
_GATHERED_AT_ONCE = 512
# Terms that occur more than once per this many tiles are faster to multiply as dense columns.
_DENSE_FROM = 32

_MATRIX_BLOCKS = pa.schema(
    dict.fromkeys(["columns", "values", "tiles", "scales"], pa.binary())
)


class Passages:
    """Overlapping passages for a batch of texts. A text of at most one tile is a single passage."""

    def __init__(self, texts: pa.Array):
        words = split_terms(texts)
        self.hashes = words.hashes()
        self.word_offsets = arrays.lengths_to_offsets(words.counts)
        self.word_slots = self.hashes.astype(np.uint32) & (SLOTS - 1)
        tile_counts = np.maximum(-(-words.counts // TILE_WORDS), 2)
        tile_offsets = arrays.lengths_to_offsets(tile_counts)
        slots = np.full(tile_offsets[-1] * TILE_WORDS, SLOTS, np.int32)
        slots[arrays.concat_ranges(tile_offsets[:-1] * TILE_WORDS, words.counts)] = (
            self.word_slots
        )
        self.tiles = slots.reshape(-1, TILE_WORDS)
        passage_counts = (tile_counts - 1) * (words.counts > 0)
        self.text = arrays.segment_ids(passage_counts)
        self.tile = arrays.concat_ranges(tile_offsets[:-1], passage_counts)
        self.first_word = arrays.concat_ranges(0, passage_counts) * TILE_WORDS

    def __len__(self) -> int:
        return len(self.tile)

    def slots(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term slots per selected passage."""
        return np.hstack(
            [self.tiles[self.tile[indices]], self.tiles[self.tile[indices] + 1]]
        )

    def words(self, text: int) -> np.ndarray:
        """Return the word hashes of the text at the given index."""
        return self.hashes[self.word_offsets[text] : self.word_offsets[text + 1]]


@dataclass
class TermWeights:
    """The inverse document frequency of each slot, and the size of the corpus."""

    idf: np.ndarray
    documents: int
    passages: int

    @property
    def rare(self) -> float:
        """The IDF of a term that occurs in exactly one document."""
        return float(np.log((self.documents + 2) / 2))

    def norms(self, slots: np.ndarray) -> np.ndarray:
        """Return the L2 norm of the TF-IDF vector for each row of slots."""
        terms = np.ascontiguousarray(np.sort(slots, axis=1).T)
        # The square of a term's frequency is 1 + 3 + 5 + ... over its occurrences.
        increments = np.ones(terms.shape, np.int8)
        for i in range(1, len(terms)):
            increments[i] += (increments[i - 1] + 1) * (terms[i] == terms[i - 1])
        return np.sqrt((self.idf.take(terms) ** 2 * increments).sum(axis=0))


@dataclass
class LatentSpace:
    """LSA term embeddings. Each occurrence adds ``vectors[column[slot]]`` to a passage's vector."""

    column: np.ndarray
    vectors: np.ndarray

    def project(self, slots: np.ndarray) -> np.ndarray:
        """Project each row of slots into the latent space."""
        terms = self.column.take(slots)
        in_vocab = terms != self.column[SLOTS]
        sums = np.empty((len(slots), self.vectors.shape[1]), np.float32)
        return _gather_segment_sums(
            self.vectors, terms.compress(in_vocab.ravel()), in_vocab.sum(axis=1), sums
        )

    def embed(self, passages: Passages) -> np.ndarray:
        """Return the embedding of each passage."""
        tile_vectors = self.project(passages.tiles)
        tile_vectors[:-1] += tile_vectors[1:]
        return tile_vectors.take(passages.tile, axis=0)


def compute_term_weights(texts: DataFrame) -> TermWeights:
    """Compute smoothed IDF weights from the document frequency of each term."""
    counts = tasks.tree_sum(texts.select("text"), _count_terms, (SLOTS + 2,))
    doc_freqs, (num_docs, num_passages) = counts[:SLOTS], counts[SLOTS:]
    idf = np.log((num_docs + 2) / (doc_freqs + 1))
    return TermWeights(
        np.append(idf, 0).astype(np.float32), int(num_docs), int(num_passages)
    )


def fit_latent_space(
    texts: DataFrame,
    queries: DataFrame,
    weights: TermWeights,
    rank: int = RANK,
    fit_passages: int | None = None,
    corpus_terms: int = CORPUS_TERMS,
) -> LatentSpace:
    """Fit a truncated SVD to the TF-IDF matrix of query and corpus passages.

    All corpus passages are used unless ``fit_passages`` is set, in which case texts are sampled by
    id hash to give about that many. Corpus rows are downweighted to match the total weight of the
    queries, so the space separates the queries while still capturing term co-occurrence. The
    vocabulary is the union of the query terms and the ``corpus_terms`` most frequent corpus terms;
    pass :data:`SLOTS` to include every term.
    """
    counts = tasks.tree_sum(queries.select("text"), _count_terms, (SLOTS + 2,))
    frequent_terms = np.argsort(weights.idf[:SLOTS], kind="stable")[:corpus_terms]
    terms = np.union1d(np.flatnonzero(counts[:SLOTS]), np.append(frequent_terms, SLOTS))
    column = np.full(SLOTS + 1, len(terms) - 1, np.int32)
    column[terms] = np.arange(len(terms))

    num_passages = max(weights.passages, 1)
    sample_size = min(fit_passages or num_passages, num_passages)
    if sample_size < num_passages:
        texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_passages)) < sample_size
        )

    def build_matrix(source: DataFrame, length: float) -> DataFrame:
        build_blocks = partial(
            _build_tfidf_blocks,
            length=length,
            weights=weights,
            terms=terms,
            column=column,
        )
        return tasks.map_batches(source.select("text"), build_blocks, _MATRIX_BLOCKS)

    corpus_matrix = build_matrix(texts, min(counts[-1] / sample_size, 1) ** 0.5)
    query_matrix = build_matrix(queries, 1.0)
    rows_per_task = _ROWS_PER_NUMBER * len(terms) * (rank + _SPARE_DIMENSIONS)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = -(
        -(sample_size + int(counts[-1])) // (rows_per_task * parallelism)
    )
    with scratch_scope(texts.sparkSession):
        matrix = tasks.settle(corpus_matrix.union(query_matrix)).coalesce(
            tasks_per_core * parallelism
        )
        basis = right_singular_vectors(matrix, len(terms), rank)
    return LatentSpace(column, (basis * weights.idf[terms, None]).astype(np.float32))


def right_singular_vectors(matrix: DataFrame, width: int, rank: int) -> np.ndarray:
    """Compute the top ``rank`` right singular vectors of a tall sparse matrix ``A``.

    Uses the randomised SVD of Halko, Martinsson and Tropp. Spark computes ``A' A Q`` for a thin
    ``Q``, initialised randomly and then set to the orthonormal basis of the previous product.

    ``matrix`` stores blocks of entries as ``columns`` and ``values``, with :data:`PASSAGE_WORDS`
    entries per row. Compact blocks are dictionary-encoded: each entry is stored once, and each of
    the ``tiles`` holds :data:`TILE_WORDS` entry indices. Row ``i`` is then ``scales[i]`` times the
    sum of tiles ``i`` and ``i + 1``.
    """
    product = np.random.default_rng(0).standard_normal(
        (width, rank + _SPARE_DIMENSIONS)
    )
    for _ in range(_POWER_STEPS + 1):
        basis = np.linalg.qr(product)[0]
        directions = np.ascontiguousarray(basis, np.float32)
        product = tasks.tree_sum(
            matrix, partial(_accumulate_gram_product, directions), directions.shape
        )
    eigenvectors = np.linalg.eigh(basis.T @ product)[1]
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _count_terms(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    for chunk in split_batches([batch], "text"):
        passages = Passages(chunk["text"])
        doc_indices = arrays.segment_ids(np.diff(passages.word_offsets))
        doc_term_keys = np.sort(
            doc_indices.astype(np.uint32) * SLOTS + passages.word_slots
        )
        np.add.at(counts, doc_term_keys[arrays.changes(doc_term_keys)] % SLOTS, 1.0)
        counts[SLOTS:] += len(chunk), len(passages)


def _build_tfidf_blocks(
    batches: Batches,
    length: float,
    weights: TermWeights,
    terms: np.ndarray,
    column: np.ndarray,
) -> Batches:
    """Yield compact TF-IDF blocks, normalised to ``length``; out-of-vocabulary terms are zeroed."""
    for chunk in split_batches(batches, "text", _BLOCK_BYTES):
        if not (passages := Passages(chunk["text"])):
            continue
        word_columns = column.take(passages.tiles)
        is_used = np.bincount(word_columns.ravel()) > 0
        columns = np.flatnonzero(is_used).astype(np.int32)
        tiles = (
            (np.cumsum(is_used) - is_used)
            .astype(np.min_scalar_type(len(columns)))
            .take(word_columns)
        )
        scales = np.zeros(len(tiles) - 1, np.float32)
        scales[passages.tile] = length / weights.norms(passages.slots())
        block = columns, weights.idf[terms[columns]], tiles, scales
        yield pa.record_batch(
            [[field.tobytes()] for field in block], schema=_MATRIX_BLOCKS
        )


def _unpack_block(block: dict[str, bytes]) -> tuple[np.ndarray, ...]:
    columns = np.frombuffer(block["columns"], np.int32).astype(np.intp)
    if "tiles" in block:
        tiles = np.frombuffer(block["tiles"], np.min_scalar_type(len(columns)))
        scales = np.frombuffer(block["scales"], np.float32)
    else:
        tiles = np.arange(len(columns))
        scales = np.tile(np.float32([1, 0]), len(columns) // PASSAGE_WORDS)[:-1]
    values = np.frombuffer(block["values"], np.float32)
    return columns, values, tiles.reshape(-1, TILE_WORDS), scales


def _accumulate_gram_product(
    directions: np.ndarray, total: np.ndarray, blocks: pa.RecordBatch
) -> None:
    unpacked = list(map(_unpack_block, blocks.to_pylist()))
    max_tiles = max((len(tiles) for _, _, tiles, _ in unpacked), default=0)
    buffer = np.empty((max_tiles, total.shape[1]), np.float32)
    for columns, values, tiles, scales in unpacked:
        counts = np.bincount(tiles.ravel(), minlength=len(columns)) * (values != 0)
        dense_entries = np.flatnonzero(counts > max(len(tiles) // _DENSE_FROM, 1))
        dense, counts[dense_entries] = (
            _dense_counts(tiles, dense_entries, len(columns)),
            0,
        )
        sparse_positions = np.flatnonzero((counts > 0).take(tiles))
        entries = tiles.take(sparse_positions)
        tile_ids = sparse_positions // TILE_WORDS

        vectors = directions.take(columns, axis=0)
        tile_vectors = buffer[: len(tiles)]
        vectors *= values[:, None]
        _gather_segment_sums(
            vectors, entries, np.bincount(tile_ids, minlength=len(tiles)), tile_vectors
        )
        dense_sums = _apply_row_gram_product(
            tile_vectors, dense, vectors[dense_entries], scales[:, None] ** 2
        )

        sums = _gather_segment_sums(
            tile_vectors, tile_ids[np.argsort(entries, kind="stable")], counts, vectors
        )
        sums[dense_entries] = dense_sums
        sums *= values[:, None]
        if (np.diff(columns) > 0).all():
            for start in range(0, len(columns), _GATHERED_AT_ONCE):
                chunk = slice(start, start + _GATHERED_AT_ONCE)
                total[columns[chunk]] += sums[chunk]
        else:
            np.add.at(total, columns, sums)


def _dense_counts(tiles: np.ndarray, entries: np.ndarray, width: int) -> np.ndarray:
    """Build a dense matrix of per-tile counts for ``entries``, a subset of ``range(width)``."""
    column = np.full(width, len(entries))
    column[entries] = np.arange(len(entries))
    counts = np.zeros((len(tiles), len(entries) + 1), np.float32)
    flat_indices = column.take(tiles)
    flat_indices += np.arange(len(tiles))[:, None] * counts.shape[1]
    np.add.at(counts.ravel(), flat_indices.ravel(), np.float32(1))
    return counts[:, :-1]


def _apply_row_gram_product(
    tile_vectors: np.ndarray,
    dense: np.ndarray,
    vectors: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Update ``tile_vectors`` in place and return ``dense.T @ tile_vectors``.

    The update adds ``dense @ vectors``, then replaces each tile vector with the weighted sum of the
    two passage rows that contain it. All three steps are fused per chunk for cache locality.
    """
    tile_vectors[0] += dense[0] @ vectors
    carry, sums = 0, np.zeros_like(vectors)
    for start in range(0, len(weights), _GATHERED_AT_ONCE):
        stop = start + _GATHERED_AT_ONCE
        chunk = tile_vectors[start : stop + 1]
        counts = dense[start : stop + 1]
        chunk[1:] += counts[1:] @ vectors
        rows = chunk[:-1] + chunk[1:]
        rows *= weights[start:stop]
        chunk[0], carry = carry + rows[0], rows[-1]
        np.add(rows[:-1], rows[1:], out=chunk[1:-1])
        sums += counts[:-1].T @ chunk[:-1]
    tile_vectors[-1] = carry
    return sums + np.outer(dense[-1], carry)


def _gather_segment_sums(
    vectors: np.ndarray, indices: np.ndarray, counts: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Sum ``vectors[indices]`` over consecutive segments of length ``counts`` into ``out``."""
    offsets = arrays.lengths_to_offsets(counts)
    order = arrays.stable_argsort(counts)
    # Group segments of equal length so they can be summed in a vectorised reduction.
    for start, size in zip(*arrays.run_bounds(arrays.changes(counts[order]))):
        segment_ids = order[start : start + size]
        count = int(counts[order[start]])
        index_matrix = indices.take(offsets[segment_ids] + np.arange(count)[:, None])
        chunk_size = max(_GATHERED_AT_ONCE // max(count, 1), 1)
        for chunk_start in range(0, size, chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            out[segment_ids[chunk]] = np.add.reduce(
                vectors.take(index_matrix[:, chunk], axis=0)
            )
    return out

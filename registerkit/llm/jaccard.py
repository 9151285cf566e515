"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending document frequency. Two sets with similarity at least ``t`` share
a shingle in their prefixes of length ``n - ceil(t n) + 1``, and share ``k`` shingles if both
prefixes are extended by ``k - 1``. Following Wang, Li and Feng, ``k`` is chosen per document: a
longer prefix costs more to compare, but avoids verifying candidates that share only a phrase.
A positional filter generates a candidate pair only when a shared shingle occurs early enough in
both sets for the threshold to be reachable. Candidates whose prefix overlap reaches the smaller
of their two ``k`` values are then verified against the original text.

Shingles unique to one document count towards its prefix length but are never shuffled, so most
documents are pruned before any join. Documents with identical sets are deduplicated first.
"""

from __future__ import annotations

import hashlib
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.census import KeyCounts, with_key_counts
from registerkit.llm.words import SHINGLE_WORDS, compute_shingle_sets
from registerkit.operators.bloom import bloom_prefilter
from registerkit.operators.components import connected_components
from registerkit.operators.relational import skew_join, union_all

DEFAULT_THRESHOLD_PERCENT = 75
MAX_PREFIX_MATCHES = 12
# Approximate cost of verifying one shingle against the text, measured in hash comparisons.
_VERIFICATION_COST = 8
# Target bucket size in the first round: roughly how many documents are compared per shingle.
_FIRST_CELL = 8
# A shingle's pivot is the document with the smallest fraction of rarer shingles.
_CENTRALITY = "struct(entry.rest / entry.n_shingles, ~entry.doc_id)"

_SIGNATURES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "matches": pa.int32(),
        "shared": pa.int32(),
        "prefix": pa.list_(pa.int64()),
        "text": pa.binary(),
    }
)
_OVERLAPS_SCHEMA = pa.schema(
    dict.fromkeys(["a", "b", "n_common", "n_union"], pa.int64())
)


class JaccardJoin:
    """Finds documents with at least ``percent`` Jaccard similarity on ``width``-word shingles.

    Text is tokenised on ASCII whitespace with ASCII-only lowercasing. A text shorter than ``width``
    words is a single shingle. Rows with a null id, null text or no words never match. Rows with the
    same id are treated as one document, which matches if any of its texts does. Other columns are
    ignored. ``candidates`` counts the pairs submitted for verification so far.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = DEFAULT_THRESHOLD_PERCENT,
        width: int = SHINGLE_WORDS,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        self._percent = percent
        self._width = width
        self.candidates = 0
        texts = docs.select(
            F.col("doc_id").cast("long"), tasks.raw_text().alias("text")
        )
        signature_fn = partial(_compute_signatures, percent=percent, width=width)
        self._signed = tasks.settle(
            with_key_counts(
                texts,
                partial(_shingle_keys, width=width),
                signature_fn,
                _SIGNATURES_SCHEMA,
            )
        )
        self._contenders = self._signed.filter(
            "doc_id IS NOT NULL AND digest IS NOT NULL"
        )
        signature_aggs = [
            F.first(c).alias(c) for c in ("n_shingles", "matches", "shared", "prefix")
        ]
        self._classes = tasks.settle(
            self._contenders.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *signature_aggs
            )
        )

    def membership(self) -> DataFrame:
        """Return ``(doc_id, class_id)`` for documents that duplicate a lower id's shingle set."""
        class_ids = self._classes.selectExpr("digest", "doc_id AS class_id")
        members = skew_join(
            self._contenders.select("digest", "doc_id"), class_ids, ["digest"]
        )
        return members.filter("class_id < doc_id").select("doc_id", "class_id")

    def links(self) -> DataFrame:
        """Return ``(a, b, n_common, n_union)`` for each matching pair of classes, with ``a < b``.

        Output is quadratic in the size of a near-duplicate cluster; :meth:`components` avoids this.
        """
        postings = _build_postings(self._classes)
        return self._verified(
            self._meeting(postings, postings, "x.doc_id < y.doc_id")
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)``, labelling components by their lowest id.

        Pairs within a connected component are skipped, so a near-duplicate cluster costs only a few
        pairs per member. Each document is first compared with the pivot of each prefix shingle.
        Later rounds hash each posting list into buckets, compare documents within a bucket and
        merge the components that match. Buckets grow until they cover the whole posting list, so
        every candidate pair that still spans two components is eventually checked.
        """
        postings = _build_postings(self._classes)
        pivots = postings.groupBy("token").agg(
            F.expr(f"max_by(entry, {_CENTRALITY}) AS entry"),
            F.expr("count(*) AS holders"),
        )
        pivot_pairs = self._meeting(
            pivots.filter("holders > 1"), postings, "x.doc_id != y.doc_id"
        )
        initial_labels = self._contenders.selectExpr(
            "doc_id", "doc_id AS component"
        ).distinct()
        initial_edges = union_all(
            [self._verified(pivot_pairs), self.membership().toDF("a", "b")]
        )
        labels = self._merged_in_rounds(
            postings, _merge_components(initial_labels, initial_edges)
        )
        return self._signed.join(labels, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )

    def _merged_in_rounds(self, postings: DataFrame, labels: DataFrame) -> DataFrame:
        """Merge components until no edges remain between them; return ``(doc_id, component)``."""
        pair_budget = 2 * postings.count()
        bucket_size = _FIRST_CELL
        prev_pair_count = None
        while True:
            unresolved = self._disputed(postings, labels)
            outside_main = "NOT entry.main"
            pending_stats = unresolved.filter(outside_main).selectExpr(
                "sum(holders)", "max(holders)"
            )
            pair_count, max_postings = pending_stats.first()
            if not pair_count:
                return labels
            if pair_count <= pair_budget:
                bucket_size = max_postings
            elif prev_pair_count:
                # Grow faster when matches are rare, since small buckets would only add rounds.
                bucket_size *= 4 if 2 * pair_count <= prev_pair_count else 16
            # Power-of-two bucket counts co-locate the same documents across different shingles.
            num_buckets_sql = (
                f"shiftleft(1L, int(ceil(log2(greatest(holders / {bucket_size}, 1)))))"
            )
            bucket_key = F.expr(
                f"xxhash64(token, pmod(xxhash64(entry.doc_id), {num_buckets_sql}))"
            )
            bucketed = unresolved.withColumn("token", bucket_key)
            cross_component = (
                "x.component != y.component AND (y.main OR x.component < y.component)"
            )
            edges = self._verified(
                self._meeting(bucketed.filter(outside_main), bucketed, cross_component)
            )
            if not (edges := tasks.settle(edges)).isEmpty():
                labelled_edges = _join_pair_documents(edges, labels, "component")
                labels = _merge_components(
                    labels,
                    labelled_edges.selectExpr("component_a AS a", "component_b AS b"),
                )
            if max_postings <= bucket_size:
                return labels
            postings = unresolved.filter(f"holders > {bucket_size}")
            prev_pair_count = pair_count

    def _disputed(self, postings: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``(token, entry, holders)`` for shingles whose postings span multiple components.

        Each entry has its ``component`` and a ``main`` flag for the component with the most
        postings. The main component stays on one side of the join, so it is never self-joined.
        """
        labelled_postings = postings.selectExpr(
            "token", "entry.doc_id", "entry.n_shingles", "entry.rest"
        )
        labelled_postings = labelled_postings.join(labels, "doc_id")
        component_stats = labelled_postings.groupBy("token", "component").agg(
            F.expr("count(*) AS held"), F.expr("min(n_shingles) AS smallest")
        )
        token_stats = component_stats.groupBy("token").agg(
            F.expr("max_by(component, struct(held, component)) AS main_component"),
            F.expr("count(*) > 1 AS disputed"),
            F.expr("sum(held) AS holders"),
            F.expr("min(smallest) AS smallest"),
        )
        unresolved = skew_join(
            labelled_postings, token_stats.filter("disputed"), ["token"]
        )
        entry = "struct(doc_id, n_shingles, rest, component, component = main_component AS main)"
        eligible = unresolved.filter(self._suffices("rest", "n_shingles + smallest"))
        return tasks.settle(
            eligible.selectExpr("token", f"{entry} AS entry", "holders")
        )

    def _meeting(self, left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        """Join postings on token to get candidates ``(a, b)`` that pass the positional filter."""
        left = left.selectExpr("token", "entry AS x")
        right = right.selectExpr("token", "entry AS y")
        positional_filter = self._suffices(
            "least(x.rest, y.rest)", "x.n_shingles + y.n_shingles"
        )
        candidates = (
            skew_join(left, right, ["token"])
            .filter(condition)
            .filter(positional_filter)
        )
        return candidates.selectExpr("x.doc_id AS a", "y.doc_id AS b").distinct()

    def _suffices(self, overlap: str, total_size: str) -> str:
        """Build a SQL threshold predicate from two sets' overlap and the sum of their sizes."""
        return f"{100 + self._percent}L * {overlap} >= {self._percent} * ({total_size})"

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter candidate pairs by prefix overlap, then by exact Jaccard similarity."""
        pairs = tasks.settle(pairs)
        pair_count = pairs.count()
        self.candidates += pair_count
        doc_ids = pairs.selectExpr("explode(array(a, b)) AS doc_id")
        classes, candidate_docs = (
            bloom_prefilter(documents, doc_ids, ["doc_id"], 2 * pair_count)
            for documents in (self._classes, self._contenders)
        )
        matched = _join_pair_documents(pairs, classes, "prefix", "matches").filter(
            "size(array_intersect(prefix_a, prefix_b)) >= least(matches_a, matches_b)"
        )
        pairs = _join_pair_documents(matched.select("a", "b"), candidate_docs, "text")
        verify_fn = partial(_verify_pairs, percent=self._percent, width=self._width)
        overlaps = tasks.map_slices(pairs, verify_fn, _OVERLAPS_SCHEMA, by="text_a")
        return overlaps.filter(f"100 * n_common >= {self._percent} * n_union")


def choose_prefix_filter(frequencies: np.ndarray, percent: int) -> tuple[int, int]:
    """Return the required match count and prefix length with the lowest estimated cost.

    ``frequencies`` are the document frequencies of a set's shingles, in ascending order. Any other
    document that shares a shingle in the shortest prefix may need a prefix comparison. With ``k``
    required matches, at most ``1 / k`` of the postings in the extended prefix need verification.
    """
    size = len(frequencies)
    min_overlap = -(-size * percent // 100)
    match_counts = np.arange(1, min(MAX_PREFIX_MATCHES, min_overlap) + 1)
    lengths = size - min_overlap + match_counts
    posting_counts = np.cumsum(frequencies[: lengths[-1]] - 1.0)[lengths - 1]
    best = np.argmin(
        posting_counts[0] * lengths
        + posting_counts / match_counts * size * _VERIFICATION_COST
    )
    return int(match_counts[best]), int(lengths[best])


def _shingle_keys(block: pa.RecordBatch, width: int) -> tuple[np.ndarray, None]:
    return compute_shingle_sets(block["text"], width)[0], None


def _compute_signatures(
    block: pa.RecordBatch, census: KeyCounts, percent: int, width: int
) -> list:
    """Compute each document's shingle count and, if it can match, its shared prefix shingles."""
    hashes, sizes = compute_shingle_sets(block["text"], width)
    frequencies = census.counts(hashes)
    offsets = arrays.lengths_to_offsets(sizes)
    shared_counts = np.diff(arrays.lengths_to_offsets(frequencies > 1)[offsets])
    is_candidate = (sizes > 0) & (100 * shared_counts >= percent * sizes)
    digests, match_counts, prefixes = ([None] * len(block) for _ in range(3))
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        freq_order = np.argsort(frequencies[doc_slice], kind="stable")
        match_counts[row], length = choose_prefix_filter(
            frequencies[doc_slice][freq_order], percent
        )
        prefixes[row] = hashes[doc_slice][
            freq_order[sizes[row] - shared_counts[row] : length]
        ].view(np.int64)
        digests[row] = hashlib.sha256(hashes[doc_slice]).digest()[:16]
    texts = block["text"].take(pa.array(np.arange(len(block)), mask=~is_candidate))
    return [
        block["doc_id"],
        sizes,
        digests,
        match_counts,
        shared_counts,
        prefixes,
        texts,
    ]


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by edges ``(a, b)`` and return ``(doc_id, component)`` labels."""
    component_mapping = connected_components(edges).toDF("component", "lowest")
    merged = skew_join(labels, component_mapping, ["component"], "left")
    return tasks.settle(
        merged.selectExpr("doc_id", "coalesce(lowest, component) AS component")
    )


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Build an inverted index of ``(token, entry)`` rows over the shortest prefixes.

    ``entry.rest`` is the number of shingles from the token's position onwards.
    """
    explode_prefix = (
        "posexplode(slice(prefix, 1, size(prefix) - matches + 1)) AS (place, token)"
    )
    entry = F.struct("doc_id", "n_shingles", F.expr("shared - place AS rest"))
    return signatures.selectExpr("*", explode_prefix).select(
        "token", entry.alias("entry")
    )


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Join document columns onto both sides of each pair, as ``<name>_a`` and ``<name>_b``."""
    for side in "ba":
        side_docs = documents.selectExpr(
            f"doc_id AS {side}", *(f"{c} AS {c}_{side}" for c in columns)
        )
        pairs = skew_join(pairs, side_docs, [side])
    return pairs


def _verify_pairs(pairs: pa.RecordBatch, percent: int, width: int) -> list:
    """Compute the intersection and union size of each pair.

    Pairs that reach the threshold on hashes are rechecked on word shingles to rule out collisions.
    Each distinct text's shingles are reused across all its pairs in the batch.
    """
    texts, text_indices = arrays.distinct(
        pa.concat_arrays([pairs["text_a"], pairs["text_b"]])
    )
    hashes, sizes = compute_shingle_sets(texts.view(pa.string()), width)
    hash_sets = np.split(hashes, np.cumsum(sizes))
    get_shingles = cache(lambda text_idx: _shingles(texts[text_idx].as_py(), width))
    intersection_sizes, union_sizes = [], []
    for a, b in zip(*text_indices.reshape(2, -1).tolist()):
        left, right = hash_sets[a], hash_sets[b]
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        if (100 + percent) * overlap >= percent * (len(left) + len(right)):
            left, right = get_shingles(a), get_shingles(b)
            overlap = len(left & right)
        intersection_sizes.append(overlap)
        union_sizes.append(len(left) + len(right) - overlap)
    return [pairs["a"], pairs["b"], intersection_sizes, union_sizes]


def _shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))

"""Document fingerprinting with FracMinHash (scaled MinHash) sketches.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a fixed-size
sketch, it grows with the text, so it can estimate containment between texts of very different
sizes, such as a paragraph and a book. Sketches are also mergeable: all texts use the same
threshold, so the sketch of a union is the union of the sketches.

A short text may have no hash below the threshold, in which case all of its hashes are kept. These
are excluded from estimates, but allow two such texts to be compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.llm import arrays, tasks
from registerkit.llm.words import SHINGLE_WORDS, compute_shingle_sets
from registerkit.operators.relational import skew_join


@dataclass(frozen=True)
class ScaledSketches:
    """Builds and compares sketches that sample ``width``-word shingles at rate ``1 / scale``."""

    scale: int = 8
    width: int = SHINGLE_WORDS

    @property
    def threshold(self) -> int:
        """The inclusive upper bound on sampled 63-bit hashes."""
        return 2**63 // self.scale - 1

    def sketch(self, docs: DataFrame, **columns: str) -> DataFrame:
        """Add sketch columns, each a sorted array of shingle hashes.

        ``columns`` maps output names to source columns and defaults to ``sketch="text"``.
        Text is tokenised on ASCII whitespace with ASCII-only lowercasing. Null text or text with
        no words yields an empty sketch. Rows are sketched independently, so ids and duplicates have
        no effect. Existing columns are preserved unless an output column has the same name.
        """
        columns = columns or {"sketch": "text"}
        threshold = self.threshold
        width = self.width
        return tasks.with_batch_columns(
            docs,
            lambda *text_arrays: [
                _compute_sketches(texts, threshold, width) for texts in text_arrays
            ],
            pa.schema(dict.fromkeys(columns, pa.list_(pa.int64()))),
            *map(tasks.raw_text, columns.values()),
        )

    def fingerprint(self, sketch: Column | str) -> Column:
        """Serialise a sketch as its scale followed by its hashes in base 36."""
        encoded_hashes = F.transform(
            sketch, lambda value: F.conv(value.cast("string"), 10, 36)
        )
        return F.concat(F.lit(f"{self.scale}:"), F.array_join(encoded_hashes, "."))

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Return the union of two sketches, downsampling finer-scale sketches to this scale."""
        union = F.sort_array(F.array_union(left, right))
        sampled = F.filter(union, lambda value: value <= self.threshold)
        return F.when(F.size(sampled) > 0, sampled).otherwise(union)

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query``'s shingles that occur in ``reference``.

        The result is null if ``query`` has no sampled hashes.
        """
        intersection_size = self._sampled(F.array_intersect(query, reference))
        return F.try_divide(intersection_size, self._sampled(query))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity, or compute it exactly if neither side has sampled hashes."""
        intersection = F.array_intersect(left, right)
        union = F.array_union(left, right)
        exact = F.coalesce(
            F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0)
        )
        return F.coalesce(
            F.try_divide(self._sampled(intersection), self._sampled(union)), exact
        )

    def merge_groups(self, sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Merge sketches per group, as ``(keys..., hash)`` rows since their size is unbounded."""
        hashes = sketches.select(*keys, F.explode("sketch").alias("hash"))
        return hashes.filter(F.col("hash") <= self.threshold).distinct()

    def containment_in(self, sketches: DataFrame, corpus: DataFrame) -> DataFrame:
        """Estimate each document's containment in all of ``corpus``, as ``(doc_id, containment)``.

        Both DataFrames need a ``sketch`` column. Documents with no sampled hashes are omitted.
        """
        corpus_hashes = self.merge_groups(corpus).withColumn("known", F.lit(1.0))
        joined = skew_join(
            self.merge_groups(sketches, ["doc_id"]), corpus_hashes, ["hash"], "left"
        )
        return joined.groupBy("doc_id").agg(
            F.expr("avg(coalesce(known, 0)) AS containment")
        )

    def _sampled(self, sketch: Column | str) -> Column:
        return F.size(F.filter(sketch, lambda value: value <= self.threshold))


def _compute_sketches(texts: pa.Array, threshold: int, width: int) -> pa.Array:
    hashes, sizes = compute_shingle_sets(texts, width)
    hashes = (hashes >> 1).view(np.int64)
    min_hashes = np.repeat(
        hashes[arrays.lengths_to_offsets(sizes[sizes > 0])[:-1]], sizes[sizes > 0]
    )
    keep_mask = (hashes <= threshold) | (min_hashes > threshold)
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(keep_mask)[arrays.lengths_to_offsets(sizes)],
        hashes[keep_mask],
    )

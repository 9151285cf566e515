"""Helpers for merging half-open byte or word ranges and joining them back to their documents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.llm.tasks import raw_text

Span = tuple[int, int]

SPAN_LIST = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
# ``variant`` distinguishes different texts that share a ``doc_id``.
SPAN_COLUMNS = {
    "doc_id": pa.int64(),
    "variant": pa.int32(),
    "start": pa.int32(),
    "end": pa.int32(),
}


def select_texts_with_ids(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, variant, text)`` for rows with a non-null id, casting text to binary."""
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.hash(raw_text()).alias("variant"),
        raw_text().cast("binary").alias("text"),
    )


def attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` column with each document's sorted spans, or null if it has none."""
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    join_condition = F.expr("docs.doc_id = found.doc_id") & (
        F.hash(raw_text()) == F.col("found.variant")
    )
    joined = (
        docs.drop("spans")
        .alias("docs")
        .join(spans_by_doc.alias("found"), join_condition, "left")
    )
    return joined.select("docs.*", "found.spans")


def merged(spans: Iterable[Mapping[str, int]] | None) -> list[Span]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged_spans: list[Span] = []
    for span in spans or ():
        if merged_spans and span["start"] <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(
                merged_spans[-1][1], span["end"]
            )
        else:
            merged_spans.append((span["start"], span["end"]))
    return merged_spans


def find_gaps(merged_spans: list[Span], length: int) -> list[Span]:
    """Return the ranges within ``[0, length)`` that ``merged_spans`` does not cover."""
    bounds = [0, *(bound for span in merged_spans for bound in span), length]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]

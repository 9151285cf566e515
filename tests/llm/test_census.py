"""Test distributed key counts against in-memory counts, and check message sizes."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from registerkit.llm import census
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA


@pytest.mark.parametrize(
    "fan_out", [3, 5, 100], ids=["two relays", "one relay", "direct"]
)
def test_key_counts_and_min_doc_ids_are_independent_of_routing(
    spark, monkeypatch, fan_out
):
    for name, value in {
        "BLOCK_BYTES": 1500,
        "BUCKET_KEYS": 150,
        "FAN_OUT": fan_out,
    }.items():
        monkeypatch.setattr(census, name, value)
    rng = random.Random(fan_out)
    rows = [
        (doc_id, str(rng.randrange(1500) * (doc_id % 3 > 0))) for doc_id in range(2000)
    ]

    def extract_keys(block):
        values = block["text"].cast(pa.uint64()).to_numpy()
        return values * np.uint64(0x9E3779B97F4A7C15), block["doc_id"].to_numpy()

    def build_output(block, key_stats):
        hashes, doc_ids = extract_keys(block)
        return [doc_ids, key_stats.counts(hashes), key_stats.homes(hashes)]

    schema = pa.schema(dict.fromkeys(["doc_id", "count", "home"], pa.int64()))
    counts = Counter(text for _, text in rows)
    min_doc_ids = {text: doc_id for doc_id, text in rows[::-1]}
    assert collect_tuples(
        census.with_key_counts(
            make_df(spark, rows, DOCS_SCHEMA), extract_keys, build_output, schema
        )
    ) == [
        (doc_id, counts[text], min_doc_ids[text] if counts[text] > 1 else -1)
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("corpus_bytes", [10**9, 5 * 10**10, 10**12, 10**14])
def test_block_requests_are_batched_with_bounded_fan_out_at_any_corpus_size(
    corpus_bytes,
):
    num_buckets = corpus_bytes // 8 // census.BUCKET_KEYS
    hashes = np.random.default_rng(0).integers(2**64, size=150_000, dtype=np.uint64)
    fan_out, span = census.plan_routing(num_buckets)
    messages = census._build_requests(
        0, census._keys(hashes, num_buckets), None, None, span
    )
    assert (
        len(messages) <= fan_out <= census.FAN_OUT and len(hashes) / len(messages) > 250
    )

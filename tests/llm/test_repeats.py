"""Test suffix-array and substring deduplication against a brute-force dictionary of all windows."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from registerkit.llm import batches, census, repeated_bytes, repeated_words
from registerkit.llm.run_index import RunLengthIndex
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_corpus,
    prose,
    expected_removed_positions,
    to_contiguous_ranges,
)


@pytest.fixture(params=["as it comes", "many blocks and hot keys"])
def any_load(request, monkeypatch):
    if request.param != "as it comes":
        request.getfixturevalue("scattered")
        monkeypatch.setattr(census, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(census, "BUCKET_KEYS", 5000)
        monkeypatch.setattr(census, "FAN_OUT", 4)
        monkeypatch.setattr(repeated_bytes, "SHARE_COPIES", 4)
        monkeypatch.setattr(repeated_bytes, "SEGMENT_BYTES", 700)
        monkeypatch.setattr(repeated_words, "CROWDED_STRINGS", 2)
        monkeypatch.setattr(repeated_words, "SAMPLE_EVERY", 1)


def words_of(text):
    return tuple(text.split())


def make_mutated_sequences(rng, count):
    alphabet = rng.choice([b"ab", b"abc\0\xff"])
    base = rng.choices(alphabet, k=150)
    parts = (base[rng.randint(0, 60) : rng.randint(50, 150)] for _ in range(count))
    return [
        bytes(b if rng.random() < 0.98 else rng.choice(b"az") for b in p) for p in parts
    ]


@pytest.mark.parametrize("width", [3, 20, 50])
def test_index_finds_longest_match_and_lowest_label_at_every_offset(width):
    rng = random.Random(width)
    for _ in range(25):
        strings = make_mutated_sequences(rng, 8)
        texts, patterns = strings[:3], strings[3:]
        index = RunLengthIndex(pa.array(texts), width)
        suffixes = [
            pattern[i : i + width] for pattern in patterns for i in range(len(pattern))
        ]
        for suffix, length, source in zip(
            suffixes, *index.matching_statistics(pa.array(patterns))
        ):
            assert length <= len(suffix) and suffix[:length] in texts[source]
            assert length == len(suffix) or not any(
                suffix[: length + 1] in text for text in texts
            )
        windows = [text[i : i + width] for text in texts for i in range(len(text))]
        for window, label in zip(windows, index.lowest_labels(np.arange(3))):
            assert len(window) < width or label == [
                window in text for text in texts
            ].index(True)


def test_duplicate_texts_add_few_runs_to_index():
    text = prose(random.Random(0), 500).encode()
    baseline_runs, duplicated_runs = (
        RunLengthIndex(pa.array([text] * copies), 50).run_count for copies in (1, 40)
    )
    assert duplicated_runs < baseline_runs + 100


def test_batch_alignment_never_splits_key_groups():
    keys = pa.record_batch({"key": [1, 1, 2, 3, 3, 3, 3, 4, 5, 5]})
    for size in range(1, 11):
        input_batches = [keys[start : start + size] for start in range(0, 11, size)]
        groups = [
            group["key"].to_pylist()
            for group in batches.align_batches_by_key(input_batches, "key")
        ]
        assert sum(groups, []) == keys["key"].to_pylist()
        assert sum(len(set(group)) for group in groups) == 5


def test_byte_deduplication_matches_brute_force(spark, any_load):
    rows = make_edge_case_corpus()
    actual = repeated_bytes.remove_repeated_bytes(documents(spark, rows)).collect()
    expected = dict(zip(rows, expected_removed_positions(rows, bytes, 50)))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        text, removed = (row.text or "").encode(), expected[row.doc_id, row.text]
        assert (row.n_bytes, row.n_removed, row.variant) == (
            len(text),
            len(removed),
            "variant",
        )
        assert row.spans == to_contiguous_ranges(removed)
        assert row.kept == bytes(
            byte for i, byte in enumerate(text) if i not in removed
        )


def test_word_deduplication_matches_brute_force(spark, any_load):
    rows = make_edge_case_corpus()
    actual = repeated_words.remove_repeated_words(documents(spark, rows)).collect()
    expected = dict(zip(rows, expected_removed_positions(rows, words_of, 50)))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        words, removed = (row.text or "").encode().split(), expected[
            row.doc_id, row.text
        ]
        assert (row.n_words, row.n_removed, row.start) == (
            len(words),
            len(removed),
            "start",
        )
        assert row.spans == to_contiguous_ranges(removed)
        assert row.kept.encode().split() == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert removed or row.kept == (row.text or "")


def test_window_counts_are_exact(spark, any_load):
    rows = make_edge_case_corpus(1)
    doc_ids_by_window = {}
    for doc_id, text in (row for row in rows if None not in row):
        words = text.encode().split()
        for start in range(len(words) - 11):
            doc_ids_by_window.setdefault(
                b" ".join(words[start : start + 12]).decode(), []
            ).append(doc_id)
    expected = sorted(
        (words, len(ids), min(ids))
        for words, ids in doc_ids_by_window.items()
        if len(ids) > 1
    )
    assert (
        collect_tuples(repeated_words.count_windows(documents(spark, rows), width=12))
        == expected
    )


@pytest.mark.parametrize(
    "remove",
    [repeated_bytes.remove_repeated_bytes, repeated_words.remove_repeated_words],
)
def test_deduplication_handles_empty_input(spark, remove):
    assert remove(make_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_block_emits_passage_content_only_for_lowest_doc_id():
    text = prose(random.Random(0), 100).encode()
    ids = list(range(300, 0, -1))
    zeros = pa.array([0] * len(ids), pa.int32())
    block = pa.record_batch(
        {"doc_id": ids, "variant": zeros, "start": zeros, "text": [text] * 300}
    )
    single_shard_lookup = Mock(
        counts=lambda keys: np.full(len(keys), 300), homes=np.zeros_like
    )
    doc_ids, *_, content, shards, _ = repeated_bytes._extract_candidate_passages(
        block, single_shard_lookup, width=50
    )
    assert {
        doc_id
        for doc_id, payload in zip(doc_ids.to_pylist(), content.to_pylist())
        if payload
    } == {1}
    assert len(set(shards)) == len(ids)


def test_empty_input_has_no_windows(spark):
    assert repeated_words.count_windows(make_df(spark, [], DOCS_SCHEMA)).collect() == []

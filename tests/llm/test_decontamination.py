"""Tests for latent retrieval and leak verification, using synthetic benchmark items."""

import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from registerkit.llm import decontamination, latent
from registerkit.llm.decontamination import LeakThresholds, weighted_lcs, find_leaks
from registerkit.session import get_checkpoint_dir
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, documents, replace_random_words, prose

ITEMS_SCHEMA = "item_id long, text string, solution string"
# Allow single-word leaks, matching the brute-force reference implementation.
PERMISSIVE_THRESHOLDS = LeakThresholds(rare_words=0)


def leaks_by_brute_force(rows, items, idf):
    """Align every passage and return the best overlap and answer flag per document and item."""
    passages = latent.Passages(pa.array([text for _, text in rows]))
    best_matches = {}
    for item_id, *parts in items:
        item_words, answer = map(latent.Passages(pa.array(parts)).words, (0, 1))
        weights = idf[item_words % latent.SLOTS].astype(float)
        margin = (len(item_words) + len(answer)) * 5 // 4
        ending = list(answer if len(answer) else item_words[-5:])
        for doc_idx, start in zip(passages.text, passages.first_word):
            region = passages.words(doc_idx)[
                max(start - margin, 0) : start + latent.PASSAGE_WORDS + margin
            ]
            overlap = weighted_lcs(item_words, weights, region) / weights.sum()
            offsets = np.flatnonzero(region == ending[0])
            has_answer = any(
                list(region[i : i + len(ending)]) == ending for i in offsets
            )
            if overlap >= (0.4 if has_answer else 0.6):
                key = rows[doc_idx][0], item_id
                best_matches[key] = max(
                    best_matches.get(key, ()), (round(overlap, 4), has_answer)
                )
    return sorted((*key, *match) for key, match in best_matches.items())


def make_paraphrased_corpus(rng):
    """Return document rows and the benchmark items they paraphrase.

    Each paraphrase replaces 30 to 60% of an item's words; some also interleave filler words.
    """
    sizes = [1, 3, 8, 15, 20, 33, 48, 70]
    items = [
        (key, prose(rng, size), prose(rng, key % 3)) for key, size in enumerate(sizes)
    ]
    rows = []
    for doc_id, (_, text, answer) in enumerate(items * 20):
        words = replace_random_words(
            rng, text, round(len(text.split()) * rng.uniform(0.3, 0.6))
        ).split()
        gap = rng.choice([0, 0, 2])
        leak = " ".join(f"{word} {prose(rng, gap)}" for word in words)
        prefix, suffix = (prose(rng, rng.randint(0, 90)) for _ in range(2))
        rows.append((doc_id, f"{prefix} {leak} {answer} {suffix}"))
    return rows, items


def test_weighted_lcs_matches_recursive_definition():
    rng = np.random.default_rng(0)
    for _ in range(50):
        item, region = rng.integers(5, size=9), rng.integers(6, size=12)
        weights = rng.random(len(item))

        @cache
        def recursive_lcs(i, j):
            if i == len(item) or j == len(region):
                return 0
            match_score = recursive_lcs(i + 1, j + 1) + weights[i] * (
                item[i] == region[j]
            )
            return max(match_score, recursive_lcs(i + 1, j), recursive_lcs(i, j + 1))

        assert weighted_lcs(item, weights, region) == pytest.approx(recursive_lcs(0, 0))


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(1)
    columns = rng.integers(80, size=(300, latent.PASSAGE_WORDS), dtype=np.int32)
    values = (rng.standard_normal(columns.shape) * 0.85**columns).astype(np.float32)
    dense = np.array([np.bincount(*row, 80) for row in zip(columns, values)])
    rows = [(a.tobytes(), b.tobytes()) for a, b in zip(columns, values)]
    matrix_df = make_df(spark, rows, "columns binary, values binary").repartition(3)
    vectors = latent.right_singular_vectors(matrix_df, width=80, rank=5)
    assert abs(np.linalg.svd(dense)[2][:5] @ vectors) == pytest.approx(
        np.eye(5), abs=1e-3
    )


def test_finds_copies_and_paraphrases_without_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 8000)
    rng = random.Random(2)
    items = [(key, prose(rng, rng.randint(15, 70)), prose(rng, 2)) for key in range(40)]

    def pad_text(text, num_words=60):
        return f"{prose(rng, rng.randint(0, num_words))} {text} {prose(rng, num_words)}"

    rows = [(key, prose(rng, 300)) for key in range(1000, 1100)]
    expected = set()
    for key, text, _ in items:
        words = text.split()
        rows.append((key, pad_text(text.upper().replace(" ", ", "))))
        rows.append(
            (100 + key, pad_text(replace_random_words(rng, text, len(words) // 5)))
        )
        rows.append((200 + key, pad_text(" ".join(words[::-1]))))
        expected |= {(key, key), (100 + key, key)}
    longest_id, text, answer = max(items, key=lambda item: len(item[1]))
    first_half = text[: len(text) // 2]
    rows += [
        (300, pad_text(first_half)),
        (301, pad_text(f"{first_half} {answer}")),
        (302, pad_text(items[0][1], 40_000)),
    ]
    rows += [rows[100], (None, text), (303, None), (304, ""), (305, "?")]
    expected |= {(301, longest_id), (302, 0)}
    edge_case_items = [
        items[0],
        (50, None, None),
        (51, "", ""),
        (None, rows[0][1], None),
    ]

    benchmark_df = make_df(spark, items + edge_case_items, ITEMS_SCHEMA)
    leaks_df = find_leaks(
        documents(spark, rows), benchmark_df, answer="solution", rank=48
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id") == sorted(expected)


def test_exact_search_matches_brute_force_alignment(spark):
    rows, items = make_paraphrased_corpus(random.Random(3))
    docs_df = documents(spark, rows)
    expected = leaks_by_brute_force(
        rows, items, latent.compute_term_weights(docs_df).idf
    )
    leaks_df = find_leaks(
        docs_df,
        make_df(spark, items, ITEMS_SCHEMA),
        "solution",
        PERMISSIVE_THRESHOLDS,
        48,
        exact=True,
    )
    assert sum(overlap < 0.5 for _, _, overlap, _ in expected) >= 10
    assert (
        collect_tuples(leaks_df, "doc_id", "item_id", "overlap", "has_answer")
        == expected
    )


def test_finds_short_copy_at_every_offset_in_repeated_rare_word_padding(spark):
    rng = random.Random(4)
    item = prose(rng, 15)
    # Synthetic noise: a single repeated word, either absent from the item or present in it.
    copies = [
        f"{word} " * (48 + offset) + item + f" {word}" * 60
        for word in ("zzyx", item.split()[7])
        for offset in range(latent.TILE_WORDS)
    ]
    rows = list(enumerate([*copies, *(prose(rng, 100) for _ in range(300))]))
    leaks_df = find_leaks(
        documents(spark, rows), make_df(spark, [(1, item, None)], ITEMS_SCHEMA), rank=48
    )
    expected = [(doc_id, 1.0, True) for doc_id in range(len(copies))]
    assert collect_tuples(leaks_df, "doc_id", "overlap", "has_answer") == expected


@pytest.mark.parametrize("fit_passages", [20, None])
def test_cosine_search_recall_is_at_least_90_percent(spark, fit_passages):
    rows, items = make_paraphrased_corpus(random.Random(5))
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    expected = {
        row[:2]
        for row in leaks_by_brute_force(
            rows, items, latent.compute_term_weights(docs_df).idf
        )
    }
    leaks_df = find_leaks(
        docs_df, benchmark_df, "solution", PERMISSIVE_THRESHOLDS, 48, fit_passages
    )
    actual = set(collect_tuples(leaks_df, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_only_exact_search_finds_leaks_with_zeroed_latent_space(spark, monkeypatch):
    monkeypatch.setattr(
        latent, "right_singular_vectors", lambda _, *shape: np.zeros(shape)
    )
    rows, items = make_paraphrased_corpus(random.Random(5))
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    assert (
        find_leaks(docs_df, benchmark_df, "solution", PERMISSIVE_THRESHOLDS).collect()
        == []
    )
    leaks_df = find_leaks(
        docs_df, benchmark_df, "solution", PERMISSIVE_THRESHOLDS, exact=True
    )
    expected = leaks_by_brute_force(
        rows, items, latent.compute_term_weights(docs_df).idf
    )
    assert (
        collect_tuples(leaks_df, "doc_id", "item_id", "overlap", "has_answer")
        == expected
    )


def test_searches_five_megabyte_benchmark_in_one_pass(spark):
    rng = random.Random(6)
    items = [(key, prose(rng, 100), None) for key in range(7000)]
    assert sum(len(text.encode()) for _, text, _ in items) > 5_000_000
    rows = [(key, prose(rng, 30)) for key in range(1, 9)] + [(0, items[77][1])]
    leaks_df = find_leaks(
        documents(spark, rows),
        make_df(spark, items, ITEMS_SCHEMA).repartition(4),
        rank=48,
    )
    assert (
        leaks_df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 1
    )
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [(0, 77)]


def test_ignores_common_words_but_flags_frequently_copied_item(spark):
    rng = random.Random(7)
    common_text = "in the en of and to"
    copied_text = prose(rng, 9)
    texts = (" ".join(rng.choices(common_text.split(), k=60)) for _ in range(100))
    rows = [
        (key, f"{text} {copied_text * (key % 2)}") for key, text in enumerate(texts)
    ]
    benchmark_df = make_df(
        spark, [(1, common_text, None), (2, copied_text, None)], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, rank=8)
    assert collect_tuples(leaks_df, "doc_id", "item_id") == [
        (key, 2) for key in range(1, 100, 2)
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c", None)]), ([(1, "a b c")], [])]
)
def test_empty_input_returns_no_leaks(spark, rows, items):
    assert (
        find_leaks(
            make_df(spark, rows, DOCS_SCHEMA),
            make_df(spark, items, ITEMS_SCHEMA),
            rank=4,
        ).collect()
        == []
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    passage_counts = []
    original_svd = latent.right_singular_vectors

    def svd_spy(matrix_df, *shape):
        blocks = map(latent._unpack_block, matrix_df.toArrow().to_pylist())
        passage_counts.append(sum(np.count_nonzero(scales) for *_, scales in blocks))
        return original_svd(matrix_df, *shape)

    monkeypatch.setattr(latent, "right_singular_vectors", svd_spy)
    rows = [(key, f"word{key} " * 101 * latent.TILE_WORDS) for key in range(300)]
    find_leaks(
        documents(spark, rows),
        make_df(spark, [(1, "a b c", None)], ITEMS_SCHEMA),
        rank=4,
    )
    assert passage_counts == [300 * 100 + 1]


def test_small_partitions_are_coalesced_without_changing_latent_space(
    spark, configure, monkeypatch
):
    partition_counts = []
    original_svd = latent.right_singular_vectors

    def svd_spy(matrix_df, *shape):
        partition_counts.append(matrix_df.rdd.getNumPartitions())
        return original_svd(matrix_df, *shape)

    rows, items = make_paraphrased_corpus(random.Random(9))
    docs_df = documents(spark, rows).coalesce(1)
    queries_df = make_df(spark, items, ITEMS_SCHEMA).coalesce(1)
    weights = latent.compute_term_weights(docs_df)
    num_cores = spark.sparkContext.defaultParallelism
    initial_scratch_dirs = set(Path(get_checkpoint_dir(spark)).glob("scratch-*"))
    baseline_space = latent.fit_latent_space(docs_df, queries_df, weights, rank=4)

    monkeypatch.setattr(latent, "right_singular_vectors", svd_spy)
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    partitioned_space = latent.fit_latent_space(
        docs_df.repartition(3 * num_cores), queries_df, weights, rank=4
    )
    assert partition_counts == [num_cores]
    assert abs(partitioned_space.vectors) == pytest.approx(
        abs(baseline_space.vectors), abs=1e-4
    )
    assert (
        set(Path(get_checkpoint_dir(spark)).glob("scratch-*")) == initial_scratch_dirs
    )


def test_compact_blocks_multiply_like_the_dense_matrix():
    rng = random.Random(8)
    texts = pa.array(
        ["", "again " * 40, *(prose(rng, size) for size in (3, 16, 33, 400))]
    )
    passages = latent.Passages(texts)
    np_rng = np.random.default_rng(8)
    idf = np.append(np_rng.uniform(1, 5, latent.SLOTS), 0).astype(np.float32)
    used_slots = np.unique(passages.word_slots)
    dense = (passages.slots()[:, :, None] == used_slots).sum(axis=1) * idf[used_slots]
    dense = (0.5 * dense / np.linalg.norm(dense, axis=1, keepdims=True))[:, ::2]

    terms = np.append(used_slots[::2], latent.SLOTS)
    slot_to_column = np.full(latent.SLOTS + 1, len(terms) - 1, np.int32)
    slot_to_column[terms] = np.arange(len(terms))
    directions = np_rng.standard_normal((len(terms), 3), np.float32)
    gram_product = np.zeros(directions.shape)
    weights = latent.TermWeights(idf, 6, len(passages))
    batches = [pa.record_batch({"text": texts})]
    for blocks in latent._build_tfidf_blocks(
        batches, 0.5, weights, terms, slot_to_column
    ):
        latent._accumulate_gram_product(directions, gram_product, blocks)
    assert gram_product[:-1] == pytest.approx(
        dense.T @ dense @ directions[:-1], abs=1e-5
    )
    assert not gram_product[-1].any()


@pytest.mark.parametrize("dense_from", [1, 8, 1000])
def test_gram_product_is_independent_of_chunk_size_and_dense_threshold(
    monkeypatch, dense_from
):
    monkeypatch.setattr(latent, "_GATHERED_AT_ONCE", 5)
    monkeypatch.setattr(latent, "_DENSE_FROM", dense_from)
    test_compact_blocks_multiply_like_the_dense_matrix()

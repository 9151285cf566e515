"""Test the Jaccard join and sketches against exact set comparisons."""

import random
from collections import Counter

import numpy as np
import pytest

from registerkit.llm import census
from registerkit.llm.fingerprints import ScaledSketches
from registerkit.llm.jaccard import JaccardJoin, choose_prefix_filter
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    find_connected_components,
    make_edge_case_corpus,
    prose,
    shingles,
    find_similar_pairs,
)


@pytest.mark.parametrize("percent", [75, 50])
def test_jaccard_join_matches_all_pairs_comparison(percent, spark, monkeypatch):
    monkeypatch.setattr(census, "BLOCK_BYTES", 30_000)
    words = prose(random.Random(0), 44).split()
    # Sharing 30 of 40 shingles exactly meets the 75% threshold; 29 falls below it.
    rows = make_edge_case_corpus(percent) + [
        (700, " ".join(words)),
        (701, " ".join(words[:34])),
    ]
    rows.append((702, " ".join(words[11:])))
    join = JaccardJoin(documents(spark, rows), percent)
    pairs = find_similar_pairs(rows, percent)
    component_ids = find_connected_components(pairs)
    assert Counter(map(tuple, join.components().collect())) == Counter(
        (doc_id, len(shingles(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    )
    class_ids = dict(collect_tuples(join.membership()))
    class_pairs = {
        tuple(sorted(class_ids.get(doc_id, doc_id) for doc_id in pair))
        for pair in pairs
    }
    assert set(collect_tuples(join.links(), "a", "b")) == {
        (a, b) for a, b in class_pairs if a != b
    }


def make_templated_pages(count):
    """Generate pages from a 200-word template with ten slots, each taking one of four values."""
    rng = random.Random(0)
    parts = [prose(rng, 19) for _ in range(10)]
    return [
        (
            doc_id,
            " ".join(f"{part} slot{rng.randrange(4)}" for part in parts)
            + " at the very end",
        )
        for doc_id in range(count)
    ]


def test_candidate_count_scales_linearly_for_templated_pages(spark):
    candidate_counts = []
    for count in (500, 2000):
        join = JaccardJoin(documents(spark, make_templated_pages(count)))
        actual = dict(collect_tuples(join.components(), "doc_id", "component_id"))
        expected = (
            find_connected_components(find_similar_pairs(make_templated_pages(count)))
            if count == 500
            else {}
        )
        assert actual == (expected or dict.fromkeys(range(count), 0))
        candidate_counts.append(join.candidates)
    assert (
        candidate_counts[1] <= 5 * candidate_counts[0]
        and candidate_counts[1] < 100 * 2000
    ), candidate_counts


def test_finds_pairs_missed_by_small_candidate_buckets(spark):
    rows = make_templated_pages(250)
    component_ids = find_connected_components(find_similar_pairs(rows, 85))
    actual = collect_tuples(
        JaccardJoin(documents(spark, rows), 85).components(), "doc_id", "component_id"
    )
    assert len(set(component_ids.values())) > 10
    assert actual == [(doc_id, component_ids.get(doc_id, doc_id)) for doc_id, _ in rows]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(make_df(spark, [], DOCS_SCHEMA)).components().collect() == []


def test_prefix_filter_extends_over_rare_shingles_and_stops_before_common_ones():
    assert choose_prefix_filter(np.array([1] * 400), 75) == (1, 101)
    assert choose_prefix_filter(np.array([2] * 400), 75) == (12, 112)
    assert choose_prefix_filter(np.array([2] * 104 + [100_000] * 296), 75) == (4, 104)


def test_sketches_merge_and_estimate_containment_for_texts_of_unequal_length(spark):
    rng, sketches = random.Random(1), ScaledSketches()
    book = prose(rng, 60_000)
    rows = [
        (0, book[9000:13_000], book),
        (1, f"{book[:8000]} {prose(rng, 1100)}", book),
        (2, prose(rng, 500), book),
        (3, book[:30_000], book[15_000:45_000]),
    ]
    pairs_df = sketches.sketch(
        make_df(spark, rows, "k int, x string, y string"), a="x", b="y"
    )
    pairs_df = ScaledSketches(scale=1).sketch(pairs_df, all_a="x", all_b="y")
    estimates = sketches.containment("a", "b"), sketches.likeness("a", "b")
    merges_match_col = sketches.merge("a", "b") == sketches.merge("all_a", "all_b")
    for key, containment, similarity, merges_match in pairs_df.select(
        "k", *estimates, merges_match_col
    ).collect():
        shingles_a, shingles_b = map(shingles, rows[key][1:])
        assert containment == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a), abs=0.08
        )
        assert similarity == pytest.approx(
            len(shingles_a & shingles_b) / len(shingles_a | shingles_b), abs=0.04
        )
        assert merges_match


def test_fingerprints_match_iff_shingle_sets_match_even_for_short_texts(spark):
    sketches = ScaledSketches()
    texts = [None, "", " ", "one", "One\n", "two", "one two", "a b c d e f g h"]
    rows = [(x, y, "clash") for x in texts for y in texts] * 2
    input_df = make_df(spark, rows, "x string, y string, a string")
    pairs_df = sketches.sketch(input_df, a="x", b="y")
    fingerprints_match_col = sketches.fingerprint("a") == sketches.fingerprint("b")
    actual = pairs_df.select(
        "x", "y", fingerprints_match_col, sketches.likeness("a", "b")
    ).collect()
    assert len(actual) == len(rows)
    assert all(
        is_match == similarity == (shingles(x) == shingles(y))
        for x, y, is_match, similarity in actual
    )
    assert sketches.sketch(input_df.limit(0), a="x").collect() == []


def test_texts_too_short_to_sample_are_compared_exactly(spark):
    sketches = ScaledSketches(scale=10**9)
    input_df = make_df(
        spark, [("a b c d e f g", "a b c d e f h")], "x string, y string"
    )
    assert sketches.sketch(input_df, a="x", b="y").select(
        sketches.likeness("a", "b")
    ).head() == (0.5,)


def test_estimates_document_containment_in_merged_corpus_sketch(spark):
    rng = random.Random(2)
    sketches = ScaledSketches(scale=2)
    first, second, unseen = (prose(rng, 600) for _ in range(3))
    corpus_df = sketches.sketch(
        documents(spark, [(1, first), (2, second), (None, None)])
    )
    rows = [(1, f"{first} {second}"), (2, f"{first} {unseen}"), (3, unseen), (4, None)]
    actual = dict(
        sketches.containment_in(
            sketches.sketch(documents(spark, rows)), corpus_df
        ).collect()
    )
    assert actual == pytest.approx({1: 1, 2: 0.5, 3: 0}, abs=0.06)
    empty_df = sketches.sketch(documents(spark, []))
    assert sketches.containment_in(empty_df, corpus_df).collect() == []
    assert collect_tuples(sketches.containment_in(corpus_df, empty_df)) == [
        (1, 0),
        (2, 0),
    ]

"""Search shuffles only the candidate rows for its queries. All labels are synthetic."""

import pytest

from registerkit.operators import search
from tests.builders import make_df, collect_tuples
from tests.shuffles import NO_BROADCAST_CONF, shuffle_row_counts, track_shuffles

QUERIES_SCHEMA = "q int, tokens array<string>"


@pytest.fixture
def index(spark, configure):
    configure(NO_BROADCAST_CONF)
    tokens_expr = "array(string(id % 200), 'city', 'street' || (id div 200)) AS tokens"
    return search.TokenIndex(spark.range(30_000).selectExpr("id", tokens_expr))


def test_non_candidate_documents_are_not_shuffled(spark, index):
    matches_df = index.containing(
        make_df(spark, [(1, ["7", "city", "street3"]), (2, ["9"])], QUERIES_SCHEMA)
    )
    assert collect_tuples(matches_df, "q", "id") == [
        (1, 607),
        *((2, key) for key in range(9, 30_000, 200)),
    ]
    assert max(shuffle_row_counts(matches_df)) < 500


def test_spelling_correction_excludes_streets_in_other_towns(spark):
    labels = [
        (ord(letter), ["1", f"{letter}ade", f"town{letter * 2}"])
        for letter in "bcdfghjk"
    ]
    index = search.TokenIndex(
        make_df(spark, [*labels, (0, ["ade", "townkk"])], QUERIES_SCHEMA)
    )
    queries_df = make_df(
        spark, [(1, ["townkk", "xade"]), (2, ["1", "xade"])], QUERIES_SCHEMA
    )
    assert collect_tuples(index.respell(queries_df, "length(token) >= 4")) == [
        (1, ["ade", "townkk"]),
        (1, ["kade", "townkk"]),
        *((2, ["1", f"{letter}ade"]) for letter in ["", *"bcdfghjk"]),
    ]


def test_queries_are_deduplicated_before_tokens_are_exploded(spark, index, monkeypatch):
    tokens_expr = (
        "array(string(id % 200), 'city', 'street' || (id div 200 % 5)) AS tokens"
    )
    shuffle_counts = track_shuffles(monkeypatch, search, "scratch_table")
    matches_df = index.containing(
        spark.range(2000, numPartitions=2).selectExpr("id AS q", tokens_expr)
    )
    assert collect_tuples(matches_df, "q", "id") == [(q, q % 1000) for q in range(2000)]
    assert max(shuffle_counts) <= 3 * 1000

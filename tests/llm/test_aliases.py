"""Test alias classes against brute-force label propagation. All addresses are synthetic."""

import random

import pytest

from registerkit.llm import aliases, tasks
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import find_connected_components

LINKS_SCHEMA = "source string, target string"


def expected_classes(links):
    return sorted(
        pair for pair in find_connected_components(links).items() if pair[0] != pair[1]
    )


def test_alias_classes_match_reference_on_sparse_and_dense_graphs(spark, scattered):
    rng = random.Random(0)
    links = [
        tuple(f"{num_links}.test/{page}" for page in rng.sample(range(200), 2))
        for num_links in (40, 100, 200, 900)
        for _ in range(num_links)
    ]
    assert collect_tuples(
        aliases.find_alias_classes(make_df(spark, links, LINKS_SCHEMA))
    ) == expected_classes(links)


def test_long_chains_and_hub_converge_quickly_with_bounded_link_count(
    spark, monkeypatch
):
    chain = [f"chain.test/{hop:03}" for hop in range(256)]
    shuffled_chain = random.Random(0).sample(
        [f"mixed.test/{hop}" for hop in range(256)], 256
    )
    links = [*zip(chain, chain[1:]), *zip(shuffled_chain, shuffled_chain[1:])]
    links += [(f"parked.test/{page}", "zz.test/") for page in range(500)]
    row_counts, original_settle = [], tasks.settle

    def materialize_and_count(df):
        materialized_df = original_settle(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(tasks, "settle", materialize_and_count)
    assert collect_tuples(
        aliases.find_alias_classes(make_df(spark, links, LINKS_SCHEMA))
    ) == expected_classes(links)
    assert max(row_counts) <= len(links) and len(row_counts) <= 1 + 2 * 9


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ([], []),
        ([("a", "a"), ("a", None), (None, "b"), (None, None)], []),
        (
            [("a", "b"), ("b", "a"), ("a", "b"), ("é" * 10**5, "")],
            [("b", "a"), ("é" * 10**5, "")],
        ),
    ],
    ids=["no links", "nulls and loops", "repeated, empty and long"],
)
def test_handles_edge_case_links(spark, links, expected):
    links_df = make_df(spark, links, LINKS_SCHEMA).selectExpr(
        "*", "1 AS high", "2 AS address"
    )
    assert collect_tuples(aliases.find_alias_classes(links_df)) == expected


def test_propagates_min_blocked_url_within_alias_class(spark):
    rows = [("u1", "a", None), ("u3", "c", True), ("u2", "d", True), ("u4", "e", False)]
    urls_df = make_df(spark, rows, "url string, address string, is_blocked boolean")
    links_df = make_df(spark, [("a", "b"), ("c", "b"), ("d", "c")], LINKS_SCHEMA)
    result_df = aliases.propagate_blocklist(
        urls_df.selectExpr("*", "0 AS blocked_by"), links_df
    )
    assert collect_tuples(result_df, "url", "alias_class", "blocked_by") == [
        *[(url, "a", "u2") for url in ("u1", "u2", "u3")],
        ("u4", "e", None),
    ]

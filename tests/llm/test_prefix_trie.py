"""Test the trie against a brute-force dictionary of all prefixes. The chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from registerkit.llm.perfect_hash import PerfectHash
from registerkit.llm.prefix_trie import PrefixTrie, collect_turns, with_ends_digest
from tests.builders import make_df, collect_tuples

CONVERSATIONS_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = (
    *("conv_id", "depth", "parent_conv_id", "n_convs"),
    *("n_children", "n_leaves", "saved_tokens", "ends_sha256"),
)


def nodes_by_brute_force(conversations):
    """Compute the expected :data:`COLUMNS` rows from pairs of ID and ``(role, text)`` turns."""
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations:
        terminal_ids[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (len(ids) - 1) * len(
                node[-1][1] if node else ""
            )
    return sorted(
        (
            *(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids)),
            *(len(children[node]), leaf_counts[node], saved_tokens[node]),
            sha256(",".join(map(str, sorted(terminal_ids[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def collect_trie_nodes(trie):
    return collect_tuples(with_ends_digest(trie.nodes(), trie.ends()), *COLUMNS)


def make_conversations(rng):
    """Generate conversations where a third are identical and the rest diverge at every depth."""
    sample_turns = [
        ("user", "hi"),
        ("bot", "hi"),
        ("use", "rhi"),
        ("user", "é😀"),
        ("", ""),
    ]
    conversations = [[("user", "hi"), ("bot", "hello there")]] * 100
    conversations += [rng.choices(sample_turns, k=rng.randrange(7)) for _ in range(200)]
    conversations += [[("user", "long " * 100_000 + suffix)] for suffix in "aab"] + [
        sample_turns * 60
    ] * 2
    return list(
        zip(rng.sample(range(-9000, 30_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_fills_all_slots_and_rejects_unknown_keys(size):
    keys, unknown_keys = np.random.default_rng(size).integers(
        2**64, size=(2, size, 2), dtype=np.uint64
    )
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert (table.keys[table.slots(keys)] == keys).all() and (
        table.slots(unknown_keys) == -1
    ).all()


def test_perfect_hash_raises_on_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("branch_members", [0, 3, 64, 1000])
def test_nodes_match_brute_force_for_any_branch_size_limit(
    spark, scattered, branch_members
):
    rows = make_conversations(random.Random(branch_members))
    input_df = make_df(spark, rows, CONVERSATIONS_SCHEMA).repartition(3)
    input_df = input_df.selectExpr(
        "*", "1 AS node", "2 AS member", "3 AS roles", "4 AS depth"
    )
    assert collect_trie_nodes(
        PrefixTrie(input_df, branch_members)
    ) == nodes_by_brute_force(rows)


def test_branch_size_is_bounded_with_skewed_prefixes(spark):
    trie = PrefixTrie(
        make_df(spark, make_conversations(random.Random(0)), CONVERSATIONS_SCHEMA),
        branch_members=5,
    )
    branch_sizes_df = trie._routed().filter("depth = 0").groupBy("branch").count()
    assert max(size for _, size in branch_sizes_df.collect()) <= 5


def test_treats_null_turns_as_empty_and_counts_duplicate_rows(spark):
    rows = [(1, None), (2, []), (3, [None]), (4, [(None, None)]), (None, [("a", "b")])]
    rows += [(5, [("a", "bc")])] * 2
    trie = PrefixTrie(make_df(spark, rows, CONVERSATIONS_SCHEMA), branch_members=1)
    normalised_rows = [(1, []), (2, []), (3, [("", "")]), (4, [("", "")]), *rows[-2:]]
    assert collect_trie_nodes(trie) == nodes_by_brute_force(normalised_rows)
    last_turns = collect_tuples(
        trie.with_last_turn(trie.nodes()), "conv_id", "role", "text"
    )
    assert last_turns == [(1, None, None), (3, "", ""), (5, "a", "bc")]


def test_sorts_turns_by_number_then_role_then_text(spark):
    rows = [(1, 2, "b", "x"), (1, 2, "a", "z"), (1, 2, "a", "y"), (1, None, None, None)]
    rows += [(1, 0, "c", "w")] * 2 + [(None, 0, "a", "b")]
    (conversation,) = collect_turns(
        make_df(spark, rows, TURNS_SCHEMA).selectExpr("*", "1 AS said")
    ).collect()
    assert ["".join(turn) for turn in conversation.turns] == [
        "",
        "cw",
        "cw",
        "ay",
        "az",
        "bx",
    ]


def test_empty_input_has_no_nodes(spark):
    assert (
        collect_trie_nodes(PrefixTrie(collect_turns(make_df(spark, [], TURNS_SCHEMA))))
        == []
    )

"""Test spelling variants against a brute-force comparison. The misspellings are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from registerkit.llm.spelling import SpellingVariants, extract_letter_runs
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import documents


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def groups_by_brute_force(words, shortest=7):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= 2 and len(word) >= shortest
    }
    by_length = defaultdict(list)
    neighbours = {}
    parents = {}
    for word in counts:
        by_length[len(word)].append(word)
    for word, n in counts.items():
        candidates = (
            other for delta in (-1, 0, 1) for other in by_length[len(word) + delta]
        )
        neighbours[word] = [
            other for other in candidates if is_one_edit_apart(word, other)
        ]
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        parents[word] = best if best and counts[best] >= 10 * n else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    )


def occurrences(spark, words):
    words_df = make_df(spark, [(word,) for word in words], "word string").repartition(3)
    return words_df.selectExpr("*", "1 AS n", "2 AS block", "3 AS form")


@pytest.mark.parametrize("block_words", [3, 10_000])
def test_groups_match_brute_force_for_any_block_size(spark, block_words):
    rng, words = random.Random(block_words), []
    for _ in range(700):
        word = "".join(rng.choices("aabÞ😀", k=rng.randint(1, 6)))
        words += [word] * rng.choice([1, 2, 2, 3, 20, 30, 300])
    long_word = "".join(rng.choices("ab", k=9000))
    words += [long_word] * 20 + [
        long_word[:4000] + long_word[4001:],
        long_word[::-1],
    ] * 2
    variants = SpellingVariants(
        occurrences(spark, [*words, *[None, ""] * 2]), 0, 2, block_words
    )
    assert collect_tuples(variants.groups()) == groups_by_brute_force(words, shortest=1)


def test_variants_resolve_to_root_with_lexicographic_tie_break(spark):
    counts = {
        "kalominu": 20_000,
        "kalomina": 2000,
        "kalomita": 200,
        "kalamita": 20,
        "kalamit": 2,
    }
    counts |= {"peraso" + suffix: n for suffix, n in zip("xzÀ", (2, 20, 20))}
    counts |= {"tivuwexx": 19, "tivuwexy": 2, "short": 50, "onlyonce": 1}
    words = list(Counter(counts).elements())
    actual = collect_tuples(SpellingVariants(occurrences(spark, words)).groups())
    assert actual == groups_by_brute_force(words)
    assert ("kalamit", "kalamita", "kalominu", 2, 1, 20) in actual
    assert ("perasox", "perasoz", "perasoz", 2, 2, 20) in actual


def test_block_size_stays_bounded_with_long_common_prefix(spark):
    words = [
        "internationalis" + "".join(suffix) for suffix in product("abcdef", repeat=4)
    ] * 2
    blocks_df = SpellingVariants(occurrences(spark, words), block_words=40).blocks()
    assert max(size for _, size in blocks_df.groupBy("block").count().collect()) <= 40


def test_letter_runs_are_maximal_and_only_ascii_is_lowercased(spark):
    rows = [(1, "ÉCOLIÈRE, x×y÷zzz9abcdef Straßenbahnőr"), (2, None), (3, "")]
    rows += [(None, "Anonymous")] * 2
    assert collect_tuples(extract_letter_runs(documents(spark, rows))) == [
        *[(1, "straßenbahn"), (1, "x×y÷zzz"), (1, "ÉcoliÈre")],
        *[(None, "anonymous")] * 2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        SpellingVariants(extract_letter_runs(documents(spark, []))).groups().collect()
        == []
    )

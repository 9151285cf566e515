"""Synthetic test documents and brute-force reference implementations of the exact operators."""

import random
from itertools import combinations

from tests.builders import make_df

DOCS_SCHEMA = "doc_id long, text string"
# Possible input column names that collide with those used by the operators.
CONFLICTING_COLUMNS = (
    "spans",
    "kept",
    "variant",
    "start",
    "block",
    "digest",
    "row",
    "p_toxic",
    "token_ids",
)

_SYLLABLES = "ka lo mi nu pe ra so ti vu we ñá ßö".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]


def prose(rng, num_words):
    return " ".join(rng.choices(_WORDS, k=num_words))


def replace_random_words(rng, text, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = prose(rng, 1)
    return " ".join(words)


def make_edge_case_corpus(seed=0):
    """Build ``(doc_id, text)`` rows: exact and near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    original = prose(rng, 160)
    passage = prose(rng, 70)
    phrase = prose(rng, 9)
    long_text = prose(rng, 30_000)
    texts = [
        *[original] * 12,
        *(replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(30)),
        *(
            f"{prose(rng, prefix_words)}\n{passage} {prose(rng, 5)}"
            for prefix_words in range(0, 30, 2)
        ),
        *(f"{prose(rng, 40)} {phrase} {prose(rng, 40)}" for _ in range(25)),
        *[
            None,
            "",
            " \t\r\n",
            "Two words",
            "two  WORDS",
            "twö words",
            "\0" * 60,
            "\0" * 55,
        ],
        *[
            "a " * 400,
            "a " * 51,
            "b " * 120,
            original.upper(),
            original.replace(" ", "\v \n"),
        ],
        *[
            passage[:49],
            passage[:50],
            passage[20:200],
            long_text,
            long_text[150_000:151_000],
            "é😀" * 30,
        ],
    ]
    mutated_text = prose(rng, 200)
    texts += [
        mutated_text := replace_random_words(rng, mutated_text, 4) for _ in range(8)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    duplicate_text = prose(rng, 80)
    null_id_text = prose(rng, 80)
    return [
        *rows,
        (600, duplicate_text),
        (600, duplicate_text),
        (600, passage),
        (None, null_id_text),
        (2**62, null_id_text),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame of documents, with ``CONFLICTING_COLUMNS`` added."""
    extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS]
    return (
        make_df(spark, rows, DOCS_SCHEMA).repartition(3).selectExpr("*", *extra_columns)
    )


def expected_removed_positions(rows, tokenize, width):
    """Return, per row, the positions covered by an n-gram that also occurs under a lower ID."""
    sequences = [(doc_id, tokenize((text or "").encode())) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, tokens in sorted(row for row in sequences if row[0] is not None):
        for start in range(len(tokens) - width + 1):
            min_id_by_ngram.setdefault(tokens[start : start + width], doc_id)
    return [
        {
            pos
            for start in range(len(tokens) - width + 1)
            if doc_id is not None
            and min_id_by_ngram[tokens[start : start + width]] < doc_id
            for pos in range(start, start + width)
        }
        for doc_id, tokens in sequences
    ]


def to_contiguous_ranges(positions):
    """Collapse a set of integers into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def shingles(text, width=5):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + width] for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(rows, percent=75):
    """Return all ID pairs whose shingles have a Jaccard similarity of at least ``percent``."""
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    return {
        (min(a, b), max(a, b))
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2)
        if (overlap := len(shingles_a & shingles_b))
        if a != b
        and 100 * overlap >= percent * (len(shingles_a) + len(shingles_b) - overlap)
    }


def find_connected_components(edges):
    """Map each ID in ``edges`` to the minimum ID in its connected component."""
    labels = {doc_id: doc_id for edge in edges for doc_id in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

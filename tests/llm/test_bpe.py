"""Test the BPE prefix tables against tiktoken and with exact round trips."""

import os
import random
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from registerkit.llm.bpe import PATTERN, PrefixCoder, Tokenizer
from registerkit.llm.vocabulary import read_ranks
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import DOCS_SCHEMA, documents, make_edge_case_corpus

TEXT_FRAGMENTS = [
    *"aaab  \n\t\r'.!01é\u0301中😀\0\x1c\x85\xa0\u2028",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]


@cache
def vocabulary(name="byte_bpe_50k"):
    """Return a vocabulary's merge ranks and the matching tiktoken encode function."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
    encoding = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ranks, encoding.encode_ordinary


def random_text(rng, max_fragments=30):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken(name):
    (ranks, reference_encode), rng = vocabulary(name), random.Random(0)
    texts = [random_text(rng) for _ in range(1500)]
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    texts += ["".join(rng.choices(tokens, k=4)) for _ in range(1500)]
    texts += ["a" * 20_001, "=" * 999, " " * 500, "".join(map(chr, range(0x800)))]
    assert PrefixCoder(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    coder = PrefixCoder({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
    assert coder.encode(pa.array(["abc", "abcd"])).to_pylist() == [[256], list(b"abcd")]
    assert coder.table("abcd", "abc", coder.table("abc")) == list(b"abcd")


def test_prefix_table_encodes_every_prefix_of_piece():
    ranks, reference_encode = vocabulary()
    coder = PrefixCoder(ranks)
    word = " antidisestablishmentarianism"
    table, ends = coder.table(word), range(len(word))
    prefixes = coder.walk_back(pa.array([table[:end] for end in ends]))
    assert prefixes.to_pylist() == [reference_encode(word[:end]) for end in ends]


def test_incremental_edits_match_full_encoding_and_recompute_only_nearby_text(
    monkeypatch,
):
    (ranks, reference_encode), rng = vocabulary(), random.Random(1)
    coder, text, table = PrefixCoder(ranks), "", []
    for _ in range(400):
        start = rng.randint(0, len(text))
        edited_text = (
            text[:start] + random_text(rng, 4) + text[start + rng.randint(0, 3) :]
        )
        text, table = edited_text, coder.table(edited_text, text, table)
        ids, tables = coder.encode_with_tables(pa.array([text]))
        assert (ids.to_pylist(), tables.to_pylist()) == (
            [reference_encode(text)],
            [table],
        )

    text = "many words stay as they are " * 500
    table = coder.table(text)
    original_last_tokens = coder.last_tokens
    recomputed_lengths = []

    def spy_last_tokens(pieces, known):
        recomputed_lengths.append(sum(map(len, pieces.to_pylist())) - len(known))
        return original_last_tokens(pieces, known)

    monkeypatch.setattr(coder, "last_tokens", spy_last_tokens)
    coder.table(f"{text[:7002]}x{text[7002:]}", text, table)
    assert sum(recomputed_lengths) < 10


def test_tokenizer_encodes_decodes_appends_and_edits_columns(spark):
    ranks, reference_encode = vocabulary()
    tokenizer = Tokenizer(ranks)
    docs = documents(spark, make_edge_case_corpus())
    actual_rows = tokenizer.round_trip(docs).collect()
    assert len(actual_rows) == len(make_edge_case_corpus())
    for row in actual_rows:
        assert (row.token_ids, row.decoded) == (
            reference_encode(row.text or ""),
            (row.text or "").encode(),
        )

    appended_df = tokenizer.append(tokenizer.encode_for_edits(docs), F.lit("ing  "))
    edited_df = tokenizer.edit(appended_df, F.overlay("text", F.lit("é's"), 3, 2))
    for row in (
        tokenizer.decode(edited_df).select("text", "token_ids", "decoded").collect()
    ):
        assert (row.token_ids, row.decoded) == (
            reference_encode(row.text),
            row.text.encode(),
        )


def test_handles_invalid_and_empty_input(spark):
    ranks, reference_encode = vocabulary()
    tokenizer = Tokenizer(ranks)
    rows = [(0, []), (1, None), (2, [64, 10**6]), (3, [-1]), (4, [None]), (5, [64])]
    decoded_df = tokenizer.decode(make_df(spark, rows, "k int, token_ids array<int>"))
    assert [row[1] for row in collect_tuples(decoded_df, "k", "decoded")] == [
        b"",
        *[None] * 4,
        b"a",
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert tokenizer.encode(invalid_utf8_df).first().token_ids == reference_encode(
        "a\ufffd"
    )
    assert tokenizer.encode(make_df(spark, [], DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer({b"a": 0})

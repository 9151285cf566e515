"""Test that token files round-trip exactly. Edge-case texts and corrupt blocks are synthetic."""

import cProfile
import os
import pstats
import random
import shutil
import string
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from registerkit.llm import encoders, token_files
from registerkit.llm.encoders import WordEncoder, read_encoder
from registerkit.llm.queries import EOS_TOKEN_ID, WORD_VOCABULARY
from registerkit.llm.rans import CorruptBlockError, FrequencyTable
from registerkit.llm.token_files import (
    check_token_files,
    read_token_files,
    write_token_files,
)
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import documents, make_edge_case_corpus

TEXT_FRAGMENTS = [
    *(
        "a",
        "Z",
        "word",
        "É",
        "İ",
        "ΟΔΟΣ",
        "J\u030c",
        "\u0301",
        "한",
        "가",
        "😀",
        "42",
        "²",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\0",
        ".",
        ",",
        "...",
        "'s",
        "'",
        "</w>",
        "<|endoftext|>",
    ),
]


def vocabulary_path(name=WORD_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name=WORD_VOCABULARY, specials_as_text=False):
    """Return a reference function that encodes a full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def skewed_ids(size):
    return np.minimum(np.random.default_rng(size).zipf(1.3, size), 50_000)


@pytest.mark.parametrize("size", [1, 2, 127, 128, 5000, 131_072, 131_073, 700_001])
def test_block_decodes_in_full_and_from_any_checkpoint(size):
    ids = skewed_ids(size)
    table = FrequencyTable.from_counts(np.bincount(ids))
    block = table.encode(ids)
    assert table.decode(block).tolist() == ids.tolist()
    for start, stop in [
        (0, 0),
        (size, size),
        (size // 3, size // 2),
        (size - 1, size + 9),
    ]:
        assert table.decode(block, start, stop).tolist() == ids[start:stop].tolist()


def test_encoded_size_is_close_to_entropy_bound():
    ids = skewed_ids(1_000_000)
    counts = np.bincount(ids)
    entropy = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        entropy < len(FrequencyTable.from_counts(counts).encode(ids)) < 1.05 * entropy
    )


@pytest.mark.parametrize("counts", [[5], [0, 10**15, 1], [0, 0]])
def test_extreme_frequencies_round_trip(counts):
    table = FrequencyTable.from_counts(np.array(counts))
    ids = np.flatnonzero(table.frequencies).repeat(1000)
    assert table.decode(table.encode(ids)).tolist() == ids.tolist()


def test_rejects_corrupt_block_mismatched_table_and_unknown_id():
    ids = skewed_ids(300)
    table = FrequencyTable.from_counts(np.bincount(ids))
    block = table.encode(ids)
    bit_flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (b"", block[:-4], *bit_flipped):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        FrequencyTable.from_counts(np.bincount(ids) + 1).decode(block)
    with pytest.raises(ValueError, match="no frequency"):
        table.encode(np.array([0]))


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, specials_as_text):
    rng = random.Random(0)
    encoder = read_encoder(vocabulary_path(name), specials_as_text)
    assert isinstance(encoder, WordEncoder) == (name == WORD_VOCABULARY)
    for count in (0, 1, 3000, 3000):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(count)
        ]
        ids, lengths = encoder.encode(pa.array(["", *texts]))
        actual = [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == list(map(library(name, specials_as_text), ["", *texts]))


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])]


def test_encoding_avoids_per_word_python_calls():
    rng = random.Random(1)
    encoder = read_encoder(vocabulary_path())
    text = " ".join("".join(rng.choices("abcdéfgh", k=7)) for _ in range(20_000))
    with cProfile.Profile() as profile:
        actual = [encode_texts(encoder, [text]) for _ in range(2)]
    assert (
        actual == [[library()(text)]] * 2 and pstats.Stats(profile).total_calls < 10_000
    )


def test_known_word_followed_by_known_punctuation_hits_cache(monkeypatch):
    encoder = read_encoder(vocabulary_path())
    cache_misses = []
    encode_texts(encoder, ["word café слово . ! ? ; 's"])
    tokenize = encoder._ids
    text = "word! café. café's слово? word;"
    monkeypatch.setattr(
        encoder, "_ids", lambda texts: cache_misses.extend(texts) or tokenize(texts)
    )
    assert encode_texts(encoder, [text]) == [library()(text)] and cache_misses == []


def test_punctuation_after_any_character_matches_reference_tokenizer():
    texts = [
        f"{chr(code)}{mark}s" for code in range(0x500) for mark in string.punctuation
    ]
    assert encode_texts(read_encoder(vocabulary_path()), texts) == list(
        map(library(), texts)
    )


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("size", [1, 50, 5000])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(
    monkeypatch, size, colliding
):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", size)
    if colliding:
        monkeypatch.setattr(encoders.arrays, "mix", np.zeros_like)
    rng = random.Random(2)
    encoder = read_encoder(vocabulary_path())
    similar_words = [
        char * n + suffix for char in "a\0İ" for n in range(35) for suffix in ("", "b")
    ]
    for _ in range(4):
        texts = [
            "".join(rng.choices([*TEXT_FRAGMENTS, *string.punctuation], k=6))
            for _ in range(500)
        ]
        texts = rng.sample(texts + similar_words, len(texts + similar_words))
        assert encode_texts(encoder, texts) == list(map(library(), texts))


@pytest.fixture
def written(spark, tmp_path, monkeypatch, scattered):
    """Write the edge-case corpus in many small blocks and return its rows and output directory."""
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 5000)
    rows = make_edge_case_corpus()
    token_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, rows),
        str(token_dir),
        read_encoder(vocabulary_path()),
        EOS_TOKEN_ID,
    )
    return rows, token_dir


def test_files_contain_all_documents_sorted_by_doc_id(spark, written):
    rows, token_dir = written
    actual = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    expected = [(doc_id, [*library()(text), EOS_TOKEN_ID]) for doc_id, text in rows]
    assert sorted(((row.doc_id, row.token_ids) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    starts = list(accumulate((len(row.token_ids) for row in actual), initial=0))
    assert [(row.start, row.start + row.n_tokens) for row in actual] == list(
        zip(starts, starts[1:])
    )

    files = sorted((token_dir / "blocks").glob("*.parquet"))
    block_starts = [
        start for file in files for start in pq.read_table(file)["start"].to_pylist()
    ]
    assert len(block_starts) > len(files) > 1 and block_starts == sorted(block_starts)

    subset_df = read_token_files(
        spark, str(token_dir), between=(100, 200), packed=True
    ).orderBy("start")
    assert [(row.start, row.token_ids) for row in subset_df.collect()] == [
        (row.start, np.array(row.token_ids, "<u4").tobytes())
        for row in actual
        if row.doc_id in range(100, 201)
    ]


def test_offset_ranges_return_each_document_once(spark, written):
    _, token_dir = written
    read = partial(read_token_files, spark, str(token_dir), packed=True)
    all_rows = collect_tuples(read(), "start", "doc_id", "token_ids")
    boundaries = [0, all_rows[9][0], all_rows[60][0] + 1, all_rows[60][0] + 2, 2**62]
    for offset_range in pairwise(boundaries):
        expected = [row for row in all_rows if row[0] in range(*offset_range)]
        assert (
            collect_tuples(read(places=offset_range), "start", "doc_id", "token_ids")
            == expected
        )
    filtered_df = read(
        places=(boundaries[1], boundaries[2]), between=(all_rows[30][1], 2**62)
    )
    assert (
        collect_tuples(filtered_df, "start", "doc_id", "token_ids") == all_rows[30:61]
    )


def test_rejects_missing_or_duplicate_file_before_decoding(spark, written, tmp_path):
    _, token_dir = written
    files = [
        f
        for f in sorted(token_dir.glob("blocks/*.parquet"))
        if pq.read_metadata(f).num_rows
    ]
    invalid_dirs = [
        shutil.copytree(
            token_dir,
            tmp_path / missing.stem,
            ignore=shutil.ignore_patterns(missing.name),
        )
        for missing in (files[0], files[1], files[-1])
    ]
    invalid_dirs.append(shutil.copytree(token_dir, tmp_path / "repeated"))
    shutil.copy(files[1], invalid_dirs[-1] / "blocks" / "again.parquet")
    for invalid_dir in invalid_dirs:
        with pytest.raises(token_files.BrokenSequenceError):
            read_token_files(spark, str(invalid_dir), between=(0, 0))
    duplicate_and_gap_df = make_df(
        spark, [(0, 5), (0, 5), (10, 15)], "start long, stop long"
    )
    assert not token_files._is_contiguous(duplicate_and_gap_df, 15)


def test_read_fails_on_corrupt_file(spark, written, tmp_path):
    _, token_dir = written
    blocks_df = spark.read.parquet(str(token_dir / "blocks"))
    corrupt_df = blocks_df.withColumn("data", blocks_df.data.substr(2, 10**6))
    corrupt_df.write.parquet(str(tmp_path / "blocks"))
    spark.read.parquet(str(token_dir / "frequencies")).write.parquet(
        str(tmp_path / "frequencies")
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_check_reports_corrupt_missing_and_duplicate_blocks(spark, written, tmp_path):
    _, token_dir = written
    assert check_token_files(spark, str(token_dir)).isEmpty()
    original = pq.read_table(token_dir / "blocks").sort_by("start")
    blocks = original.to_pylist()
    blocks[2]["data"] = blocks[2]["data"][::-1]
    spark.read.parquet(str(token_dir / "frequencies")).write.parquet(
        str(tmp_path / "frequencies")
    )
    (tmp_path / "blocks").mkdir()
    (tmp_path / "blocks" / "cut.parquet").write_bytes(b"PAR1 and no more")
    modified = pa.Table.from_pylist(
        [*blocks[1:4], *blocks[3:5], *blocks[6:-1]], original.schema
    )
    pq.write_table(modified, tmp_path / "blocks" / "left.parquet")

    expected_problems = {
        0: "missing",
        2: "damaged",
        3: "repeated",
        5: "missing",
        -1: "missing",
    }
    assert collect_tuples(check_token_files(spark, str(tmp_path))) == [
        (blocks[index]["start"], problem)
        for index, problem in expected_problems.items()
    ]


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        read_encoder(vocabulary_path()),
        EOS_TOKEN_ID,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert check_token_files(spark, str(tmp_path)).isEmpty()

"""Validate each pipeline stage's output against the input it received."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from registerkit.llm.queries import read_table
from registerkit.llm.tasks import settle
from registerkit.session import get_checkpoint_dir
from tests.builders import make_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    documents,
    find_connected_components,
    prose,
    expected_removed_positions,
    find_similar_pairs,
)
from tests.llm.test_bpe import vocabulary

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (None, "a row without an id"),
    *[(-3, "a repeated row")] * 2,
]
LONG_TEXT = prose(random.Random(0), 60_000)
EDGE_CASE_ROWS += [
    (-6, LONG_TEXT),
    (-5, LONG_TEXT),
    (-4, f"{LONG_TEXT[-2000:]} and an ending of its own"),
]


@pytest.fixture(scope="module")
def steps(spark, data_dir):
    """Run the pipeline and map each stage name to its input and output rows."""
    extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS]
    docs_df = read_table(spark, data_dir, "documents").selectExpr("*", *extra_columns)
    docs_df = docs_df.unionByName(
        documents(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = settle(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes or stage is corpus_pipeline.encode
        rows_by_stage[name] = input_df.collect(), docs_df.collect()
    return rows_by_stage


def texts(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_drops_toxic_documents_and_leaves_others_unchanged(steps, spark, data_dir):
    input_rows, output_rows = steps["toxicity"]
    assert Counter(output_rows) <= Counter(input_rows) and Counter(
        EDGE_CASE_ROWS
    ) <= Counter(texts(output_rows))
    output_ids = {row.doc_id for row in output_rows}
    labels = read_table(spark, data_dir, "labels").collect()
    assert sum(
        (row.doc_id not in output_ids) == row.toxic for row in labels
    ) >= 0.97 * len(labels)


def test_keeps_lowest_id_in_each_near_duplicate_cluster(steps):
    input_rows, output_rows = steps["near_duplicates"]
    component_ids = find_connected_components(find_similar_pairs(texts(input_rows)))
    expected = {
        row
        for row in input_rows
        if component_ids.get(row.doc_id, row.doc_id) == row.doc_id
    }
    assert (
        Counter(output_rows) == Counter(expected)
        and len(output_rows) < len(input_rows) - 1
    )


def test_deduplication_tie_break_is_independent_of_row_order(spark, data_dir):
    rows = [(1, "a repeated row", source) for source in "abcd"]
    input_dfs = (
        make_df(spark, ordered_rows, f"{DOCS_SCHEMA}, source string")
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        corpus_pipeline.drop_near_duplicates(spark, df, data_dir) for df in input_dfs
    )
    assert forward_df.collect() == reversed_df.collect() and forward_df.count() == 1


def test_deduplicates_long_text_without_truncation(steps):
    text_by_id = dict(texts(steps["decontamination"][1]))
    assert (
        text_by_id[-6] == LONG_TEXT
        and -5 not in text_by_id
        and len(text_by_id[-4]) < 50
    )


def test_removes_duplicate_passages(steps):
    input_rows, output = steps["substring_dedup"]
    output = {row.doc_id: row for row in output}
    removed_positions = expected_removed_positions(
        texts(input_rows), lambda text: tuple(text.split()), 50
    )
    assert any(removed_positions)
    for row, positions in zip(input_rows, removed_positions):
        words = (row.text or "").encode().split()
        remaining_words = [word for i, word in enumerate(words) if i not in positions]
        if not positions:
            assert output[row.doc_id] == row
        elif remaining_words:
            assert output[row.doc_id].text.encode().split() == remaining_words
            assert output[row.doc_id].n_chars == len(output[row.doc_id].text)
        else:
            assert row.doc_id not in output


def test_drops_documents_containing_benchmark_items(steps, spark, data_dir):
    input_rows, output_rows = steps["decontamination"]
    items = [
        row.text.casefold()
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    clean_rows = [
        row
        for row in input_rows
        if not any(item in (row.text or "").casefold() for item in items)
    ]
    assert Counter(output_rows) == Counter(clean_rows) and len(clean_rows) < len(
        input_rows
    )


def test_encodes_remaining_documents(steps):
    (input_rows, encoded_rows), (_, reference_encode) = (
        steps["byte_level_bpe"],
        vocabulary(),
    )
    token_ids_by_doc = {row.doc_id: row.token_ids for row in encoded_rows}
    assert token_ids_by_doc == {
        row.doc_id: reference_encode(row.text or "") for row in input_rows
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_files(
    spark, data_dir, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    scratch_dirs_before = set(Path(get_checkpoint_dir(spark)).glob("scratch-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert (
        len(
            set(Path(get_checkpoint_dir(spark)).glob("scratch-*")) - scratch_dirs_before
        )
        == 1
    )

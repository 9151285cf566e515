"""Test the reports against results computed directly from the smallest sample tables."""

import pyarrow.parquet as pq
import pytest

from registerkit.llm import queries
from tests.builders import collect_tuples
from tests.conftest import sample_folder
from tests.llm.corpus import find_connected_components, shingles, find_similar_pairs

LICENSE_NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License": "Apache",
    "under the GNU General Public License": "GPL",
    "Licensed under CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.001")


def read(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def rows(folder):
    return read(folder, "documents", "doc_id", "text")


def test_near_duplicates(spark, folder, rows):
    component_ids = find_connected_components(find_similar_pairs(rows))
    assert collect_tuples(queries.near_duplicates(spark, folder)) == [
        (doc_id, len(shingles(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]


def test_benchmark_leaks(spark, folder, rows):
    items = [text.casefold() for (text,) in read(folder, "benchmark", "text")]
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in rows
    ]
    assert (
        collect_tuples(queries.benchmark_leaks(spark, folder), "doc_id", "contaminated")
        == expected
    )


def test_licence_notices(spark, folder, rows):
    actual = queries.licence_notices(spark, folder).collect()
    assert {row.doc_id for row in actual} == dict(rows).keys()
    assert {(row.doc_id, row.family) for row in actual if row.confirmed} == {
        (doc_id, family)
        for doc_id, text in rows
        for notice, family in LICENSE_NOTICES.items()
        if notice.lower() in text.lower()
    }


def test_toxicity(spark, data_dir):
    predictions = dict(
        collect_tuples(queries.toxicity(spark, data_dir), "doc_id", "toxic")
    )
    labels = read(data_dir, "labels", "doc_id", "toxic")
    assert [(doc_id,) for doc_id in predictions] == read(
        data_dir, "documents", "doc_id"
    )
    assert sum(predictions[doc_id] == toxic for doc_id, toxic in labels) >= 0.97 * len(
        labels
    )

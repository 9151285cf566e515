"""Test how Spark executes an operator's Python code."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registerkit.llm import tasks


def test_output_filter_avoids_recomputation_and_input_filter_is_pushed_down(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def compute_columns(texts):
        rows_processed.add(len(texts))
        return [pc.binary_length(texts), pc.utf8_reverse(texts)]

    docs_df = spark.range(200).selectExpr("id", "string(id) AS text")
    schema = pa.schema({"size": pa.int32(), "backwards": pa.string()})
    result_df = tasks.with_batch_columns(
        docs_df, compute_columns, schema, tasks.raw_text()
    )
    rows = result_df.filter("size = 2 AND id < 13").collect()
    assert [row.backwards for row in rows] == [
        "01",
        "11",
        "21",
    ] and rows_processed.value == 13


def test_tree_sum_merges_partial_sums(spark, monkeypatch):
    def add_batch(total, batch):
        np.add.at(total, batch["id"].to_numpy() % 2 * 70_000, 1)

    monkeypatch.setattr(tasks, "SUMS_PER_TASK", 3)
    total = tasks.tree_sum(spark.range(1001, numPartitions=11), add_batch, (70_001,))
    assert (total[0], total[-1], total.sum()) == (501, 500, 1001)


def test_tree_sum_cleans_up_shuffle_files(spark):
    def add_batch(total, batch):
        total += len(batch)

    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    assert tasks.tree_sum(
        spark.range(9, numPartitions=3), add_batch, (2,)
    ).tolist() == [9, 9]
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before

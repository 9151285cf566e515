"""Helpers for running NumPy code in Spark tasks on slices of bounded size."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registerkit.llm.batches import SLICE_BYTES, Batches, split_batches, slices_by_size
from registerkit.operators.relational import with_column_evaluated_once
from registerkit.session import scratch_table

_SUMMED_AT_ONCE = 1 << 15
# Tree aggregation fan-in: the maximum number of tasks whose partial sums one task merges.
SUMS_PER_TASK = 256
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def raw_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Return :func:`raw_text` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(raw_text(column))


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory and clean up its shuffle files."""
    with _shuffle_cleanup(df):
        return scratch_table(df)


def share(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a size-bounded object. Each worker unpickles it once and caches it across tasks."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Run ``mapInArrow`` with an Arrow schema and batches of a few megabytes."""
    _limit_batch_size(df)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: pa.Schema,
    by="text",
) -> DataFrame:
    """Apply ``func``, which returns the output columns, to each slice of ``df``."""

    def apply(batches: Batches) -> Batches:
        for batch in split_batches(batches, by):
            yield pa.record_batch(list(func(batch)), schema=schema)

    return map_batches(df, apply, schema)


def with_batch_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: pa.Schema,
    *inputs: Column,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``inputs``, one value per input row.

    ``func`` processes each row once, even if the caller both filters on and selects its results.
    """

    def apply(*columns):
        slices = slices_by_size(columns[0], size)
        results = (
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        )
        batches = [pa.record_batch(list(result), schema=schema) for result in results]
        return pa.concat_batches(batches).to_struct_array()

    _limit_batch_size(df)
    temp_col = f"_{uuid.uuid4().hex}"
    result_df = with_column_evaluated_once(
        df, temp_col, F.arrow_udf(apply, from_arrow_schema(schema))(*inputs)
    )
    return result_df.drop(*schema.names).select("*", f"{temp_col}.*").drop(temp_col)


def tree_sum(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the batches of ``df`` into a fixed-shape array that ``accumulate`` updates in place.

    Partial sums are merged chunk by chunk in a tree aggregation, so the driver collects only one
    array. Each partition of ``df`` shuffles its own partial sum; the shuffle files are cleaned up
    before this returns.
    """
    schema = pa.schema(
        {"start": pa.int64(), "group": pa.int64(), "values": pa.binary()}
    )
    fan_in = SUMS_PER_TASK

    def build_chunk(start: int, source_id: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [[start], [source_id // fan_in], [values.tobytes()]], schema=schema
        )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _SUMMED_AT_ONCE):
            if (values := total.ravel()[start : start + _SUMMED_AT_ONCE]).any():
                yield build_chunk(start, TaskContext.get().partitionId(), values)

    def merge_chunks(batches: Batches) -> Batches:
        total = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            total = total + np.frombuffer(row["values"])
        yield build_chunk(row["start"], row["group"], total)

    chunks = map_batches(df, sum_partition, schema)
    num_partials = df.rdd.getNumPartitions()
    result = np.zeros(shape)
    with _shuffle_cleanup(df):
        while num_partials > 1:
            chunks = chunks.groupBy("start", "group").applyInArrow(
                merge_chunks, chunks.schema
            )
            num_partials = -(-num_partials // fan_in)
        for start, _, values in chunks.collect():
            result.ravel()[start : start + _SUMMED_AT_ONCE] += np.frombuffer(values)
    return result


class _PickleByValue:
    """Wrapper that pickles as the wrapped value, including the code of that value's classes."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


@contextmanager
def _shuffle_cleanup(df: DataFrame) -> Iterator[None]:
    """Delete the shuffle files of queries built and run in this context as soon as they finish."""
    conf = df.sparkSession.conf
    previous = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        conf.set(_RELEASE_SHUFFLES, previous)


def _limit_batch_size(df: DataFrame) -> None:
    """Cap Arrow batches at 4 MB unless a limit is already configured.

    Spark defaults to 64 MB, and several copies of each batch are held outside the executor heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, "4m")

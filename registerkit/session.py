"""Helpers for Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registerkit.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance on large or skewed input, but not the results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_folder_lock = threading.Lock()
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("registerkit")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = _create_temp_dir()
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="registerkit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(
    df: DataFrame, partition_by: Sequence[str] = (), reader: SparkSession | None = None
) -> DataFrame:
    """Materialize ``df`` like :func:`checkpoint`, but as Parquet.

    This allows column pruning and filter pushdown. It also gives the join planner the table's
    size, so Spark can broadcast a small table instead of shuffling the other side.
    """
    folder = new_folder(df.sparkSession, "scratch")
    _scratch_folders.get([]).append(folder)
    df.write.partitionBy(*partition_by).parquet(folder)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the scratch tables written inside the block when it exits.

    This covers tables written by its :func:`map_concurrently` steps, but not by other threads.
    Yields the list of tracked folders; remove a folder from the list to exclude it from cleanup.
    """
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield folders
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            HadoopFileSystem(spark, folder).delete()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive work if it has too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def get_broadcast_threshold(spark: SparkSession) -> int | None:
    """Return the auto-broadcast join threshold in bytes, or None if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) << 10 * "bkmgtp".index(unit) if int(number) > 0 else None


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame that Spark can read without a Python worker."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently so small tables do not queue behind large ones."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent callables via :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

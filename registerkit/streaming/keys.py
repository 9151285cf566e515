"""Streaming state indexed by business key, so that a micro-batch need not scan the register.

The key state has an entry for each live or archived row with a fully non-null key. It is bucketed
by key hash, and a batch reads only the buckets of its own keys plus the latest appends. When a
row's successor changes, a new entry is appended and the latest revision wins. If another job has
changed the register's rows, the next batch rebuilds the state; compaction only moves rows, so it
does not trigger a rebuild.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

from pyspark.sql import DataFrame

from registerkit.functions.sql import all_not_null, string_literals
from registerkit.jobs.compact import (
    keys_are_current,
    mark_keys_current,
    merge_appended_folders,
    merge_small_folders,
)
from registerkit.jobs.declare import get_register_specs
from registerkit.jobs.reclaim import reclaim_if_needed
from registerkit.jobs.rollback import unarchive
from registerkit.model import ARCHIVE, KEY_STATE, LOAD_LOG, TABLE_SIZES, TableSpec
from registerkit.operators.bloom import bloom_semi_join, bloom_anti_join
from registerkit.operators.relational import distinct_on, union_all
from registerkit.sources.files import HadoopFileSystem
from registerkit.sources.partitions import Partitioning, key_buckets
from registerkit.sources.store import Transaction, Version, removed_table

BUCKET_BYTES = 1 << 25
MOST_BUCKETS = 1 << 14
# Rebucket once unbucketed appends exceed this fraction of the state's size.
_LOOSE_PART = 1 / 8
_BUCKETS = "key_buckets"

ROW = ["table_name", "gid"]


@contextmanager
def keeping_keys(pending: Transaction) -> Iterator[None]:
    """Rebuild the key state on entry if it is stale; compact it and mark it current on exit.

    The enclosed block must record its changes to the register in the key state.
    """
    if not keys_are_current(pending):
        _rebuild_key_state(pending)
    yield
    changed_tables = pending.changed_tables()
    reclaim_if_needed(
        pending,
        [n for n in get_register_specs(pending) if removed_table(n) in changed_tables],
    )
    merge_appended_folders(pending)
    _compact_key_state(pending)
    mark_keys_current(pending)


def build_key_entries(
    df: DataFrame, spec: TableSpec, archived: bool = False
) -> DataFrame:
    """Build key state entries for the rows whose key columns are all non-null.

    Returns ``(key, table_name, gid, file_id, was_by, was_in, revision)``. If ``archived`` is set,
    ``df`` must provide each row's successor gid (``was_by``) and its delivery (``was_in``).
    """
    key_parts = ", ".join(
        [string_literals(spec.name), *(f"string({column})" for column in spec.key)]
    )
    return df.filter(all_not_null(spec.key)).selectExpr(
        f"unhex(left(sha2(to_json(array({key_parts})), 256), 32)) AS key",
        f"{string_literals(spec.name)} AS table_name",
        "gid",
        "file_id",
        *(
            name if archived else f"bigint(NULL) AS {name}"
            for name in ("was_by", "was_in")
        ),
        "0 AS revision",
    )


def with_origins(entries: DataFrame, load_log: DataFrame) -> DataFrame:
    """Add ``delivery``, ``source_part`` and ``record_id`` lineage to rows loaded from records."""
    return entries.join(load_log.withColumnRenamed("file_id", "delivery"), ROW, "left")


def lookup_key_entries(version: Version, keys: DataFrame) -> DataFrame:
    """Return the latest entry for each row matching ``keys``, which should be cheap to reread."""
    buckets = _buckets(version)
    folders = version.folders(KEY_STATE)
    if len(buckets.loose(folders)) < len(folders):
        folders = buckets.holding(folders, buckets.touched_by(keys))
    return _get_latest_entries(
        bloom_semi_join(version.written(KEY_STATE, folders), keys, ["key"])
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return distinct_on(entries, ROW, ["revision DESC"])


def _drop_outdated_entries(entries: DataFrame) -> DataFrame:
    """Like :func:`_get_latest_entries` for the full state, but avoids shuffling unrevised rows."""
    initial = entries.filter("revision = 0")
    revised = entries.filter("revision > 0")
    return bloom_anti_join(initial, revised.select(*ROW), revised.count()).union(
        _get_latest_entries(revised)
    )


def _buckets(version: Version) -> Partitioning:
    return key_buckets(version.state.get(_BUCKETS, 1))


def _rebuild_key_state(pending: Transaction) -> None:
    keyed_specs = [
        spec
        for spec in get_register_specs(pending).values()
        if spec.key and spec.name in pending
    ]
    entry_dfs = [build_key_entries(pending[spec.name], spec) for spec in keyed_specs]
    if ARCHIVE in pending:
        entry_dfs += [
            build_key_entries(_read_archived_rows(pending, spec), spec, archived=True)
            for spec in keyed_specs
        ]
    for name in (KEY_STATE, TABLE_SIZES):
        pending.tables.pop(name, None)
    if entry_dfs:
        pending.write(
            replace={KEY_STATE: with_origins(union_all(entry_dfs), pending[LOAD_LOG])}
        )


def _read_archived_rows(version: Version, spec: TableSpec) -> DataFrame:
    """Read a table's archived rows, fully parsing their JSON only if it contains a key column."""
    if len(spec.archived_key) < len(spec.key):
        return unarchive(version[ARCHIVE], spec, was_by="replaced_by", was_in="file_id")
    entries = version[ARCHIVE].filter(f"table_name = {string_literals(spec.name)}")
    return entries.selectExpr(
        "gid",
        *spec.key,
        "bigint(get_json_object(rest, '$.file_id')) AS file_id",
        "replaced_by AS was_by",
        "file_id AS was_in",
    )


def _compact_key_state(pending: Transaction) -> None:
    """Merge small appends, or rebucket the full state once they exceed the size threshold."""
    folders = pending.folders(KEY_STATE)
    unbucketed = _buckets(pending).loose(folders)
    appended_bytes = sum(
        HadoopFileSystem(pending.spark, folder).size() for folder in unbucketed
    )
    bucketed = {dirname(folder) for folder in folders if folder not in unbucketed}
    total_bytes = appended_bytes + sum(
        HadoopFileSystem(pending.spark, folder).size() for folder in bucketed
    )
    if appended_bytes <= max(BUCKET_BYTES, _LOOSE_PART * total_bytes):
        merge_small_folders(pending, KEY_STATE, unbucketed)
        return
    pending.state[_BUCKETS] = min(total_bytes // BUCKET_BYTES + 1, MOST_BUCKETS)
    buckets = _buckets(pending)
    entries = buckets.label(_drop_outdated_entries(pending[KEY_STATE])).hint(
        "rebalance", buckets.column
    )
    pending.swap(
        KEY_STATE, folders, buckets.write(entries, pending.new_folder(KEY_STATE))
    )

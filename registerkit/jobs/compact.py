"""Store maintenance: purge deleted rows, merge appended folders, and compute column statistics."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256
from posixpath import dirname

from pyspark.sql import DataFrame

from registerkit.jobs.declare import get_register_specs
from registerkit.jobs.deduplicate import keeping_clean
from registerkit.model import ARCHIVE, COLUMN_STATISTICS, KEY_STATE
from registerkit.operators.profile import profile_columns
from registerkit.operators.relational import union_all, union_tagged
from registerkit.session import map_concurrently
from registerkit.sources.files import HadoopFileSystem
from registerkit.sources.partitions import gid_range_partitioning
from registerkit.sources.store import (
    Store,
    Transaction,
    Version,
    removed_table,
    write_folder,
)

MAX_FOLDERS = 32
# Maximum number of unpartitioned folders that a streaming job leaves per table.
MAX_UNPARTITIONED_FOLDERS = 8
# State entry holding the fingerprint of the register that the streaming key state reflects.
_KEY_STATE_FINGERPRINT = "key_state_of"


def compact_and_analyze(store: Store, max_folders: int = MAX_FOLDERS) -> list[str]:
    """Run post-delivery maintenance and return the names of the compacted tables.

    Every register table, including declared ones, is compacted into evenly sized files containing
    only live rows. Other tables are handled as in :func:`compact_tables`. The register's column
    statistics are overwritten and committed in the same transaction.
    """
    specs = get_register_specs(store)
    names = [
        n
        for n in store.tables
        if _needs_compaction(store, n, 0 if n in specs else max_folders)
    ]
    with store.transaction() as pending:
        compact(pending, names)
        profiles = union_tagged(
            {name: profile_columns(pending[name]) for name in specs}
        )
        pending.write(replace={COLUMN_STATISTICS: profiles})
    return names


def compact_tables(store: Store, max_folders: int = MAX_FOLDERS) -> list[str]:
    """Compact tables with deleted rows or too many unpartitioned folders; return their names."""
    names = [
        name for name in store.tables if _needs_compaction(store, name, max_folders)
    ]
    with store.transaction() as pending:
        compact(pending, names)
    return names


def compact(pending: Transaction, names: Sequence[str]) -> None:
    """Rewrite tables into evenly sized files, purging deleted rows.

    Tables with a gid column are sorted by gid and written to one folder per range partition.
    Partitions with no inserts or deletes are not rewritten.
    """

    def compact_table(name: str) -> None:
        if "gid" in pending.tables[name].schema.names:
            _compact_ranges(pending, name)
        else:
            pending.write(replace={name: _rebalance(pending[name])})

    with moving_rows(pending):
        map_concurrently(pending.spark, compact_table, names)


@contextmanager
def moving_rows(pending: Transaction) -> Iterator[None]:
    """Preserve deduplication and key state validity across a block that only moves live rows."""
    keys_were_current = keys_are_current(pending)
    with keeping_clean(pending):
        yield
    if keys_were_current:
        mark_keys_current(pending)


def keys_are_current(version: Version) -> bool:
    """Return whether the streaming key state is up to date with the register and its archive."""
    return version.state.get(_KEY_STATE_FINGERPRINT) == _fingerprint(version)


def mark_keys_current(pending: Transaction) -> None:
    """Mark the key state as up to date with all changes so far."""
    pending.state[_KEY_STATE_FINGERPRINT] = _fingerprint(pending)


def rewrite_as_ranges(pending: Transaction, name: str, folders: Sequence[str]) -> None:
    """Replace the given folders with their live rows, sorted and range-partitioned by gid."""
    partitioning = gid_range_partitioning()
    df = partitioning.label(pending.kept(name, pending.written(name, folders)))
    new_folders = partitioning.write(
        df.orderBy(partitioning.column, "gid"), pending.new_folder(name)
    )
    pending.swap(name, folders, new_folders)


def merge_small_folders(
    pending: Transaction, name: str, folders: Iterable[str]
) -> None:
    """Merge a table's smallest unpartitioned folders if there are too many.

    Folders are selected smallest first until half the limit remains, and then for as long as the
    next is no larger than the selected total. This limits write amplification: a large folder is
    rewritten only after a similar amount of data has been appended.
    """
    folders = list(folders)
    if len(folders) <= MAX_UNPARTITIONED_FOLDERS:
        return
    to_merge, total_size = [], 0
    for size, folder in sorted(
        (HadoopFileSystem(pending.spark, folder).size(), folder) for folder in folders
    ):
        if (
            len(folders) - len(to_merge) <= MAX_UNPARTITIONED_FOLDERS // 2
            and size > total_size
        ):
            break
        to_merge.append(folder)
        total_size += size
    df = _rebalance(pending.written(name, to_merge))
    pending.swap(name, to_merge, [write_folder(name, df, pending.new_folder(name))])


def merge_appended_folders(pending: Transaction) -> None:
    """Apply :func:`merge_small_folders` to the tables modified by a transaction."""

    def merge_folders(name: str) -> None:
        merge_small_folders(
            pending, name, gid_range_partitioning().loose(pending.folders(name))
        )

    changed = (name for name in pending.changed_tables() if name != KEY_STATE)
    fragmented = [
        name
        for name in changed
        if len(pending.folders(name)) > MAX_UNPARTITIONED_FOLDERS
    ]
    map_concurrently(pending.spark, merge_folders, fragmented)


def find_unused_folders(store: Store, keep_versions: int = 1) -> list[str]:
    """Return folders unreferenced by the last ``keep_versions`` versions, which may be deleted."""
    if keep_versions < 1:
        raise ValueError("the latest version has to be kept")
    version_numbers = range(
        max(store.version - keep_versions, 0) + 1, store.version + 1
    )
    versions = (Store(store.spark, store.root, number) for number in version_numbers)
    in_use = {
        f
        for version in versions
        for table in version.tables.values()
        for f in table.folders
    }
    parent_folders = set(map(dirname, in_use))

    def list_children(folder: str) -> list[str]:
        names = HadoopFileSystem(store.spark, folder).names("")
        return [f"{folder}/{name}" for name in names if name[0] not in "._"]

    data_folders = (
        folder
        for table in list_children(f"{store.root}/tables")
        for folder in list_children(table)
    )
    folder_groups = (
        list_children(folder) if folder in parent_folders else [folder]
        for folder in data_folders
    )
    return [
        folder
        for folders in folder_groups
        for folder in folders
        if folder not in in_use
    ]


def _needs_compaction(version: Version, name: str, max_folders: int) -> bool:
    # Streaming jobs maintain their own key state, and tombstones are handled with their base table.
    if name in (KEY_STATE, *map(removed_table, version.tables)):
        return False
    is_fragmented = (
        len(gid_range_partitioning().loose(version.folders(name))) > max_folders
    )
    return is_fragmented or removed_table(name) in version


def _compact_ranges(pending: Transaction, name: str) -> None:
    partitioning = gid_range_partitioning()
    folders = pending.folders(name)
    if len(unpartitioned := partitioning.loose(folders)) < len(folders):
        changes = [pending.written(name, unpartitioned)]
        changes += (
            [pending[removed_table(name)]] if removed_table(name) in pending else []
        )
        affected_ranges = partitioning.touched_by(
            union_all(df.select("gid") for df in changes)
        )
        folders = partitioning.holding(folders, affected_ranges)
    rewrite_as_ranges(pending, name, folders)
    pending.tables.pop(removed_table(name), None)


def _fingerprint(version: Version) -> str:
    specs = get_register_specs(version)
    folders = [
        (version.folders(n), version.folders(removed_table(n)))
        for n in (*specs, ARCHIVE)
    ]
    return sha256(
        json.dumps([folders, [spec.key for spec in specs.values()]]).encode()
    ).hexdigest()


def _rebalance(df: DataFrame) -> DataFrame:
    return df.orderBy("gid") if "gid" in df.columns else df.hint("rebalance")

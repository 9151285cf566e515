"""Snapshot backups. A snapshot contains every table of a store and can be read like one.

Store folders are immutable, and each folder of a register table covers a gid range: one load, or
one compacted partition. A snapshot names each copy after its source folder. An incremental snapshot
references the copies in its *base* snapshot without reading or writing their rows. Snapshots do not
depend on the store, but an incremental snapshot depends on its base.

Reading a Parquet folder with a missing file raises no error. A snapshot can therefore also record
each copy's row count and checksum, computed from the store, so that it can be verified at any time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from hashlib import sha256
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.functions.sql import string_literals, row_hash
from registerkit.jobs.setup import require_new_store
from registerkit.model import KEY_STATE, LONG, STRING, struct
from registerkit.operators.relational import union_all, union_tagged, pad_missing_groups
from registerkit.session import map_concurrently, create_literal_df
from registerkit.sources.files import HadoopFileSystem
from registerkit.sources.partitions import gid_range_partitioning
from registerkit.sources.store import Store, TableMetadata, Transaction, write_folder

BEFORE_CLEANING = "dups"
AFTER_CLEANING = "de_duplicated"

CHECKSUMS = "snapshot_checksum"

_COPY_OF = "-copy-of-"
# A copy is keyed by its table, its origin (the write it was copied from) and its gid range.
_COPY = {"table_name": STRING, "origin": STRING, "gid_range": LONG}
_NO_RANGE = -(2**62)


class CorruptSnapshotError(ValueError):
    """Raised when a snapshot's data does not match its checksums."""


def snapshot_root(folder: str, file_id: int, stage: str) -> str:
    """Return the snapshot path under ``folder`` for a delivery and stage."""
    return f"{folder}/{file_id}-{stage}"


def snapshot_tables(
    store: Store,
    folder: str,
    file_id: int,
    stage: str,
    base: str | None = None,
    checksums: bool = False,
) -> Store:
    """Export every table to ``<folder>/<file_id>-<stage>``, unless that snapshot is complete.

    Data already in the snapshot at ``base`` is reused. If there is no complete snapshot there,
    everything is copied. ``checksums`` adds one scan of the data the base has no checksums for.
    """
    snapshot = _Snapshot(store.spark, snapshot_root(folder, file_id, stage))
    if not snapshot.version:
        _copy_store(
            store, snapshot, Store(store.spark, base) if base else None, checksums
        )
    return snapshot


def list_complete_snapshots(spark: SparkSession, folder: str) -> list[Store]:
    """List a folder's snapshots in name order, skipping regular stores and incomplete snapshots."""
    return list(filter(_is_snapshot, _list_stores(spark, folder).values()))


def find_best_base_snapshot(store: Store, folder: str) -> str | None:
    """Return the path of the snapshot that shares the most folders with the store, if any."""

    def count_reusable(snapshot: Store) -> int:
        tables = (
            (store.folders(name), snapshot.folders(name))
            for name in _tables_to_copy(store)
        )
        return sum(len(_split_reusable_and_missing(*folders)[0]) for folders in tables)

    counts = {
        s.root: count_reusable(s) for s in list_complete_snapshots(store.spark, folder)
    }
    return max(filter(counts.get, counts), key=counts.get, default=None)


def list_expired_paths(
    spark: SparkSession, folder: str, expired: Collection[str]
) -> list[str]:
    """List the paths to delete, in order, to remove the ``expired`` snapshots from a folder.

    Manifests come first, so that a partially deleted snapshot never appears complete. They are
    followed by copies that nothing else in the folder references, including those left over from
    earlier expirations. Do not call this while a snapshot is being written, or if a snapshot in
    another folder depends on these.
    """
    stores = _list_stores(spark, folder)
    prefix = f"{HadoopFileSystem(spark, folder).root}/"
    for name in expired:
        if name not in stores or not _is_snapshot(stores[name]):
            raise FileNotFoundError(f"there is no complete snapshot {name} in {folder}")

    def get_referenced_copies(names: Iterable[str]) -> set[str]:
        tables = (table for name in names for table in stores[name].tables.values())
        return {copy for table in tables for copy in table.folders}

    unused = get_referenced_copies(expired) - get_referenced_copies(
        stores.keys() - set(expired)
    )
    manifests = {f"{stores[name].root}/versions" for name in expired}
    return sorted(manifests) + sorted(
        copy for copy in unused if copy.startswith(prefix)
    )


def restore_snapshot(snapshot: Store, root: str) -> Store:
    """Copy the snapshot's tables and state into a new, independent store at ``root``.

    A snapshot with checksums is verified first; a mismatch raises :class:`CorruptSnapshotError`.
    """
    if not snapshot.version:
        raise FileNotFoundError(f"there is no complete snapshot at {snapshot.root}")
    store = require_new_store(snapshot.spark, root)
    results = verify_snapshot(snapshot).collect() if CHECKSUMS in snapshot else []
    if corrupt_tables := ", ".join(
        sorted(row.table_name for row in results if not row.intact)
    ):
        raise CorruptSnapshotError(
            f"{snapshot.root} has lost or changed rows of {corrupt_tables}"
        )
    _copy_store(snapshot, store)
    return store


def verify_snapshot(snapshot: Store) -> DataFrame:
    """Return ``(table_name, expected_rows, found_rows, intact)`` per table that has or had rows.

    Each copy is scanned once, including those in a base, and only aggregates are shuffled. Missing
    and corrupt files are treated as empty. Soft-deleted rows awaiting compaction are included.
    """
    if CHECKSUMS not in snapshot:
        raise ValueError(f"there is no snapshot with checksums at {snapshot.root}")
    spark, hashed_dfs = snapshot.spark, []
    for name in _tables_to_copy(snapshot):
        reader = spark.read.schema(snapshot.tables[name].schema).option(
            "ignoreCorruptFiles", True
        )
        existing = (
            copy
            for copy in snapshot.folders(name)
            if HadoopFileSystem(spark, copy).exists("")
        )
        for origin, copies in _group_by_origin(existing, _origin_of_copy).items():
            rows = reader.parquet(*copies).select(snapshot.tables[name].schema.names)
            hashed_dfs.append(_hashed(rows, name, origin, copies))
    expected = snapshot[CHECKSUMS].toDF(*_COPY, "expected_rows", "expected_sum")
    joined = expected.join(
        _compute_checksums(snapshot, hashed_dfs), list(_COPY), "full"
    )
    return joined.groupBy("table_name").agg(
        F.expr("coalesce(sum(expected_rows), 0) AS expected_rows"),
        F.expr("coalesce(sum(row_count), 0) AS found_rows"),
        F.expr(
            "bool_and(expected_rows <=> row_count AND expected_sum <=> checksum) AS intact"
        ),
    )


def describe_tables(store: Store, names: list[str]) -> DataFrame:
    """Return each table's ``row_count``, plus ``min_gid`` and ``max_gid`` if it has gids."""
    gids = {
        name: "gid" if "gid" in store.tables[name].schema.names else "NULL"
        for name in names
    }
    rows = union_tagged(
        {
            name: store[name].selectExpr(f"bigint({gid}) AS gid", "1 AS one")
            for name, gid in gids.items()
        }
    )
    return (
        pad_missing_groups(rows, "table_name", names)
        .groupBy("table_name")
        .agg(
            F.expr("count(one) AS row_count"),
            F.expr("min(gid) AS min_gid"),
            F.expr("max(gid) AS max_gid"),
        )
    )


class _Snapshot(Store):
    def _relative(self, folder: str) -> str:
        """Use a relative path for a sibling base, so both snapshots can be moved together."""
        path = super()._relative(folder)
        parent = dirname(self.root)
        return ".." + path[len(parent) :] if path.startswith(f"{parent}/") else path


def _copy_store(
    source: Store, target: Store, base: Store | None = None, checksums: bool = False
) -> None:
    """Copy the tables and state of ``source`` to ``target`` in one transaction."""

    def copy_table(name: str) -> None:
        folders = _copy_folders(source, txn, name, base.folders(name) if base else ())
        txn.tables[name] = TableMetadata(
            source.tables[name].schema, tuple(sorted(folders))
        )

    with target.transaction() as txn:
        txn.state = dict(source.state)
        map_concurrently(source.spark, copy_table, _tables_to_copy(source))
        if checksums:
            txn.write(
                replace={CHECKSUMS: _collect_checksums(source, base).hint("rebalance")}
            )


def _list_stores(spark: SparkSession, folder: str) -> dict[str, Store]:
    fs = HadoopFileSystem(spark, folder)
    return {name: Store(spark, f"{fs.root}/{name}") for name in fs.names("")}


def _is_snapshot(store: Store) -> bool:
    """Return whether the store is at version 1 and holds only copies, apart from its checksums."""
    folders = (
        folder for name in _tables_to_copy(store) for folder in store.folders(name)
    )
    return store.version == 1 and all(_COPY_OF in folder for folder in folders)


def _tables_to_copy(source: Store) -> list[str]:
    """List all tables except key state (rebuilt by streams) and checksums (snapshot-specific)."""
    return [name for name in source.tables if name not in (KEY_STATE, CHECKSUMS)]


def _copy_folders(
    source: Store, txn: Transaction, name: str, earlier: tuple[str, ...]
) -> list[str]:
    """Copy a table's folders, reusing ``earlier`` copies. Runs one Spark job per missing write."""
    partitioning, (
        copies,
        missing,
    ) = gid_range_partitioning(), _split_reusable_and_missing(
        source.folders(name), earlier
    )
    for origin, folders in missing.items():
        rows = source.written(name, folders)
        target = txn.new_folder(name) + _COPY_OF + origin
        if partitioning.loose(folders):
            copies.append(write_folder(name, rows, target))
        else:
            sorted_df = partitioning.label(rows).sortWithinPartitions(
                partitioning.column, "gid"
            )
            copies += partitioning.write(sorted_df, target)
    return copies


def _split_reusable_and_missing(
    folders: Iterable[str], earlier: Iterable[str]
) -> tuple[list[str], dict[str, list[str]]]:
    """Return the reusable ``earlier`` copies, and the uncopied folders grouped by origin."""
    partitioning = gid_range_partitioning()
    by_key = {(_origin_of_copy(copy), partitioning.of(copy)): copy for copy in earlier}
    copies = {
        folder: by_key.get((_origin(folder), partitioning.of(folder)))
        for folder in folders
    }
    missing = (folder for folder, copy in copies.items() if not copy)
    return list(filter(None, copies.values())), _group_by_origin(missing, _origin)


def _group_by_origin(
    folders: Iterable[str], origin: Callable[[str], str]
) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[origin(folder)].append(folder)
    return groups


def _write_root(folder: str) -> str:
    return folder if gid_range_partitioning().of(folder) is None else dirname(folder)


def _origin(folder: str) -> str:
    return sha256(_write_root(folder).encode()).hexdigest()[:32]


def _origin_of_copy(copy: str) -> str:
    return _write_root(copy).rpartition(_COPY_OF)[2]


def _collect_checksums(source: Store, base: Store | None) -> DataFrame:
    """Return checksums for a store's folders, reusing those of the base where available."""
    base_has_checksums, reused_keys, hashed_dfs = (
        base is not None and CHECKSUMS in base,
        [],
        [],
    )
    for name in _tables_to_copy(source):
        base_copies = base.folders(name) if base_has_checksums else ()
        copies, missing = _split_reusable_and_missing(source.folders(name), base_copies)
        reused_keys += [
            (name, _origin_of_copy(copy), gid_range_partitioning().of(copy))
            for copy in copies
        ]
        for origin, folders in missing.items():
            hashed_dfs.append(
                _hashed(source.written(name, folders), name, origin, folders)
            )
    if not reused_keys:
        return _compute_checksums(source, hashed_dfs)
    keys_df = create_literal_df(
        source.spark, [dict(zip(_COPY, key)) for key in reused_keys], struct(**_COPY)
    )
    keys_df = keys_df.withColumn("gid_range", F.coalesce("gid_range", F.lit(_NO_RANGE)))
    return _compute_checksums(source, hashed_dfs).union(
        base[CHECKSUMS].join(keys_df, list(_COPY), "left_semi")
    )


def _hashed(rows: DataFrame, name: str, origin: str, folders: list[str]) -> DataFrame:
    """Return the copy key and ``content`` hash of each row in the given folders of one write."""
    gid_range = (
        f"{_NO_RANGE}L"
        if gid_range_partitioning().loose(folders)
        else gid_range_partitioning().value
    )
    hashed = rows.selectExpr(
        string_literals(name),
        string_literals(origin),
        gid_range,
        row_hash(rows.columns),
    )
    return hashed.toDF(*_COPY, "content")


def _compute_checksums(store: Store, hashed_dfs: list[DataFrame]) -> DataFrame:
    """Count rows and sum hashes per copy. The sum is independent of row order and file layout."""
    empty_df = create_literal_df(store.spark, [], struct(**_COPY, content=LONG))
    aggs = F.expr("count(*) AS row_count"), F.expr(
        "sum(CAST(content AS decimal(28))) AS checksum"
    )
    return union_all([empty_df, *hashed_dfs]).groupBy(*_COPY).agg(*aggs)

"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder, and nothing is overwritten or deleted. A small
numbered JSON manifest lists the folders of each table, and writing the next manifest commits a
change. As a result, readers get snapshot isolation, appends never rewrite a table, and a failed
job leaves no visible changes. A store supports one writer at a time.

Deletes are merge-on-read: a job appends the keys as tombstones to the regular table
``<name>_removed``. Reading a table by name anti-joins them until compaction drops the rows.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from registerkit.model import QUARANTINE, SCHEMAS, STORE_SCHEMAS
from registerkit.operators.bloom import bloom_anti_join
from registerkit.operators.relational import union_all
from registerkit.session import (
    get_broadcast_threshold,
    map_concurrently,
    create_literal_df,
)
from registerkit.sources.files import HadoopFileSystem

# Spark auto-broadcasts tombstone tables up to this size, unless the session's threshold is lower.
FEW_REMOVED_BYTES = 8 << 20
_PARTITION_COLUMNS = {QUARANTINE: ("file_id",)}


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema and the Parquet folders that contain its data."""

    schema: StructType
    folders: tuple[str, ...] = ()


def removed_table(name: str) -> str:
    """Return the name of the tombstone table, whose columns are the join key for deleted rows."""
    return f"{name}_removed"


def write_folder(name: str, df: DataFrame, folder: str) -> str:
    """Write rows of a table to a new folder and return its path."""
    df.write.partitionBy(*_PARTITION_COLUMNS.get(name, ())).parquet(folder)
    return folder


class Version:
    """A snapshot of the tables and of ``state``, where jobs record their progress."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, TableMetadata],
        state: Mapping[str, Any],
    ):
        self.spark = spark
        self.tables = dict(tables)
        self.state = dict(state)
        # Cache opened tables to avoid repeated file listings.
        self._opened: dict[str, tuple[TableMetadata, DataFrame]] = {}
        # Checkpoints that later jobs can reuse, each paired with the inputs it was computed from.
        self.computed: dict[str, tuple[object, DataFrame]] = {}

    def __contains__(self, name: str) -> bool:
        """Return whether anything has been written to the table."""
        return bool(self.folders(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.kept(name, self.written(name))

    def folders(self, name: str) -> tuple[str, ...]:
        """Return a table's data folders, or an empty tuple if the table does not exist."""
        return self.tables[name].folders if name in self.tables else ()

    def written(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given ``folders``, without applying tombstones."""
        metadata = self.tables[name]
        if folders is not None and tuple(folders) != metadata.folders:
            return self._open(name, folders)
        cached_metadata, df = self._opened.get(name, (None, None))
        if cached_metadata != metadata:
            df = self._open(name, metadata.folders)
            self._opened[name] = metadata, df
        return df

    def kept(self, name: str, df: DataFrame) -> DataFrame:
        """Filter a table's deleted rows out of ``df`` with minimal shuffling of live rows."""
        if not (folders := self.folders(removed_table(name))):
            return df
        tombstones = self.written(removed_table(name))
        threshold = min(
            FEW_REMOVED_BYTES, get_broadcast_threshold(self.spark) or FEW_REMOVED_BYTES
        )
        if (
            sum(HadoopFileSystem(self.spark, folder).size() for folder in folders)
            > threshold
        ):
            return bloom_anti_join(df, tombstones, tombstones.count())
        return df.join(tombstones, tombstones.columns, "left_anti").select(*df.columns)

    def _open(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read and union the folders. Partition discovery only works on one root path at a time."""
        schema = self.tables[name].schema
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        roots = [
            f
            for f in folders
            if name in _PARTITION_COLUMNS or f"/tables/{name}/" not in f
        ]
        groups = [[folder] for folder in roots] + [
            [f for f in folders if f not in roots]
        ]
        return union_all(
            reader.parquet(*group).select(schema.names) for group in groups if group
        )


class Transaction(Version):
    """Staged changes that are visible only to the writer until the store commits them."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.tables, store.state)
        self._root = store.root
        self._opened = store._opened
        self.computed = store.computed
        self._start = Version(store.spark, store.tables, store.state)
        self._lock = threading.Lock()

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the ``replace`` tables and append to the ``append`` tables concurrently."""
        dataframes = {**(replace or {}), **(append or {})}

        def write_table(name: str) -> None:
            existing_table = self.tables.get(name) if name in (append or {}) else None
            schema = (
                existing_table.schema if existing_table else STORE_SCHEMAS.get(name)
            )
            df = dataframes[name].to(schema) if schema else dataframes[name]
            folder = write_folder(name, df, self.new_folder(name))
            if existing_table:
                self.swap(name, [], [folder])
            else:
                self._set(
                    name, TableMetadata(schema or df.schema.toNullable(), (folder,))
                )

        map_concurrently(self.spark, write_table, dataframes)

    def appended(self, name: str) -> DataFrame:
        """Return the rows that this transaction has written to a table."""
        base_folders = set(self._start.folders(name))
        return self.written(
            name, [f for f in self.folders(name) if f not in base_folders]
        )

    def changed_tables(self) -> list[str]:
        """Return the names of the tables that this transaction has changed so far."""
        names = list(self.tables)
        return [
            name for name in names if self.folders(name) != self._start.folders(name)
        ]

    def swap(
        self, name: str, old_folders: Iterable[str], new_folders: Iterable[str]
    ) -> None:
        """Replace ``old_folders`` with ``new_folders`` in a table's metadata."""
        with self._lock:
            metadata, old_folders = self.tables[name], set(old_folders)
            retained_folders = (
                folder for folder in metadata.folders if folder not in old_folders
            )
            self.tables[name] = TableMetadata(
                metadata.schema, (*retained_folders, *new_folders)
            )

    def attach(self, name: str, path: str) -> None:
        """Replace a table with existing Parquet data, without copying. The data must not change."""
        schema = self.tables[name].schema if name in self.tables else SCHEMAS[name]
        self._set(
            name, TableMetadata(schema, (HadoopFileSystem(self.spark, path).root,))
        )

    def revert(self, names: Sequence[str], snapshot: Version) -> None:
        """Restore the named tables and their tombstones from an earlier snapshot."""
        for name in (*names, *map(removed_table, names)):
            self.tables.pop(name, None)
            if name in snapshot.tables:
                self.tables[name] = snapshot.tables[name]

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new data folder of a table."""
        return f"{self._root}/tables/{name}/{uuid.uuid4().hex}"

    def _set(self, name: str, metadata: TableMetadata) -> None:
        self.tables[name] = metadata
        self.tables.pop(removed_table(name), None)


class Store(Version):
    """The store at ``root``, opened at the given ``version`` or, by default, the latest."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.root
        super().__init__(
            spark,
            {name: TableMetadata(schema) for name, schema in STORE_SCHEMAS.items()},
            {},
        )
        self.version = 0
        self.reload(version)

    def reload(self, version: int | None = None) -> None:
        """Load the given ``version`` or, by default, the latest committed one."""
        version = self._latest() if version is None else version
        if version != self.version:
            manifest = json.loads(self._files.read(_version_file_path(version)))
            self.tables = {
                name: TableMetadata(
                    StructType.fromJson(metadata["schema"]),
                    tuple(map(self._absolute, metadata["folders"])),
                )
                for name, metadata in manifest["tables"].items()
            }
            self.state, self.version = manifest["state"], version

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that is committed on normal exit and discarded on error.

        Raises ``FileExistsError`` if another writer has committed since this store was opened.
        """
        txn = Transaction(self)
        yield txn
        if self.version and (txn.tables, txn.state) == (self.tables, self.state):
            return
        self.publish(txn)

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        with self.transaction() as txn:
            txn.tables.setdefault(name, TableMetadata(schema.toNullable()))

    def publish(self, snapshot: Version) -> None:
        """Commit ``snapshot`` as the next version."""
        tables = {
            name: {
                "schema": metadata.schema.jsonValue(),
                "folders": list(map(self._relative, metadata.folders)),
            }
            for name, metadata in snapshot.tables.items()
        }
        manifest = json.dumps({"tables": tables, "state": snapshot.state})
        self._files.create(_version_file_path(self.version + 1), manifest)
        self.version += 1
        self.tables, self.state = dict(snapshot.tables), dict(snapshot.state)

    def _latest(self) -> int:
        stems = (name.removesuffix(".json") for name in self._files.names("versions"))
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _relative(self, folder: str) -> str:
        """Make a path under the root relative, so that the store can be relocated."""
        return (
            "." + folder[len(self.root) :]
            if folder.startswith(f"{self.root}/")
            else folder
        )

    def _absolute(self, folder: str) -> str:
        if folder.startswith("../"):
            return dirname(self.root) + folder[2:]
        return self.root + folder[1:] if folder.startswith("./") else folder


def _version_file_path(version: int) -> str:
    return f"versions/{version:08d}.json"

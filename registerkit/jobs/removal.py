"""Delete rows from stored tables at a cost that scales with the rows deleted, not table size."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from registerkit.operators import relational
from registerkit.operators.bloom import bloom_prefilter
from registerkit.operators.relational import broadcast_if_small, union_all
from registerkit.plans.register import union_tables
from registerkit.sources.partitions import gid_range_partitioning
from registerkit.sources.store import Transaction, Version, removed_table, write_folder

PARTITION_COLUMN = "_part"


def removed_gids(version: Version, names: Iterable[str]) -> DataFrame | None:
    """Return ``(table_name, gid)`` for unpurged soft-deleted rows, or None if there are none."""
    tombstones = {
        name: version[removed_table(name)]
        for name in names
        if removed_table(name) in version
    }
    return union_tables(tombstones, tombstones, "gid") if tombstones else None


def lookup_rows_by_gid(
    version: Version,
    name: str,
    lookup_df: DataFrame,
    lookup_count: int,
    gid_ranges: Collection[int],
) -> DataFrame:
    """Join a table's stored rows on ``gid`` to ``lookup_df``, which has ``lookup_count`` rows.

    The scan is pruned to ``gid_ranges``, and almost no unmatched rows are shuffled.
    """
    df = version.written(
        name, gid_range_partitioning().holding(version.folders(name), gid_ranges)
    )
    if lookup_count > relational.MAX_BROADCAST_ROWS:
        df = bloom_prefilter(df, lookup_df, ["gid"], lookup_count)
    return df.join(broadcast_if_small(lookup_df, lookup_count), "gid")


def read_with_partition_ids(
    version: Version, name: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return a table's stored rows with :data:`PARTITION_COLUMN`, and each folder's partition id.

    A partition is the smallest unit that can be rewritten: a gid range or an unpartitioned folder.
    """
    partitioning = gid_range_partitioning()
    folders = version.folders(name)
    unpartitioned = {
        folder: -1 - index for index, folder in enumerate(partitioning.loose(folders))
    }
    partitioned = {
        folder: partitioning.of(folder)
        for folder in folders
        if folder not in unpartitioned
    }
    folder_groups = [
        ([folder], f"{partition_id}L") for folder, partition_id in unpartitioned.items()
    ]
    folder_groups += [(list(partitioned), partitioning.value)] if partitioned else []
    df = union_all(
        version.written(name, group).selectExpr(
            "*", f"{partition_expr} AS {PARTITION_COLUMN}"
        )
        for group, partition_expr in folder_groups
    )
    return df, unpartitioned | partitioned


def find_partition_folders(
    df: DataFrame, partition_by_folder: Mapping[str, int]
) -> list[str]:
    """Return the folders of the partitions in ``df``; see :func:`read_with_partition_ids`.

    Only the distinct partition ids are collected to the driver.
    """
    partition_ids = {
        partition_id
        for (partition_id,) in df.select(PARTITION_COLUMN).distinct().collect()
    }
    return [
        folder
        for folder, partition_id in partition_by_folder.items()
        if partition_id in partition_ids
    ]


def delete_where(pending: Transaction, name: str, condition: str) -> None:
    """Delete rows matching a SQL condition, rewriting only the affected partitions."""
    df, partition_by_folder = read_with_partition_ids(pending, name)
    if affected_folders := find_partition_folders(
        df.filter(condition), partition_by_folder
    ):
        remaining_rows = pending.written(name, affected_folders).filter(
            f"({condition}) IS NOT TRUE"
        )
        pending.swap(
            name,
            affected_folders,
            [write_folder(name, remaining_rows, pending.new_folder(name))],
        )

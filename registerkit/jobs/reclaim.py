"""Selectively purge soft-deleted rows, so maintenance cost scales with deletes, not table size.

The rows a delivery supersedes are scattered across a table, so purging all of them would require a
full rewrite. Instead, a partition (a gid range or an unpartitioned folder) is rewritten only once
its fraction of deleted rows reaches a threshold. At 20%, write amplification is at most four rows
written per row purged, however the deletes are distributed. The rest stay in the tombstone table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F

from registerkit.jobs.compact import moving_rows, rewrite_as_ranges
from registerkit.jobs.declare import get_register_specs
from registerkit.jobs.removal import (
    PARTITION_COLUMN,
    find_partition_folders,
    read_with_partition_ids,
)
from registerkit.operators.bloom import bloom_prefilter
from registerkit.session import map_concurrently, scratch_scope, scratch_table
from registerkit.sources.files import HadoopFileSystem
from registerkit.sources.partitions import gid_range_partitioning
from registerkit.sources.store import (
    FEW_REMOVED_BYTES,
    Store,
    Transaction,
    Version,
    removed_table,
    write_folder,
)

WORN_SHARE = 0.2


def reclaim_space(store: Store, share: float = WORN_SHARE) -> dict[str, int]:
    """Purge soft-deleted rows from register partitions whose deleted fraction reaches ``share``.

    Returns the purged row count per table. Live rows, gids and archived rows are unchanged, and
    deliveries can still be rolled back.
    """
    with store.transaction() as pending:
        return reclaim(pending, get_register_specs(store), share)


def reclaim_if_needed(pending: Transaction, names: Iterable[str]) -> dict[str, int]:
    """Run :func:`reclaim` only where needed; usually triggers no Spark job, so it can run often.

    Finding partitions to rewrite scans a table's gids, so a table is skipped until its tombstone
    table is too large to broadcast and has doubled in size since it was last fully rewritten.
    """
    return reclaim(pending, [name for name in names if _needs_reclaim(pending, name)])


def reclaim(
    pending: Transaction, names: Iterable[str], share: float = WORN_SHARE
) -> dict[str, int]:
    """Like :func:`reclaim_space`, but for the given register tables within an open transaction."""
    if not 0 <= share <= 1:
        raise ValueError("the share of removed rows must be from 0 to 1")
    names = [
        name for name in names if name in pending and removed_table(name) in pending
    ]
    with moving_rows(pending), scratch_scope(pending.spark):
        purged_counts = map_concurrently(
            pending.spark, lambda name: _purge_removed_rows(pending, name, share), names
        )
    return {name: count for name, count in zip(names, purged_counts) if count}


def _needs_reclaim(version: Version, name: str) -> bool:
    sizes = [
        HadoopFileSystem(version.spark, folder).size()
        for folder in version.folders(removed_table(name))
    ]
    return sum(sizes) > FEW_REMOVED_BYTES and (
        len(sizes) == 1 or sum(sizes) >= 2 * sizes[0]
    )


def _purge_removed_rows(pending: Transaction, name: str, share: float) -> int:
    """Rewrite partitions whose deleted fraction reaches ``share``; return the purged row count.

    Few gids besides the deleted ones are shuffled, and only rewritten partitions are read in full.
    """
    df, partition_by_folder = read_with_partition_ids(pending, name)
    gids = df.select("gid", PARTITION_COLUMN)
    tombstone_table = removed_table(name)
    tombstones = pending[tombstone_table]
    tombstone_count = pending[tombstone_table].count()
    deleted_gids = scratch_table(
        bloom_prefilter(gids, tombstones, ["gid"], tombstone_count).join(
            tombstones, "gid", "semi"
        )
    )
    deleted_counts = deleted_gids.groupBy(PARTITION_COLUMN).agg(
        F.expr("count(*) AS lost")
    )
    partition_stats = (
        gids.groupBy(PARTITION_COLUMN).count().join(deleted_counts, PARTITION_COLUMN)
    )
    partitions_to_rewrite = scratch_table(
        partition_stats.filter(F.col("lost") / F.col("count") >= share)
    )
    purged_count = partitions_to_rewrite.selectExpr("coalesce(sum(lost), 0)").first()[0]

    if purged_count:
        _rewrite_folders(
            pending,
            name,
            find_partition_folders(partitions_to_rewrite, partition_by_folder),
        )
    if purged_count == tombstone_count:
        pending.tables.pop(tombstone_table)
    elif purged_count or len(pending.folders(tombstone_table)) > 1:
        remaining_tombstones = deleted_gids.join(
            partitions_to_rewrite, PARTITION_COLUMN, "left_anti"
        ).select("gid")
        pending.write(replace={tombstone_table: remaining_tombstones.orderBy("gid")})
    return purged_count


def _rewrite_folders(pending: Transaction, name: str, folders: list[str]) -> None:
    """Rewrite folders without their soft-deleted rows.

    Unpartitioned folders stay unpartitioned, or each small append would add a folder to its range.
    """
    if unpartitioned := gid_range_partitioning().loose(folders):
        live_rows = pending.kept(name, pending.written(name, unpartitioned)).orderBy(
            "gid"
        )
        pending.swap(
            name,
            unpartitioned,
            [write_folder(name, live_rows, pending.new_folder(name))],
        )
    if partitioned := [folder for folder in folders if folder not in unpartitioned]:
        rewrite_as_ranges(pending, name, partitioned)

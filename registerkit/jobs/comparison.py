"""Diff the register between two snapshots or two versions of a store.

Folders are immutable, so a folder shared by both sides can differ only in rows soft-deleted on
exactly one side. For shared folders, only the gid ranges containing those rows are read, with a
Bloom prefilter. The remaining folders are compared by row hash to avoid shuffling wide rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import row_hash
from registerkit.jobs.declare import get_register_specs
from registerkit.operators.bloom import bloom_prefilter
from registerkit.operators.relational import union_all, union_tagged
from registerkit.session import map_concurrently, scratch_table
from registerkit.sources.partitions import gid_range_partitioning
from registerkit.sources.store import Version, removed_table


def diff_registers(earlier: Version, later: Version) -> DataFrame:
    """Return ``(table_name, gid, file_id, change)`` for each ``added`` or ``removed`` row.

    A gid reused for a different row, e.g. after a rollback, is reported as both. Rows that were
    only moved by compaction are not reported. A table missing on one side is treated as empty.
    """
    names = list({**get_register_specs(earlier), **get_register_specs(later)})

    def get_candidates(name: str) -> DataFrame:
        return _candidates(earlier, later, name)

    candidates = union_tagged(
        dict(zip(names, map_concurrently(later.spark, get_candidates, names)))
    )
    return _find_unmatched_rows(candidates).selectExpr(
        "table_name", "gid", "file_id", "IF(sign > 0, 'added', 'removed') AS change"
    )


def _candidates(earlier: Version, later: Version, name: str) -> DataFrame:
    """Return live rows that may exist on only one side, with ``sign`` -1 (earlier) or 1 (later)."""
    versions = {
        sign: version
        for sign, version in ((-1, earlier), (1, later))
        if name in version.tables
    }
    shared_folders = sorted(set(earlier.folders(name)) & set(later.folders(name)))
    tombstone_dfs = [
        version[removed_table(name)].selectExpr("gid", f"{sign} AS sign").distinct()
        for sign, version in versions.items()
        if removed_table(name) in version
    ]
    shared_candidates = []
    if shared_folders and tombstone_dfs:
        gids = scratch_table(_find_unmatched_rows(union_all(tombstone_dfs)))
        partitioning = gid_range_partitioning()
        shared_rows = later.written(
            name, partitioning.holding(shared_folders, partitioning.touched_by(gids))
        )
        shared_candidates = [bloom_prefilter(shared_rows, gids, ["gid"], gids.count())]

    def build_signed_hashes(sign: int, version: Version) -> DataFrame:
        unshared_rows = version.written(
            name, sorted(set(version.folders(name)) - set(shared_folders))
        )
        live_rows = version.kept(name, union_all([unshared_rows, *shared_candidates]))
        hash_expr = f"{row_hash(live_rows.columns)} AS content"
        return live_rows.selectExpr("gid", "file_id", hash_expr, f"{sign} AS sign")

    return union_all(
        build_signed_hashes(sign, version) for sign, version in versions.items()
    )


def _find_unmatched_rows(df: DataFrame) -> DataFrame:
    """Group identical rows and return those whose ``sign`` values do not sum to zero."""
    net_counts = df.groupBy(*df.drop("sign").columns).agg(F.expr("sum(sign) AS sign"))
    return net_counts.filter("sign != 0")

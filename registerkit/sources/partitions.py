"""Hive-style ``<column>=<number>`` partitions that jobs can read or rewrite selectively.

Appends are written to unpartitioned (*loose*) folders, which may contain rows of any partition
until compaction repartitions them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.sources.files import HadoopFileSystem

# Each range holds a few gigabytes of register rows.
GIDS_PER_RANGE = 1 << 26


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme: the SQL expression ``value`` computes the partition ``column``."""

    column: str
    value: str

    def of(self, folder: str) -> int | None:
        """Return the folder's partition ID, or None if it is not a partition of this scheme."""
        column, _, partition_id = basename(folder).partition("=")
        return int(partition_id) if column == self.column else None

    def loose(self, folders: Iterable[str]) -> list[str]:
        """Return the folders that are not partitions of this scheme."""
        return self.holding(folders, ())

    def holding(
        self, folders: Iterable[str], partition_ids: Collection[int]
    ) -> list[str]:
        """Return the folders that may contain rows of these partitions, including loose ones."""
        target_ids = {None, *partition_ids}
        return [folder for folder in folders if self.of(folder) in target_ids]

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        return [
            partition_id
            for (partition_id,) in df.selectExpr(self.value).distinct().collect()
        ]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column, :attr:`column`, to ``df``."""
        return df.withColumn(self.column, F.expr(self.value))

    def write(self, labelled_df: DataFrame, folder: str) -> list[str]:
        """Write the output of :meth:`label` to a new folder and return each partition's path."""
        labelled_df.write.partitionBy(self.column).parquet(folder)
        names = HadoopFileSystem(labelled_df.sparkSession, folder).names("")
        return [f"{folder}/{name}" for name in names if self.of(name) is not None]


def gid_range_partitioning() -> Partitioning:
    """Partition by gid range. The column name encodes the width, so other widths count as loose."""
    return Partitioning(
        f"gid_div_{GIDS_PER_RANGE}", f"coalesce(gid, 0) div {GIDS_PER_RANGE}"
    )


def key_buckets(count: int) -> Partitioning:
    """Return a scheme that hashes the ``key`` column into ``count`` buckets."""
    return Partitioning(f"key_mod_{count}", f"pmod(xxhash64(key), {count})")

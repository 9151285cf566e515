"""Consecutive row numbers across a whole table, without shuffling it to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.operators.relational import order_rows
from registerkit.session import checkpoint

# monotonically_increasing_id() stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


def assign_dense_ids(
    df: DataFrame, order_by: Sequence[str], start: int = 1, name: str = "gid"
) -> tuple[DataFrame, int]:
    """Number rows from ``start`` in ascending order, nulls last, and also return the row count.

    The sorted partitions are checkpointed because their boundaries are sampled and would change
    on recomputation. Only one count per partition is collected to the driver.
    """
    # Break ties by source partition ID so that many equal rows can still be split across partitions.
    with_origin = df.selectExpr("*", "spark_partition_id() AS _origin")
    sorted_df = order_rows(with_origin, [*order_by, "_origin"]).drop("_origin")
    indexed_df = checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _slot")
    )
    partition_id_sql = f"int(shiftright(_slot, {_ROW_OFFSET_BITS}))"
    partition_counts = dict(
        indexed_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    ordered_counts = (
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    )
    # Use a single literal for all offsets so the plan does not grow with the partition count.
    offsets = F.from_json(
        F.lit(json.dumps([*accumulate(ordered_counts, initial=start)])), "array<bigint>"
    )
    row_id = offsets[F.expr(partition_id_sql)] + F.expr(
        f"_slot & {2**_ROW_OFFSET_BITS - 1}L"
    )
    return indexed_df.select(row_id.alias(name), "*").drop("_slot"), sum(
        partition_counts.values()
    )

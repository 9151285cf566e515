"""Set-based updates and change history for keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import timestamp_literal


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    update_conditions: Mapping[str, str],
    order_by: str,
) -> DataFrame:
    """Apply partial updates, taking each column's value from the latest change that sets it.

    ``update_conditions`` maps a column to the SQL condition under which a change sets it, which
    distinguishes "set to null" from "leave unchanged". Changes to unknown keys are ignored.
    """
    latest_df = changes_df.groupBy(*keys).agg(
        *[
            F.expr(
                f"max_by(struct({name}), {order_by}) FILTER (WHERE {condition}) AS _{name}"
            )
            for name, condition in update_conditions.items()
        ]
    )
    merged_cols = {
        name: F.expr(f"IF(_{name} IS NULL, {name}, _{name}.{name})")
        for name in update_conditions
    }
    return (
        target_df.join(latest_df, list(keys), "left")
        .withColumns(merged_cols)
        .select(*target_df.columns)
    )


def update_modified_timestamp(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    now: datetime,
    column: str = "modify_dt",
) -> DataFrame:
    """Set ``column`` in ``new_df`` to ``now`` if it is null, or unchanged in a modified row."""
    row_struct = f"struct({', '.join(new_df.columns)})"
    before_df = old_df.selectExpr(*keys, f"{row_struct} AS _old")
    is_stale = (
        f"{column} IS NULL OR (_old.{column} = {column} AND _old != {row_struct})"
    )
    modified_at = F.expr(f"IF({is_stale}, {timestamp_literal(now)}, {column})")
    return (
        new_df.join(before_df, list(keys), "left")
        .withColumn(column, modified_at)
        .select(*new_df.columns)
    )


def build_audit_trail(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per change: the after image for ``operation`` I/U, the before image for D."""
    row_struct = f"struct({', '.join(new_df.columns)})"
    before_df = old_df.selectExpr(*keys, f"{row_struct} AS _old")
    after_df = new_df.selectExpr(*keys, f"{row_struct} AS _new")
    return (
        before_df.join(after_df, list(keys), "full")
        .filter("NOT _old <=> _new")
        .selectExpr(
            "coalesce(_new, _old) AS image",
            "CASE WHEN _old IS NULL THEN 'I' WHEN _new IS NULL THEN 'D' ELSE 'U' END AS operation",
        )
        .select("image.*", "operation")
    )


def find_status_transitions(
    history_df: DataFrame, keys: Sequence[str], column: str, to_status: str
) -> DataFrame:
    """Return the updates that change ``column`` to ``to_status``, with their ``previous_status``.

    ``version_no`` numbers each key's rows in ``history_df``. Joining on it instead of using a
    window avoids skew by spreading a key with a long history across all tasks.
    """
    updates_df = history_df.filter("operation = 'U'").filter(F.col(column) == to_status)
    previous_df = history_df.selectExpr(
        *keys, "version_no + 1 AS version_no", f"{column} AS previous_status"
    )
    return updates_df.join(previous_df, [*keys, "version_no"]).filter(
        f"NOT previous_status <=> {column}"
    )


def compute_change_set(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two keyless tables, returning the ``copies`` of each row to insert (I) or delete (D)."""
    signed_df = new_df.selectExpr("*", "1 AS _sign").unionByName(
        old_df.selectExpr("*", "-1 AS _sign")
    )
    net_df = (
        signed_df.groupBy(*new_df.columns)
        .agg(F.expr("sum(_sign) AS _net"))
        .filter("_net != 0")
    )
    return net_df.selectExpr(
        *new_df.columns, "IF(_net > 0, 'I', 'D') AS operation", "abs(_net) AS copies"
    )

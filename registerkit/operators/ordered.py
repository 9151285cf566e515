"""Skew-tolerant window lookups over the preceding and following rows of a key.

A window sorts all rows of a key in one task, which is fine for all but a few hot keys. Their
rows are range-partitioned into ordered *slices* of equal size instead. The window runs within
each slice, and values carried across slices are computed from one summary row per slice. Both
paths give the same result, so approximate hot key detection does not affect correctness.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.session import checkpoint

# Approximate row count at which a key is considered hot.
HOT_ROWS = 10_000
# Expected number of sampled rows for a key with HOT_ROWS rows.
_SEEN_PER_HOT_KEY = 20
# Maximum number of hot keys. Any further key is too small a share of the table to delay a stage.
_MOST_HOT_KEYS = 100_000


class _Lookup(NamedTuple):
    name: str
    value: str
    ahead: bool


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Add columns with values from the preceding and following rows of the same key.

    ``order_by`` must uniquely order the rows of each key. ``before`` and ``after`` map new column
    names to SQL expressions; each column gets its expression's nearest non-null value in that
    direction. ``position`` names an optional column for the 1-based row number within the key.
    ``df`` is read more than once, so it should be a scan or a checkpoint.
    """
    lookups = [_Lookup(name, value, False) for name, value in (before or {}).items()]
    lookups += [_Lookup(name, value, True) for name, value in (after or {}).items()]
    hot_keys_df = _find_hot_keys(df, keys)
    if hot_keys_df is None:
        result_df = _apply_window_lookups(df, keys, order_by, lookups)
    else:
        regular_df, skewed_df = (
            df.join(hot_keys_df, list(keys), how) for how in ("left_anti", "left_semi")
        )
        result_df = _apply_window_lookups(
            regular_df, keys, order_by, lookups
        ).unionByName(_apply_sliced_window_lookups(skewed_df, keys, order_by, lookups))
    position_exprs = [f"_earlier + 1 AS {position}"] if position else []
    return result_df.selectExpr(
        *df.columns, *(lookup.name for lookup in lookups), *position_exprs
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    fraction = min(_SEEN_PER_HOT_KEY / HOT_ROWS, 1.0)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    ranked_df = counts_df.filter(f"count >= {fraction * HOT_ROWS}").orderBy(
        F.desc("count")
    )
    hot_keys = ranked_df.limit(_MOST_HOT_KEYS).toArrow()
    if not hot_keys.num_rows:
        return None
    return F.broadcast(
        df.sparkSession.createDataFrame(hot_keys, counts_df.schema).drop("count")
    )


def _apply_window_lookups(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    lookups: Sequence[_Lookup],
) -> DataFrame:
    return df.selectExpr(
        "*",
        f"count(*) {_window_frame_sql(group, order_by)} AS _earlier",
        *[
            f"last({value}, true) {_window_frame_sql(group, order_by, ahead)} AS {name}"
            for name, value, ahead in lookups
        ],
    )


def _apply_sliced_window_lookups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookups: Sequence[_Lookup],
) -> DataFrame:
    # Checkpoint to pin the range partition boundaries, which would differ if recomputed.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    sliced_df = checkpoint(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
    )
    group = [*keys, "_slice"]
    sort_key = f"struct({', '.join(order_by)})"

    def boundary_value_sql(value: str, ahead: bool) -> str:
        agg_func = "min_by" if ahead else "max_by"
        return f"{agg_func}({value}, {sort_key}) FILTER (WHERE ({value}) IS NOT NULL)"

    summary_df = sliced_df.groupBy(*group).agg(
        F.expr("count(*) AS _rows"),
        *[
            F.expr(f"{boundary_value_sql(value, ahead)} AS _{name}")
            for name, value, ahead in lookups
        ],
    )
    carryover_df = summary_df.selectExpr(
        *group,
        f"coalesce(sum(_rows) {_window_frame_sql(keys, ['_slice'])}, 0) AS _rows",
        *[
            f"last(_{name}, true) {_window_frame_sql(keys, ['_slice'], ahead)} AS _{name}"
            for name, _, ahead in lookups
        ],
    )
    joined_df = _apply_window_lookups(sliced_df, group, order_by, lookups).join(
        carryover_df, group
    )
    return joined_df.selectExpr(
        *df.columns,
        "_earlier + _rows AS _earlier",
        *[f"coalesce({name}, _{name}) AS {name}" for name, _, _ in lookups],
    )


def _window_frame_sql(
    group: Sequence[str], order_by: Sequence[str], ahead: bool = False
) -> str:
    """Return an OVER clause covering all preceding rows, or all following rows if ``ahead``.

    Looking ahead reverses the sort order, because Spark rescans an UNBOUNDED FOLLOWING frame.
    """
    order = ", ".join(f"{column} DESC" if ahead else column for column in order_by)
    return f"""OVER (PARTITION BY {", ".join(group)} ORDER BY {order}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

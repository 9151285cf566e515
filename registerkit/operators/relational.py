"""Projections, unions, joins and sorts with the null and skew handling that the jobs need."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import string_literals

# Broadcast row limit: tens of megabytes per executor for a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame], tag_col: str = "table_name"
) -> DataFrame:
    """Apply :func:`union_all`, prepending a column that names each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{string_literals(name)} AS {tag_col}", "*")
        for name, df in dfs.items()
    )


def pad_missing_groups(
    df: DataFrame, group_col: str, values: Iterable[str]
) -> DataFrame:
    """Append a row of nulls for each given ``group_col`` value so every group is represented."""
    return union_all(
        [
            df,
            df.sparkSession.sql(
                f"SELECT explode(array({string_literals(*values)})) AS {group_col}"
            ),
        ]
    )


def conform_columns(
    df: DataFrame,
    max_lengths: Mapping[str, int],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Truncate the columns listed in ``max_lengths``, then apply ``renames``."""
    truncated = {
        name: F.substring(name, 1, max_lengths[name])
        for name in df.columns
        if name in max_lengths
    }
    return df.withColumns(truncated).withColumnsRenamed(dict(renames or {}))


def override_columns(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Replace each column with its override where non-null, then drop the override columns."""
    coalesced = {
        name: F.coalesce(override, name) for name, override in overrides.items()
    }
    return df.withColumns(coalesced).drop(*overrides.values())


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    With plain ``withColumn``, predicate pushdown copies the expression into each later filter on it.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def order_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last; Spark defaults to nulls first."""
    return df.orderBy(*[F.asc_nulls_last(column) for column in columns])


def distinct_on(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Both take SQL expressions, and null keys form a group. Spark plans this filter as a window
    group limit that also runs before the shuffle, so a hot key shuffles one row per input
    partition instead of sending all its rows to one task.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive skew join optimisation.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. An aggregate, window or join on the same keys, upstream or
    downstream, prevents that. Adding a hash to the join keys gives this join its own shuffle.
    """
    _require_same_types(left, right, keys)
    key_hash_sql = f"xxhash64({', '.join(keys)}) AS _digest"
    left, right = (side.selectExpr("*", key_hash_sql) for side in (left, right))
    return left.join(right, ["_digest", *keys], how).drop("_digest")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame within the row limit; otherwise hint a sort-merge join."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def find_missing_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``source`` rows whose key is not in ``target``, using null-safe equality."""
    _require_same_types(target, source, keys)
    key_sql = f"struct({', '.join(keys)})"
    existing_keys = target.selectExpr(
        f"xxhash64({key_sql}) AS _digest", f"{key_sql} AS _known"
    ).distinct()
    return source.join(
        existing_keys,
        F.expr(f"xxhash64({key_sql}) = _digest AND {key_sql} = _known"),
        "left_anti",
    )


def append_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` plus the ``source`` rows with new keys. This is idempotent."""
    return target.unionByName(find_missing_rows(target, source, keys))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``source`` merged in, replacing rows that have the same key."""
    return append_if_absent(source.select(*target.columns), target, keys)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched join key types, which hash differently and would silently fail to match."""
    for key in keys:
        key_types = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(key_types) > 1:
            raise TypeError(
                f"the key {key} is of two types: {', '.join(sorted(key_types))}"
            )

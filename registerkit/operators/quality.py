"""Table-level constraint checks. Each returns its violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import all_not_null, string_literals


def check_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per rule it violates, identified by ``rule_name``.

    A rule is a SQL condition that should hold. As with a CHECK constraint, null passes.
    """
    failed_rules_sql = ", ".join(
        f"IF(NOT ({rule}), {string_literals(name)}, NULL)"
        for name, rule in rules.items()
    )
    invalid_df = df.filter(" OR ".join(f"NOT ({rule})" for rule in rules.values()))
    exploded_df = invalid_df.selectExpr(
        "*", f"explode(array({failed_rules_sql})) AS rule_name"
    )
    return exploded_df.filter("rule_name IS NOT NULL")


def check_unique(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``extra_aggs``. Nulls compare equal."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS row_count"), *extra_aggs)
        .filter("row_count > 1")
    )


def check_references(
    child: DataFrame,
    parent: DataFrame,
    key_mapping: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return foreign keys in ``child`` that are missing from ``parent``, with their ``row_count``.

    ``key_mapping`` maps child columns to parent columns, and ``group_by`` adds grouping columns.
    Keys containing a null pass. Both sides are deduplicated before the join, so a frequently
    referenced parent key does not cause skew.
    """
    child_keys = (
        child.filter(all_not_null(key_mapping))
        .groupBy(*group_by, *key_mapping)
        .agg(F.expr("count(*) AS row_count"))
    )
    parent_keys = parent.selectExpr(
        *[
            f"{parent_col} AS {child_col}"
            for child_col, parent_col in key_mapping.items()
        ]
    )
    return child_keys.join(parent_keys.distinct(), list(key_mapping), "left_anti")

"""Valid-time filters and joins for one or more as-of timestamps.

Rows are not duplicated per timestamp. Instead, each has an ``in_force`` bitmask with bit *i* set
if the row is valid at timestamp *i*, and joins intersect the masks. A year of monthly snapshots
therefore costs about as much as a single one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import string_literals, timestamp_ntz_literal
from registerkit.model import BEGIN, END, INACTIVE
from registerkit.operators.relational import (
    skew_join,
    union_all,
    with_column_evaluated_once,
)

VALIDITY_MASK = "in_force"
MAX_MOMENTS = 63


def has_begun(as_of: datetime) -> str:
    """Build the part of the :func:`is_current` predicate that depends only on the business key."""
    return f"(NOT {INACTIVE} AND {BEGIN} <= {timestamp_ntz_literal(as_of)})"


def is_current(
    as_of: datetime, status_column: str | None = None, withdrawn: Sequence[str] = ()
) -> str:
    """Build a SQL predicate for records that are active and valid at ``as_of``.

    Both bounds are inclusive, and a null end is open-ended. If ``status_column`` is given, its
    value must also be non-null and not in ``withdrawn``.
    """
    return f"({has_begun(as_of)} AND {_not_ended(as_of)} AND {_not_withdrawn(status_column, withdrawn)})"


def filter_current_records(
    df: DataFrame,
    as_of: datetime | Sequence[datetime],
    status_column: str | None = None,
    withdrawn: Sequence[str] = (),
) -> DataFrame:
    """Filter rows by :func:`is_current`, adding an ``in_force`` mask if ``as_of`` is a sequence."""
    if isinstance(as_of, datetime):
        return df.filter(is_current(as_of, status_column, withdrawn))
    if not 0 < len(as_of) <= MAX_MOMENTS:
        raise ValueError(f"give 1 to {MAX_MOMENTS} moments at a time, not {len(as_of)}")
    mask = " | ".join(
        f"IF({BEGIN} <= {timestamp_ntz_literal(timestamp)} AND {_not_ended(timestamp)}, {1 << bit}L, 0L)"
        for bit, timestamp in enumerate(as_of)
    )
    overlaps_range = f"{has_begun(max(as_of))} AND {_not_ended(min(as_of))}"
    candidates = df.filter(overlaps_range).filter(
        _not_withdrawn(status_column, withdrawn)
    )
    return with_column_evaluated_once(candidates, VALIDITY_MASK, F.expr(mask)).filter(
        f"{VALIDITY_MASK} != 0"
    )


def temporal_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, keeping each pair only for the timestamps at which both rows are valid.

    A side without a validity mask is treated as always valid. The right side of a left join must
    come from :func:`pad_validity_gaps`.
    """
    if VALIDITY_MASK not in left.columns or VALIDITY_MASK not in right.columns:
        return skew_join(left, right, keys, how)
    joined = skew_join(
        left, right.withColumnRenamed(VALIDITY_MASK, "_other"), keys, how
    )
    intersected = joined.withColumn(
        VALIDITY_MASK, F.expr(f"{VALIDITY_MASK} & coalesce(_other, -1)")
    )
    return intersected.filter(f"{VALIDITY_MASK} != 0").drop("_other")


def pad_validity_gaps(df: DataFrame, key: str) -> DataFrame:
    """Add a null-filled row per key, covering the timestamps at which the key has no valid row."""
    if VALIDITY_MASK not in df.columns:
        return df
    return union_all(
        [
            df,
            df.groupBy(key).agg(F.expr(f"~bit_or({VALIDITY_MASK}) AS {VALIDITY_MASK}")),
        ]
    )


def _not_ended(as_of: datetime) -> str:
    return f"({END} IS NULL OR {END} >= {timestamp_ntz_literal(as_of)})"


def _not_withdrawn(status_column: str | None, withdrawn: Sequence[str]) -> str:
    if not status_column:
        return "true"
    return (
        f"{status_column} NOT IN ({string_literals(*withdrawn)})"
        if withdrawn
        else f"{status_column} IS NOT NULL"
    )

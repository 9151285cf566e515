"""Interval overlap joins that avoid comparing every pair of rows within a join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.operators.relational import broadcast_if_small
from registerkit.session import checkpoint

PERIODS_PER_BUCKET = 64
# Limits how many times a long period is replicated.
_MAX_BUCKETS = 4096


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    periods_per_bucket: int = PERIODS_PER_BUCKET,
) -> DataFrame:
    """Join rows on ``key`` where their periods overlap, using the intersection as the new period.

    Both sides need ``valid_from`` and ``valid_to``; a null ``valid_to`` is open-ended. Keys with
    many periods in ``right`` are split into time buckets, and rows join only within shared buckets.
    """
    left, right = (
        side.filter("coalesce(valid_from < valid_to, valid_from IS NOT NULL)")
        for side in (left, right)
    )
    right = checkpoint(right)
    hot_keys = (
        right.groupBy(key)
        .agg(
            F.expr(
                f"least(count(*) div {periods_per_bucket}, {_MAX_BUCKETS}) AS _last"
            ),
            F.expr(f"min({_epoch_seconds_sql('valid_from')}) AS _start"),
            F.expr(f"max({_epoch_seconds_sql('valid_from')}) + 1 AS _end"),
        )
        .filter("_last > 0")
    )
    join_keys, dedup_condition = [key], "true"
    if hot_key_count := hot_keys.count():
        left, right = (
            _explode_to_buckets(side, broadcast_if_small(hot_keys, hot_key_count), key)
            for side in (left, right)
        )
        # A pair can match in several consecutive buckets, so deduplicate by keeping the first.
        join_keys = [key, "_bucket"]
        dedup_condition = "_bucket = greatest(_first, _other_first)"
    renamed_right = right.withColumnsRenamed(
        {"valid_from": "_from", "valid_to": "_to", "_first": "_other_first"}
    )
    intersection = {
        "valid_from": F.greatest("valid_from", "_from"),
        "valid_to": F.least("valid_to", "_to"),
    }
    return (
        left.join(renamed_right, join_keys)
        .filter(dedup_condition)
        .withColumns(intersection)
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .drop("_from", "_to", "_bucket", "_first", "_other_first")
    )


def _explode_to_buckets(periods: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Explode each period into one row per bucket it spans; non-hot keys use only bucket 0."""

    def bucket_sql(timestamp_col: str) -> str:
        fraction = f"coalesce(({_epoch_seconds_sql(timestamp_col)} - _start) / (_end - _start), 1)"
        return f"floor(greatest(least({fraction}, 1), 0) * coalesce(_last, 0))"

    with_first_bucket = periods.join(hot_keys, key, "left").withColumn(
        "_first", F.expr(bucket_sql("valid_from"))
    )
    explode_sql = f"explode(sequence(_first, {bucket_sql('valid_to')})) AS _bucket"
    return with_first_bucket.selectExpr(*periods.columns, "_first", explode_sql)


def _epoch_seconds_sql(timestamp_col: str) -> str:
    """Build SQL for epoch seconds that are monotonic regardless of the session time zone."""
    seconds_of_day = f"hour({timestamp_col}) * 3600 + minute({timestamp_col}) * 60 + second({timestamp_col})"
    return f"(unix_date(to_date({timestamp_col})) * 86400L + {seconds_of_day})"

"""Find and remove duplicate versions.

Rows are duplicates if they share a *complete* key, meaning one with no nulls; other columns are
never compared. The row with the highest ``gid`` is kept. The *watermark* is the highest ``gid``
before a delivery, given as a number or a SQL expression. Only keys that occur above it are
checked, so the search scales with the size of the delivery rather than the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import all_not_null
from registerkit.operators.bloom import bloom_prefilter
from registerkit.operators.ordered import with_neighbours
from registerkit.operators.relational import distinct_on, skew_join
from registerkit.session import checkpoint, scratch_table

Watermark = int | str


def drop_superseded_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest row per key, using one shuffle. Rows with a null in the key are all kept."""
    null_key_discriminator = f"IF({all_not_null(keys)}, NULL, gid)"
    return distinct_on(df, [*keys, null_key_discriminator], ["gid DESC"])


def key_counts(df: DataFrame, keys: Sequence[str], watermark: Watermark) -> DataFrame:
    """Return the highest gid (``winner_gid``) and the row counts for each complete key.

    ``new_rows`` counts rows above the watermark and ``old_rows`` those at or below it.
    """
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.expr("max(gid) AS winner_gid"),
            F.expr(f"count_if(gid > {watermark}) AS new_rows"),
            F.expr(f"count_if(gid <= {watermark}) AS old_rows"),
        )
    )


def summarise_new_keys(
    df: DataFrame, keys: Sequence[str], watermark: Watermark
) -> DataFrame:
    """Return ``winner_gid`` and ``new_rows`` per key, reading only rows above the watermark."""
    return key_counts(df.filter(f"gid > {watermark}"), keys, watermark).drop("old_rows")


def find_candidate_duplicate_keys(
    df: DataFrame, keys: Sequence[str], watermark: Watermark
) -> DataFrame:
    """Return keys that may have duplicates, based on the new rows alone."""
    return (
        summarise_new_keys(df, keys, watermark)
        if watermark
        else find_batch_duplicates(df, keys, watermark)
    )


def find_batch_duplicates(
    df: DataFrame, keys: Sequence[str], watermark: Watermark
) -> DataFrame:
    """Return keys that are duplicated within the new rows."""
    return summarise_new_keys(df, keys, watermark).filter("new_rows > 1")


def find_cross_batch_duplicates(
    df: DataFrame, keys: Sequence[str], watermark: Watermark
) -> DataFrame:
    """Return keys that occur in both new and existing rows."""
    return key_counts(_filter_to_new_keys(df, keys, watermark), keys, watermark).filter(
        "old_rows > 0"
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], watermark: Watermark
) -> DataFrame:
    """Return the distinct keys that the new rows duplicate, within the batch or across batches."""
    return key_counts(_filter_to_new_keys(df, keys, watermark), keys, watermark).filter(
        "new_rows + old_rows > 1"
    )


def split_duplicates(
    df: DataFrame, latest_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(retained, removed)`` rows.

    A row is removed if ``latest_df`` has a higher ``winner_gid`` for its key. Removed rows record
    that gid in ``replaced_by``.
    """
    latest_df = latest_df.selectExpr(*keys, "winner_gid AS replaced_by")
    joined_df = skew_join(df, latest_df, keys, "left").select(
        *df.columns, "replaced_by"
    )
    retained_df = joined_df.filter("replaced_by IS NULL OR gid >= replaced_by").drop(
        "replaced_by"
    )
    return retained_df, joined_df.filter("gid < replaced_by")


def deduplicate(
    df: DataFrame, keys: Sequence[str], watermark: Watermark = 0
) -> tuple[DataFrame, DataFrame]:
    """Keep the latest row of each key seen above the watermark; return ``(retained, removed)``.

    Keys whose rows are all at or below the watermark are left as they are. A watermark of 0
    deduplicates the whole table.
    """
    return split_duplicates(
        df, find_candidate_duplicate_keys(df, keys, watermark), keys
    )


def trace_replacements(
    df: DataFrame, keys: Sequence[str], watermark: Watermark = 0
) -> DataFrame:
    """Return the rows :func:`deduplicate` removes, each linked to the next new row with its key.

    ``replaced_by`` is that row's gid and ``replaced_in`` its delivery. This computes in one pass
    what deduplicating after each of several deliveries would have removed.
    """
    candidates_df = df.filter(all_not_null(keys))
    if watermark:
        candidates_df = checkpoint(_filter_to_new_keys(candidates_df, keys, watermark))
    successor_exprs = {
        "replaced_by": f"IF(gid > {watermark}, gid, NULL)",
        "replaced_in": f"IF(gid > {watermark}, file_id, NULL)",
    }
    with_successor_df = with_neighbours(
        candidates_df, keys, ["gid"], after=successor_exprs
    )
    return with_successor_df.filter("replaced_by IS NOT NULL")


def find_payload_changes(
    df: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return superseded rows with their ``winner_gid`` and comma-separated ``changed_columns``."""
    _, superseded_df = deduplicate(df.select("gid", *keys), keys)
    payloads_df = df.selectExpr("gid", f"struct({', '.join(compare_cols)})")
    pairs_df = superseded_df.join(payloads_df.toDF("gid", "old"), "gid").join(
        payloads_df.toDF("replaced_by", "new"), "replaced_by"
    )
    changed_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    return pairs_df.selectExpr(
        "gid",
        *keys,
        "replaced_by AS winner_gid",
        f"concat_ws(',', {changed_sql}) AS changed_columns",
    )


def _filter_to_new_keys(
    df: DataFrame, keys: Sequence[str], watermark: Watermark
) -> DataFrame:
    """Keep rows whose key occurs above the watermark, shuffling very few other rows."""
    new_keys_df = scratch_table(summarise_new_keys(df, keys, watermark).select(*keys))
    return skew_join(
        bloom_prefilter(df, new_keys_df, keys, new_keys_df.count()),
        new_keys_df,
        keys,
        "left_semi",
    )

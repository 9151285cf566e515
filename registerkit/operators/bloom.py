"""Bloom filters that drop most non-matching rows before a join shuffles them.

Spark only injects a runtime Bloom filter for up to a few megabytes of keys. This module uses a
split-block Bloom filter, as in Parquet: a key sets one bit in each of its block's eight words. The
blocks are rows of a small table, so an aggregate builds the filter and a broadcast join applies it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.operators.relational import skew_join

# Caps the filter's bit array at 64 MB.
MOST_BLOCKS = 1 << 20
_WORDS = 8
# These load factors give false positive rates of about 1 in 1,000 and 1 in 3, respectively.
_KEYS_PER_BLOCK = 32
_MOST_KEYS_PER_BLOCK = 128


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Keep rows whose key is among the ``count`` rows of ``keys_df``, plus some false positives.

    The key columns must have the same types on both sides. ``df`` is not shuffled, and is
    returned unfiltered if there are too many keys for the filter to be selective.
    """
    return (
        df.join(*_build_bloom_filter(keys_df, keys, count), "left_semi")
        if _fits_in_filter(count)
        else df
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact semi-join that shuffles few non-matching rows. Reads ``keys_df`` three times."""
    candidates_df = bloom_prefilter(df, keys_df, keys, keys_df.count())
    return skew_join(candidates_df, keys_df.select(*keys).distinct(), keys, "left_semi")


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame, count: int) -> DataFrame:
    """Run an exact anti-join on all columns of ``exclude_df``, which has ``count`` rows.

    ``df`` is scanned twice, and only rows that match the Bloom filter are shuffled. If there are
    too many keys for a filter, it is scanned once and shuffled in full.
    """
    keys = exclude_df.columns
    exclude_df = exclude_df.to(df.select(*keys).schema.toNullable())
    candidates_df = bloom_prefilter(df, exclude_df, keys, count)
    unmatched_df = candidates_df.join(
        exclude_df.hint("merge"), keys, "left_anti"
    ).select(*df.columns)
    if not _fits_in_filter(count):
        return unmatched_df
    return df.join(*_build_bloom_filter(exclude_df, keys, count), "left_anti").union(
        unmatched_df
    )


def _fits_in_filter(count: int) -> bool:
    return count <= MOST_BLOCKS * _MOST_KEYS_PER_BLOCK


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str], count: int
) -> tuple[DataFrame, Column]:
    """Return the filter's blocks and the join condition that tests a row for membership."""
    num_blocks = min(count // _KEYS_PER_BLOCK + 1, MOST_BLOCKS)
    key_sql = ", ".join(keys)
    block_id = f"pmod(hash({key_sql}), {num_blocks})"
    bit_positions = (
        f"int(shiftright(xxhash64({key_sql}), {6 * word}) & 63)"
        for word in range(_WORDS)
    )
    masks = {
        f"_word{word}": f"shiftleft(1L, {pos})"
        for word, pos in enumerate(bit_positions)
    }
    word_aggs = (F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_filter = keys_df.groupBy(F.expr(f"{block_id} AS _block")).agg(*word_aggs)
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in masks.items()
    )
    return F.broadcast(bloom_filter), F.expr(f"{block_id} = _block AND {all_bits_set}")

"""Bounded training samples whose size and cost to the caller do not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate rows per requested row, to allow for duplicates.
_OVERSAMPLING_FACTOR = 4


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest ``key`` hashes.

    A plain top-k would collect ``max_rows`` rows from every partition, so rows are first filtered
    to the low end of the hash range. A table of mostly duplicates may therefore yield fewer rows.
    The sample does not depend on how ``df`` is partitioned.
    """
    hash_range = min(
        2**64 * _OVERSAMPLING_FACTOR * max_rows // max(df.count(), 1), 2**64 - 1
    )
    candidates = df.filter(F.xxhash64(key) <= hash_range - 2**63)
    return candidates.distinct().orderBy(F.xxhash64(key)).limit(max_rows)

"""Archive superseded rows when duplicates of a key may arrive out of order.

Each batch orders all live and archived rows for the keys it touches and assigns each row its
successor. A live row with a successor is removed and archived. An archived row whose successor is
now a late-arriving row gets a corrected entry. Writes are append-only, so a batch writes only
what it changes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.jobs.deduplicate import move_to_archive
from registerkit.model import ARCHIVE, KEY_STATE, LOAD_LOG, Specs
from registerkit.operators.ordered import with_neighbours
from registerkit.operators.relational import union_all
from registerkit.session import checkpoint, scratch_table, run_concurrently
from registerkit.sources.store import Transaction, removed_table
from registerkit.streaming.keys import (
    ROW,
    build_key_entries,
    lookup_key_entries,
    with_origins,
)


class DeduplicationResult(NamedTuple):
    """Removed row counts per table, and ``(table_name, file_id, dup_count)`` count deltas."""

    removed_rows: dict[str, int]
    dup_counts: DataFrame


def archive_superseded_rows(
    pending: Transaction, keyed_specs: Specs, order_by_origin: bool = False
) -> DeduplicationResult:
    """Deduplicate the tables in ``keyed_specs`` for the keys appended in this transaction.

    Duplicates are ordered by gid or, with ``order_by_origin``, by their delivery and record in the
    load log. Must be called within :func:`~registerkit.streaming.keys.keeping_keys`.
    """
    new_entries = union_all(
        build_key_entries(pending.appended(name), keyed_specs[name])
        for name in keyed_specs
    )
    new_entries = scratch_table(with_origins(new_entries, pending.appended(LOAD_LOG)))
    candidates = new_entries.selectExpr("*", "true AS is_new")
    if KEY_STATE in pending:
        candidates = checkpoint(
            union_all([candidates, lookup_key_entries(pending, new_entries)])
        )

    # Rows that were not loaded from delivery records have a null origin and sort first.
    order_by = (
        ["delivery", "source_part", "record_id", "gid"] if order_by_origin else ["gid"]
    )
    can_supersede = "delivery IS NOT NULL" if order_by_origin else "true"
    lookahead_exprs = {
        "next": f"IF({can_supersede}, struct(gid, file_id, is_new), NULL)",
        # The monthly job may have ordered deliveries differently. Always keep the last live row.
        "outlived": "IF(was_by IS NULL, true, NULL)",
    }
    successor = "IF(outlived AND (was_by IS NULL OR next.is_new), next, NULL)"
    resolved = checkpoint(
        with_neighbours(candidates, ["key"], order_by, after=lookahead_exprs)
        .selectExpr(
            "*",
            f"{successor}.gid AS replaced_by",
            f"{successor}.file_id AS replaced_in",
        )
        .filter("is_new OR replaced_by IS NOT NULL")
        .drop("is_new", *lookahead_exprs)
    )
    changes = resolved.filter("replaced_by IS NOT NULL")
    update_exprs = {
        "was_by": "replaced_by",
        "was_in": "replaced_in",
        "revision": "revision + 1",
    }
    entries = resolved.select(
        *(F.expr(update_exprs.get(c, c)).alias(c) for c in new_entries.columns)
    )

    _update_archive_entries(pending, changes.filter("was_by IS NOT NULL"))
    removed_rows, _ = run_concurrently(
        pending.spark,
        lambda: move_to_archive(pending, changes.filter("was_by IS NULL"), keyed_specs),
        lambda: pending.write(append={KEY_STATE: entries}),
    )
    increments = changes.selectExpr(
        "table_name", "replaced_in AS file_id", "1L AS dup_count"
    )
    decrements = changes.filter("was_by IS NOT NULL").selectExpr(
        "table_name", "was_in", "-1L"
    )
    return DeduplicationResult(removed_rows, increments.union(decrements))


def _update_archive_entries(pending: Transaction, changes: DataFrame) -> None:
    """Replace the archive entries of rows that have a new successor."""
    if ARCHIVE in pending and not changes.isEmpty():
        successors = changes.selectExpr(*ROW, "replaced_by", "replaced_in AS file_id")
        corrected = (
            pending[ARCHIVE].drop("replaced_by", "file_id").join(successors, ROW)
        )
        superseded = changes.selectExpr(*ROW, "was_by AS replaced_by")
        pending.write(append={ARCHIVE: corrected, removed_table(ARCHIVE): superseded})

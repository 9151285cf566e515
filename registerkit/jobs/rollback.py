"""Roll back a bad delivery using only the current tables and the archive."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.formats import unpack_json
from registerkit.functions.sql import string_literals
from registerkit.jobs.compact import compact
from registerkit.jobs.declare import get_register_specs
from registerkit.jobs.ledger import finish_deliveries
from registerkit.jobs.removal import delete_where
from registerkit.model import ARCHIVE, LEDGER, LOAD_LOG, STATISTICS, TableSpec
from registerkit.plans.statistics import get_latest_file_id
from registerkit.session import map_concurrently
from registerkit.sources.store import Store, Transaction, removed_table


def roll_back_delivery(store: Store, file_id: int) -> None:
    """Revert the latest delivery and mark it Error. Derived tables update on the next refresh."""
    if file_id != get_latest_file_id(store):
        raise ValueError(f"delivery {file_id} is not the latest in the register")
    with store.transaction() as txn:
        revert_delivery_rows(txn, file_id)
        if LEDGER in store:
            ledger_entry = store[LEDGER].filter(f"file_id = {file_id}")
            finish_deliveries(txn, ledger_entry, "Error", datetime.now(timezone.utc))


def revert_delivery_rows(txn: Transaction, file_id: int) -> None:
    """Delete a delivery's rows, archive, statistics and load log, and restore the rows it replaced.

    Only folders containing rows from the delivery are rewritten. A replaced row is restored from
    the archive if compaction has dropped it; otherwise its tombstone is simply removed.
    """
    predicate = f"file_id = {file_id}"
    specs = get_register_specs(txn)
    # Compact first: an entry superseded by a stream could be written again once the gids are freed.
    if removed_table(ARCHIVE) in txn:
        compact(txn, [ARCHIVE])
    archived = txn[ARCHIVE].filter(predicate)

    def revert_table(name: str) -> None:
        if name in specs and specs[name].key:
            _restore_archived_rows(txn, specs[name], archived, predicate)
        delete_where(txn, name, predicate)

    names = [name for name in (*specs, ARCHIVE, STATISTICS, LOAD_LOG) if name in txn]
    map_concurrently(txn.spark, revert_table, names)


def unarchive(archive: DataFrame, spec: TableSpec, **extra_columns: str) -> DataFrame:
    """Reconstruct a table's original rows from the archive.

    ``extra_columns`` maps output names to additional archive columns to include.
    """
    entries = archive.filter(f"table_name = {string_literals(spec.name)}")
    extra_exprs = [F.col(column).alias(name) for name, column in extra_columns.items()]
    rest = F.inline(F.array(unpack_json("rest", spec.rest)))
    unpacked = entries.select("gid", *spec.archived_key, *extra_exprs, rest)
    return unpacked.select(*spec.schema.names, *extra_columns)


def _restore_archived_rows(
    txn: Transaction, spec: TableSpec, archived: DataFrame, predicate: str
) -> None:
    """Restore archived rows, excluding the delivery's own rows, which match ``predicate``.

    Tombstones are removed for both the restored rows and the delivery's own rows.
    """
    to_restore = unarchive(archived, spec).filter(f"NOT {predicate}")
    replacements = {}
    if removed_table(spec.name) in txn:
        tombstones = txn[removed_table(spec.name)]
        delivery_gids = txn.written(spec.name).filter(predicate).select("gid")
        cleared_gids = to_restore.select("gid").union(delivery_gids)
        replacements = {
            removed_table(spec.name): tombstones.join(cleared_gids, "gid", "left_anti")
        }
        to_restore = to_restore.join(tombstones, "gid", "left_anti")
    txn.write(replace=replacements, append={spec.name: to_restore.orderBy("gid")})

"""Incrementally maintain a table with one current row per entity from a stream of versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from registerkit.model import ID
from registerkit.operators.relational import distinct_on, skew_join
from registerkit.operators.temporal import has_begun
from registerkit.plans.register import Register
from registerkit.session import scratch_table
from registerkit.sources.store import Store, Transaction, removed_table
from registerkit.streaming.sink import write_to_store


def current_table_name(name: str) -> str:
    """Return the name of the table that stores a register table's current rows."""
    return f"current_{name}"


def stream_current_versions(
    df: DataFrame, store: Store, name: str, as_of: datetime, every: str | None = None
) -> StreamingQuery:
    """Maintain the last-loaded version existing at ``as_of`` for each entity in table ``name``.

    When a late-arriving row closes that version, another must replace it. All candidate versions
    are therefore stored too, and each batch recomputes the entities it affects. The result is
    independent of arrival order. Each batch tombstones rows that are no longer current and appends
    their replacements, tagged with the store version in which they became current.
    """
    target = current_table_name(name)
    candidates_table = f"{current_table_name(name)}_candidates"

    def update_current_rows(txn: Transaction, batch: DataFrame) -> None:
        affected_ids = scratch_table(batch.select(ID).distinct(), reader=store.spark)
        txn.write(append={candidates_table: batch})
        versions = skew_join(txn[candidates_table], affected_ids, [ID], "left_semi")
        existing = Register({name: versions}, as_of).existing(name)
        latest = distinct_on(existing, [ID], ["gid DESC"])
        if target in txn:
            latest = scratch_table(latest)
            stored = (
                txn[target]
                .join(affected_ids, ID, "left_semi")
                .select("gid", "since_version")
            )
            stored = scratch_table(stored)
            txn.write(
                append={removed_table(target): stored.join(latest, "gid", "left_anti")}
            )
            latest = latest.join(stored, "gid", "left_anti")
        txn.write(append={target: with_since_version(latest)})

    def with_since_version(versions: DataFrame) -> DataFrame:
        return versions.selectExpr("*", f"{store.version + 1}L AS since_version")

    store.declare(candidates_table, df.schema)
    store.declare(target, with_since_version(df).schema)
    return write_to_store(
        df.filter(has_begun(as_of)), store, target, update_current_rows, every
    )

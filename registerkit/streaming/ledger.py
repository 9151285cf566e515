"""Incremental ledger updates from a stream of change statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from registerkit.jobs.ledger import merge_changes
from registerkit.sources.store import Store
from registerkit.streaming.sink import write_to_store


def stream_changes(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply updates and deletes arriving in ``change_id`` order, recording history and rejections.

    There is no watermark: ``issued_at`` only timestamps the row, so late changes are never dropped.
    """
    return write_to_store(changes, store, "ledger", merge_changes, every)

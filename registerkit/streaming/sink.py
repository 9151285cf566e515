"""Streaming sink that writes each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from registerkit.jobs.compact import merge_appended_folders
from registerkit.session import scratch_scope, scratch_table
from registerkit.sources.store import Store, Transaction


def write_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
    stateful_mode: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes of ``apply_batch`` together with the batch ID.

    Spark may replay the last batch after a restart; the stored ID is used to skip it if it was
    already committed. Offsets are checkpointed in the store under ``name``. The query runs every
    ``trigger_interval``, such as ``"1 hour"``, or if unset, processes available input and stops.
    For a stateful stream, pass its output mode as ``stateful_mode``.
    Small appends are compacted along the way, so table folders do not accumulate with each batch.
    """

    @scratch_scope(store.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if stateful_mode:
            # A stateful batch must be computed exactly once, even if it is then skipped. Switch to
            # the store's session, because adaptive execution is disabled in the streaming session.
            batch_df = scratch_table(batch_df, reader=store.spark)
        # A query that lost its checkpoint restarts at batch 0 with a new query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_key = f"last_batch:{name}:{query_id}"
        store.reload()
        if batch_id > store.state.get(last_batch_key, -1):
            with store.transaction() as pending:
                apply_batch(pending, batch_df)
                merge_appended_folders(pending)
                pending.state[last_batch_key] = batch_id

    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(stateful_mode or "append")
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )

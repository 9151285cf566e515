"""Streaming ingestion of ZIP deliveries, raw records and register rows.

A key can recur at any time, and the latest row must be kept. Streaming ``dropDuplicates`` keeps
the first row and watermarks evict keys, so the state is held in a store table; see :mod:`.keys`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registerkit import model
from registerkit.functions.sql import per_table_value, string_literals
from registerkit.jobs.declare import declare_tables, get_register_specs
from registerkit.jobs.ledger import finish_deliveries
from registerkit.jobs.load import Loaded, Size, append_records
from registerkit.jobs.refresh import refresh
from registerkit.model import (
    ARCHIVE,
    BEGIN,
    LEDGER,
    LOAD_LOG,
    QUARANTINE,
    STATISTICS,
    TABLE_SIZES,
)
from registerkit.operators.relational import union_all, upsert
from registerkit.plans import ledger
from registerkit.session import create_literal_df, scratch_table, run_concurrently
from registerkit.sources.exchange import read_archive_table
from registerkit.sources.records import Records, parse_json_records, read_json_records
from registerkit.sources.store import Store, Transaction, Version
from registerkit.streaming.keys import keeping_keys
from registerkit.streaming.receipts import (
    RECEIPT_SCHEMA,
    RECEIPTS_TABLE,
    build_new_receipts,
)
from registerkit.streaming.sink import write_to_store
from registerkit.streaming.successors import archive_superseded_rows

DELIVERY_PROGRESS = "delivery_progress"
_DELIVERY_TABLE_KEY = ["file_id", "table_name"]
_RECORD_KEY = ["file_id", "record_id"]
_TABLE_SIZES_SCHEMA = model.struct(
    table_name=model.STRING, row_count=model.LONG, max_gid=model.LONG
)


def stream_deltas(
    raw: DataFrame,
    store: Store,
    refresh_at: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load and deduplicate raw records as they arrive, updating the ledger and statistics.

    Records are ordered by ``file_id`` and ``record_id``, regardless of which batch they arrive in.
    Records already loaded or quarantined by any job are skipped. Only pending deliveries are
    marked Updated. If ``refresh_at`` is set, the derived tables are refreshed with each batch.
    Tables declared in the store are loaded in the same way as the built-in ones.
    """

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        if (min_file_id := batch.selectExpr("min(file_id)").first()[0]) is None:
            return
        new_records = batch.dropDuplicates(_RECORD_KEY).join(
            _read_processed_records(txn, min_file_id), _RECORD_KEY, "left_anti"
        )
        new_records = scratch_table(new_records, reader=store.spark)
        if new_records.isEmpty():
            return
        pending = ledger.get_pending_deliveries(txn[LEDGER]).join(
            new_records.select("file_id").distinct(), "file_id"
        )
        records = read_json_records(new_records, get_register_specs(txn))
        deliveries = (
            union_all([_read_processed_records(txn, min_file_id), new_records])
            .select("file_id")
            .distinct()
        )
        run_concurrently(
            store.spark,
            lambda: _ingest_records(txn, records, deliveries, by_origin=True),
            lambda: finish_deliveries(
                txn, pending, "Updated", datetime.now(timezone.utc)
            ),
        )
        if refresh_at:
            refresh(txn, refresh_at)

    return write_to_store(raw, store, "deltas", load_batch, every)


def stream_archives(
    archives: DataFrame,
    store: Store,
    extra_specs: Iterable[model.TableSpec] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Load and deduplicate ZIP deliveries as they arrive, including the tables in ``extra_specs``.

    ``archives`` must supply complete deliveries as ``(archive_id, file_id, content)``. Deliveries
    that are not pending in the ledger are skipped. A delivery with a corrupt archive loads nothing
    and is marked Error without blocking others. Corrupt archives and invalid records are
    quarantined, and every archive gets a receipt; see :mod:`.receipts`.
    """
    declare_tables(store, extra_specs)
    store.declare(RECEIPTS_TABLE, RECEIPT_SCHEMA)

    def load_batch(txn: Transaction, batch: DataFrame) -> None:
        all_pending = ledger.get_pending_deliveries(txn[LEDGER]).select("file_id")
        received = scratch_table(
            batch.select("archive_id", "file_id"), reader=store.spark
        )
        pending = scratch_table(
            all_pending.join(received.select("file_id").distinct(), "file_id")
        )
        rejected = (
            txn[QUARANTINE].limit(0)
            if pending.isEmpty()
            else load_archives(txn, batch, pending)
        )
        txn.write(
            append={
                RECEIPTS_TABLE: build_new_receipts(
                    received, pending, rejected, txn[RECEIPTS_TABLE]
                )
            }
        )

    def load_archives(
        txn: Transaction, batch: DataFrame, pending: DataFrame
    ) -> DataFrame:
        records = read_archive_table(
            pending.join(batch, "file_id"), get_register_specs(txn)
        )
        failed = scratch_table(records.incomplete())
        complete = pending.join(failed, "file_id", "left_anti")
        valid_by_table = {
            name: df.join(failed, "file_id", "left_anti")
            for name, df in records.readable.items()
        }

        def update_ledger() -> None:
            for deliveries, status in ((complete, "Updated"), (failed, "Error")):
                finish_deliveries(txn, deliveries, status, datetime.now(timezone.utc))

        loadable = Records(valid_by_table, records.rejected)
        run_concurrently(
            store.spark, lambda: _ingest_records(txn, loadable, complete), update_ledger
        )
        return records.rejected

    return write_to_store(archives, store, "archives", load_batch, every)


def stream_versions(
    df: DataFrame, store: Store, name: str, every: str | None = None
) -> StreamingQuery:
    """Append rows with preassigned gids to a register table and archive superseded duplicates.

    Rows may arrive in any order. Rows whose gid is already stored or archived are skipped.
    """

    def append_batch(txn: Transaction, batch: DataFrame) -> None:
        if name in txn:
            min_gid = batch.selectExpr("coalesce(min(gid), 0)").first()[0]
            archived = txn.written(ARCHIVE).filter(
                f"table_name = {string_literals(name)}"
            )
            existing_gids = (
                txn.written(name).select("gid").union(archived.select("gid"))
            )
            batch = batch.join(
                existing_gids.filter(f"gid >= {min_gid}"), "gid", "left_anti"
            )
        with keeping_keys(txn):
            txn.write(append={name: batch})
            txn.tables.pop(TABLE_SIZES, None)
            if (spec := get_register_specs(txn)[name]).key:
                archive_superseded_rows(txn, {name: spec})

    return write_to_store(df, store, f"versions-{name}", append_batch, every)


def stream_progress(
    raw: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts of total and invalid records per delivery and table."""
    counts = (
        parse_json_records(raw, get_register_specs(store))
        .groupBy(*_DELIVERY_TABLE_KEY)
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count(reason) AS unreadable_count"),
            F.expr("max(record_id) AS last_record_id"),
            F.expr(f"min({BEGIN}) FILTER (WHERE reason IS NULL) AS oldest_begin"),
        )
    )

    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.write(
            replace={
                DELIVERY_PROGRESS: upsert(
                    txn[DELIVERY_PROGRESS], batch, _DELIVERY_TABLE_KEY
                )
            }
        )

    store.declare(DELIVERY_PROGRESS, counts.schema)
    return write_to_store(
        counts, store, DELIVERY_PROGRESS, upsert_batch, every, stateful_mode="update"
    )


def _read_processed_records(snapshot: Version, min_file_id: int) -> DataFrame:
    """Return the keys of loaded and quarantined raw records from ``min_file_id`` onwards."""
    logs = (
        snapshot[name].select(*_RECORD_KEY, "source_part")
        for name in (LOAD_LOG, QUARANTINE)
    )
    return (
        union_all(logs)
        .filter(f"file_id >= {min_file_id} AND source_part = ''")
        .select(*_RECORD_KEY)
    )


def _ingest_records(
    txn: Transaction, records: Records, deliveries: DataFrame, by_origin: bool = False
) -> None:
    """Append the records, archive duplicates and update the statistics for ``deliveries``.

    Table sizes are persisted between batches, so only the first batch needs a full row count.
    """
    keyed_specs = {
        name: spec for name, spec in get_register_specs(txn).items() if spec.key
    }
    with keeping_keys(txn):
        size_rows = txn[TABLE_SIZES].collect() if TABLE_SIZES in txn else []
        load_results = append_records(
            txn, records, {name: Size(*size) for name, *size in size_rows}
        )
        removed_counts, dup_counts = archive_superseded_rows(
            txn, keyed_specs, by_origin
        )
        sizes = {
            t.table_name: Size(
                t.row_count - removed_counts.get(t.table_name, 0), t.max_gid
            )
            for t in load_results
        }
        load_log = txn.appended(LOAD_LOG)
        inserts = load_log.selectExpr(
            *_DELIVERY_TABLE_KEY, "1L AS new_rows", "gid AS max_gid"
        )
        updated_stats = _recompute_statistics(
            txn, deliveries, union_all([inserts, dup_counts]), load_results, sizes
        )
        size_rows = [
            {"table_name": name, **size._asdict()} for name, size in sizes.items()
        ]
        txn.write(
            replace={
                STATISTICS: upsert(txn[STATISTICS], updated_stats, _DELIVERY_TABLE_KEY),
                TABLE_SIZES: create_literal_df(
                    txn.spark, size_rows, _TABLE_SIZES_SCHEMA
                ),
            }
        )


def _recompute_statistics(
    snapshot: Version,
    deliveries: DataFrame,
    changes: DataFrame,
    load_results: list[Loaded],
    sizes: dict[str, Size],
) -> DataFrame:
    """Recompute statistics for the latest deliveries as if each had arrived complete and in order.

    A table's row count after each delivery is derived backwards from its current row count.
    """
    specs = get_register_specs(snapshot)
    keyed_tables = string_literals(*(name for name in specs if specs[name].key))
    spine = deliveries.selectExpr(
        "file_id", f"explode(array({string_literals(*specs)})) AS table_name"
    )
    existing_stats = snapshot[STATISTICS].join(deliveries, "file_id", "left_semi")
    totals = (
        union_all(
            [spine, existing_stats, changes.join(deliveries, "file_id", "left_semi")]
        )
        .groupBy(*_DELIVERY_TABLE_KEY)
        .agg(
            F.expr("coalesce(sum(new_rows), 0) AS new_rows"),
            F.expr("coalesce(sum(dup_count), 0) AS dups"),
            F.expr("max(max_gid) AS own_gid"),
        )
    )
    current_count = per_table_value(
        {name: size.row_count for name, size in sizes.items()}
    )
    high_water_mark = per_table_value(
        {result.table_name: result.mark for result in load_results}
    )
    asc_window = "OVER (PARTITION BY table_name ORDER BY file_id)"
    desc_window = "OVER (PARTITION BY table_name ORDER BY file_id DESC)"
    return scratch_table(
        totals.selectExpr(
            *_DELIVERY_TABLE_KEY,
            "new_rows",
            f"{current_count} + new_rows + sum(dups - new_rows) {desc_window} AS row_count",
            f"coalesce(max(own_gid) {asc_window}, {high_water_mark}) AS max_gid",
            f"IF(table_name IN ({keyed_tables}), dups, NULL) AS dup_count",
        )
    )

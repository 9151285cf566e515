"""Monthly job: load a delivery, record statistics, archive duplicates and refresh derived tables.

Each step commits separately and the store tracks the in-progress delivery, so an interrupted job
resumes where it stopped. If a step fails, the register is rolled back to its state before the
delivery, and the delivery is marked Error and never retried.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit.jobs.compact import compact_and_analyze
from registerkit.jobs.declare import declared_tables, get_register_specs
from registerkit.jobs.deduplicate import (
    deduplicate_delivery,
    deduplicate_tables,
    record_statistics,
)
from registerkit.jobs.ledger import register_download, finish_deliveries
from registerkit.jobs.load import append_records
from registerkit.jobs.reclaim import reclaim_if_needed
from registerkit.jobs.refresh import refresh_all
from registerkit.jobs.rollback import revert_delivery_rows
from registerkit.jobs.setup import create_store
from registerkit.jobs.snapshots import (
    AFTER_CLEANING,
    BEFORE_CLEANING,
    find_best_base_snapshot,
    snapshot_root,
    snapshot_tables,
)
from registerkit.model import (
    ARCHIVE,
    COLUMN_STATISTICS,
    KEYED_TABLES,
    LEDGER,
    LOAD_LOG,
    QUARANTINE,
    REGISTER,
    REGISTRY,
    REGISTRY_HISTORY,
    SCHEMAS,
    STATISTICS,
    Specs,
    Tables,
)
from registerkit.operators.numbering import assign_dense_ids
from registerkit.plans import ledger
from registerkit.plans.derived import DERIVATIONS
from registerkit.session import create_literal_df, run_concurrently
from registerkit.sources.exchange import read_archives
from registerkit.sources.files import HadoopFileSystem
from registerkit.sources.folders import UnreadFiles, read_dump
from registerkit.sources.records import Records, read_json_records
from registerkit.sources.store import Store

log = logging.getLogger(__name__)

# Returns the records of the delivery with the given file_id.
DeliverySource = Callable[[int], Records]

_UNDER_WAY = "delivery_under_way"


class DeliveryRejectedError(Exception):
    """Raised when a delivery cannot be loaded because of a problem with its own content."""


@dataclass(frozen=True)
class DeliveryOptions:
    """Options for processing deliveries.

    ``refresh_at`` is the as-of time for derived tables; if unset, the refresh and the post-refresh
    snapshot are skipped. ``snapshots`` is the snapshot folder; if unset, no snapshots are taken.
    A delivery's second snapshot is based on its first. The first is based on ``snapshot_base`` if
    given, or on the closest existing snapshot if ``incremental`` is set. ``checksums`` allows both
    to be verified later.

    ``strict`` rejects a delivery with any malformed record instead of loading the valid ones. A
    delivery with a corrupt archive is always rejected, as is an empty one unless ``may_be_empty``
    is set. ``compact`` compacts and analyzes the tables before the refresh. Otherwise, soft-deleted
    rows are purged only where many have accumulated; see :mod:`.reclaim`.
    """

    refresh_at: datetime | None = None
    snapshots: str | None = None
    strict: bool = False
    may_be_empty: bool = False
    snapshot_base: str | None = None
    compact: bool = False
    checksums: bool = False
    incremental: bool = False
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc)


@dataclass(frozen=True)
class DeliveryOutcome:
    """Result of processing a delivery: Updated, or Error if ``error`` is set."""

    file_id: int
    removed_rows: int = 0
    error: Exception | None = None

    def raise_unless_refused(self) -> None:
        """Re-raise the error, if any, unless it is a :class:`DeliveryRejectedError`."""
        if self.error and not isinstance(self.error, DeliveryRejectedError):
            raise self.error


def json_source(raw: DataFrame, specs: Specs = REGISTER) -> DeliverySource:
    """Create a source over a table of raw JSON records; only the requested delivery is parsed."""
    return lambda file_id: read_json_records(raw.filter(f"file_id = {file_id}"), specs)


def download_source(store: Store, folder: str) -> DeliverySource:
    """Create a source over a folder of zip files and dumps, using the file names in the ledger."""
    downloads = HadoopFileSystem(store.spark, folder)
    if not downloads.exists(""):
        raise FileNotFoundError(f"there is no folder {downloads.root}")

    def read_delivery(file_id: int) -> Records:
        ledger_entry = store[LEDGER].filter(f"file_id = {file_id}")
        file_name = ledger_entry.selectExpr(ledger.FILE_NAME).first()[0]
        if not file_name or not downloads.exists(file_name):
            raise DeliveryRejectedError(f"it has not been downloaded as {file_name!r}")
        reader = read_archives if file_name.lower().endswith(".zip") else read_dump
        try:
            return reader(
                store.spark,
                f"{downloads.root}/{file_name}",
                file_id,
                get_register_specs(store),
            )
        except UnreadFiles as error:
            raise DeliveryRejectedError(str(error)) from error

    return read_delivery


def process_next_delivery(
    store: Store, source: DeliverySource, options: DeliveryOptions = DeliveryOptions()
) -> DeliveryOutcome | None:
    """Resume the in-progress delivery, or otherwise process the oldest pending one, if any."""
    if _UNDER_WAY in store.state:
        return process_delta(store, store.state[_UNDER_WAY], source, options)
    oldest = ledger.get_oldest_pending(store[LEDGER]).select("file_id").first()
    return (
        None
        if oldest is None
        else process_delta(store, oldest.file_id, source, options)
    )


def process_delta(
    store: Store,
    file_id: int,
    source: DeliverySource,
    options: DeliveryOptions = DeliveryOptions(),
) -> DeliveryOutcome:
    """Run all remaining steps for a pending or in-progress delivery."""
    if _UNDER_WAY in store.state:
        if store.state[_UNDER_WAY] != file_id:
            raise ValueError(
                f"delivery {store.state[_UNDER_WAY]} has to be finished first"
            )
    elif (
        ledger.get_pending_deliveries(store[LEDGER])
        .filter(f"file_id = {file_id}")
        .isEmpty()
    ):
        raise ValueError(f"delivery {file_id} is not pending")

    def take_snapshot(version: Store, stage: str, base: str | None) -> None:
        snapshot_tables(
            version, options.snapshots, file_id, stage, base, options.checksums
        )

    def snapshot_loaded_version() -> None:
        if options.snapshots:
            loaded_version = _get_loaded_version(store)
            base = options.snapshot_base
            if options.incremental and not base:
                base = find_best_base_snapshot(loaded_version, options.snapshots)
            take_snapshot(loaded_version, BEFORE_CLEANING, base)

    try:
        if _UNDER_WAY not in store.state:
            _load_delivery(store, file_id, source(file_id), options)
        _, removed_count = run_concurrently(
            store.spark,
            snapshot_loaded_version,
            lambda: deduplicate_delivery(store, file_id),
        )
        if declared_specs := declared_tables(store):
            removed_count += deduplicate_tables(store, file_id, declared_specs.values())
        log.info("delivery %s: removed %s duplicates", file_id, removed_count)
        if options.compact:
            compact_and_analyze(store)
        else:
            with store.transaction() as pending:
                reclaim_if_needed(pending, get_register_specs(store))
        if options.refresh_at:
            refresh_all(store, options.refresh_at)
            if options.snapshots:
                pre_dedup_snapshot = snapshot_root(
                    options.snapshots, file_id, BEFORE_CLEANING
                )
                take_snapshot(store, AFTER_CLEANING, pre_dedup_snapshot)
    except Exception as error:
        log.error("delivery %s failed: %s", file_id, error)
        _abort_delivery(store, file_id, options)
        return DeliveryOutcome(file_id, error=error)
    with store.transaction() as pending:
        del pending.state[_UNDER_WAY]
    return DeliveryOutcome(file_id, removed_count)


def process_backlog(
    store: Store,
    records: Records,
    options: DeliveryOptions = DeliveryOptions(strict=True),
) -> DataFrame:
    """Process all pending deliveries, oldest first; a rejected delivery does not block the rest.

    Returns each delivery's ``run_no``, final ``file_status``, and loaded and removed row counts.
    Any failure other than a rejection is raised, leaving later deliveries pending.
    """
    if _UNDER_WAY in store.state:
        process_next_delivery(
            store, records.of_delivery, options
        ).raise_unless_refused()
    is_loadable = (
        "all_readable <=> true" if options.strict else "all_readable IS NOT NULL"
    )
    backlog = ledger.get_pending_deliveries(store[LEDGER]).join(
        records.deliveries(), "file_id", "left"
    )
    queue, _ = assign_dense_ids(backlog, ledger.PENDING_ORDER, name="run_no")
    _reject_deliveries(store, queue.filter(f"NOT ({is_loadable})"), records, options)
    for delivery in (
        queue.filter(is_loadable).orderBy("run_no").select("file_id").toLocalIterator()
    ):
        process_delta(
            store, delivery.file_id, records.of_delivery, options
        ).raise_unless_refused()
    return _backlog_report(store, queue)


def initial_load(
    spark: SparkSession,
    root: str,
    dump: str,
    areas: Tables,
    options: DeliveryOptions = DeliveryOptions(),
) -> Store:
    """Create a store and process the full dump in the folder ``dump`` as its first delivery."""
    store = create_store(spark, root, areas)
    file_id = register_download(
        store, dump, dump.rstrip("/").rpartition("/")[2], options.clock()
    )
    source = partial(read_dump, spark, dump)
    outcome = process_delta(store, file_id, source, replace(options, may_be_empty=True))
    if outcome.error:
        raise outcome.error
    return store


def _load_delivery(
    store: Store, file_id: int, records: Records, options: DeliveryOptions
) -> None:
    """Commit the delivery's rows, statistics and Updated status in a single transaction."""
    if not (records.rejected if options.strict else records.incomplete()).isEmpty():
        _reject_deliveries(store, _file_id_df(store, file_id), records, options)
        raise DeliveryRejectedError(
            f"it has unreadable {'records' if options.strict else 'archives'}"
        )
    if STATISTICS not in store and any(name in store for name in KEYED_TABLES):
        record_statistics(store)

    def write_records_and_stats() -> None:
        load_stats = append_records(pending, records)
        nothing_loaded = not any(stats.new_rows for stats in load_stats)
        if nothing_loaded and not options.may_be_empty and records.rejected.isEmpty():
            raise DeliveryRejectedError("it has no records")
        stats_rows = [{"file_id": file_id, **asdict(stats)} for stats in load_stats]
        existing_stats = pending[STATISTICS].filter(f"file_id != {file_id}")
        new_stats = create_literal_df(store.spark, stats_rows, SCHEMAS[STATISTICS])
        pending.write(
            replace={
                STATISTICS: existing_stats.unionByName(new_stats).hint("rebalance")
            }
        )

    def mark_updated() -> None:
        finish_deliveries(
            pending, _file_id_df(store, file_id), "Updated", options.clock()
        )

    with store.transaction() as pending:
        run_concurrently(store.spark, write_records_and_stats, mark_updated)
        pending.state[_UNDER_WAY] = file_id


def _reject_deliveries(
    store: Store, deliveries: DataFrame, records: Records, options: DeliveryOptions
) -> None:
    """Mark deliveries as Error without loading them, and quarantine their malformed records."""
    if not deliveries.isEmpty():
        with store.transaction() as pending:
            pending.write(
                append={
                    QUARANTINE: records.rejected.join(
                        deliveries, "file_id", "left_semi"
                    )
                }
            )
            finish_deliveries(pending, deliveries, "Error", options.clock())


def _abort_delivery(store: Store, file_id: int, options: DeliveryOptions) -> None:
    with store.transaction() as pending:
        if pending.state.pop(_UNDER_WAY, None) is not None:
            loaded_version = _get_loaded_version(store)
            pending.revert(
                [*DERIVATIONS, REGISTRY, REGISTRY_HISTORY, COLUMN_STATISTICS],
                loaded_version,
            )
            if (previous_version := _get_previous_version(loaded_version)) is None:
                # The store was restored from this delivery's snapshot and has no earlier version.
                revert_delivery_rows(pending, file_id)
            else:
                pending.revert(
                    [
                        *get_register_specs(previous_version),
                        STATISTICS,
                        ARCHIVE,
                        LOAD_LOG,
                    ],
                    previous_version,
                )
        finish_deliveries(
            pending, _file_id_df(store, file_id), "Error", options.clock()
        )


def _backlog_report(store: Store, queue: DataFrame) -> DataFrame:
    totals = (
        store[STATISTICS]
        .groupBy("file_id")
        .agg(
            F.expr("sum(new_rows) AS loaded_rows"),
            F.expr("sum(dup_count) AS removed_rows"),
        )
    )
    processed_deliveries = (
        queue.select("file_id", "run_no")
        .join(store[LEDGER], "file_id")
        .join(totals, "file_id", "left")
    )
    return processed_deliveries.selectExpr(
        "file_id",
        "int(run_no) AS run_no",
        "file_status",
        *[
            f"IF(file_status = 'Updated', {column}, 0) AS {column}"
            for column in ("loaded_rows", "removed_rows")
        ],
    )


def _get_loaded_version(store: Store) -> Store:
    """Return the earliest store version in which the current delivery is in progress."""
    version = Store(store.spark, store.root, store.version)
    while (
        previous := _get_previous_version(version)
    ) is not None and _UNDER_WAY in previous.state:
        version = previous
    return version


def _get_previous_version(store: Store) -> Store | None:
    return (
        Store(store.spark, store.root, store.version - 1) if store.version > 1 else None
    )


def _file_id_df(store: Store, file_id: int) -> DataFrame:
    return store.spark.sql(f"SELECT {file_id}L AS file_id")

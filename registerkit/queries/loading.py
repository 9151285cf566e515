"""Queries that load deliveries into a store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registerkit import model
from registerkit.functions.geometry import vertex_count
from registerkit.jobs import deliveries, load, snapshots
from registerkit.jobs.comparison import diff_registers
from registerkit.jobs.deduplicate import deduplicate_delivery, record_statistics
from registerkit.model import BUSINESS_KEY, END, KEYED_TABLES, REGISTER
from registerkit.operators.relational import union_tagged
from registerkit.plans.register import union_tables
from registerkit.plans.statistics import get_latest_file_id
from registerkit.queries.common import (
    AS_OF,
    REGISTER_AND_AREAS,
    read_delivery_statistics,
    create_working_store,
)
from registerkit.session import map_concurrently, new_folder, ensure_parallelism
from registerkit.sources.exchange import read_archive_table
from registerkit.sources.records import parse_json_records, read_json_records
from registerkit.sources.store import Store
from registerkit.sources.tables import TableFolder


def process_next_delivery(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Run the monthly job on the oldest pending delivery and return its statistics.

    If ``as_of`` is None, the refresh and the second snapshot are skipped.
    """
    store = create_working_store(spark, data_dir, [*REGISTER_AND_AREAS, model.LEDGER])
    options = deliveries.DeliveryOptions(
        refresh_at=as_of, snapshots=new_folder(spark, "snapshots")
    )
    outcome = deliveries.process_next_delivery(
        store, deliveries.json_source(_read_raw_records(spark, data_dir)), options
    )
    if outcome:
        outcome.raise_unless_refused()
    is_loaded = outcome is not None and outcome.error is None
    return read_delivery_statistics(store).filter(
        f"file_id = {outcome.file_id}" if is_loaded else "false"
    )


def process_delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending deliveries in order, rejecting any that contain an invalid record."""
    store = create_working_store(spark, data_dir, [*REGISTER, model.LEDGER])
    return deliveries.process_backlog(
        store, read_json_records(_read_raw_records(spark, data_dir))
    )


def load_delta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid records to the register and read them back with their assigned gids."""
    store = create_working_store(spark, data_dir, REGISTER)
    load_results = load.load_records(
        store, read_json_records(_read_raw_records(spark, data_dir))
    )
    return _read_loaded_rows(store, load_results).select(
        "record_id",
        "file_id",
        "table_name",
        "gid",
        *BUSINESS_KEY,
        END,
        "postcode",
        "geopunt.x",
        "geopunt.y",
        vertex_count("geovlak").alias("vertex_count"),
    )


def load_delivery_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped deliveries, including buildings, and count their records by load outcome."""
    store = create_working_store(spark, data_dir, model.KNOWN_TABLES)
    archives = TableFolder(spark, data_dir)[model.DELIVERY_ARCHIVES]
    load_results = load.load_records(
        store, read_archive_table(archives, model.KNOWN_TABLES)
    )
    loaded_rows = union_tables(
        load.newly_loaded(store, load_results), model.KNOWN_TABLES, "file_id"
    )
    quarantined_rows = store[model.QUARANTINE].select("table_name", "file_id", "reason")
    outcomes = loaded_rows.selectExpr("*", "'loaded' AS outcome").union(
        quarantined_rows
    )
    counts = outcomes.groupBy("file_id", "table_name", "outcome").count()
    return counts.withColumnRenamed("count", "row_count")


def quarantine_delta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return them with their rejection reason."""
    store = create_working_store(spark, data_dir)
    load.quarantine_records(
        store,
        parse_json_records(ensure_parallelism(_read_raw_records(spark, data_dir))),
    )
    return store[model.QUARANTINE].select(
        "record_id", "file_id", "table_name", "payload", "reason"
    )


def append_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return only the records whose business key is not yet in the register."""
    store = create_working_store(spark, data_dir, KEYED_TABLES)
    load_results = load.append_new_versions(
        store, read_json_records(_read_raw_records(spark, data_dir))
    )
    inserted_rows = _read_loaded_rows(store, load_results)
    return inserted_rows.select(
        "record_id", "file_id", "table_name", *BUSINESS_KEY, END
    )


def snapshot_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the store before and after deduplication, restore both, and summarize each table."""
    table_names = [*REGISTER_AND_AREAS, model.LEDGER]
    store = create_working_store(spark, data_dir, table_names)
    snapshot_dir = new_folder(spark, "snapshots")
    file_id = get_latest_file_id(store)
    record_statistics(store)
    pre_dedup_store = Store(spark, store.root)

    def run_round_trip(stage: str) -> DataFrame:
        source = pre_dedup_store if stage == snapshots.BEFORE_CLEANING else store
        if source is store and file_id is not None:
            deduplicate_delivery(store, file_id)
        snapshot = snapshots.snapshot_tables(source, snapshot_dir, file_id, stage)
        return snapshots.describe_tables(
            snapshots.restore_snapshot(snapshot, new_folder(spark, "store")),
            table_names,
        )

    stages = [snapshots.BEFORE_CLEANING, snapshots.AFTER_CLEANING]
    table_stats = union_tagged(
        dict(zip(stages, map_concurrently(spark, run_round_trip, stages))), "stage"
    )
    file_id_expr = f"bigint({'NULL' if file_id is None else file_id}) AS file_id"
    return table_stats.selectExpr(
        "stage", "table_name", file_id_expr, "row_count", "min_gid", "max_gid"
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the store before and after the monthly job and return the rows that differ."""
    store = create_working_store(spark, data_dir, [*REGISTER, model.LEDGER])
    snapshot_dir = new_folder(spark, "snapshots")
    file_id = get_latest_file_id(store)
    before_snapshot = snapshots.snapshot_tables(store, snapshot_dir, file_id, "before")
    source = deliveries.json_source(_read_raw_records(spark, data_dir))
    if outcome := deliveries.process_next_delivery(store, source):
        outcome.raise_unless_refused()
    after_snapshot = snapshots.snapshot_tables(
        store, snapshot_dir, file_id, "after", before_snapshot.root
    )
    return diff_registers(before_snapshot, after_snapshot)


def verify_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the register with checksums, read it back, and report each table's integrity."""
    store = create_working_store(spark, data_dir, REGISTER_AND_AREAS)
    snapshot_args = (
        new_folder(spark, "snapshots"),
        get_latest_file_id(store),
        snapshots.BEFORE_CLEANING,
    )
    return snapshots.verify_snapshot(
        snapshots.snapshot_tables(store, *snapshot_args, checksums=True)
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)[model.DELTA_RECORDS]


def _read_loaded_rows(store: Store, load_results: list[load.Loaded]) -> DataFrame:
    load_log = store[model.LOAD_LOG].drop("file_id")
    return union_tagged(load.newly_loaded(store, load_results)).join(
        load_log, ["table_name", "gid"]
    )

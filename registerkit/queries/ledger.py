"""Queries for delivery ledger changes, history and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registerkit.jobs import ledger as jobs
from registerkit.model import LEDGER, LEDGER_CHANGES, LEDGER_HISTORY
from registerkit.operators.changes import find_status_transitions
from registerkit.plans import ledger as rules
from registerkit.plans.statistics import count_duplicates_per_delivery
from registerkit.queries.common import NOW, create_working_store
from registerkit.sources.store import Store
from registerkit.sources.tables import TableFolder


def register_delivery_urls(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Register requested URLs, rejecting malformed and duplicate ones, and return each outcome."""
    store = create_working_store(spark, data_dir, [LEDGER])
    jobs.register_urls(
        store,
        _read_ledger_changes(spark, data_dir).filter("change_kind = 'register'"),
        now,
    )
    return store[jobs.URL_REQUESTS].select(
        "change_id", "update_url", "outcome", "file_id"
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent non-archived deliveries with their duplicate counts."""
    tables = TableFolder(spark, data_dir)
    return rules.build_load_report(
        tables[LEDGER], count_duplicates_per_delivery(tables)
    )


def duplicates_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledger rows, including archived deliveries, with their duplicate counts."""
    tables = TableFolder(spark, data_dir)
    return rules.count_duplicates_per_load(
        tables[LEDGER], count_duplicates_per_delivery(tables)
    )


def ledger_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows violating each not-null, allowed-value, check and unique constraint."""
    return rules.count_constraint_violations(TableFolder(spark, data_dir)[LEDGER])


def oldest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger row of the delivery that the monthly job would process next."""
    return rules.get_oldest_pending(TableFolder(spark, data_dir)[LEDGER])


def apply_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after applying the valid updates and deletes from the change log."""
    return _build_store_with_changes(spark, data_dir)[LEDGER]


def refused_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the change log and quarantine invalid changes with their rejection reason."""
    store = create_working_store(spark, data_dir, [LEDGER])
    jobs.quarantine_changes(store, _read_ledger_changes(spark, data_dir))
    return store[jobs.DRY_RUN_REJECTIONS].select(
        "change_id", "file_id", "change_kind", "file_status", "reason"
    )


def ledger_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger history after applying the change log.

    There is one row image per insert, update and delete, excluding no-op updates.
    """
    return _build_store_with_changes(spark, data_dir)[LEDGER_HISTORY]


def ledger_updated_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions to Updated, the point at which a delivery's statistics are due."""
    history = rules.build_full_history(
        TableFolder(spark, data_dir)[LEDGER], _read_ledger_changes(spark, data_dir)
    )
    return find_status_transitions(
        history, ["file_id"], "file_status", "Updated"
    ).selectExpr(
        "change_id",
        "file_id",
        "modify_dt AS issued_at",
        "log_file_name",
        "previous_status",
    )


def archive_expired_deliveries(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Archive ledger rows unmodified for three years; ``expired`` flags the newly archived rows."""
    store = create_working_store(spark, data_dir, [LEDGER])
    jobs.archive_expired_deliveries(store, now)
    expired_deliveries = (
        store[LEDGER_HISTORY]
        .filter("operation = 'U'")
        .selectExpr("file_id", "true AS expired")
    )
    return (
        store[LEDGER]
        .join(expired_deliveries, "file_id", "left")
        .fillna({"expired": False})
    )


def _read_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)[LEDGER_CHANGES]


def _build_store_with_changes(spark: SparkSession, data_dir: str) -> Store:
    store = create_working_store(spark, data_dir, [LEDGER])
    jobs.apply_change_log(store, _read_ledger_changes(spark, data_dir))
    return store

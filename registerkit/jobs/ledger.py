"""Update the stored ledger. Every change is committed atomically with its history rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.model import LEDGER, LEDGER_HISTORY, SCHEMAS
from registerkit.operators.changes import build_audit_trail
from registerkit.operators.relational import skew_join
from registerkit.plans import ledger as rules
from registerkit.session import checkpoint, create_literal_df
from registerkit.sources.store import Store, Transaction, Version

URL_REQUESTS = "url_request"
REJECTED_CHANGES = "refused_change"
DRY_RUN_REJECTIONS = "refused_change_dry_run"
_LAST_CHANGE_ID_KEY = "last_change_id"


def register_download(
    store: Store, url: str, downloaded_name: str, now: datetime
) -> int:
    """Register an already downloaded delivery, e.g. the initial full dump; return its file_id."""
    if not store[LEDGER].filter(F.col("update_url") == url).isEmpty():
        raise ValueError(f"{url} is in the ledger already")
    row = {
        "file_id": _next_file_id(store),
        "file_type": rules.FILE_TYPE,
        "file_status": "Downloaded",
        "update_url": url,
        "modify_dt": now,
        "downloaded_name": downloaded_name,
    }
    with store.transaction() as pending:
        pending.write(
            append=_build_ledger_appends(
                create_literal_df(store.spark, [row], SCHEMAS[LEDGER])
            )
        )
    return row["file_id"]


def register_urls(store: Store, requests: DataFrame, now: datetime) -> DataFrame:
    """Insert valid URLs with status Registered, and store and return every request's outcome.

    If any URL is registered, the ledger's retention policy is also applied.
    """
    outcomes = rules.register_loads(store[LEDGER], requests, _next_file_id(store))
    registered_rows = rules.build_registered_rows(outcomes)
    with store.transaction() as pending:
        pending.write(
            append={URL_REQUESTS: outcomes, **_build_ledger_appends(registered_rows)}
        )
        if not registered_rows.isEmpty():
            _archive_expired(pending, now)
    return outcomes


def archive_expired_deliveries(store: Store, now: datetime) -> None:
    """Archive the deliveries that have not changed for three years."""
    with store.transaction() as pending:
        _archive_expired(pending, now)


def apply_change_log(store: Store, changes: DataFrame) -> None:
    """Apply updates and deletes from an append-only log, resuming after the last applied change."""
    with store.transaction() as pending:
        merge_changes(pending, changes)


def quarantine_changes(store: Store, changes: DataFrame) -> None:
    """Dry-run a change log: store the changes that would be rejected, without applying any."""
    with store.transaction() as pending:
        pending.write(
            replace={
                DRY_RUN_REJECTIONS: rules.refused(
                    rules.validate_changes(store[LEDGER], changes)
                )
            }
        )


def merge_changes(pending: Transaction, changes: DataFrame) -> None:
    """Apply updates and deletes in ``change_id`` order, and quarantine those that fail validation.

    Changes up to and including the last one applied, by either a batch or a stream, are skipped.
    """
    if _LAST_CHANGE_ID_KEY in pending.state:
        changes = changes.filter(f"change_id > {pending.state[_LAST_CHANGE_ID_KEY]}")
    if (max_change_id := changes.selectExpr("max(change_id)").first()[0]) is None:
        return
    pending.state[_LAST_CHANGE_ID_KEY] = max_change_id
    validated_changes = checkpoint(rules.validate_changes(pending[LEDGER], changes))
    row_images = checkpoint(rules.build_change_images(validated_changes))
    pending.write(
        replace={LEDGER: rules.apply_change_images(pending[LEDGER], row_images)},
        append={
            LEDGER_HISTORY: _to_history_rows(pending, row_images),
            REJECTED_CHANGES: rules.refused(validated_changes),
        },
    )


def finish_deliveries(
    pending: Transaction, deliveries: DataFrame, status: str, now: datetime
) -> None:
    """Mark deliveries as Updated or Error by ``file_id``, skipping those already in that status."""
    ledger = pending[LEDGER]
    file_ids = deliveries.select("file_id")
    rows_to_update = ledger.join(file_ids, "file_id", "left_semi").filter(
        F.col("file_status") != status
    )
    updated_rows = checkpoint(rules.mark_finished(rows_to_update, status, now))
    pending.write(
        replace={
            LEDGER: ledger.join(updated_rows, "file_id", "left_anti").unionByName(
                updated_rows
            )
        },
        append={
            LEDGER_HISTORY: _to_history_rows(
                pending,
                _with_single_step(updated_rows.selectExpr("*", "'U' AS operation")),
            )
        },
    )


def _next_file_id(version: Version) -> int:
    """Return the next file_id, using the history so ids of deleted deliveries are not reused."""
    max_file_id = version[LEDGER_HISTORY].selectExpr("max(file_id)").first()[0]
    return rules.FIRST_FILE_ID if max_file_id is None else max_file_id + 1


def _build_ledger_appends(new_rows: DataFrame) -> dict[str, DataFrame]:
    return {LEDGER: new_rows, LEDGER_HISTORY: rules.build_initial_history(new_rows)}


def _archive_expired(pending: Transaction, now: datetime) -> None:
    previous_ledger = pending[LEDGER]
    pending.write(replace={LEDGER: rules.archive_expired(previous_ledger, now)})
    row_images = build_audit_trail(previous_ledger, pending[LEDGER], ["file_id"])
    pending.write(
        append={
            LEDGER_HISTORY: _to_history_rows(pending, _with_single_step(row_images))
        }
    )


def _with_single_step(row_images: DataFrame) -> DataFrame:
    return row_images.selectExpr("*", "1L AS step", "CAST(NULL AS bigint) AS change_id")


def _to_history_rows(version: Version, row_images: DataFrame) -> DataFrame:
    """Assign ``version_no`` to new row images, continuing from each delivery's stored history."""
    latest_versions = (
        version[LEDGER_HISTORY]
        .groupBy("file_id")
        .agg(F.expr("max(version_no) AS version_no"))
    )
    joined = skew_join(row_images, latest_versions, ["file_id"], "left")
    return joined.withColumn("version_no", F.expr("coalesce(version_no, 0) + step"))

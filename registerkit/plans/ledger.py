"""Delivery ledger logic: register, update, archive and report on deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.formats import abbreviate, format_timestamp
from registerkit.functions.sql import timestamp_literal, string_literals
from registerkit.functions.text import is_url
from registerkit.model import LEDGER_COLUMNS
from registerkit.operators.changes import apply_changes, update_modified_timestamp
from registerkit.operators.numbering import assign_dense_ids
from registerkit.operators.ordered import with_neighbours
from registerkit.operators.quality import check_rows, check_unique
from registerkit.operators.relational import (
    order_rows,
    skew_join,
    union_all,
    union_tagged,
    pad_missing_groups,
)
from registerkit.session import checkpoint

# The ledger's allowed values, starting id and retention period (three 360-day years).
FILE_TYPE = "BAG"
STATUSES = ("Registered", "Downloaded", "Updated", "Error", "Archived")
FIRST_FILE_ID = 1001
RETENTION = timedelta(days=1080)

PENDING_ORDER = ("modify_dt", "downloaded_name", "file_id")
# Fall back to the last segment of the URL path when no download has been recorded.
FILE_NAME = (
    "coalesce(downloaded_name, regexp_extract(update_url, '([^/?#]*)(?:[?#]|$)', 1))"
)

_REQUIRED_COLUMNS = ("file_id", "file_type", "file_status", "update_url", "modify_dt")
LEDGER_RULES = {
    **{f"no_{column}": f"{column} IS NOT NULL" for column in _REQUIRED_COLUMNS},
    "type_value": f"file_type = {string_literals(FILE_TYPE)}",
    "status_value": f"file_status IN ({string_literals(*STATUSES)})",
    "no_downloaded_name": (
        "file_status NOT IN ('Downloaded', 'Updated') OR downloaded_name IS NOT NULL"
    ),
    "no_log_file_name": "file_status != 'Updated' OR log_file_name IS NOT NULL",
}

# Maps each updatable column to the SQL condition under which an update sets it.
_UPDATE_CONDITIONS = {
    "file_status": "true",
    "downloaded_name": "file_status = 'Downloaded'",
    "log_file_name": "file_status IN ('Updated', 'Error')",
}


def get_pending_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the deliveries waiting to be loaded."""
    return ledger.filter("file_status IN ('Registered', 'Downloaded')")


def get_oldest_pending(ledger: DataFrame, limit: int = 1) -> DataFrame:
    """Return the next ``limit`` deliveries to load, oldest first."""
    return order_rows(get_pending_deliveries(ledger), PENDING_ORDER).limit(limit)


def build_initial_history(df: DataFrame) -> DataFrame:
    """Build the initial history record for each newly inserted ledger row."""
    return df.selectExpr(
        "*", "1L AS version_no", "'I' AS operation", "CAST(NULL AS bigint) AS change_id"
    )


def mark_finished(df: DataFrame, status: str, now: datetime) -> DataFrame:
    """Set the final load status (Updated or Error) and the log file name on ledger rows."""
    return df.withColumns(
        {
            "file_status": F.lit(status),
            "modify_dt": F.expr(timestamp_literal(now)),
            "downloaded_name": F.expr(
                FILE_NAME if status == "Updated" else "downloaded_name"
            ),
            "log_file_name": F.expr(f"concat('{now:%Y%m%d.%H%M}-', file_id, '.log')"),
        }
    )


def validate_urls(df: DataFrame, column: str) -> DataFrame:
    """Add ``is_valid``: whether the column holds a well-formed absolute URL."""
    return df.withColumn("is_valid", is_url(column))


def register_loads(ledger: DataFrame, requests: DataFrame, first_id: int) -> DataFrame:
    """Return the ``outcome`` of each URL registration request, with a ``file_id`` if accepted.

    Only the first request for a URL, by ``change_id``, is accepted. The URL cannot be registered
    again, even after it is archived.
    """
    requests = validate_urls(
        requests.select("change_id", "issued_at", "update_url"), "update_url"
    )
    all_urls = union_all(
        [
            requests.filter("is_valid").select("update_url", "change_id"),
            ledger.select("update_url", "file_status"),
        ]
    )
    url_states = all_urls.groupBy("update_url").agg(
        F.expr("min(change_id) AS first_request"),
        F.expr("bool_or(file_status = 'Archived') AS archived"),
    )
    outcome_expr = """CASE WHEN NOT is_valid THEN 'invalid' WHEN archived THEN 'archived'
                      WHEN archived IS NOT NULL OR change_id > first_request THEN 'registered'
                      ELSE 'accepted' END AS outcome"""
    outcomes = checkpoint(
        skew_join(requests, url_states, ["update_url"], "left").selectExpr(
            "change_id", "issued_at", "update_url", outcome_expr
        )
    )
    accepted, _ = assign_dense_ids(
        outcomes.filter("outcome = 'accepted'"), ["change_id"], first_id, "file_id"
    )
    return union_all([outcomes.filter("outcome != 'accepted'"), accepted])


def build_registered_rows(outcomes: DataFrame) -> DataFrame:
    """Build ledger rows for the accepted registration requests."""
    return outcomes.filter("outcome = 'accepted'").selectExpr(
        "file_id",
        f"{string_literals(FILE_TYPE)} AS file_type",
        "'Registered' AS file_status",
        "update_url",
        "issued_at AS modify_dt",
        "CAST(NULL AS string) AS downloaded_name",
        "CAST(NULL AS string) AS log_file_name",
    )


def archive_expired(
    ledger: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return the ledger with rows unmodified for longer than ``retention`` marked Archived."""
    age_expr = f"unix_micros({timestamp_literal(now)}) - unix_micros(modify_dt)"
    status_expr = f"IF({age_expr} > {retention // timedelta(microseconds=1)}L, 'Archived', file_status)"
    return update_modified_timestamp(
        ledger, ledger.withColumn("file_status", F.expr(status_expr)), ["file_id"], now
    )


def validate_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updates and deletes with their ``stored`` row and rejection ``reason``, if any.

    Statements apply in ``change_id`` order, but can be validated without replaying them. Deletes
    are permanent and ``downloaded_name`` is never cleared, so validation only needs each
    delivery's first delete and first download.
    """
    statements = changes.filter("change_kind IN ('update', 'delete')").drop(
        "update_url"
    )
    sets_downloaded_name = "change_kind = 'update' AND file_status = 'Downloaded' AND downloaded_name IS NOT NULL"
    first_change_ids = statements.groupBy("file_id").agg(
        F.expr("min(change_id) FILTER (WHERE change_kind = 'delete') AS deleted_by"),
        F.expr(f"min(change_id) FILTER (WHERE {sets_downloaded_name}) AS named_by"),
    )
    targets = first_change_ids.join(
        ledger.selectExpr("file_id", "struct(*) AS stored"), "file_id"
    )
    reason_expr = f"""CASE
        WHEN stored IS NULL OR change_id > deleted_by THEN 'unknown_file'
        WHEN change_kind = 'delete' THEN NULL
        WHEN file_status IS NULL OR file_status NOT IN ({string_literals(*STATUSES)}) THEN 'bad_status'
        WHEN file_status = 'Downloaded' AND downloaded_name IS NULL THEN 'no_downloaded_name'
        WHEN file_status != 'Updated' THEN NULL
        WHEN stored.downloaded_name IS NULL AND (named_by IS NULL OR named_by > change_id)
            THEN 'no_downloaded_name'
        WHEN log_file_name IS NULL THEN 'no_log_file_name' END AS reason"""
    joined = skew_join(statements, targets, ["file_id"], "left")
    return joined.selectExpr(*statements.columns, "stored", reason_expr)


def refused(validated_changes: DataFrame) -> DataFrame:
    """Return the statements that failed validation and are not applied."""
    return validated_changes.filter("reason IS NOT NULL").drop("stored")


def build_change_images(validated_changes: DataFrame) -> DataFrame:
    """Build a row image for each accepted statement, skipping no-op updates.

    ``operation`` U is the after-image of an update and D is the before-image of a delete.
    ``step`` numbers each delivery's images from 1.
    """
    assignment_exprs = {
        f"last_{name}": f"IF({condition}, struct({name}), NULL)"
        for name, condition in _UPDATE_CONDITIONS.items()
    }
    accepted = validated_changes.filter("reason IS NULL")
    before_exprs = {
        name: f"IF(last_{name} IS NULL, stored.{name}, last_{name}.{name})"
        for name in _UPDATE_CONDITIONS
    }
    after_exprs = {
        name: f"IF(change_kind = 'update' AND {condition}, {name}, {before_exprs[name]})"
        for name, condition in _UPDATE_CONDITIONS.items()
    }
    is_unchanged = " AND ".join(
        f"{before_exprs[name]} <=> {after_exprs[name]}" for name in _UPDATE_CONDITIONS
    )
    effective_changes = (
        with_neighbours(accepted, ["file_id"], ["change_id"], before=assignment_exprs)
        .filter(f"change_kind = 'delete' OR NOT ({is_unchanged})")
        .selectExpr(
            "file_id",
            "change_id",
            "issued_at",
            "change_kind",
            "stored",
            *[f"{expr} AS {name}" for name, expr in after_exprs.items()],
        )
    )
    numbered_changes = with_neighbours(
        checkpoint(effective_changes),
        ["file_id"],
        ["change_id"],
        before={"touched": "issued_at"},
        position="step",
    )
    images = numbered_changes.selectExpr(
        "*",
        "stored.file_type",
        "stored.update_url",
        "IF(change_kind = 'update', issued_at, coalesce(touched, stored.modify_dt)) AS modify_dt",
        "IF(change_kind = 'update', 'U', 'D') AS operation",
    )
    return images.select(*LEDGER_COLUMNS, "operation", "change_id", "step")


def build_full_history(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the version history: the current ledger as version 1, followed by the changes."""
    images = build_change_images(checkpoint(validate_changes(ledger, changes)))
    return build_initial_history(ledger).unionByName(
        images.selectExpr("*", "step + 1 AS version_no").drop("step")
    )


def apply_change_images(ledger: DataFrame, images: DataFrame) -> DataFrame:
    """Apply the output of :func:`build_change_images` to the ledger."""
    update_conditions = dict.fromkeys(
        [*_UPDATE_CONDITIONS, "modify_dt", "operation"], "true"
    )
    merged = apply_changes(
        ledger.selectExpr("*", "'I' AS operation"),
        images,
        ["file_id"],
        update_conditions,
        "step",
    )
    return merged.filter("operation != 'D'").drop("operation")


def count_constraint_violations(ledger: DataFrame) -> DataFrame:
    """Return ``(rule_name, row_count)`` per ledger rule and unique key; 0 means no violations."""
    unique_violations = {
        f"unique({column})": check_unique(ledger, [column])
        for column in ("file_id", "update_url")
    }
    rule_violations = check_rows(ledger, LEDGER_RULES).selectExpr(
        "rule_name", "1L AS row_count"
    )
    violations = pad_missing_groups(
        union_all([rule_violations, union_tagged(unique_violations, "rule_name")]),
        "rule_name",
        [*LEDGER_RULES, *unique_violations],
    )
    return violations.groupBy("rule_name").agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count")
    )


def count_duplicates_per_load(ledger: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add ``dups``: the sum of a delivery's ``dup_count`` values, 0 if it has none."""
    totals = statistics.groupBy("file_id").agg(F.expr("sum(dup_count) AS dups"))
    return ledger.join(totals, "file_id", "left").fillna({"dups": 0})


def build_load_report(
    ledger: DataFrame, statistics: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the latest ``limit`` non-archived deliveries, formatted for a narrow display."""
    latest = (
        ledger.filter("file_status != 'Archived'")
        .orderBy(F.desc("modify_dt"), "file_id")
        .limit(limit)
    )
    ranked = _add_rank(latest, ["-unix_micros(modify_dt)", "file_id"], "report_rank")
    return count_duplicates_per_load(ranked, statistics).select(
        "file_id",
        "report_rank",
        "file_type",
        "file_status",
        "downloaded_name",
        format_timestamp("modify_dt").alias("modified"),
        abbreviate("update_url", 39, keep="end").alias("short_url"),
        abbreviate("log_file_name", 22, keep="start").alias("short_log"),
        "dups",
    )


def _add_rank(df: DataFrame, order_by: Sequence[str], rank_column: str) -> DataFrame:
    """Add a 1-based rank column to a small top-k result."""
    sorted_rows_expr = f"sort_array(collect_list(struct({', '.join(order_by)}, struct(*) AS line))).line AS lines"
    exploded = df.selectExpr(sorted_rows_expr).selectExpr(
        "posexplode(lines) AS (place, line)"
    )
    return exploded.selectExpr("line.*", f"place + 1 AS {rank_column}")

"""DuckDB reference SQL for the ledger queries."""

from registerkit.queries.common_sql import (
    LEDGER_REPLAY_CTES,
    VERSION_CTES,
    business_keys_match,
    statement,
)

REGISTER_DELIVERY_URLS = r"""
WITH vetted AS (
    SELECT change_id, update_url,
           CASE WHEN NOT regexp_full_match(
                    coalesce(update_url, ''),
                    '[[:alpha:]][[:alnum:]+.-]*://[[:alnum:].-]+(:\d+)?([/?#][[:graph:]]*)?')
                    THEN 'invalid'
                WHEN l.file_status = 'Archived' THEN 'archived'
                WHEN l.file_id IS NOT NULL
                  OR change_id > min(change_id) OVER (PARTITION BY update_url) THEN 'registered'
                ELSE 'accepted' END AS outcome
    FROM ledger_change LEFT JOIN file_ledger l USING (update_url) WHERE change_kind = 'register')
SELECT *, if(outcome = 'accepted',
             (SELECT coalesce(max(file_id), 1000) FROM file_ledger)
             + row_number() OVER (PARTITION BY outcome ORDER BY change_id), NULL) AS file_id
FROM vetted"""

_DUPLICATE_COUNT_CTES = f"""{VERSION_CTES},
repeats AS (
    SELECT file_id, count(*) AS repeated FROM keyed_rows a
    WHERE EXISTS (FROM keyed_rows b
                  WHERE b.table_name = a.table_name AND {business_keys_match("a", "b")} AND b.gid < a.gid)
    GROUP BY file_id)"""

DUPLICATES_PER_LOAD = statement(
    _DUPLICATE_COUNT_CTES,
    select="""
SELECT l.*, coalesce(repeated, 0) AS dups
FROM file_ledger l LEFT JOIN repeats USING (file_id)""",
)

DELIVERY_REPORT = statement(
    _DUPLICATE_COUNT_CTES,
    select="""
SELECT file_id, (row_number() OVER (ORDER BY modify_dt DESC, file_id))::INTEGER AS report_rank,
       file_type, file_status, downloaded_name,
       strftime(modify_dt AT TIME ZONE 'UTC', '%d-%b/%Y %H:%M') AS modified,
       if(length(update_url) >= 39, '...', '') || right(update_url, 39) AS short_url,
       left(log_file_name, 22) || if(length(log_file_name) > 22, '...', '') AS short_log,
       coalesce(repeated, 0) AS dups
FROM file_ledger LEFT JOIN repeats USING (file_id) WHERE file_status <> 'Archived'
QUALIFY report_rank <= 100""",
)

LEDGER_CONSTRAINTS = """
UNPIVOT (
    SELECT count(*) - count(file_id) AS no_file_id, count(*) - count(file_type) AS no_file_type,
           count(*) - count(file_status) AS no_file_status,
           count(*) - count(update_url) AS no_update_url,
           count(*) - count(modify_dt) AS no_modify_dt,
           count(*) FILTER (file_type <> 'BAG') AS type_value,
           count(*) FILTER (file_status NOT IN ('Registered', 'Downloaded', 'Updated', 'Error',
               'Archived'))
               AS status_value,
           count(*) FILTER (file_status IN ('Downloaded', 'Updated') AND downloaded_name IS NULL)
               AS no_downloaded_name,
           count(*) FILTER (file_status = 'Updated' AND log_file_name IS NULL) AS no_log_file_name,
           count(*) FILTER (ids > 1) AS "unique(file_id)",
           count(*) FILTER (urls > 1) AS "unique(update_url)"
    FROM (SELECT *, count(*) OVER (PARTITION BY file_id) AS ids,
          count(*) OVER (PARTITION BY update_url) AS urls
          FROM file_ledger))
ON COLUMNS(*) INTO NAME rule_name VALUE row_count"""

OLDEST_PENDING = """
SELECT * FROM file_ledger WHERE file_status IN ('Registered', 'Downloaded')
QUALIFY row_number() OVER (ORDER BY modify_dt, downloaded_name, file_id) = 1"""

APPLY_LEDGER_CHANGES = statement(
    LEDGER_REPLAY_CTES, select="SELECT * EXCLUDE (update_count) FROM final_ledger"
)

REFUSED_LEDGER_CHANGES = statement(
    LEDGER_REPLAY_CTES,
    select="""
SELECT change_id, s.file_id, change_kind, s.file_status, coalesce(reason, 'unknown_file') AS reason
FROM statements s LEFT JOIN replay r USING (change_id)
WHERE r.file_id IS NULL OR r.reason IS NOT NULL""",
)

LEDGER_AUDIT_TRAIL = statement(
    LEDGER_REPLAY_CTES,
    select="""
SELECT file_id, file_type, file_status, update_url, modify_dt, downloaded_name, log_file_name,
       row_number() OVER (PARTITION BY file_id ORDER BY step) AS version_no, operation, change_id
FROM replay WHERE operation IS NOT NULL""",
)

LEDGER_UPDATED_TRANSITIONS = statement(
    LEDGER_REPLAY_CTES,
    select="""
SELECT change_id, file_id, modify_dt AS issued_at, log_file_name, previous_status
FROM replay WHERE operation = 'U' AND file_status = 'Updated' AND previous_status <> 'Updated'""",
)

ARCHIVE_EXPIRED_DELIVERIES = """
SELECT * EXCLUDE (clock) REPLACE (if(expired, 'Archived', file_status) AS file_status,
                                  if(expired, clock, modify_dt) AS modify_dt)
FROM (SELECT *, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS clock,
             file_status <> 'Archived' AND modify_dt < clock - to_hours(1080 * 24) AS expired
      FROM file_ledger)"""

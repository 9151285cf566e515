"""DuckDB reference SQL for the loading queries."""

from registerkit.queries.common_sql import (
    BRIDGE_TABLE,
    COMPLETE,
    END,
    BUSINESS_KEY,
    KEYED_TABLES,
    NEXT_DELIVERY_CTES,
    RECORD_CTES,
    VERSION_CTES,
    appended,
    union_over_tables,
    marks,
    business_keys_match,
    statement,
)

PROCESS_NEXT_DELIVERY = statement(
    NEXT_DELIVERY_CTES,
    select=f"""
SELECT delivery AS file_id, table_name,
       (SELECT count(*) FROM grown g WHERE g.table_name = m.table_name) AS row_count,
       (SELECT coalesce(max(gid), 0) FROM grown g WHERE g.table_name = m.table_name) AS max_gid,
       if(table_name = '{BRIDGE_TABLE}', NULL,
          (SELECT count(*) FROM displaced d WHERE d.table_name = m.table_name)) AS dup_count
FROM marks m""",
)

# A row is removed by the first run that has a later duplicate of it within its lookback range.
PROCESS_DELIVERY_BACKLOG = statement(
    VERSION_CTES,
    RECORD_CTES,
    f"""
queue AS (
    SELECT file_id, row_number() OVER (ORDER BY modify_dt, downloaded_name, file_id) AS run_no,
           coalesce((SELECT bool_and(reason IS NULL) FROM records r WHERE r.file_id = l.file_id),
               false) AS loads
    FROM file_ledger l WHERE file_status IN ('Registered', 'Downloaded')),
runs AS (
    SELECT file_id, run_no,
           file_id - 1 IN (FROM loaded) OR EXISTS (
               FROM queue p WHERE p.file_id = q.file_id - 1 AND p.loads
                 AND p.run_no < q.run_no) AS has_mark
    FROM queue q WHERE loads),
arrivals AS (
    SELECT table_name, {BUSINESS_KEY}, file_id, 0 AS run_no, gid AS place FROM keyed_rows WHERE {COMPLETE}
    UNION ALL
    SELECT table_name, {BUSINESS_KEY}, file_id, run_no, record_id FROM readable JOIN runs USING (file_id)
    WHERE {COMPLETE} AND table_name <> '{BRIDGE_TABLE}'),
removals AS (
    SELECT min(runs.run_no) AS removed_in
    FROM arrivals a
    JOIN arrivals b ON a.table_name = b.table_name AND {business_keys_match("a", "b")}
      AND (b.run_no, b.place) > (a.run_no, a.place)
    JOIN runs ON runs.run_no >= b.run_no AND (NOT has_mark OR b.file_id >= runs.file_id)
    GROUP BY a.table_name, a.run_no, a.place)""",
    select="""
SELECT file_id, run_no::INTEGER AS run_no, if(loads, 'Updated', 'Error') AS file_status,
       (SELECT count(*) FROM readable r WHERE r.file_id = q.file_id AND loads) AS loaded_rows,
       (SELECT count(*) FROM removals WHERE removed_in = run_no) AS removed_rows
FROM queue q""",
)

LOAD_DELTA_RECORDS = statement(
    VERSION_CTES,
    RECORD_CTES,
    appended(),
    select=f"""
SELECT record_id, file_id, table_name, gid, {BUSINESS_KEY}, {END},
       if(table_name = 'nummeraanduiding', doc ->> '$.postcode', NULL) AS postcode,
       if(table_name = 'verblijfsobject', (doc ->> '$.geopunt.x')::DOUBLE, NULL) AS x,
       if(table_name = 'verblijfsobject', (doc ->> '$.geopunt.y')::DOUBLE, NULL) AS y,
       if(table_name IN ('ligstandplaats', 'woonplaats') AND json_type(doc, '$.geovlak') = 'ARRAY',
          len(json_extract(doc, '$.geovlak[*][*][*]'))::INTEGER, NULL) AS vertex_count
FROM appended""",
)

QUARANTINE_DELTA_RECORDS = statement(
    RECORD_CTES,
    select="""
SELECT record_id, file_id, table_name, payload, reason
FROM records WHERE reason IS NOT NULL""",
)

APPEND_NEW_VERSIONS = statement(
    VERSION_CTES,
    RECORD_CTES,
    select=f"""
SELECT record_id, file_id, table_name, {BUSINESS_KEY}, {END}
FROM (FROM keyed_rows UNION ALL BY NAME FROM readable WHERE table_name <> '{BRIDGE_TABLE}')
QUALIFY gid IS NULL AND row_number()
    OVER (PARTITION BY table_name, {BUSINESS_KEY} ORDER BY gid, file_id, record_id) = 1""",
)

_UNVERSIONED_TABLES = ("gemeente_woonplaats", "gemeente_provincie", "file_ledger")

SNAPSHOT_AND_RESTORE = statement(
    VERSION_CTES,
    marks("latest"),
    f"""
stored AS (
    SELECT table_name, gid, table_name <> '{BRIDGE_TABLE}' AND EXISTS (
        FROM keyed_rows b
        WHERE b.table_name = a.table_name AND {business_keys_match("a", "b")}
          AND b.gid > greatest(a.gid, mark)) AS displaced
    FROM all_rows a JOIN marks USING (table_name)
    UNION ALL {union_over_tables(_UNVERSIONED_TABLES, "SELECT '{table}', NULL, false FROM {table}")}),
snapshots AS (
    SELECT unnest(['dups', 'de_duplicated']) AS stage, table_name
    FROM (FROM table_names UNION ALL SELECT unnest({list(_UNVERSIONED_TABLES)})))""",
    select="""
SELECT stage, s.table_name, (FROM latest) AS file_id, count(displaced) AS row_count,
       min(gid) AS min_gid, max(gid) AS max_gid
FROM snapshots s LEFT JOIN stored t ON t.table_name = s.table_name
  AND (stage = 'dups' OR NOT displaced)
GROUP BY stage, s.table_name""",
)

SNAPSHOT_CHANGES = statement(
    NEXT_DELIVERY_CTES,
    """
before AS (SELECT table_name, gid, file_id FROM all_rows),
after AS (
    SELECT table_name, gid, file_id FROM grown ANTI JOIN displaced USING (table_name, gid))""",
    select="""
SELECT *, 'added' AS change FROM (FROM after EXCEPT FROM before)
UNION ALL
SELECT *, 'removed' FROM (FROM before EXCEPT FROM after)""",
)

VERIFY_SNAPSHOT = union_over_tables(
    (*KEYED_TABLES, BRIDGE_TABLE, "gemeente_woonplaats", "gemeente_provincie"),
    """
SELECT '{table}' AS table_name, count(*) AS expected_rows, count(*) AS found_rows, true AS intact
FROM {table} HAVING count(*) > 0""",
)

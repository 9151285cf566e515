"""DuckDB reference SQL for the deduplication queries."""

from registerkit.queries.common_sql import (
    AS_OF,
    BRIDGE_TABLE,
    DEDUPLICATED_CTES,
    COMPLETE,
    END,
    BUSINESS_KEY,
    GEOMETRY_CTES,
    VERSION_CTES,
    build_addresses_subquery,
    marks,
    business_keys_match,
    statement,
)

# Rows archived by the latest delivery. The JSON column is omitted as its serialization may vary.
DISPLACED_BY_LATEST_DELIVERY = statement(
    VERSION_CTES,
    marks("latest"),
    select=f"""
SELECT delivery AS file_id, table_name, gid, {BUSINESS_KEY}
FROM keyed_rows a JOIN marks USING (table_name)
WHERE EXISTS (FROM keyed_rows b
              WHERE b.table_name = a.table_name AND {business_keys_match("a", "b")}
                AND b.gid > greatest(a.gid, mark))""",
)

DEDUPLICATE_FULL_REGISTER = statement(
    VERSION_CTES,
    select=f"""
SELECT table_name, gid, file_id, {BUSINESS_KEY}, {END},
       if({COMPLETE}, count(*) OVER copies - 1, 0) AS removed_copies
FROM keyed_rows WINDOW copies AS (PARTITION BY table_name, {BUSINESS_KEY})
QUALIFY NOT {COMPLETE} OR gid = max(gid) OVER copies""",
)

DELIVERY_STATISTICS = statement(
    VERSION_CTES,
    marks("(SELECT file_id AS delivery FROM loaded)"),
    select="""
SELECT delivery AS file_id, m.table_name, count(*) FILTER (r.file_id = delivery) AS new_rows,
       count(gid) AS row_count, coalesce(max(gid), 0) AS max_gid, mark
FROM marks m LEFT JOIN all_rows r ON r.table_name = m.table_name AND r.file_id <= delivery
GROUP BY delivery, m.table_name, mark""",
)

REPLAY_DELIVERIES = statement(
    VERSION_CTES,
    f"""
lives AS (
    SELECT table_name, gid, file_id AS added_in,
           if({COMPLETE} AND table_name <> '{BRIDGE_TABLE}',
              lead(file_id) OVER (PARTITION BY table_name, {BUSINESS_KEY} ORDER BY gid), NULL) AS removed_in
    FROM all_rows)""",
    select=f"""
SELECT file_id, s.table_name, count(gid) AS row_count, coalesce(max(gid), 0) AS max_gid,
       if(s.table_name = '{BRIDGE_TABLE}', NULL, count(*) FILTER (removed_in = file_id)) AS dup_count
FROM (FROM loaded, table_names) s
LEFT JOIN lives l ON l.table_name = s.table_name
  AND file_id BETWEEN added_in AND coalesce(removed_in, file_id)
GROUP BY file_id, s.table_name""",
)

DUPLICATE_REPORT = statement(
    VERSION_CTES,
    select=f"""
SELECT table_name, count(copies) AS dup_keys, coalesce(sum(copies), 0)::BIGINT AS dup_count
FROM table_names
LEFT JOIN (SELECT table_name, count(*) AS copies FROM keyed_rows GROUP BY table_name, {BUSINESS_KEY}
           HAVING copies > 1)
USING (table_name)
WHERE table_name <> '{BRIDGE_TABLE}' GROUP BY table_name""",
)

_KEY_COUNT_CTES = f"""{VERSION_CTES}, {marks("latest")},
key_counts AS (
    SELECT {BUSINESS_KEY}, table_name, max(gid) AS winner_gid,
           count(*) FILTER (gid > mark) AS new_rows, count(*) FILTER (gid <= mark) AS old_rows
    FROM keyed_rows JOIN marks USING (table_name) WHERE {COMPLETE} GROUP BY ALL)"""

DELIVERY_DUPLICATE_KEYS = statement(
    _KEY_COUNT_CTES,
    select=f"""
SELECT table_name, winner_gid, {BUSINESS_KEY}, new_rows, old_rows
FROM key_counts WHERE new_rows >= 2 OR (new_rows >= 1 AND old_rows >= 1)""",
)

BATCH_DUPLICATES = statement(
    _KEY_COUNT_CTES,
    select="SELECT * EXCLUDE (old_rows) FROM key_counts WHERE new_rows >= 2",
)

CROSS_BATCH_DUPLICATES = statement(
    _KEY_COUNT_CTES, select="FROM key_counts WHERE new_rows >= 1 AND old_rows >= 1"
)

_PAYLOAD_COLUMNS = {
    "nummeraanduiding": """officieel inonderzoek documentnummer documentdatum huisnummer huisletter
        huisnummertoevoeging postcode nummeraanduidingstatus typeadresseerbaarobject
        gerelateerdeopenbareruimte gerelateerdewoonplaats""",
    "verblijfsobject": "hoofdadres status geopunt",
    "ligstandplaats": "soort hoofdadres status geovlak",
    "openbareruimte": "openbareruimtenaam status gerelateerdewoonplaats",
    "woonplaats": "woonplaatsnaam status geovlak",
}


def _build_payload_changes_query(table_name: str, columns: list[str]) -> str:
    changed_column_exprs = ", ".join(
        f"if(a.{column} IS DISTINCT FROM b.{column}, '{column}', NULL)"
        for column in columns
    )
    return f"""
SELECT '{table_name}' AS table_name, a.gid, a.identificatie, b.gid AS winner_gid,
       concat_ws(',', {changed_column_exprs}) AS changed_columns
FROM {table_name} a JOIN clean_{table_name} b ON {business_keys_match("a", "b")} AND a.gid < b.gid"""


DUPLICATE_PAYLOAD_CHANGES = statement(
    DEDUPLICATED_CTES,
    select=" UNION ALL ".join(
        _build_payload_changes_query(table, [END, *columns.split()])
        for table, columns in _PAYLOAD_COLUMNS.items()
    ),
)

DUPLICATE_ADDRESS_INFLATION = statement(
    DEDUPLICATED_CTES,
    GEOMETRY_CTES,
    select=f"""
SELECT gemeentenaam, count(*) FILTER (raw) AS raw_rows, count(*) FILTER (NOT raw) AS clean_rows,
       count(DISTINCT nummeraanduiding) FILTER (raw) AS raw_numbers,
       count(DISTINCT nummeraanduiding) FILTER (NOT raw) AS clean_numbers
FROM (SELECT *, true AS raw FROM {build_addresses_subquery(AS_OF, prefix="")} UNION ALL SELECT *, false
      FROM {build_addresses_subquery(AS_OF)})
GROUP BY gemeentenaam""",
)

# Exact values used to check the accuracy of the two approximate queries.
EXACT_DISTINCT_KEYS = statement(
    VERSION_CTES,
    select=f"""
SELECT s.table_name, s.file_id, count(gid) AS row_count,
       count(DISTINCT ({BUSINESS_KEY})) FILTER (gid IS NOT NULL) AS keys,
       count(DISTINCT identificatie) AS ids
FROM (SELECT DISTINCT table_name, file_id FROM keyed_rows) s
LEFT JOIN keyed_rows r ON r.table_name = s.table_name AND r.file_id <= s.file_id AND {COMPLETE}
GROUP BY s.table_name, s.file_id""",
)

DELIVERY_LAGS = statement(
    VERSION_CTES,
    select="""
SELECT table_name, file_id,
       list((modify_dt AT TIME ZONE 'UTC')::DATE - begindatumtijdvakgeldigheid::DATE) AS lags
FROM keyed_rows JOIN file_ledger USING (file_id) WHERE begindatumtijdvakgeldigheid IS NOT NULL
GROUP BY ALL""",
)

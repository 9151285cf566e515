"""Batch equivalents of the streaming queries in DuckDB SQL, giving the same final results."""

from registerkit.queries.common_sql import (
    BRIDGE_TABLE,
    COMPLETE,
    END,
    GAZETTEER_CTES,
    BUSINESS_KEY,
    LEDGER_REPLAY_CTES,
    RECORD_CTES,
    REGISTER_CTES,
    VERSION_CTES,
    requests,
    postcodes_match,
    statement,
)

STREAM_DELIVERIES = statement(
    VERSION_CTES,
    RECORD_CTES,
    select=f"""
SELECT * FROM (
    SELECT table_name, 'register' AS origin, gid AS origin_id, file_id, {BUSINESS_KEY}, {END} FROM keyed_rows
    UNION ALL
    SELECT table_name, 'delta', record_id, file_id, {BUSINESS_KEY}, {END} FROM readable
    WHERE table_name <> '{BRIDGE_TABLE}')
QUALIFY NOT {COMPLETE} OR row_number() OVER (
    PARTITION BY table_name, {BUSINESS_KEY}
    ORDER BY origin = 'delta' DESC, file_id DESC, origin_id DESC) = 1""",
)

STREAM_DUPLICATE_ARCHIVE = f"""
SELECT gid, {BUSINESS_KEY}, lead(gid) OVER copies AS replaced_by, lead(n.file_id) OVER copies AS file_id
FROM nummeraanduiding n WHERE {COMPLETE}
WINDOW copies AS (PARTITION BY {BUSINESS_KEY} ORDER BY gid) QUALIFY replaced_by IS NOT NULL"""

STREAM_CURRENT_HOUSE_NUMBERS = statement(
    REGISTER_CTES,
    select="""
SELECT identificatie, gid, huisnummer, huisletter, huisnummertoevoeging, postcode,
       gerelateerdeopenbareruimte
FROM numbers QUALIFY gid = max(gid) OVER (PARTITION BY identificatie)""",
)

STREAM_DELIVERY_PROGRESS = statement(
    RECORD_CTES,
    select="""
SELECT file_id, table_name, count(*) AS record_count, count(reason) AS unreadable_count,
       max(record_id) AS last_record_id,
       min(begindatumtijdvakgeldigheid) FILTER (reason IS NULL) AS oldest_begin
FROM records GROUP BY ALL""",
)

STREAM_LEDGER_CHANGES = statement(LEDGER_REPLAY_CTES, select="FROM final_ledger")

STREAM_GEOCODE_REQUESTS = statement(
    REGISTER_CTES,
    GAZETTEER_CTES,
    requests("address"),
    select=f"""
SELECT request_id, received_at, count(g.postcode) AS match_count, min([g.x, g.y])[1] AS x,
       min([g.x, g.y])[2] AS y
FROM requests r LEFT JOIN geo_rows g ON g.huisnummer = r.huisnummer AND {postcodes_match("r", "g")}
GROUP BY request_id, received_at""",
)

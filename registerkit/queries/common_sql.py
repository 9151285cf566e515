"""CTEs shared by the DuckDB reference queries.

They favour clarity over performance and share no code with the Spark plans they are
compared against.
"""

KEYED_TABLES = (
    "nummeraanduiding",
    "verblijfsobject",
    "ligstandplaats",
    "openbareruimte",
    "woonplaats",
)
BRIDGE_TABLE = "adresseerbaarobjectnevenadres"
BEGIN = "begindatumtijdvakgeldigheid"
END = "einddatumtijdvakgeldigheid"
BUSINESS_KEY = (
    f"identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, {BEGIN}"
)
COMPLETE = (
    "("
    + " AND ".join(f"{column} IS NOT NULL" for column in BUSINESS_KEY.split(", "))
    + ")"
)
SELECT_TAGGED_KEYS = (
    f"SELECT '{{table}}' AS table_name, gid, file_id, {BUSINESS_KEY}, {END}"
)
AS_OF = "TIMESTAMP '2025-01-01'"


def statement(*ctes: str, select: str) -> str:
    """Build a SQL statement from CTEs and a final SELECT."""
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


def union_over_tables(tables: tuple[str, ...], select: str) -> str:
    """Build a UNION ALL of ``select``, substituting each table name for ``{table}``."""
    return " UNION ALL ".join(select.replace("{table}", table) for table in tables)


def business_keys_match(left: str, right: str) -> str:
    """Build a join condition on the business key; keys containing a null never match."""
    return " AND ".join(
        f"{left}.{column} = {right}.{column}" for column in BUSINESS_KEY.split(", ")
    )


def current(as_of: str) -> str:
    """Build a predicate for rows that are active and valid at ``as_of``."""
    return f"(NOT aanduidingrecordinactief AND {as_of} BETWEEN {BEGIN} AND coalesce({END}, {as_of}))"


def tokens(text: str) -> str:
    """Build an expression that splits text into an ordered list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text}), '[\pL\pN]+')"


VERSION_CTES = f"""
all_rows AS ({union_over_tables((*KEYED_TABLES, BRIDGE_TABLE), f"{SELECT_TAGGED_KEYS} FROM {{table}}")}),
keyed_rows AS (FROM all_rows WHERE table_name <> '{BRIDGE_TABLE}'),
table_names AS (SELECT unnest({[*KEYED_TABLES, BRIDGE_TABLE]}) AS table_name),
loaded AS (SELECT DISTINCT file_id FROM keyed_rows),
latest AS (SELECT max(file_id) AS delivery FROM loaded)"""


def marks(delivery_cte: str) -> str:
    """Build a CTE with each table's high-water mark for the ``delivery`` in ``delivery_cte``."""
    return f"""
marks AS (
    SELECT table_name, delivery, coalesce((
        SELECT max(gid) FROM all_rows r
        WHERE r.table_name = t.table_name AND file_id < delivery AND delivery - 1 IN (FROM loaded)
    ), 0) AS mark
    FROM table_names t, {delivery_cte})"""


DEDUPLICATED_CTES = ", ".join(
    f"""
clean_{table} AS (
    FROM {table} a WHERE NOT EXISTS (FROM {table} b
                                     WHERE {business_keys_match("a", "b")} AND b.gid > a.gid))"""
    for table in KEYED_TABLES
)


def build_geometry_ctes(*tables: str) -> str:
    """Build CTEs for the rings, edges and centroids of the geometries in the given tables."""
    return f"""
outlines AS ({union_over_tables(tables, "SELECT '{table}' AS table_name, gid, geovlak FROM {table}")}),
rings AS (
    SELECT table_name, gid, polygon_no, generate_subscripts(polygon, 1) AS ring_no,
           unnest(polygon) AS ring
    FROM (SELECT table_name, gid, generate_subscripts(geovlak, 1) AS polygon_no,
          unnest(geovlak) AS polygon
          FROM outlines)),
sides AS (
    SELECT * EXCLUDE (a, b, o), a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
           ((a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y)) / 2 AS triangle,
           (o.x + a.x + b.x) / 3 AS middle_x, (o.y + a.y + b.y) / 3 AS middle_y
    FROM (SELECT * EXCLUDE (ring), ring[1] AS o, unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b
          FROM rings)),
signed_sides AS (
    SELECT *, if(ring_no = 1, 1, -1)
              * sign(round(sum(triangle) OVER (PARTITION BY table_name, gid, polygon_no, ring_no),
                  7)) AS sense
    FROM sides),
centres AS (
    SELECT table_name, gid, sum(sense * triangle) AS area,
           sum(sense * triangle * middle_x) / area AS x,
           sum(sense * triangle * middle_y) / area AS y
    FROM signed_sides GROUP BY table_name, gid HAVING area > 1e-7)"""


GEOMETRY_CTES = build_geometry_ctes("ligstandplaats", "woonplaats")


def register(as_of: str = AS_OF, prefix: str = "clean_") -> str:
    """Build point-in-time entity and address CTEs; requires DEDUPLICATED_CTES and GEOMETRY_CTES."""
    return f"""
numbers AS (FROM {prefix}nummeraanduiding
            WHERE {current(as_of)} AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'),
streets AS (FROM {prefix}openbareruimte WHERE {current(as_of)} AND status <> 'Naamgeving ingetrokken'),
current_towns AS (FROM {prefix}woonplaats WHERE {current(as_of)}),
towns AS (FROM current_towns WHERE status <> 'Woonplaats ingetrokken'),
dwellings AS (FROM {prefix}verblijfsobject
              WHERE {current(as_of)} AND status <> 'Verblijfsobject ingetrokken'),
objects AS (
    SELECT 'VBO' AS kind, identificatie AS object_id, hoofdadres, geopunt.x, geopunt.y, geopunt.z
    FROM dwellings
    UNION ALL
    SELECT soort, identificatie, hoofdadres, c.x, c.y, if(c.x IS NULL, NULL, 0)
    FROM {prefix}ligstandplaats p
    LEFT JOIN centres c ON c.table_name = 'ligstandplaats' AND c.gid = p.gid
    WHERE {current(as_of)} AND status <> 'Plaats ingetrokken'),
links AS (
    SELECT kind, object_id, hoofdadres AS number_id, false AS secondary, x, y, z FROM objects
    UNION ALL
    SELECT kind, object_id, nevenadres, true, x, y, z
    FROM objects JOIN {BRIDGE_TABLE} ON identificatie = object_id WHERE {current(as_of)}),
uncut AS (
    SELECT s.openbareruimtenaam, n.huisnummer, n.huisletter, n.huisnummertoevoeging, n.postcode,
           coalesce(own.woonplaatsnaam, t.woonplaatsnaam) AS woonplaatsnaam,
           coalesce(own_area.gemeentenaam, area.gemeentenaam) AS gemeentenaam,
           coalesce(own_area.provincienaam, area.provincienaam) AS provincienaam,
           kind AS typeadresseerbaarobject, object_id AS adresseerbaarobject,
           number_id AS nummeraanduiding, secondary AS nevenadres, x, y, z
    FROM gemeente_provincie area
    JOIN gemeente_woonplaats member USING (gemeentecode)
    JOIN towns t ON t.identificatie = member.woonplaatscode
    JOIN streets s ON s.gerelateerdewoonplaats = t.identificatie
    JOIN numbers n ON n.gerelateerdeopenbareruimte = s.identificatie
    JOIN links ON number_id = n.identificatie
    LEFT JOIN towns own ON own.identificatie = n.gerelateerdewoonplaats
    LEFT JOIN gemeente_woonplaats own_member ON own_member.woonplaatscode = own.identificatie
    LEFT JOIN gemeente_provincie own_area ON own_area.gemeentecode = own_member.gemeentecode
    WHERE NOT secondary OR kind = 'VBO'
       OR n.typeadresseerbaarobject = if(kind = 'LIG', 'Ligplaats', 'Standplaats')),
address_rows AS (
    SELECT * REPLACE (
        openbareruimtenaam[:80] AS openbareruimtenaam, huisletter[:1] AS huisletter,
        huisnummertoevoeging[:4] AS huisnummertoevoeging, postcode[:6] AS postcode,
        woonplaatsnaam[:80] AS woonplaatsnaam, gemeentenaam[:80] AS gemeentenaam,
        provincienaam[:16] AS provincienaam)
    FROM uncut)"""


def build_addresses_subquery(as_of: str, prefix: str = "clean_") -> str:
    """Build a point-in-time address subquery; requires DEDUPLICATED_CTES and GEOMETRY_CTES."""
    return f"(WITH {register(as_of, prefix)} FROM address_rows)"


REGISTER_CTES = f"{DEDUPLICATED_CTES}, {GEOMETRY_CTES}, {register()}"

GAZETTEER_CTES = """
geo_rows AS (
    SELECT s.openbareruimtenaam[:80] AS straatnaam, n.huisnummer, n.huisletter[:1] AS huisletter,
           n.huisnummertoevoeging[:4] AS toevoeging, n.postcode[:6] AS postcode,
           t.woonplaatsnaam[:80] AS woonplaats, gemeentenaam[:80] AS gemeente,
           provincienaam[:16] AS provincie, x, y, z
    FROM gemeente_provincie
    JOIN gemeente_woonplaats USING (gemeentecode)
    JOIN current_towns t ON t.identificatie = woonplaatscode
    JOIN streets s ON s.gerelateerdewoonplaats = t.identificatie
    JOIN numbers n ON n.gerelateerdeopenbareruimte = s.identificatie AND n.postcode IS NOT NULL
    JOIN links ON number_id = n.identificatie),
postcode_rows AS (
    SELECT provincie, gemeente, woonplaats, straatnaam, postcode, x, y FROM geo_rows
    QUALIFY row_number() OVER (PARTITION BY provincie, gemeente, woonplaats, straatnaam, postcode
                               ORDER BY x IS NULL, huisnummer, x, y) = 1),
street_rows AS (
    SELECT * EXCLUDE (postcode) FROM postcode_rows
    QUALIFY row_number() OVER (PARTITION BY provincie, gemeente, woonplaats, straatnaam
                               ORDER BY x IS NULL, postcode, x, y) = 1),
town_rows AS (
    SELECT provincienaam AS provincie, gemeentenaam AS gemeente, woonplaatsnaam AS woonplaats, x, y
    FROM gemeente_provincie
    JOIN gemeente_woonplaats USING (gemeentecode)
    JOIN current_towns t ON t.identificatie = woonplaatscode
    LEFT JOIN centres c ON c.table_name = 'woonplaats' AND c.gid = t.gid)"""

LABEL_CTES = f"""
labels AS (
    SELECT DISTINCT nummeraanduiding,
           printf('%s %d %s %s', openbareruimtenaam, huisnummer,
                  trim(concat(huisletter, ' ', huisnummertoevoeging), ' '), woonplaatsnaam) AS label
    FROM uncut),
label_tokens AS (
    SELECT *, unnest({tokens("label")}) AS token, generate_subscripts({tokens("label")}, 1) AS place
    FROM labels)"""

# Town boundary segments, oriented with the interior on the left and split at every vertex on them.
BOUNDARY_SEGMENT_CTES = """
town_sides AS (
    SELECT DISTINCT identificatie AS town_id,
           if(sense > 0, x1, x2) AS ax, if(sense > 0, y1, y2) AS ay,
           if(sense > 0, x2, x1) AS bx, if(sense > 0, y2, y1) AS "by"
    FROM signed_sides JOIN towns USING (gid)
    WHERE table_name = 'woonplaats' AND sense <> 0 AND (x1, y1) <> (x2, y2)),
stretches AS (
    SELECT DISTINCT town_id, x AS x1, y AS y1, lead(x) OVER along AS x2, lead(y) OVER along AS y2
    FROM town_sides JOIN (SELECT DISTINCT ax AS x, ay AS y FROM town_sides)
      ON x BETWEEN least(ax, bx) AND greatest(ax, bx)
        AND y BETWEEN least(ay, "by") AND greatest(ay, "by")
     AND (x - ax) * ("by" - ay) = (y - ay) * (bx - ax)
    WINDOW along AS (PARTITION BY town_id, ax, ay, bx, "by" ORDER BY abs(x - ax) + abs(y - ay))
    QUALIFY x2 IS NOT NULL)"""


def build_dissolve_ctes(cte_name: str, code_column: str, name_column: str) -> str:
    """Build CTEs for the area, perimeter and centroid of dissolved towns, using unshared edges."""
    return f"""
{cte_name}_towns AS (
    SELECT DISTINCT struct_pack({code_column}, {name_column}) AS area_id, identificatie AS town_id
    FROM gemeente_provincie JOIN gemeente_woonplaats USING (gemeentecode)
    JOIN towns ON identificatie = woonplaatscode),
{cte_name}_sides AS (SELECT DISTINCT area_id, x1, y1, x2, y2 FROM {cte_name}_towns
                 JOIN stretches USING (town_id)),
{cte_name}_measures AS (
    SELECT area_id, fsum(x1 * y2 - x2 * y1) / 2 AS area,
           fsum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS perimeter,
           fsum((x1 + x2) * (x1 * y2 - x2 * y1)) / 6 / area AS x,
           fsum((y1 + y2) * (x1 * y2 - x2 * y1)) / 6 / area AS y
    FROM {cte_name}_sides a
    WHERE NOT EXISTS (FROM {cte_name}_sides b WHERE b.area_id = a.area_id
                      AND b.x1 = a.x2 AND b.y1 = a.y2 AND b.x2 = a.x1 AND b.y2 = a.y1)
    GROUP BY area_id),
{cte_name} AS (
    SELECT unnest(area_id), coalesce(area, 0) AS area, coalesce(perimeter, 0) AS perimeter, x, y
    FROM (SELECT DISTINCT area_id FROM {cte_name}_towns) LEFT JOIN {cte_name}_measures USING (area_id))"""


AREA_CTES = f"""{BOUNDARY_SEGMENT_CTES},
{build_dissolve_ctes("municipalities", "gemeentecode", "gemeentenaam")},
{build_dissolve_ctes("provinces", "provinciecode", "provincienaam")},
municipality_rows AS (
    SELECT provincienaam AS provincie, m.gemeentenaam AS gemeente, x, y
    FROM municipalities m JOIN gemeente_provincie USING (gemeentecode))"""


def build_containing_towns_ctes(points_cte: str) -> str:
    """Build a point-in-polygon CTE of ``(x, y, town_id)`` matching points to existing towns."""
    return f"""
containing AS (
    SELECT DISTINCT x, y, identificatie AS town_id
    FROM (SELECT DISTINCT x, y FROM {points_cte})
    JOIN (SELECT *, min(x1) OVER (PARTITION BY gid) AS west, max(x1) OVER (PARTITION BY gid) AS east
          FROM (FROM sides SEMI JOIN centres USING (table_name, gid)
                WHERE table_name = 'woonplaats')
          JOIN (SELECT gid, identificatie FROM towns) USING (gid))
      ON y BETWEEN least(y1, y2) AND greatest(y1, y2) AND x BETWEEN west AND east
    GROUP BY x, y, gid, identificatie
    HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
          AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > y) <> (y2 > y)
            AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1)"""


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_IN_NUMERIC_TYPES = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _is_point(value: str) -> str:
    return f"""coalesce(json_type({value}, '$.x') {_IN_NUMERIC_TYPES} AND json_type({value}, '$.y') {_IN_NUMERIC_TYPES}
        AND (coalesce(json_type({value}, '$.z'), 'NULL') = 'NULL'
            OR json_type({value}, '$.z') {_IN_NUMERIC_TYPES}), false)"""


def _matches_type(column: str, data_type: str) -> str:
    json_type = f"json_type(doc, '$.{column}')"
    text = f"(doc ->> '$.{column}')"
    is_castable = f"try_cast({text} AS {data_type}) IS NOT NULL"
    is_nested_array = f"""list_distinct([{json_type}] || json_type(doc, '$.{column}[*]')
                               || json_type(doc, '$.{column}[*][*]')) = ['ARRAY']"""
    vertices = f"json_extract(doc, '$.{column}[*][*][*]')"
    predicate = {
        "BIGINT": f"{json_type} IN ('BIGINT', 'UBIGINT') AND {is_castable}",
        "INTEGER": f"{json_type} IN ('BIGINT', 'UBIGINT') AND {is_castable}",
        "BOOLEAN": f"{json_type} = 'BOOLEAN'",
        "VARCHAR": f"{json_type} = 'VARCHAR'",
        "DATE": f"regexp_full_match({text}, '{_DATE_PATTERN}') AND {is_castable}",
        "TIMESTAMP": f"regexp_full_match({text}, '{_DATE_PATTERN}T{_TIME_PATTERN}') AND {is_castable}",
        "point": _is_point(f"json_extract(doc, '$.{column}')"),
        "outline": f"{is_nested_array} AND len([1 FOR v IN {vertices} IF NOT {_is_point('v')}]) = 0",
    }[data_type]
    return f"(coalesce({json_type}, 'NULL') = 'NULL' OR {predicate})"


def _matches_schema(schema_ddl: str) -> str:
    return " AND ".join(
        _matches_type(*column.split()) for column in schema_ddl.split(",")
    )


_TABLE_SPECIFIC_COLUMNS = {
    "nummeraanduiding": """officieel BOOLEAN, inonderzoek BOOLEAN, documentnummer VARCHAR,
        documentdatum DATE, huisnummer INTEGER, huisletter VARCHAR, huisnummertoevoeging VARCHAR,
        postcode VARCHAR, nummeraanduidingstatus VARCHAR, typeadresseerbaarobject VARCHAR,
        gerelateerdeopenbareruimte BIGINT, gerelateerdewoonplaats BIGINT""",
    "verblijfsobject": "hoofdadres BIGINT, status VARCHAR, geopunt point",
    "ligstandplaats": "soort VARCHAR, hoofdadres BIGINT, status VARCHAR, geovlak outline",
    "openbareruimte": "openbareruimtenaam VARCHAR, status VARCHAR, gerelateerdewoonplaats BIGINT",
    "woonplaats": "woonplaatsnaam VARCHAR, status VARCHAR, geovlak outline",
    BRIDGE_TABLE: "nevenadres BIGINT",
}
_VERSION_COLUMNS = f"""identificatie BIGINT, aanduidingrecordinactief BOOLEAN,
    aanduidingrecordcorrectie INTEGER, {BEGIN} TIMESTAMP, {END} TIMESTAMP"""
_VERSION_COLUMN_CASTS = ", ".join(
    "try_cast(doc ->> '$.{0}' AS {1}) AS {0}".format(*column.split())
    for column in _VERSION_COLUMNS.split(",")
)
_SCHEMA_CHECK_CASES = " ".join(
    f"WHEN '{table}' THEN {_matches_schema(schema_ddl)}"
    for table, schema_ddl in _TABLE_SPECIFIC_COLUMNS.items()
)

RECORD_CTES = f"""
records AS (
    SELECT *, {_VERSION_COLUMN_CASTS},
           CASE WHEN table_name NOT IN {(*KEYED_TABLES, BRIDGE_TABLE)} THEN 'unknown_table'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN NOT ({_matches_schema(_VERSION_COLUMNS)} AND CASE table_name {_SCHEMA_CHECK_CASES} END)
                  THEN 'bad_value'
                WHEN (doc ->> '$.identificatie') IS NULL THEN 'no_id' END AS reason
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM delta_record)),
readable AS (FROM records WHERE reason IS NULL)"""


def appended(predicate: str = "true") -> str:
    """Build a CTE that assigns new gids to the valid records matching ``predicate``."""
    return f"""
appended AS (
    SELECT *, coalesce((SELECT max(gid) FROM all_rows a WHERE a.table_name = r.table_name), 0)
              + row_number() OVER (PARTITION BY table_name ORDER BY file_id, record_id) AS gid
    FROM readable r WHERE {predicate})"""


# The register after appending the oldest pending delivery, and the rows that delivery supersedes.
NEXT_DELIVERY_CTES = f"""{VERSION_CTES}, {RECORD_CTES},
next_delivery AS (
    SELECT delivery FROM (
        SELECT file_id AS delivery FROM file_ledger
        WHERE file_status IN ('Registered', 'Downloaded')
        ORDER BY modify_dt, downloaded_name, file_id LIMIT 1)
    WHERE delivery IN (SELECT file_id FROM delta_record)),
{marks("next_delivery")},
{appended("file_id IN (FROM next_delivery)")},
grown AS (FROM all_rows UNION ALL SELECT table_name, gid, file_id, {BUSINESS_KEY}, {END} FROM appended),
displaced AS (
    FROM grown a JOIN marks USING (table_name)
    WHERE table_name <> '{BRIDGE_TABLE}' AND EXISTS (
        FROM grown b WHERE b.table_name = a.table_name AND {business_keys_match("a", "b")}
          AND b.gid > greatest(a.gid, mark)))"""

# Replay ledger changes sequentially to get the ledger state after each statement.
LEDGER_REPLAY_CTES = """
statements AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY change_id) AS step
    FROM ledger_change WHERE change_kind IN ('update', 'delete')),
replay AS (
    SELECT *, 0::BIGINT AS step, NULL::BIGINT AS change_id, 'I' AS operation,
           NULL::VARCHAR AS reason,
           NULL::VARCHAR AS previous_status
    FROM file_ledger
    UNION ALL
    SELECT file_id, file_type, if(applies, new_status, file_status), update_url,
           if(applies, issued_at, modify_dt),
           if(applies, new_name, downloaded_name), if(applies, new_log, log_file_name), step + 1,
           next_change,
           CASE WHEN deletes THEN 'D' WHEN applies THEN 'U' END, refusal, file_status
    FROM (
        SELECT r.*, s.change_id AS next_change, s.issued_at, s.change_kind = 'delete' AS deletes,
               s.file_status AS new_status,
               if(new_status = 'Downloaded', s.downloaded_name, r.downloaded_name) AS new_name,
               if(new_status IN ('Updated', 'Error'), s.log_file_name, r.log_file_name) AS new_log,
               CASE WHEN deletes THEN NULL
                    WHEN coalesce(new_status, '') NOT IN ('Registered', 'Downloaded', 'Updated',
                        'Error', 'Archived')
                        THEN 'bad_status'
                    WHEN new_status IN ('Downloaded', 'Updated') AND new_name IS NULL
                      THEN 'no_downloaded_name'
                    WHEN new_status = 'Updated' AND new_log IS NULL
                      THEN 'no_log_file_name' END AS refusal,
               NOT deletes AND refusal IS NULL AND (
                   new_status <> r.file_status OR new_name IS DISTINCT FROM r.downloaded_name
                   OR new_log IS DISTINCT FROM r.log_file_name) AS applies
        FROM replay r JOIN statements s ON s.file_id = r.file_id AND s.step = r.step + 1
        WHERE r.operation IS DISTINCT FROM 'D')),
final_ledger AS (
    SELECT file_id, file_type, file_status, update_url, modify_dt, downloaded_name, log_file_name,
           count(*) FILTER (operation = 'U') OVER (PARTITION BY file_id) AS update_count
    FROM replay QUALIFY step = max(step) OVER (PARTITION BY file_id)
      AND operation IS DISTINCT FROM 'D')"""


def requests(request_kind: str) -> str:
    """Build a CTE with the distinct address requests of the given kind."""
    return f"requests AS (SELECT DISTINCT * FROM address_request WHERE request_kind = '{request_kind}')"


def postcodes_match(left: str, right: str) -> str:
    """Build a join condition on postcode, ignoring case and spaces."""
    return f"nullif(upper(replace({left}.postcode, ' ', '')), '') = upper(replace({right}.postcode, ' ', ''))"

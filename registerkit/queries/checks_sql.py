"""DuckDB reference SQL for the data quality reports."""

from registerkit.queries.common_sql import (
    AS_OF,
    BEGIN,
    BRIDGE_TABLE,
    DEDUPLICATED_CTES,
    COMPLETE,
    END,
    KEYED_TABLES,
    REGISTER_CTES,
    SELECT_TAGGED_KEYS,
    VERSION_CTES,
    build_containing_towns_ctes,
    current,
    union_over_tables,
    statement,
)

_CLEAN_ROWS = f"""{DEDUPLICATED_CTES},
clean_rows AS ({union_over_tables(KEYED_TABLES, f"{SELECT_TAGGED_KEYS} FROM clean_{{table}}")})"""

_VIOLATION_RULES = (
    ("all_rows", "key_null", f"NOT {COMPLETE}"),
    ("all_rows", "end_before_begin", f"{END} < {BEGIN}"),
    ("number_rows", "number_null", "huisnummer IS NULL"),
    (
        "number_rows",
        "status_value",
        "nummeraanduidingstatus NOT IN ('Naamgeving uitgegeven', 'Naamgeving ingetrokken')",
    ),
    (
        "number_rows",
        "postcode_form",
        "NOT regexp_full_match(postcode, '[0-9]{4}[A-Z]{2}')",
    ),
)

REGISTER_RULE_VIOLATIONS = statement(
    VERSION_CTES,
    "number_rows AS (SELECT 'nummeraanduiding' AS table_name, * FROM nummeraanduiding)",
    select=" UNION ALL ".join(
        f"SELECT table_name, gid, '{rule_name}' AS rule_name, identificatie FROM {source} WHERE {predicate}"
        for source, rule_name, predicate in _VIOLATION_RULES
    ),
)

MULTIPLE_CURRENT_VERSIONS = statement(
    _CLEAN_ROWS,
    select=f"""
SELECT table_name, identificatie, count(*) AS version_count,
       count(*) FILTER ({END} = {AS_OF}) AS ending_now,
       min(gid) AS min_gid, max(gid) AS max_gid
FROM clean_rows WHERE {current(AS_OF)} GROUP BY ALL HAVING version_count > 1""",
)

REPEATED_ADDRESSES = statement(
    REGISTER_CTES,
    select="""
SELECT gerelateerdeopenbareruimte, huisnummer, huisletter, huisnummertoevoeging,
       count(DISTINCT identificatie) AS id_count, min(identificatie) AS first_id,
       max(identificatie) AS last_id
FROM numbers WHERE gerelateerdeopenbareruimte IS NOT NULL AND huisnummer IS NOT NULL
GROUP BY ALL HAVING id_count > 1""",
)

_SELECT_IDS = "SELECT identificatie FROM {table}"
_FOREIGN_KEYS = (
    (
        "verblijfsobject",
        "hoofdadres",
        union_over_tables(("nummeraanduiding",), _SELECT_IDS),
    ),
    (
        "ligstandplaats",
        "hoofdadres",
        union_over_tables(("nummeraanduiding",), _SELECT_IDS),
    ),
    (BRIDGE_TABLE, "nevenadres", union_over_tables(("nummeraanduiding",), _SELECT_IDS)),
    (
        BRIDGE_TABLE,
        "identificatie",
        union_over_tables(("verblijfsobject", "ligstandplaats"), _SELECT_IDS),
    ),
    (
        "nummeraanduiding",
        "gerelateerdeopenbareruimte",
        union_over_tables(("openbareruimte",), _SELECT_IDS),
    ),
    (
        "nummeraanduiding",
        "gerelateerdewoonplaats",
        union_over_tables(("woonplaats",), _SELECT_IDS),
    ),
    (
        "openbareruimte",
        "gerelateerdewoonplaats",
        union_over_tables(("woonplaats",), _SELECT_IDS),
    ),
    (
        "gemeente_woonplaats",
        "woonplaatscode",
        union_over_tables(("woonplaats",), _SELECT_IDS),
    ),
    (
        "gemeente_woonplaats",
        "gemeentecode",
        "SELECT gemeentecode FROM gemeente_provincie",
    ),
)

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
       count(*) AS row_count
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}) GROUP BY {column}"""
    for table, column, parent_keys_sql in _FOREIGN_KEYS
)

VALIDITY_GAPS_AND_OVERLAPS = statement(
    _CLEAN_ROWS,
    select=f"""
SELECT table_name, gid, identificatie, {END} AS valid_to,
       lead(gid) OVER versions AS next_gid, lead({BEGIN}) OVER versions AS next_from,
       if(valid_to < next_from, 'gap', 'overlap') AS fault
FROM clean_rows WHERE NOT aanduidingrecordinactief AND {BEGIN} IS NOT NULL
WINDOW versions AS (PARTITION BY table_name, identificatie ORDER BY {BEGIN}, gid)
QUALIFY next_gid IS NOT NULL AND valid_to IS DISTINCT FROM next_from""",
)

DROPPED_ADDRESS_LINKS = statement(
    REGISTER_CTES,
    """
tried AS (
    SELECT links.*, n.gid AS number_gid, gerelateerdeopenbareruimte AS street_id,
           NOT secondary OR kind = 'VBO'
             OR typeadresseerbaarobject = if(kind = 'LIG', 'Ligplaats', 'Standplaats') AS fits
    FROM links LEFT JOIN numbers n ON identificatie = number_id)""",
    select="""
SELECT kind AS typeadresseerbaarobject, object_id AS adresseerbaarobject,
       number_id AS nummeraanduiding,
       secondary AS nevenadres,
       CASE 0 WHEN count(number_gid) THEN 'no_number' WHEN count(*) FILTER (fits) THEN 'wrong_type'
              WHEN count(s.gid) THEN 'no_street' WHEN count(t.gid) THEN 'no_town'
              WHEN count(woonplaatscode) THEN 'no_municipality' ELSE 'no_province' END AS reason
FROM tried
LEFT JOIN streets s ON s.identificatie = if(fits, street_id, NULL)
LEFT JOIN towns t ON t.identificatie = s.gerelateerdewoonplaats
LEFT JOIN gemeente_woonplaats m ON woonplaatscode = t.identificatie
LEFT JOIN gemeente_provincie p ON p.gemeentecode = m.gemeentecode
GROUP BY kind, object_id, number_id, secondary HAVING count(p.gemeentecode) = 0""",
)

_COLUMN_WIDTHS = (
    ("nummeraanduiding", "huisletter", 1),
    ("nummeraanduiding", "huisnummertoevoeging", 4),
    ("nummeraanduiding", "postcode", 6),
    ("openbareruimte", "openbareruimtenaam", 80),
    ("woonplaats", "woonplaatsnaam", 80),
    ("gemeente_provincie", "gemeentenaam", 80),
    ("gemeente_provincie", "provincienaam", 16),
)

TRUNCATED_VALUES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS full_value,
       {column}[:{width}] AS cut_value, count(*) AS row_count
FROM {table} WHERE length({column}) > {width} GROUP BY {column}"""
    for table, column, width in _COLUMN_WIDTHS
)

DWELLINGS_OUTSIDE_TOWN = statement(
    REGISTER_CTES,
    """
placed AS (
    SELECT DISTINCT d.gid,
           if(n.gerelateerdewoonplaats IN (SELECT identificatie FROM towns),
              n.gerelateerdewoonplaats, s.gerelateerdewoonplaats) AS town_id,
           d.identificatie, geopunt.x, geopunt.y
    FROM dwellings d JOIN numbers n ON n.identificatie = hoofdadres
    JOIN streets s ON s.identificatie = gerelateerdeopenbareruimte WHERE geopunt.x IS NOT NULL)""",
    build_containing_towns_ctes("placed"),
    select="""
SELECT *, (SELECT min(c.town_id) FROM containing c WHERE c.x = p.x AND c.y = p.y) AS found_town_id
FROM placed p ANTI JOIN containing USING (x, y, town_id)
WHERE town_id IN (SELECT identificatie FROM towns JOIN centres USING (gid)
                  WHERE table_name = 'woonplaats')""",
)

TOWN_OVERRIDES = statement(
    REGISTER_CTES,
    select="""
SELECT DISTINCT n.identificatie AS nummeraanduiding, t.identificatie AS street_town_id,
       t.woonplaatsnaam AS street_town, n.gerelateerdewoonplaats AS own_town_id,
       own.woonplaatsnaam AS own_town,
       coalesce(own_town, street_town) AS woonplaatsnaam
FROM numbers n
JOIN streets s ON s.identificatie = gerelateerdeopenbareruimte
JOIN towns t ON t.identificatie = s.gerelateerdewoonplaats
LEFT JOIN towns own ON own.identificatie = n.gerelateerdewoonplaats
WHERE n.gerelateerdewoonplaats <> t.identificatie""",
)

POSTCODE_COVERAGE = statement(
    REGISTER_CTES,
    select="""
SELECT provincienaam, gemeentenaam, typeadresseerbaarobject,
       count(DISTINCT nummeraanduiding) AS number_count,
       number_count - count(DISTINCT nummeraanduiding) FILTER (postcode IS NOT NULL)
           AS without_postcode,
       without_postcode / number_count AS missing_share
FROM address_rows GROUP BY provincienaam, gemeentenaam, typeadresseerbaarobject""",
)

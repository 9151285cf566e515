"""DuckDB reference SQL for the building queries."""

from registerkit.queries.common_sql import (
    AS_OF,
    REGISTER_CTES,
    current,
    business_keys_match,
    build_geometry_ctes,
    statement,
)

_IS_SUPERSEDED = (
    f"EXISTS (FROM pand b WHERE {business_keys_match('a', 'b')} AND b.gid > a.gid)"
)

DEDUPLICATE_DECLARED_TABLES = statement(
    "latest AS (SELECT max(file_id) FROM (FROM pand UNION ALL BY NAME FROM verblijfsobjectpand))",
    select=f"""
SELECT 'pand' AS table_name, gid, identificatie,
       if({_IS_SUPERSEDED}, (FROM latest), NULL) AS archived_under, bouwjaar, status,
       NULL::BIGINT AS gerelateerdpand, len(flatten(flatten(geovlak))) AS vertex_count
FROM pand a
UNION ALL
SELECT 'verblijfsobjectpand', gid, identificatie, NULL, NULL, NULL, gerelateerdpand, NULL
FROM verblijfsobjectpand""",
)

BUILDING_SUMMARY = statement(
    REGISTER_CTES,
    f"""
footprints AS (WITH {build_geometry_ctes("pand")} FROM centres),
contents AS (
    SELECT gerelateerdpand AS identificatie, count(DISTINCT l.identificatie) AS dwelling_count,
           count(DISTINCT nummeraanduiding) AS address_count, min(gemeentenaam) AS gemeentenaam
    FROM verblijfsobjectpand l
    LEFT JOIN (FROM address_rows WHERE typeadresseerbaarobject = 'VBO')
      ON adresseerbaarobject = l.identificatie
    WHERE {current(AS_OF)} AND l.identificatie IN (SELECT identificatie FROM dwellings)
    GROUP BY gerelateerdpand)""",
    select=f"""
SELECT gid, identificatie, bouwjaar, if(geovlak IS NULL, NULL, coalesce(area, 0)) AS area, x, y,
       coalesce(dwelling_count, 0) AS dwelling_count, coalesce(address_count, 0) AS address_count,
       gemeentenaam
FROM (FROM pand a WHERE {current(AS_OF)} AND status <> 'Pand gesloopt' AND NOT {_IS_SUPERSEDED})
LEFT JOIN footprints USING (gid) LEFT JOIN contents USING (identificatie)""",
)

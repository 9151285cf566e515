"""DuckDB reference SQL for the derived table queries."""

from registerkit.queries.common_sql import (
    AREA_CTES,
    AS_OF,
    GAZETTEER_CTES,
    LABEL_CTES,
    REGISTER_CTES,
    GEOMETRY_CTES,
    BOUNDARY_SEGMENT_CTES,
    current,
    statement,
)


def _with_sequential_gid(source: str) -> str:
    """Build a SELECT that assigns a sequential gid, ordered by all columns from left to right."""
    return (
        f"SELECT row_number() OVER (ORDER BY line) AS gid, line.* FROM {source} AS line"
    )


def _build_postcode_areas_subquery(keys: str) -> str:
    return f"""(
    SELECT provincie, gemeente, woonplaats, prefix AS postcode, x, y
    FROM (SELECT *, postcode[:4] AS prefix FROM postcode_rows)
    QUALIFY row_number() OVER (PARTITION BY {keys}
                               ORDER BY x IS NULL, straatnaam, prefix, x, y) = 1)"""


_TOWN = "provincie, gemeente, woonplaats"

ADDRESSES = statement(REGISTER_CTES, select=_with_sequential_gid("address_rows"))
GEO_ADDRESSES = statement(
    REGISTER_CTES, GAZETTEER_CTES, select=_with_sequential_gid("geo_rows")
)
GEO_POSTCODE6 = statement(
    REGISTER_CTES, GAZETTEER_CTES, select=_with_sequential_gid("postcode_rows")
)
GEO_POSTCODE4 = statement(
    REGISTER_CTES,
    GAZETTEER_CTES,
    select=_with_sequential_gid(_build_postcode_areas_subquery(_TOWN)),
)
GEO_POSTCODE4_PER_PREFIX = statement(
    REGISTER_CTES,
    GAZETTEER_CTES,
    select=_with_sequential_gid(_build_postcode_areas_subquery(f"{_TOWN}, prefix")),
)
GEO_STREETS = statement(
    REGISTER_CTES, GAZETTEER_CTES, select=_with_sequential_gid("street_rows")
)
GEO_TOWNS = statement(
    REGISTER_CTES, GAZETTEER_CTES, select=_with_sequential_gid("town_rows")
)
GEO_MUNICIPALITIES = statement(
    REGISTER_CTES, AREA_CTES, select=_with_sequential_gid("municipality_rows")
)
GEO_PROVINCES = statement(
    REGISTER_CTES,
    AREA_CTES,
    select=_with_sequential_gid(
        "(SELECT provincienaam AS provincie, x, y FROM provinces)"
    ),
)

# Measures of the dissolved geometries, excluding polygon and hole counts.
MUNICIPALITY_MEASURES = statement(
    REGISTER_CTES,
    AREA_CTES,
    select=_with_sequential_gid("(SELECT * EXCLUDE (x, y) FROM municipalities)"),
)
PROVINCE_MEASURES = statement(
    REGISTER_CTES,
    AREA_CTES,
    select=_with_sequential_gid("(SELECT * EXCLUDE (x, y) FROM provinces)"),
)

_DERIVED_TABLES = {
    "gemeente": "municipalities",
    "provincie": "provinces",
    "adres": "address_rows",
    "geo_adres": "geo_rows",
    "geo_postcode6": "postcode_rows",
    "geo_postcode4": _build_postcode_areas_subquery(_TOWN),
    "geo_straatnaam": "street_rows",
    "geo_woonplaats": "town_rows",
    "geo_gemeente": "municipality_rows",
    "geo_provincie": "provinces",
}

REFRESH_DERIVED_TABLES = statement(
    REGISTER_CTES,
    GAZETTEER_CTES,
    AREA_CTES,
    select=" UNION ALL ".join(
        f"""SELECT '{name}' AS mview_name, {seq_no} AS seq_no, {seq_no} AS refresh_no,
                   count(*) AS row_count, count(*) AS max_gid FROM {source}"""
        for seq_no, (name, source) in enumerate(_DERIVED_TABLES.items(), 1)
    ),
)

CURRENT_HOUSE_NUMBERS = f"""
SELECT * FROM nummeraanduiding
WHERE {current(AS_OF)} AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'"""

ADDRESS_LINKS = statement(
    REGISTER_CTES,
    select="""
SELECT kind AS typeadresseerbaarobject, object_id AS adresseerbaarobject,
       number_id AS nummeraanduiding,
       secondary AS nevenadres, x, y, z
FROM links""",
)

ADDRESS_SEARCH_LABELS = statement(
    REGISTER_CTES,
    LABEL_CTES,
    select="""
SELECT nummeraanduiding, label,
       string_agg(token || ':' || places, ' ' ORDER BY token) AS search_tokens
FROM labels LEFT JOIN (
    SELECT nummeraanduiding, label, token, string_agg(place::VARCHAR, ',' ORDER BY place) AS places
    FROM label_tokens GROUP BY ALL) USING (nummeraanduiding, label)
GROUP BY ALL""",
)

OUTLINE_CENTROIDS = statement(
    GEOMETRY_CTES,
    select="""
SELECT table_name, gid, if(geovlak IS NULL, NULL, coalesce(area, 0)) AS area, x, y,
       if(table_name = 'ligstandplaats' AND x IS NOT NULL, 0::DOUBLE, NULL) AS z, min_x, min_y,
       max_x, max_y
FROM outlines
LEFT JOIN centres USING (table_name, gid)
LEFT JOIN (SELECT table_name, gid, min(v.x) AS min_x, min(v.y) AS min_y, max(v.x) AS max_x,
           max(v.y) AS max_y
           FROM (SELECT table_name, gid, unnest(ring) AS v FROM rings)
           GROUP BY ALL) USING (table_name, gid)""",
)

_BORDERS = f"""{REGISTER_CTES}, {BOUNDARY_SEGMENT_CTES},
rims AS (
    SELECT town_id, least([x1, y1], [x2, y2]) AS low, greatest([x1, y1], [x2, y2]) AS high
    FROM stretches GROUP BY ALL HAVING count(*) = 1),
borders AS (
    SELECT a.town_id AS town_a, b.town_id AS town_b, sum(list_distance(low, high)) AS border_length
    FROM rims a JOIN rims b USING (low, high) WHERE a.town_id < b.town_id GROUP BY ALL)"""

TOWN_BORDERS = statement(_BORDERS, select="FROM borders")

CONTIGUOUS_TOWN_GROUPS = statement(
    _BORDERS,
    """
members AS (
    SELECT DISTINCT gemeentecode, woonplaatscode AS town_id FROM gemeente_woonplaats
    WHERE gemeentecode IS NOT NULL AND woonplaatscode IN (SELECT identificatie FROM towns)),
steps AS (SELECT town_a, town_b FROM borders UNION ALL SELECT town_b, town_a FROM borders),
walks AS (
    SELECT gemeentecode, town_id, town_id AS reached FROM members
    UNION
    SELECT w.gemeentecode, w.town_id, town_b
    FROM walks w JOIN steps ON town_a = reached
    JOIN members m ON m.gemeentecode = w.gemeentecode AND m.town_id = town_b)""",
    select="""
SELECT gemeentecode, town_id, min(reached) AS group_id, count(*) AS group_size
FROM walks GROUP BY ALL""",
)

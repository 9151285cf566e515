"""DuckDB reference SQL for the lookup queries, using brute force where the plans use an index."""

from registerkit.queries import derived_sql
from registerkit.queries.common_sql import (
    AREA_CTES,
    GAZETTEER_CTES,
    LABEL_CTES,
    REGISTER_CTES,
    build_containing_towns_ctes,
    requests,
    postcodes_match,
    statement,
    tokens,
)

GEOCODE_BY_POSTCODE = statement(
    REGISTER_CTES,
    GAZETTEER_CTES,
    requests("address"),
    select=f"""
SELECT request_id, g.straatnaam, g.huisnummer, huisletter, toevoeging, g.postcode, g.woonplaats,
       g.x, g.y
FROM requests r LEFT JOIN geo_rows g ON g.huisnummer = r.huisnummer
  AND {postcodes_match("r", "g")}""",
)

LOOKUP_ADDRESSES_BY_ID = statement(
    REGISTER_CTES,
    requests("id"),
    select="""
SELECT request_id, a.*
FROM requests LEFT JOIN address_rows a ON object_id = adresseerbaarobject
  OR number_id = nummeraanduiding""",
)

GEOCODE_BY_PLACE_NAME = statement(
    REGISTER_CTES,
    GAZETTEER_CTES,
    AREA_CTES,
    requests("place"),
    """
places AS (
    SELECT 'street' AS level, * FROM street_rows
    UNION ALL BY NAME SELECT 'town' AS level, * FROM town_rows
    UNION ALL BY NAME SELECT 'municipality' AS level, * FROM municipality_rows),
asked AS (
    SELECT *, CASE WHEN straatnaam IS NOT NULL THEN 'street' WHEN woonplaats IS NOT NULL THEN 'town'
                   ELSE 'municipality' END AS match_level
    FROM requests)""",
    select="""
SELECT request_id, match_level, p.* EXCLUDE (level)
FROM asked r LEFT JOIN places p
  ON level = match_level AND coalesce(r.straatnaam, r.woonplaats, r.gemeente) IS NOT NULL
 AND (r.straatnaam IS NULL OR r.straatnaam = p.straatnaam)
 AND (r.woonplaats IS NULL OR r.woonplaats = p.woonplaats)
 AND (r.gemeente IS NULL OR r.gemeente = p.gemeente)""",
)

_FALLBACK_LEVELS = (
    (
        "address",
        "geo_rows",
        f"{postcodes_match('r', 'g')} AND r.huisnummer = g.huisnummer",
    ),
    ("postcode", "postcode_rows", postcodes_match("r", "g")),
    (
        "street",
        "street_rows",
        "r.straatnaam = g.straatnaam AND r.woonplaats = g.woonplaats",
    ),
    ("town", "town_rows", "r.woonplaats = g.woonplaats"),
    ("municipality", "municipality_rows", "r.gemeente = g.gemeente"),
)
_MATCHES_PER_LEVEL = " UNION ALL ".join(
    f"""
    SELECT request_id, {rank} AS rank, '{level}' AS level, count(*) AS matches,
           min([g.x, g.y]) AS point
    FROM requests r JOIN {cte_name} g ON {join_condition} GROUP BY request_id"""
    for rank, (level, cte_name, join_condition) in enumerate(_FALLBACK_LEVELS)
)

GEOCODE_WITH_FALLBACK = statement(
    REGISTER_CTES,
    GAZETTEER_CTES,
    AREA_CTES,
    requests("address"),
    select=f"""
SELECT request_id, coalesce(level, 'none') AS match_level, coalesce(matches, 0) AS match_count,
       point[1] AS x, point[2] AS y
FROM requests LEFT JOIN ({_MATCHES_PER_LEVEL}) USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rank) = 1""",
)

# Match requests to address labels on exact or fuzzy token matches.
_TOKEN_MATCH_CTES = rf"""{REGISTER_CTES}, {LABEL_CTES}, {requests("text")},
words AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS word_count
    FROM (SELECT DISTINCT request_id, unnest({tokens("query_text")}) AS word FROM requests)),
alike AS (
    FROM (SELECT DISTINCT word FROM words) JOIN (SELECT DISTINCT token FROM label_tokens)
      ON length(token) BETWEEN length(word) - 1 AND length(word) + 1
     AND (word[:2] = token[:2] OR word[-2:] = token[-2:])
    WHERE word = token OR (length(word) >= 5 AND NOT regexp_matches(word, '\pN') AND list_bool_or([
        word[:i] = token[:i] AND (word[i + 2:] IN (token[i + 1:], token[i + 2:])
              OR word[i + 1:] = token[i + 2:])
        FOR i IN range(length(word) + 1)]))),
compared AS (
    SELECT request_id, nummeraanduiding,
           word_count - count(DISTINCT word) FILTER (word = token) AS edits
    FROM words JOIN alike USING (word) JOIN label_tokens USING (token)
    GROUP BY request_id, word_count, nummeraanduiding, label
    HAVING count(DISTINCT word) = word_count)"""

SEARCH_ADDRESSES = statement(
    _TOKEN_MATCH_CTES,
    select="SELECT DISTINCT request_id, nummeraanduiding FROM compared WHERE edits = 0",
)

FUZZY_SEARCH_ADDRESSES = statement(
    _TOKEN_MATCH_CTES,
    select="""
SELECT request_id, nummeraanduiding, min(edits)::INTEGER AS edits
FROM compared WHERE edits <= 1 GROUP BY ALL""",
)

ADDRESSES_IN_BOX = statement(
    REGISTER_CTES,
    requests("box"),
    select="""
SELECT DISTINCT request_id, adresseerbaarobject, nummeraanduiding
FROM requests JOIN address_rows a ON a.x BETWEEN min_x AND max_x AND a.y BETWEEN min_y AND max_y""",
)

_LAYERS = " UNION ALL BY NAME ".join(
    f"SELECT 'geo_{name}' AS layer, * FROM ({getattr(derived_sql, f'GEO_{name.upper()}')})"
    for name in "addresses postcode6 postcode4 streets towns municipalities provinces".split()
)

MAP_LAYERS_IN_BOX = statement(
    requests("box"),
    select=f"""
SELECT request_id, layer, gid, provincie, p.gemeente, p.woonplaats, p.straatnaam, p.huisnummer,
       huisletter, toevoeging, p.postcode, p.x, p.y
FROM requests JOIN ({_LAYERS}) p
  ON p.x BETWEEN min_x AND max_x AND p.y BETWEEN min_y AND max_y""",
)

GEOCODE_BY_POSTCODE4 = statement(
    requests("address"),
    """
asked AS (
    SELECT *, upper(replace(postcode, ' ', ''))[:4] AS area,
           if(length(area) = 4, area, NULL) AS postcode4
    FROM requests)""",
    select=f"""
SELECT request_id, postcode4, count(g.gid) OVER (PARTITION BY request_id) AS match_count,
       g.provincie, g.gemeente, g.woonplaats, g.x, g.y
FROM asked r LEFT JOIN ({derived_sql.GEO_POSTCODE4_PER_PREFIX}) g ON g.postcode = postcode4
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY (g.woonplaats = r.woonplaats) IS NOT TRUE, (g.gemeente = r.gemeente) IS NOT TRUE,
             g.provincie, g.gemeente, g.woonplaats) = 1""",
)

OUTLINES_IN_BOX = statement(
    REGISTER_CTES,
    AREA_CTES,
    requests("box"),
    """
bounds AS (
    SELECT 'gemeente' AS outline_kind, area_id.gemeentecode AS outline_code,
           min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north
    FROM municipalities_sides GROUP BY area_id
    UNION ALL
    SELECT 'provincie', area_id.provinciecode, min(x1), min(y1), max(x1), max(y1)
    FROM provinces_sides GROUP BY area_id)""",
    select="""
SELECT DISTINCT request_id, outline_kind, outline_code
FROM requests JOIN bounds ON min_x <= east AND west <= max_x AND min_y <= north AND south <= max_y
WHERE min_x <= max_x AND min_y <= max_y""",
)

NEAREST_ADDRESS = statement(
    REGISTER_CTES,
    requests("point"),
    """
nearest AS (
    SELECT request_id, min([floor(sqrt((r.x - a.x) ^ 2 + (r.y - a.y) ^ 2) * 1000 + 0.5)::BIGINT,
                            nummeraanduiding, adresseerbaarobject]) AS best
    FROM requests r JOIN address_rows a ON r.x + r.y + a.x + a.y IS NOT NULL
    GROUP BY request_id)""",
    select="""
SELECT request_id, best[2] AS nummeraanduiding, best[3] AS adresseerbaarobject,
       best[1] AS distance_mm
FROM requests LEFT JOIN nearest USING (request_id)""",
)

LOCATE_POINTS = statement(
    REGISTER_CTES,
    requests("point"),
    build_containing_towns_ctes("requests"),
    select="""
SELECT DISTINCT request_id, town_id, gemeentecode, provinciecode
FROM requests LEFT JOIN containing USING (x, y)
LEFT JOIN gemeente_woonplaats ON woonplaatscode = town_id
LEFT JOIN gemeente_provincie USING (gemeentecode)""",
)

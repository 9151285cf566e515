"""DuckDB reference SQL for the history queries, fully recomputed for each date or delivery."""

from registerkit.queries.common_sql import (
    AS_OF,
    BEGIN,
    BRIDGE_TABLE,
    DEDUPLICATED_CTES,
    COMPLETE,
    END,
    BUSINESS_KEY,
    GEOMETRY_CTES,
    build_addresses_subquery,
    current,
    statement,
)

_YEAR_BEFORE = "TIMESTAMP '2024-01-01'"


def _build_address_labels_subquery(as_of: str) -> str:
    return f"""(
    SELECT adresseerbaarobject, nummeraanduiding, nevenadres, min(postcode) AS postcode,
           min(openbareruimtenaam) AS street,
           list_sort(list(DISTINCT json_array(openbareruimtenaam, huisnummer, huisletter,
               huisnummertoevoeging,
                                              postcode, woonplaatsnaam, gemeentenaam,
                                              provincienaam)::VARCHAR)) AS content
    FROM {build_addresses_subquery(as_of)} GROUP BY ALL)"""


ADDRESS_CHANGES = statement(
    DEDUPLICATED_CTES,
    GEOMETRY_CTES,
    select=f"""
SELECT adresseerbaarobject, nummeraanduiding, nevenadres,
       CASE WHEN a.content IS NULL THEN 'I' WHEN b.content IS NULL
         THEN 'D' ELSE 'U' END AS operation,
       a.postcode AS old_postcode, b.postcode AS new_postcode, a.street AS old_street,
       b.street AS new_street
FROM {_build_address_labels_subquery(_YEAR_BEFORE)} a
FULL JOIN {_build_address_labels_subquery(AS_OF)} b USING (adresseerbaarobject, nummeraanduiding, nevenadres)
WHERE a.content IS DISTINCT FROM b.content""",
)

_MONTHS = [*(f"2024-{month:02}-01" for month in range(1, 13)), "2025-01-01"]

ADDRESS_STOCK_BY_MONTH = statement(
    DEDUPLICATED_CTES,
    GEOMETRY_CTES,
    select=" UNION ALL ".join(
        f"""
SELECT DATE '{month_start}' AS as_of, provincienaam, gemeentenaam,
       count(DISTINCT nummeraanduiding) AS number_count,
       count(DISTINCT adresseerbaarobject) AS object_count
FROM {build_addresses_subquery(f"TIMESTAMP '{month_start}'")} GROUP BY provincienaam, gemeentenaam"""
        for month_start in _MONTHS
    ),
)

ADDRESS_NAME_HISTORY = statement(
    DEDUPLICATED_CTES,
    select=f"""
SELECT n.gid AS number_gid, s.gid AS street_gid, n.identificatie AS nummeraanduiding,
       openbareruimtenaam,
       huisnummer, postcode, greatest(n.{BEGIN}, s.{BEGIN}) AS valid_from,
       least(n.{END}, s.{END}) AS valid_to
FROM clean_nummeraanduiding n
JOIN clean_openbareruimte s ON s.identificatie = gerelateerdeopenbareruimte
WHERE NOT n.aanduidingrecordinactief AND n.{BEGIN} IS NOT NULL
  AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'
  AND NOT s.aanduidingrecordinactief AND s.{BEGIN} IS NOT NULL
  AND status <> 'Naamgeving ingetrokken'
  AND coalesce(valid_from < valid_to, true)""",
)

RESTATED_NUMBER_COUNTS = statement(
    f"""
steps AS (SELECT DISTINCT file_id AS delivery FROM nummeraanduiding),
known AS (
    FROM steps JOIN nummeraanduiding ON file_id <= delivery
    QUALIFY NOT {COMPLETE} OR gid = max(gid) OVER (PARTITION BY delivery, {BUSINESS_KEY})),
stocks AS (
    SELECT delivery, coalesce(list(DISTINCT identificatie) FILTER (
        {current(_YEAR_BEFORE)} AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'),
        []) AS stock
    FROM known GROUP BY delivery)""",
    select="""
SELECT delivery AS file_id, len(stock) AS number_count,
       len(stock) - len(list_intersect(stock, earlier)) AS added,
       len(earlier) - len(list_intersect(stock, earlier)) AS removed
FROM (SELECT *, lag(stock, 1, []) OVER (ORDER BY delivery) AS earlier FROM stocks)""",
)

OBJECT_LINEAGE = statement(
    DEDUPLICATED_CTES,
    f"""
main AS (
    SELECT identificatie, hoofdadres AS number FROM clean_verblijfsobject
    UNION SELECT identificatie, hoofdadres FROM clean_ligstandplaats),
held AS (FROM main UNION SELECT identificatie, nevenadres FROM {BRIDGE_TABLE}
         SEMI JOIN main USING (identificatie)),
linked AS (SELECT DISTINCT a.identificatie AS here, b.identificatie AS there FROM held a
           JOIN held b USING (number)),
spread AS (
    SELECT DISTINCT identificatie, identificatie AS origin FROM main
    WHERE identificatie NOT IN (SELECT here FROM linked WHERE there < here)
    UNION
    SELECT there, origin FROM spread JOIN linked ON here = identificatie WHERE there > origin)""",
    select="""
SELECT *, count(*) OVER (PARTITION BY lineage_id) AS lineage_size
FROM (SELECT identificatie, min(origin) AS lineage_id FROM spread GROUP BY identificatie)""",
)

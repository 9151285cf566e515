"""Batch lookups against the derived tables by postcode, ID, name, point or bounding box.

``derived`` is a refreshed store or any other mapping of the derived tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions.sql import all_not_null, string_literals
from registerkit.functions.text import postcode_key, postcode_prefix
from registerkit.model import Tables
from registerkit.operators.bloom import bloom_prefilter
from registerkit.operators.nearest import find_nearest_site
from registerkit.operators.relational import (
    distinct_on,
    skew_join,
    union_all,
    union_tagged,
)
from registerkit.operators.spatial import (
    BOX,
    bbox_join,
    split_outlines_into_bands,
    join_points_to_boxes,
    join_points_to_outlines,
)
from registerkit.plans.addresses import ADDRESS_COLUMNS, join_areas
from registerkit.plans.boundaries import compute_area_bounding_boxes, get_town_outlines
from registerkit.plans.gazetteers import STREET_KEY, TOWN_KEY
from registerkit.plans.register import Register
from registerkit.session import get_broadcast_threshold, checkpoint

# (match level, table, join keys), from most to least precise.
_FALLBACKS = (
    ("address", "geo_adres", ("postcode", "huisnummer")),
    ("postcode", "geo_postcode6", ("postcode",)),
    ("street", "geo_straatnaam", ("straatnaam", "woonplaats")),
    ("town", "geo_woonplaats", ("woonplaats",)),
    ("municipality", "geo_gemeente", ("gemeente",)),
)
_PLACE_NAMES = ("straatnaam", "woonplaats", "gemeente")
# Combinations of name columns that each gazetteer supports as lookup keys.
_PLACE_SPELLINGS = {
    "geo_straatnaam": (
        ("straatnaam",),
        ("straatnaam", "woonplaats"),
        ("straatnaam", "gemeente"),
        ("straatnaam", "woonplaats", "gemeente"),
    ),
    "geo_woonplaats": (("woonplaats",), ("woonplaats", "gemeente")),
    "geo_gemeente": (("gemeente",),),
}


def select_requests_by_kind(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns`` for one request kind, deduplicating retries."""
    filtered = requests.filter(f"request_kind = {string_literals(kind)}")
    return filtered.select("request_id", *columns).distinct()


def lookup_keys(
    requests: DataFrame, table: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each request's ID and keys to all matching rows, with nulls for unmatched requests."""
    request_keys = requests.select("request_id", *join_keys)
    return append_unmatched_requests(request_keys.join(table, join_keys), request_keys)


def append_unmatched_requests(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the matches plus one row for each unmatched request.

    Unlike a left join, this lets Spark split skewed keys on either side.
    """
    matches = checkpoint(matches)
    matched_ids = matches.select("request_id").distinct()
    return union_all([matches, requests.join(matched_ids, "request_id", "left_anti")])


def geocode_by_postcode(requests: DataFrame, derived: Tables) -> DataFrame:
    """Find all addresses by postcode and house number, ignoring postcode case and spacing."""
    address_requests = select_requests_by_kind(
        requests, "address", "postcode", "huisnummer"
    )
    join_keys = {"_postcode": postcode_key("postcode"), "_number": F.col("huisnummer")}
    matches = lookup_keys(
        address_requests.withColumns(join_keys),
        derived["geo_adres"].withColumns(join_keys),
        list(join_keys),
    )
    return matches.select(
        "request_id",
        "straatnaam",
        "huisnummer",
        "huisletter",
        "toevoeging",
        "postcode",
        "woonplaats",
        "geopunt.x",
        "geopunt.y",
    )


def geocode_by_postcode_area(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the best place and the place count for each request's four-character postcode area.

    ``gazetteer`` is ``geo_postcode4``, per town or per prefix. Places are ranked by town match,
    then municipality match, then name. The best place is precomputed for each lookup key, so a
    request joins to at most four candidates regardless of how many places share its area.
    """
    prefix = postcode_prefix(postcode_key("postcode"))
    address_requests = select_requests_by_kind(
        requests, "address", "postcode", "woonplaats", "gemeente"
    )
    address_requests = address_requests.withColumn(
        "postcode", F.when(F.length(prefix) == 4, prefix)
    )
    name_combinations = (
        "array(woonplaats, gemeente), array(woonplaats), array(gemeente), array()"
    )
    explode_names = f"posexplode(array({name_combinations})) AS (_rank, _names)"
    join_keys = ["postcode", "_rank", "_names"]
    names_not_null = "size(array_compact(_names)) = size(_names)"
    places = checkpoint(gazetteer.select(*TOWN_KEY, "postcode", "geopunt"))
    order_by = [f"{name} NULLS LAST" for name in TOWN_KEY]
    lookup = distinct_on(
        places.selectExpr("*", explode_names).filter(names_not_null),
        join_keys,
        order_by,
    )
    matches = skew_join(
        address_requests.selectExpr("request_id", "postcode", explode_names),
        lookup,
        join_keys,
    )
    best_matches = distinct_on(matches, ["request_id"], ["_rank"]).drop("postcode")
    match_counts = skew_join(
        address_requests.select("request_id", "postcode"),
        places.groupBy("postcode").count(),
        ["postcode"],
        "left",
    )
    return match_counts.join(best_matches, "request_id", "left").selectExpr(
        "request_id",
        "postcode AS postcode4",
        "coalesce(count, 0) AS match_count",
        *TOWN_KEY,
        "geopunt.x",
        "geopunt.y",
    )


def count_postcode_matches(requests: DataFrame, derived: Tables) -> DataFrame:
    """Add ``match_count``, ``x`` and ``y`` to rows with a ``postcode`` and a ``huisnummer``."""
    join_keys = ("postcode", "huisnummer")
    normalized = requests.withColumn("postcode", postcode_key("postcode"))
    matches = skew_join(
        normalized, _answers(derived["geo_adres"], join_keys), join_keys, "left"
    )
    return matches.selectExpr(
        *requests.columns,
        "coalesce(match_count, 0) AS match_count",
        "geopunt.x",
        "geopunt.y",
    )


def lookup_by_id(requests: DataFrame, derived: Tables) -> DataFrame:
    """Look up addresses by object ID or house number ID, returning each once even if both match.

    An OR condition cannot use a hash join, so the IDs are unpivoted into separate key rows. Unless
    broadcasts are disabled, a Bloom filter drops most unrequested addresses before the shuffle.
    """
    id_requests = select_requests_by_kind(requests, "id", "object_id", "number_id")
    request_keys = id_requests.selectExpr(
        "*", "stack(2, true, object_id, false, number_id) AS (_by_object, _id)"
    )
    addresses_by_id = derived["adres"].selectExpr(
        *ADDRESS_COLUMNS,
        "stack(2, true, adresseerbaarobject, false, nummeraanduiding) AS (_by_object, _id)",
    )
    join_keys = ["_by_object", "_id"]
    if get_broadcast_threshold(requests.sparkSession):
        requested_ids = request_keys.select(
            "_by_object", F.col("_id").try_cast(addresses_by_id.schema["_id"].dataType)
        )
        requested_ids = requested_ids.filter("_id IS NOT NULL")
        addresses_by_id = bloom_prefilter(
            addresses_by_id, requested_ids, join_keys, requested_ids.count()
        )
    matches = request_keys.join(addresses_by_id, join_keys)
    deduplicated = matches.filter("_by_object OR NOT object_id <=> adresseerbaarobject")
    return append_unmatched_requests(
        deduplicated.select("request_id", *ADDRESS_COLUMNS),
        id_requests.select("request_id"),
    )


def geocode_by_place_name(requests: DataFrame, derived: Tables) -> DataFrame:
    """Find the streets, towns or municipalities that match all names in each request.

    Gazetteer rows are exploded to one row per supported lookup key, allowing a single equi-join.
    """

    def build_key_expr(names: tuple[str, ...]) -> str:
        return f"array({', '.join(name if name in names else 'NULL' for name in _PLACE_NAMES)})"

    places = []
    for table, name_combinations in _PLACE_SPELLINGS.items():
        key_exprs = ", ".join(
            f"IF({all_not_null(names)}, {build_key_expr(names)}, NULL)"
            for names in name_combinations
        )
        places.append(
            derived[table].selectExpr("*", f"explode(array({key_exprs})) AS _names")
        )
    place_requests = select_requests_by_kind(
        requests, "place", *_PLACE_NAMES
    ).withColumn("_names", F.expr(build_key_expr(_PLACE_NAMES)))
    match_level = """CASE WHEN _names[0] IS NOT NULL THEN 'street' WHEN _names[1] IS NOT NULL THEN 'town'
                    ELSE 'municipality' END AS match_level"""
    matches = lookup_keys(place_requests, union_all(places), ["_names"])
    return matches.selectExpr(
        "request_id", match_level, *STREET_KEY, "geopunt.x", "geopunt.y"
    )


def geocode_with_fallback(requests: DataFrame, derived: Tables) -> DataFrame:
    """Geocode each requested address, falling back to the most precise level that matches."""

    def build_key_expr(columns: tuple[str, ...]) -> str:
        return f"array({', '.join(f'string({column})' for column in columns)})"

    lookup = union_all(
        _answers(derived[table], columns).selectExpr(
            f"{rank} AS _rank",
            f"{build_key_expr(columns)} AS _key",
            "match_count",
            "geopunt",
        )
        for rank, (_, table, columns) in enumerate(_FALLBACKS)
    )
    address_requests = select_requests_by_kind(
        requests, "address", "postcode", "huisnummer", *_PLACE_NAMES
    )
    key_exprs = ", ".join(build_key_expr(columns) for *_, columns in _FALLBACKS)
    request_keys = address_requests.withColumn(
        "postcode", postcode_key("postcode")
    ).selectExpr("request_id", f"posexplode(array({key_exprs})) AS (_rank, _key)")
    best_matches = (
        request_keys.filter("size(array_compact(_key)) = size(_key)")
        .join(lookup, ["_rank", "_key"])
        .groupBy("request_id")
        .agg(F.expr("min(struct(_rank, match_count, geopunt)) AS best"))
    )
    levels = string_literals(*[level for level, *_ in _FALLBACKS])
    return address_requests.join(best_matches, "request_id", "left").selectExpr(
        "request_id",
        f"coalesce(get(array({levels}), best._rank), 'none') AS match_level",
        "coalesce(best.match_count, 0) AS match_count",
        "best.geopunt.x AS x",
        "best.geopunt.y AS y",
    )


def find_addresses_in_box(requests: DataFrame, derived: Tables) -> DataFrame:
    """Find the addresses whose point lies within each requested bounding box."""
    address_key = ["adresseerbaarobject", "nummeraanduiding"]
    points = checkpoint(derived["adres"].select(*address_key, "geopunt.x", "geopunt.y"))
    matches = join_points_to_boxes(
        points, select_requests_by_kind(requests, "box", *BOX)
    )
    return matches.select("request_id", *address_key).distinct()


def find_layer_rows_in_box(
    boxes: DataFrame, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Find published rows whose ``geopunt`` lies within each box, tagged with their layer name.

    Returns the columns of ``boxes`` other than the bounds, ``layer``, the columns of all layers
    (null where a layer lacks one), ``x`` and ``y``. All layers are searched in one join.
    """
    points = union_tagged(
        {
            name: table.select("*", "geopunt.x", "geopunt.y").drop(
                "geopunt", "refresh_no"
            )
            for name, table in layers.items()
        },
        "layer",
    )
    return join_points_to_boxes(points, boxes).select(
        *boxes.drop(*BOX).columns, *points.columns
    )


def find_outlines_in_box(requests: DataFrame, register: Register) -> DataFrame:
    """Find the municipalities and provinces whose bounding box intersects each requested box."""
    matches = bbox_join(
        select_requests_by_kind(requests, "box", *BOX),
        compute_area_bounding_boxes(register),
    )
    return matches.select("request_id", "outline_kind", "outline_code").distinct()


def find_nearest_address(requests: DataFrame, derived: Tables) -> DataFrame:
    """Find the nearest address to each requested point, with no distance limit."""
    address_key = ["nummeraanduiding", "adresseerbaarobject"]
    point_requests = select_requests_by_kind(requests, "point", "x", "y")
    sites = derived["adres"].select(*address_key, "geopunt.x", "geopunt.y")
    matches = skew_join(
        point_requests,
        find_nearest_site(point_requests, sites, address_key),
        ["x", "y"],
        "left",
    )
    return matches.select("request_id", *address_key, "distance_mm")


def locate_points(requests: DataFrame, register: Register) -> DataFrame:
    """Find the town, municipality and province containing each requested point.

    A point on a border matches all adjacent areas.
    """
    point_requests = select_requests_by_kind(requests, "point", "x", "y")
    towns = join_points_to_outlines(
        point_requests,
        split_outlines_into_bands(get_town_outlines(register), "town_id", "geovlak"),
    )
    areas = join_areas(towns, register, "left")
    area_codes = areas.select(
        "request_id", "town_id", "gemeentecode", "provinciecode"
    ).distinct()
    return point_requests.select("request_id").join(area_codes, "request_id", "left")


def _answers(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    if "postcode" in columns:
        table = table.withColumn("postcode", postcode_key("postcode"))
    groups = table.filter(all_not_null(columns)).groupBy(*columns)
    return groups.agg(
        F.expr("count(*) AS match_count"), F.expr("min(geopunt) AS geopunt")
    )

"""Denormalized address tables: object, house number, street, town, municipality, province.

All object and link types are unioned first, so the hierarchy is joined only once. Joining it
top-down leaves a single join between two large tables. Every table grows with the register, so
there are no broadcast hints; Spark chooses the join strategy from the measured table sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.functions import geometry
from registerkit.functions.text import address_label, search_tokens
from registerkit.operators.relational import (
    conform_columns,
    override_columns,
    union_all,
    with_column_evaluated_once,
)
from registerkit.operators.temporal import temporal_join, pad_validity_gaps
from registerkit.plans.register import Register, keep

PLACE_NAME_COLUMNS = ("woonplaatsnaam", "gemeentenaam", "provincienaam")
HOUSE_COLUMNS = ("huisnummer", "huisletter", "huisnummertoevoeging", "postcode")
ADDRESS_TEXT_COLUMNS = ("openbareruimtenaam", *HOUSE_COLUMNS, *PLACE_NAME_COLUMNS)
LINK_COLUMNS = (
    "typeadresseerbaarobject",
    "adresseerbaarobject",
    "nummeraanduiding",
    "nevenadres",
)
ADDRESS_COLUMNS = (*ADDRESS_TEXT_COLUMNS, *LINK_COLUMNS, "geopunt")

# Maps address columns to their names in the geocoding tables.
GEO_NAMES = {
    "openbareruimtenaam": "straatnaam",
    "huisnummertoevoeging": "toevoeging",
    "woonplaatsnaam": "woonplaats",
    "gemeentenaam": "gemeente",
    "provincienaam": "provincie",
}

# The house number type that a link requires, or null if any type is allowed.
REQUIRED_NUMBER_TYPE = """CASE WHEN NOT nevenadres THEN NULL
    WHEN typeadresseerbaarobject = 'LIG' THEN 'Ligplaats'
    WHEN typeadresseerbaarobject = 'STA' THEN 'Standplaats' END"""
NUMBER_TYPE_MATCHES_LINK = (
    f"({REQUIRED_NUMBER_TYPE}) IS NULL OR ({REQUIRED_NUMBER_TYPE}) = number_type"
)


def addresses(
    register: Register, links: DataFrame | None = None, sites: DataFrame | None = None
) -> DataFrame:
    """Return every object's main and secondary addresses, including those without a postcode.

    A house number's own town, if set, overrides the place names. ``label`` is built before the
    columns are truncated. ``links`` is an optional precomputed :func:`numbered_links` result.
    With ``sites`` from :func:`get_street_town_pairs`, names are looked up per pair rather than
    per address. This costs an extra two-column scan but avoids the widest shuffle of all addresses.
    """
    links = numbered_links(register) if links is None else links
    towns = register.existing(model.TOWNS, "identificatie AS town_id", "woonplaatsnaam")
    valid_links = links.filter(NUMBER_TYPE_MATCHES_LINK)
    if sites is None:
        enriched = apply_town_override(
            join_hierarchy(valid_links, register, towns), register, towns
        )
    else:
        name_lookup = apply_town_override(
            join_hierarchy(sites, register, towns), register, towns, "street_id"
        )
        join_inputs = (
            df.withColumns(_null_safe_town_key()).drop("own_town_id")
            for df in (valid_links, name_lookup)
        )
        enriched = temporal_join(*join_inputs, ["street_id", *_null_safe_town_key()])
    label = address_label("openbareruimtenaam", *HOUSE_COLUMNS[:3], "woonplaatsnaam")
    labelled = enriched.withColumn("label", label)
    return conform_columns(
        keep(labelled, *ADDRESS_COLUMNS, "label"), model.COLUMN_WIDTHS
    )


def geo_addresses(register: Register, links: DataFrame | None = None) -> DataFrame:
    """Build the geocoding table from addresses that have a postcode.

    Each address uses its street's town, even if that town is withdrawn.
    """
    links = numbered_links(register) if links is None else links
    towns = register.current(model.TOWNS, "identificatie AS town_id", "woonplaatsnaam")
    enriched = join_hierarchy(links.filter("postcode IS NOT NULL"), register, towns)
    return conform_columns(
        keep(enriched, *ADDRESS_TEXT_COLUMNS, "geopunt"), model.COLUMN_WIDTHS, GEO_NAMES
    )


def with_search_tokens(labelled: DataFrame) -> DataFrame:
    """Add the search tokens of each ``label``, with their positions."""
    return labelled.withColumn("textsearchable_adres", search_tokens("label"))


def get_addressable_objects(register: Register) -> DataFrame:
    """Return existing dwellings, moorings and pitches with their main house number and location."""
    common_columns = ("identificatie AS adresseerbaarobject", "hoofdadres")
    dwellings = register.existing(
        model.DWELLINGS, *common_columns, "'VBO' AS typeadresseerbaarobject", "geopunt"
    )
    plots = register.existing(
        model.PLOTS, *common_columns, "soort AS typeadresseerbaarobject", "geovlak"
    )
    with_centroids = with_column_evaluated_once(
        plots, "centre", geometry.centroid("geovlak")
    )
    plot_points = with_centroids.withColumn("geopunt", geometry.force_dims("centre", 3))
    return dwellings.unionByName(plot_points.drop("geovlak", "centre"))


def build_address_links(register: Register) -> DataFrame:
    """Link each object to its main house number, even if null, and to each secondary number."""
    bridge = register.current(
        model.SECONDARY_ADDRESSES,
        "identificatie AS adresseerbaarobject",
        "nevenadres AS further_number",
    )
    return join_secondary_addresses(get_addressable_objects(register), bridge)


def join_secondary_addresses(objects: DataFrame, bridge: DataFrame) -> DataFrame:
    """Build the main and secondary address links in a single scan of ``objects``."""
    # An object that matches bridge rows needs an extra placeholder row to keep its main address.
    main_placeholders = bridge.select("adresseerbaarobject").distinct()
    padded_bridge = union_all(
        [bridge.selectExpr("*", "true AS secondary"), main_placeholders]
    )
    return keep(
        temporal_join(objects, padded_bridge, ["adresseerbaarobject"], "left"),
        "typeadresseerbaarobject",
        "adresseerbaarobject",
        "IF(secondary, further_number, hoofdadres) AS nummeraanduiding",
        "secondary IS NOT NULL AS nevenadres",
        "geopunt",
    )


def get_house_numbers(register: Register) -> DataFrame:
    """Return existing house numbers with their type, street and own town."""
    return register.existing(
        model.NUMBERS,
        "identificatie AS nummeraanduiding",
        *HOUSE_COLUMNS,
        "typeadresseerbaarobject AS number_type",
        "gerelateerdeopenbareruimte AS street_id",
        "gerelateerdewoonplaats AS own_town_id",
    )


def get_street_town_pairs(register: Register) -> DataFrame:
    """Return distinct pairs of street and nullable own town across all house number versions."""
    columns = (
        "gerelateerdeopenbareruimte AS street_id",
        "gerelateerdewoonplaats AS own_town_id",
    )
    return register.tables[model.NUMBERS].selectExpr(*columns).distinct()


def streets(register: Register) -> DataFrame:
    """Return existing streets with their town."""
    return register.existing(
        model.STREETS,
        "identificatie AS street_id",
        "openbareruimtenaam",
        "gerelateerdewoonplaats AS town_id",
    )


def numbered_links(register: Register) -> DataFrame:
    """Join address links to house numbers. Both address tables share this large join."""
    return temporal_join(
        build_address_links(register), get_house_numbers(register), ["nummeraanduiding"]
    )


def join_areas(towns: DataFrame, register: Register, how: str = "inner") -> DataFrame:
    """Add municipality and province by ``town_id``. Multiple links for a town fan out its rows."""
    links = register[model.TOWN_MUNICIPALITIES].withColumnRenamed(
        "woonplaatscode", "town_id"
    )
    areas = links.join(register[model.MUNICIPALITY_PROVINCES], "gemeentecode", how)
    return towns.join(areas, "town_id", how)


def join_hierarchy(df: DataFrame, register: Register, towns: DataFrame) -> DataFrame:
    """Add street, town, municipality and province names, dropping rows unmatched at any level."""
    places = keep(join_areas(towns, register), "town_id", *PLACE_NAME_COLUMNS)
    return temporal_join(
        df, temporal_join(streets(register), places, ["town_id"]), ["street_id"]
    )


def apply_town_override(
    df: DataFrame,
    register: Register,
    towns: DataFrame,
    id_column: str = "nummeraanduiding",
) -> DataFrame:
    """Override each place name with that of the house number's own town, where available."""
    overrides = {name: f"own_{name}" for name in PLACE_NAME_COLUMNS}
    override_lookup = keep(
        join_areas(towns, register, "left"),
        "town_id",
        *[f"{name} AS {override}" for name, override in overrides.items()],
    )
    return override_columns(
        join_own_town(df, pad_validity_gaps(override_lookup, "town_id"), id_column),
        overrides,
    )


def join_own_town(
    df: DataFrame, towns: DataFrame, id_column: str = "nummeraanduiding"
) -> DataFrame:
    """Left join house numbers to ``towns`` on ``own_town_id = town_id``."""
    # own_town_id is mostly null. Fall back to the row's id to avoid null-key skew in the shuffle.
    left = df.selectExpr(
        "*",
        f"coalesce(own_town_id, {id_column}) AS _town",
        "own_town_id IS NOT NULL AS _own",
    )
    right = towns.withColumnRenamed("town_id", "_town").selectExpr("*", "true AS _own")
    return temporal_join(left, right, ["_town", "_own"], "left").drop("_town", "_own")


def _null_safe_town_key() -> dict[str, Column]:
    """Return null-safe join key columns for ``own_town_id``."""
    own_town_id = F.col("own_town_id")
    return {
        "_site_town": F.coalesce(own_town_id, F.lit(0)),
        "_has_town": own_town_id.isNotNull(),
    }

"""Gazetteers: one 2D point per postcode, street, town, municipality or province."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from registerkit import model
from registerkit.functions.geometry import centroid, force_dims
from registerkit.functions.text import postcode_prefix
from registerkit.operators.relational import distinct_on
from registerkit.plans.addresses import GEO_NAMES, join_areas
from registerkit.plans.boundaries import compute_province_centroids
from registerkit.plans.register import Register

MUNICIPALITY_KEY = ("provincie", "gemeente")
TOWN_KEY = (*MUNICIPALITY_KEY, "woonplaats")
STREET_KEY = (*TOWN_KEY, "straatnaam")
POSTCODE_KEY = (*STREET_KEY, "postcode")


def geo_postcode6(geo_addresses: DataFrame) -> DataFrame:
    """Return the point of the lowest house number for each street and postcode."""
    deduplicated = _deduplicate_preferring_located(
        geo_addresses, POSTCODE_KEY, ["huisnummer"]
    )
    return deduplicated.select(*POSTCODE_KEY, force_dims("geopunt", 2).alias("geopunt"))


def geo_postcode4(postcodes: DataFrame, per_prefix: bool = False) -> DataFrame:
    """Return one postcode area and its point per town, or all of its areas if ``per_prefix``."""
    areas = postcodes.withColumn("postcode", postcode_prefix("postcode"))
    keys = (*TOWN_KEY, "postcode") if per_prefix else TOWN_KEY
    return _deduplicate_preferring_located(
        areas, keys, ["straatnaam", "postcode"]
    ).select(*TOWN_KEY, "postcode", "geopunt")


def geo_streets(postcodes: DataFrame) -> DataFrame:
    """Return the point of the lowest postcode for each street name in a town."""
    return _deduplicate_preferring_located(postcodes, STREET_KEY, ["postcode"]).select(
        *STREET_KEY, "geopunt"
    )


def geo_towns(register: Register) -> DataFrame:
    """Return the centroid of each current town, including withdrawn towns."""
    towns = register.current(
        model.TOWNS, "identificatie AS town_id", "woonplaatsnaam", "geovlak"
    )
    return (
        join_areas(_replace_outline_with_centroid(towns), register)
        .withColumnsRenamed(GEO_NAMES)
        .select(*TOWN_KEY, "geopunt")
    )


def geo_municipalities(register: Register, municipalities: DataFrame) -> DataFrame:
    """Return the centroid of each municipality, once per matching province mapping row."""
    provinces = register[model.MUNICIPALITY_PROVINCES].select(
        "gemeentecode", "provincienaam"
    )
    centroids = _replace_outline_with_centroid(municipalities).join(
        provinces, "gemeentecode"
    )
    return centroids.withColumnsRenamed(GEO_NAMES).select(*MUNICIPALITY_KEY, "geopunt")


def geo_provinces(register: Register, border_segments: DataFrame) -> DataFrame:
    """Return the centroid of each province, computed from town border segments."""
    return compute_province_centroids(register, border_segments).selectExpr(
        "provincienaam AS provincie", "geopunt"
    )


def _replace_outline_with_centroid(outlines: DataFrame) -> DataFrame:
    return outlines.withColumn("geopunt", centroid("geovlak")).drop("geovlak")


def _deduplicate_preferring_located(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate deterministically on ``keys``, preferring rows with a non-null point."""
    sort_exprs = [f"{column} NULLS LAST" for column in order_by]
    return distinct_on(df, keys, ["geopunt IS NULL", *sort_exprs, "geopunt"])

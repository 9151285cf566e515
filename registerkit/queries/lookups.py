"""Bulk geocoding and search for the input requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registerkit.jobs.refresh import refresh
from registerkit.model import REQUESTS
from registerkit.operators.spatial import BOX
from registerkit.plans import geocoding, search
from registerkit.plans.gazetteers import STREET_KEY, geo_postcode4
from registerkit.queries.common import (
    AS_OF,
    REGISTER_AND_AREAS,
    build_derived_tables_as_of,
    load_register_as_of,
    create_working_store,
)
from registerkit.sources.tables import TableFolder

# Published source table for each map layer.
_MAP_LAYERS = {
    "geo_addresses": "geo_adres",
    "geo_postcode6": "geo_postcode6",
    "geo_postcode4": "geo_postcode4",
    "geo_streets": "geo_straatnaam",
    "geo_towns": "geo_woonplaats",
    "geo_municipalities": "geo_gemeente",
    "geo_provinces": "geo_provincie",
}


def geocode_by_postcode(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the addresses matching each requested postcode and house number."""
    return geocoding.geocode_by_postcode(
        _read_requests(spark, data_dir),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )


def geocode_by_postcode4(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Geocode each request by postcode area, disambiguating by town and municipality."""
    postcodes = build_derived_tables_as_of(spark, data_dir, as_of)["geo_postcode6"]
    postcode_areas = geo_postcode4(postcodes, per_prefix=True)
    return geocoding.geocode_by_postcode_area(
        _read_requests(spark, data_dir), postcode_areas
    )


def lookup_addresses_by_id(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the full addresses for each requested object ID or house number ID."""
    matches = geocoding.lookup_by_id(
        _read_requests(spark, data_dir),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )
    return matches.select("*", "geopunt.*").drop("geopunt")


def geocode_by_place_name(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the streets, towns and municipalities matching the requested names."""
    derived_tables = build_derived_tables_as_of(spark, data_dir, as_of).computed(
        "geo_straatnaam", "geo_gemeente"
    )
    return geocoding.geocode_by_place_name(
        _read_requests(spark, data_dir), derived_tables
    )


def geocode_with_fallback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Geocode each request by address, falling back to postcode, street, town or municipality."""
    derived_tables = build_derived_tables_as_of(spark, data_dir, as_of).computed(
        "geo_adres", "geo_gemeente"
    )
    return geocoding.geocode_with_fallback(
        _read_requests(spark, data_dir), derived_tables
    )


def search_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the addresses that contain every token of each free-text request."""
    return search.search_addresses(
        _read_requests(spark, data_dir),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )


def search_addresses_stemmed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a free-text search with Dutch stemming, accent folding and stop word removal."""
    return search.stemmed_search(
        _read_requests(spark, data_dir),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )


def fuzzy_search_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a free-text search that allows one typo (edit distance 1) in a name."""
    return search.fuzzy_search(
        _read_requests(spark, data_dir),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )


def addresses_in_box(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the addresses inside each requested bounding box."""
    return geocoding.find_addresses_in_box(
        _read_requests(spark, data_dir),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )


def map_layers_in_box(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the named points from the geocoding table and all gazetteers in each bounding box."""
    store = create_working_store(spark, data_dir, REGISTER_AND_AREAS)
    with store.transaction() as transaction:
        refresh(transaction, as_of, ["gemeente", *_MAP_LAYERS.values()])
    box_requests = geocoding.select_requests_by_kind(
        _read_requests(spark, data_dir), "box", *BOX
    )
    layers = {layer: store[table_name] for layer, table_name in _MAP_LAYERS.items()}
    address_columns = "huisnummer", "huisletter", "toevoeging", "postcode"
    matches = geocoding.find_layer_rows_in_box(box_requests, layers)
    return matches.select(
        "request_id", "layer", "gid", *STREET_KEY, *address_columns, "x", "y"
    )


def outlines_in_box(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the municipalities and provinces whose bounding box intersects each requested box."""
    return geocoding.find_outlines_in_box(
        _read_requests(spark, data_dir), load_register_as_of(spark, data_dir, as_of)
    )


def nearest_address(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the nearest address to each requested point."""
    return geocoding.find_nearest_address(
        _read_requests(spark, data_dir),
        build_derived_tables_as_of(spark, data_dir, as_of),
    )


def locate_points(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the town, municipality and province containing each requested point."""
    return geocoding.locate_points(
        _read_requests(spark, data_dir), load_register_as_of(spark, data_dir, as_of)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir)[REQUESTS]

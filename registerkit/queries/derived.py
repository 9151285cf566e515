"""Queries that publish derived tables and read them back with geometry as numeric columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registerkit import model
from registerkit.functions import geometry
from registerkit.functions.text import format_search_tokens
from registerkit.jobs import refresh
from registerkit.jobs.snapshots import describe_tables
from registerkit.plans import addresses as address_plans
from registerkit.plans import boundaries, gazetteers
from registerkit.plans.derived import number_rows
from registerkit.plans.register import Register, union_tables
from registerkit.plans.search import labels
from registerkit.queries.common import (
    AS_OF,
    REGISTER_AND_AREAS,
    build_derived_tables_as_of,
    load_register_as_of,
    create_working_store,
)
from registerkit.sources.tables import TableFolder


def refresh_derived_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild all ten derived tables and return a summary of each published table."""
    store = create_working_store(spark, data_dir, REGISTER_AND_AREAS)
    table_names = list(refresh.refresh_all(store, as_of))
    table_stats_df = describe_tables(store, table_names).withColumnRenamed(
        "table_name", "mview_name"
    )
    return (
        store[model.REGISTRY]
        .join(table_stats_df, "mview_name")
        .selectExpr(
            "mview_name",
            "seq_no",
            "refresh_no",
            "row_count",
            "coalesce(max_gid, 0) AS max_gid",
        )
    )


def refresh_selected_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh all tables except ``adres``, then two by name, and return the registry history."""
    store = create_working_store(spark, data_dir, REGISTER_AND_AREAS)
    refresh.register_tables(store, manual=["adres"])
    refresh.refresh_all(store, as_of)
    for name in ("adres", "geo_postcode4"):
        refresh.refresh_table(store, name, as_of)
    return store[model.REGISTRY_HISTORY].select(
        "mview_name",
        "refresh_no",
        "seq_no",
        "refresh_type",
        "operation",
        "row_count",
        "modify_dt",
    )


def addresses(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each object's main and secondary addresses, including those without a postcode."""
    addresses_df = _publish_and_read_table(spark, data_dir, "adres", as_of)
    return _with_coordinates(addresses_df.drop("label", "textsearchable_adres"), "xyz")


def geo_addresses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the geocoding table: place names and coordinates for each address with a postcode."""
    return _with_coordinates(
        _publish_and_read_table(spark, data_dir, "geo_adres", as_of), "xyz"
    )


def municipality_outlines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dissolve town polygons into municipalities and return their geometry measures."""
    return _with_measures(_publish_and_read_table(spark, data_dir, "gemeente", as_of))


def province_outlines(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dissolve municipality polygons into provinces and return their geometry measures."""
    return _with_measures(_publish_and_read_table(spark, data_dir, "provincie", as_of))


def geo_postcode6(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one representative point per street and full postcode."""
    return _with_coordinates(
        _publish_and_read_table(spark, data_dir, "geo_postcode6", as_of)
    )


def geo_postcode4(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one postcode area and representative point per town."""
    return _with_coordinates(
        _publish_and_read_table(spark, data_dir, "geo_postcode4", as_of)
    )


def geo_postcode4_per_prefix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one representative point per town and postcode area."""
    postcode_areas_df = gazetteers.geo_postcode4(
        build_derived_tables_as_of(spark, data_dir, as_of)["geo_postcode6"],
        per_prefix=True,
    )
    numbered_df, _ = number_rows(postcode_areas_df, [*gazetteers.TOWN_KEY, "postcode"])
    return _with_coordinates(numbered_df)


def geo_streets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one representative point per town and street name."""
    return _with_coordinates(
        _publish_and_read_table(spark, data_dir, "geo_straatnaam", as_of)
    )


def geo_towns(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the centroid of each town."""
    return _with_coordinates(
        _publish_and_read_table(spark, data_dir, "geo_woonplaats", as_of)
    )


def geo_municipalities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the centroid of each municipality's dissolved geometry."""
    return _with_coordinates(
        _publish_and_read_table(spark, data_dir, "geo_gemeente", as_of)
    )


def geo_provinces(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the centroid of each province's dissolved geometry."""
    return _with_coordinates(
        _publish_and_read_table(spark, data_dir, "geo_provincie", as_of)
    )


def current_house_numbers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return house-number rows valid at ``as_of``, including duplicates and null postcodes."""
    return Register(TableFolder(spark, data_dir), as_of, resolve_copies=False).existing(
        model.NUMBERS
    )


def address_links(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each existing object's point and house-number references, even if unresolved."""
    return _with_coordinates(
        address_plans.build_address_links(load_register_as_of(spark, data_dir, as_of)),
        "xyz",
    )


def address_search_labels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each house number's one-line labels, with search tokens and positions as text."""
    tokenized_df = address_plans.with_search_tokens(
        labels(build_derived_tables_as_of(spark, data_dir, as_of))
    )
    formatted_tokens = format_search_tokens("textsearchable_adres").alias(
        "search_tokens"
    )
    return tokenized_df.select("nummeraanduiding", "label", formatted_tokens)


def outline_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area, centroid and bounding box of each plot and town; plot centroids are 3D."""
    geometries_df = union_tables(
        TableFolder(spark, data_dir), [model.PLOTS, model.TOWNS], "gid", "geovlak"
    )
    measures_df = geometries_df.withColumns(
        {
            "area": geometry.area("geovlak"),
            "centre": geometry.centroid("geovlak"),
            "box": geometry.bounding_box("geovlak"),
        }
    )
    z = F.when(
        F.col("table_name") == model.PLOTS, geometry.force_dims("centre", 3)["z"]
    )
    return measures_df.select(
        "table_name", "gid", "area", "centre.x", "centre.y", z.alias("z"), "box.*"
    )


def town_borders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return pairs of adjacent towns with their shared border length in metres."""
    return boundaries.find_town_borders(load_register_as_of(spark, data_dir, as_of))


def contiguous_town_groups(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group each municipality's towns into connected components to identify exclaves."""
    return boundaries.find_contiguous_town_groups(
        load_register_as_of(spark, data_dir, as_of)
    )


def _publish_and_read_table(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime
) -> DataFrame:
    store = create_working_store(spark, data_dir, REGISTER_AND_AREAS)
    refresh.refresh_table(store, name, as_of)
    return store[name].drop("refresh_no")


def _with_coordinates(df: DataFrame, axes: str = "xy") -> DataFrame:
    return df.select("*", *[f"geopunt.{axis}" for axis in axes]).drop("geopunt")


def _with_measures(df: DataFrame) -> DataFrame:
    measures = {
        "area": geometry.area("geovlak"),
        "perimeter": geometry.perimeter("geovlak"),
        "polygon_count": F.array_size("geovlak"),
        "hole_count": geometry.hole_count("geovlak"),
    }
    return df.withColumns(measures).drop("geovlak")

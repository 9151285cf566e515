"""Data quality reports on missing, incomplete and mislocated addresses."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.functions.sql import string_literals
from registerkit.model import ID
from registerkit.operators.relational import skew_join
from registerkit.operators.spatial import (
    split_outlines_into_bands,
    join_points_to_outlines,
    find_points_outside_own_outline,
)
from registerkit.plans import addresses
from registerkit.plans.boundaries import get_town_outlines
from registerkit.plans.register import Register
from registerkit.session import checkpoint


class LinkResolution(IntEnum):
    """How far up the hierarchy an address link resolves, named after the first failing step."""

    NO_NUMBER = 0
    WRONG_TYPE = 1
    NO_STREET = 2
    NO_TOWN = 3
    NO_MUNICIPALITY = 4
    NO_PROVINCE = 5
    COMPLETE = 6


def town_overrides(register: Register) -> DataFrame:
    """Return house numbers that override their street's town, with both and the resolved name."""
    towns = register.existing(model.TOWNS, ID, "woonplaatsnaam").distinct()
    street_towns = addresses.streets(register).select("street_id", "town_id").distinct()
    street_town_names = street_towns.join(
        towns.toDF("town_id", "street_town"), "town_id"
    )
    house_numbers = addresses.get_house_numbers(register).join(
        street_town_names, "street_id"
    )
    overrides = house_numbers.filter("own_town_id != town_id")
    resolved = skew_join(
        overrides, towns.toDF("own_town_id", "own_town"), ["own_town_id"], "left"
    )
    return resolved.selectExpr(
        "nummeraanduiding",
        "town_id AS street_town_id",
        "street_town",
        "own_town_id",
        "own_town",
        "coalesce(own_town, street_town) AS woonplaatsnaam",
    ).distinct()


def compute_postcode_coverage(address_table: DataFrame) -> DataFrame:
    """Count the house numbers with no postcode on any row, per municipality and object type."""
    group_keys = ["provincienaam", "gemeentenaam", "typeadresseerbaarobject"]
    house_numbers = address_table.groupBy(*group_keys, "nummeraanduiding").agg(
        F.expr("count(postcode) AS known")
    )
    counts = house_numbers.groupBy(*group_keys).agg(
        F.expr("count(*) AS number_count"),
        F.expr("count_if(known = 0) AS without_postcode"),
    )
    return counts.selectExpr("*", "without_postcode / number_count AS missing_share")


def find_dropped_address_links(register: Register) -> DataFrame:
    """Return the links that produce no address, with the first unmatched hierarchy step.

    The resolution level of each town, street and house number is computed top-down, one row per id.
    """
    links = register[model.TOWN_MUNICIPALITIES].withColumnRenamed(
        "woonplaatscode", "town_id"
    )
    number_keys = ["nummeraanduiding", "number_type"]
    steps = (
        # (child rows, foreign key, grouping keys, resolution level if the parent is missing)
        (links, "gemeentecode", ["town_id"], LinkResolution.NO_PROVINCE),
        (
            get_town_outlines(register),
            "town_id",
            ["town_id"],
            LinkResolution.NO_MUNICIPALITY,
        ),
        (addresses.streets(register), "town_id", ["street_id"], LinkResolution.NO_TOWN),
        (
            addresses.get_house_numbers(register),
            "street_id",
            number_keys,
            LinkResolution.NO_STREET,
        ),
    )
    municipalities = (
        register[model.MUNICIPALITY_PROVINCES].select("gemeentecode").distinct()
    )
    parents = municipalities.selectExpr("*", f"{LinkResolution.COMPLETE:d} AS reach")
    for children, foreign_key, group_keys, fallback in steps:
        max_resolution = F.expr(f"max(coalesce(reach, {fallback:d})) AS reach")
        parents = (
            skew_join(children, parents, [foreign_key], "left")
            .groupBy(*group_keys)
            .agg(max_resolution)
        )

    resolution = f"""CASE WHEN reach IS NULL THEN {LinkResolution.NO_NUMBER:d}
                     WHEN {addresses.NUMBER_TYPE_MATCHES_LINK} THEN reach ELSE {LinkResolution.WRONG_TYPE:d} END"""
    reasons = string_literals(*(member.name.lower() for member in LinkResolution))
    return (
        skew_join(
            addresses.build_address_links(register),
            parents,
            ["nummeraanduiding"],
            "left",
        )
        .groupBy(*addresses.LINK_COLUMNS)
        .agg(F.expr(f"max({resolution}) AS reach"))
        .filter(f"reach < {LinkResolution.COMPLETE:d}")
        .selectExpr(*addresses.LINK_COLUMNS, f"get(array({reasons}), reach) AS reason")
    )


def dwellings_outside_town(register: Register) -> DataFrame:
    """Return dwellings located outside their address's town, with the containing town if any."""
    outlines = get_town_outlines(register)
    bands = split_outlines_into_bands(outlines, "town_id", "geovlak")
    street_towns = addresses.streets(register).select("street_id", "town_id").distinct()
    existing_towns = outlines.selectExpr("town_id", "town_id AS own_town").distinct()
    address_towns = (
        addresses.join_own_town(addresses.get_house_numbers(register), existing_towns)
        .join(street_towns, "street_id")
        .selectExpr(
            "nummeraanduiding AS hoofdadres", "coalesce(own_town, town_id) AS town_id"
        )
        .distinct()
    )
    dwellings = register.existing(
        model.DWELLINGS, "gid", ID, "hoofdadres", "geopunt.x", "geopunt.y"
    )
    dwelling_points = dwellings.filter("x IS NOT NULL AND y IS NOT NULL").join(
        address_towns, "hoofdadres"
    )
    mislocated = checkpoint(
        find_points_outside_own_outline(dwelling_points, bands, "town_id")
    )
    containing_towns = (
        join_points_to_outlines(mislocated.select("x", "y").distinct(), bands)
        .groupBy("x", "y")
        .agg(F.expr("min(town_id) AS found_town_id"))
    )
    joined = skew_join(mislocated, containing_towns, ["x", "y"], "left")
    return joined.select("gid", "town_id", ID, "x", "y", "found_town_id")

"""Measure how much duplicate records would inflate the address row count.

Duplicates fan out in every join, so without deduplication the address table can be far larger
than the register. To avoid building it, each table is aggregated to distinct rows weighted by
row count, and the weights are multiplied across joins.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.operators.relational import (
    conform_columns,
    override_columns,
    union_tagged,
)
from registerkit.plans import addresses
from registerkit.plans.register import Register


def address_inflation(register: Register) -> DataFrame:
    """Count address rows and distinct house numbers per municipality name, raw and deduplicated."""
    variants = {
        "raw": replace(register, resolve_copies=False),
        "clean": replace(register, resolve_copies=True),
    }
    weights = union_tagged(
        {label: _count_rows_per_number(variant) for label, variant in variants.items()},
        "side",
    )
    return weights.groupBy("gemeentenaam").agg(
        *[
            F.expr(f"sum(IF(side = '{label}', weight, 0)) AS {label}_rows")
            for label in variants
        ],
        *[
            F.expr(f"count_if(side = '{label}') AS {label}_numbers")
            for label in variants
        ],
    )


def _count_rows_per_number(register: Register) -> DataFrame:
    """Return the address row count per ``(gemeentenaam, nummeraanduiding)`` as ``weight``."""
    towns = _sum_weights(
        register.existing(model.TOWNS, "identificatie AS town_id"), ["town_id"], "towns"
    )
    area_weights = _sum_weights(
        addresses.join_areas(towns, register),
        ["town_id", "gemeentenaam"],
        "places",
        "towns",
    )
    override_areas = addresses.join_areas(towns, register, "left").selectExpr(
        "town_id", "gemeentenaam AS own_name", "towns"
    )
    streets = _sum_weights(
        addresses.streets(register), ["street_id", "town_id"], "streets"
    )
    number_key = ["nummeraanduiding", "number_type", "street_id", "own_town_id"]
    links_with_areas = (
        _sum_weights(addresses.get_house_numbers(register), number_key, "numbers")
        .join(_build_weighted_links(register), "nummeraanduiding")
        .filter(addresses.NUMBER_TYPE_MATCHES_LINK)
        .join(streets.join(area_weights, "town_id"), "street_id")
    )
    override_weights = _sum_weights(
        override_areas, ["town_id", "own_name"], "own_places", "towns"
    )
    joined = override_columns(
        addresses.join_own_town(links_with_areas, override_weights),
        {"gemeentenaam": "own_name"},
    )
    weight_expr = "links * numbers * streets * places * coalesce(own_places, 1)"
    return _sum_weights(
        conform_columns(joined, model.COLUMN_WIDTHS),
        ["gemeentenaam", "nummeraanduiding"],
        "weight",
        weight_expr,
    )


def _build_weighted_links(register: Register) -> DataFrame:
    type_column = "typeadresseerbaarobject"
    objects = addresses.get_addressable_objects(register)
    main_links = objects.selectExpr(
        type_column,
        "hoofdadres AS nummeraanduiding",
        "false AS nevenadres",
        "1L AS copies",
    )
    bridge = register.current(
        model.SECONDARY_ADDRESSES,
        "identificatie AS adresseerbaarobject",
        "nevenadres AS nummeraanduiding",
    )
    secondary_links = bridge.join(
        _sum_weights(objects, ["adresseerbaarobject", type_column], "copies"),
        "adresseerbaarobject",
    )
    links = main_links.unionByName(
        secondary_links.selectExpr(
            type_column, "nummeraanduiding", "true AS nevenadres", "copies"
        )
    )
    return _sum_weights(
        links, [type_column, "nummeraanduiding", "nevenadres"], "links", "copies"
    )


def _sum_weights(
    df: DataFrame, keys: list[str], output_column: str, weight_expr: str = "1"
) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr(f"sum({weight_expr}) AS {output_column}"))

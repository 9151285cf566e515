"""Per-building summaries of footprints, dwellings and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions import geometry
from registerkit.model import BUILDING_LINKS, BUILDINGS, DWELLINGS, ID
from registerkit.operators.relational import skew_join, with_column_evaluated_once
from registerkit.plans.register import Register


def building_summary(register: Register, addresses: DataFrame) -> DataFrame:
    """Return area, centroid, municipality, and dwelling and address counts per existing building.

    A dwelling is counted once for each building it is currently linked to. Counts are aggregated
    per building before the join to the footprints, so footprint rows are never duplicated.
    """
    links = register.current(
        BUILDING_LINKS, f"{ID} AS dwelling", f"gerelateerdpand AS {ID}"
    )
    dwellings = register.existing(DWELLINGS, f"{ID} AS dwelling").distinct()
    valid_links = skew_join(links.distinct(), dwellings, ["dwelling"], "left_semi")
    dwelling_addresses = (
        addresses.filter("typeadresseerbaarobject = 'VBO'")
        .groupBy(F.col("adresseerbaarobject").alias("dwelling"), "nummeraanduiding")
        .agg(F.expr("min(gemeentenaam) AS gemeentenaam"))
    )
    building_stats = (
        skew_join(valid_links, dwelling_addresses, ["dwelling"], "left")
        .groupBy(ID)
        .agg(
            F.expr("count(DISTINCT dwelling) AS dwellings"),
            F.expr("count(DISTINCT nummeraanduiding) AS addresses"),
            F.expr("min(gemeentenaam) AS gemeentenaam"),
        )
    )
    footprints = register.existing(BUILDINGS)
    with_centroids = with_column_evaluated_once(
        footprints, "centre", geometry.centroid("geovlak")
    )
    footprint_metrics = with_centroids.select(
        "gid",
        ID,
        "bouwjaar",
        geometry.area("geovlak").alias("area"),
        "centre.x",
        "centre.y",
    )
    return skew_join(footprint_metrics, building_stats, [ID], "left").selectExpr(
        *footprint_metrics.columns,
        "coalesce(dwellings, 0) AS dwelling_count",
        "coalesce(addresses, 0) AS address_count",
        "gemeentenaam",
    )

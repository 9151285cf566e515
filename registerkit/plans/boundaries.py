"""Municipality and province outlines, and town adjacency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.operators.components import label_components
from registerkit.operators.dissolve import (
    extract_directed_edges,
    dissolve_segments,
    compute_dissolved_centroids,
    find_shared_borders,
    build_border_segments,
)
from registerkit.operators.spatial import (
    BOX,
    box_bounds_aggregates,
    point_bounds_aggregates,
)
from registerkit.plans.addresses import join_areas
from registerkit.plans.register import Register


def get_town_outlines(register: Register) -> DataFrame:
    """Return ``(town_id, geovlak)`` for the existing towns."""
    return register.existing(model.TOWNS, "identificatie AS town_id", "geovlak")


def town_stretches(register: Register) -> DataFrame:
    """Split the borders of existing towns so that adjacent towns share identical segments."""
    return build_border_segments(get_town_outlines(register), ["town_id"], "geovlak")


def municipalities(register: Register, segments: DataFrame | None = None) -> DataFrame:
    """Dissolve town outlines by municipality.

    ``segments`` is an optional precomputed :func:`town_stretches` result.
    """
    return _dissolve_towns(register, segments, ["gemeentecode", "gemeentenaam"])


def provinces(register: Register, segments: DataFrame | None = None) -> DataFrame:
    """Dissolve town outlines by province.

    Municipality outlines cannot be used as input, because two that share a town partially overlap.
    """
    return _dissolve_towns(register, segments, ["provinciecode", "provincienaam"])


def compute_province_centroids(register: Register, segments: DataFrame) -> DataFrame:
    """Compute province centroids (``geopunt``) from :func:`town_stretches` without building rings."""
    keys = ["provinciecode", "provincienaam"]
    return compute_dissolved_centroids(join_areas(segments, register), keys, "geopunt")


def compute_area_bounding_boxes(register: Register) -> DataFrame:
    """Compute the bounding box of every municipality and province without dissolving outlines."""
    edges = extract_directed_edges(get_town_outlines(register), ["town_id"], "geovlak")
    town_boxes = edges.groupBy("town_id").agg(*point_bounds_aggregates("x1", "y1"))
    areas = join_areas(town_boxes, register).selectExpr(
        "stack(2, 'gemeente', gemeentecode, 'provincie', provinciecode)"
        " AS (outline_kind, outline_code)",
        "provincienaam",
        *BOX,
    )
    # A province code with two names yields two outlines, each with its own bounding box.
    province_name = F.expr("IF(outline_kind = 'provincie', provincienaam, NULL)")
    boxes = areas.groupBy("outline_kind", "outline_code", province_name).agg(
        *box_bounds_aggregates()
    )
    return boxes.select("outline_kind", "outline_code", *BOX)


def find_town_borders(register: Register) -> DataFrame:
    """Return pairs of adjacent towns, lower id first, with the length of their shared border."""
    borders = find_shared_borders(town_stretches(register), "town_id")
    return borders.toDF("town_a", "town_b", "border_length")


def find_contiguous_town_groups(register: Register) -> DataFrame:
    """Find the connected components of the town adjacency graph within each municipality."""
    town_municipalities = _get_town_municipalities(register)
    towns_a, towns_b = (
        town_municipalities.selectExpr("gemeentecode", f"town_id AS {endpoint}")
        for endpoint in "ab"
    )
    borders = find_town_borders(register).selectExpr("town_a AS a", "town_b AS b")
    internal_borders = borders.join(towns_a, "a").join(towns_b, ["gemeentecode", "b"])
    towns = town_municipalities.join(
        get_town_outlines(register), "town_id", "left_semi"
    )
    components = label_components(
        towns.withColumnRenamed("town_id", "node"), internal_borders, ["gemeentecode"]
    )
    return components.toDF("gemeentecode", "town_id", "group_id", "group_size")


def _get_town_municipalities(register: Register) -> DataFrame:
    links = register[model.TOWN_MUNICIPALITIES].filter("gemeentecode IS NOT NULL")
    return links.selectExpr("woonplaatscode AS town_id", "gemeentecode").distinct()


def _dissolve_towns(
    register: Register, segments: DataFrame | None, keys: list[str]
) -> DataFrame:
    segments = town_stretches(register) if segments is None else segments
    return dissolve_segments(join_areas(segments, register), keys, "geovlak")

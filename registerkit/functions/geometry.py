"""Planar geometry for points and multipolygons. Arguments are column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from registerkit.functions.sql import let

# In square metres. The smallest triangle on a millimetre grid is five times as large, so anything
# below this is floating-point noise from a degenerate ring.
AREA_EPSILON = 1e-7


def _ring_moments_sql(ring: str) -> str:
    """Build SQL for twice the ring's signed area and six times its moments about its first vertex.

    Using coordinates relative to that vertex preserves precision for small plots far from the
    origin.
    """
    ax = f"({ring}[i].x - {ring}[0].x)"
    ay = f"({ring}[i].y - {ring}[0].y)"
    bx = f"({ring}[i + 1].x - {ring}[0].x)"
    by = f"({ring}[i + 1].y - {ring}[0].y)"
    cross_product = f"({ax} * {by} - {bx} * {ay})"
    return f"""aggregate(
        IF(size({ring}) < 4, array(), sequence(1, size({ring}) - 3)),
        named_struct('twice', 0D, 'x', 0D, 'y', 0D),
        (total, i) -> named_struct(
            'twice', total.twice + {cross_product},
            'x', total.x + {cross_product} * ({ax} + {bx}),
            'y', total.y + {cross_product} * ({ay} + {by})))"""


def _polygon_moments_sql(outline: str) -> str:
    """Build SQL for a multipolygon's area and first moments.

    Shells are added and holes are subtracted, regardless of winding order.
    """
    weight = f"IF(abs(fan.twice) < {2 * AREA_EPSILON}D, 0, IF(place = 0, 1, -1) * signum(fan.twice))"
    ring_moments = let(
        "fan",
        _ring_moments_sql("ring"),
        f"""named_struct(
            'area', {weight} * fan.twice / 2,
            'x', {weight} * (fan.x / 6 + fan.twice / 2 * coalesce(get(ring, 0).x, 0)),
            'y', {weight} * (fan.y / 6 + fan.twice / 2 * coalesce(get(ring, 0).y, 0)))""",
    )
    return f"""aggregate(
        flatten(transform({outline}, rings -> transform(rings, (ring, place) -> {ring_moments}))),
        named_struct('area', 0D, 'x', 0D, 'y', 0D),
        (whole, part) -> named_struct(
            'area', whole.area + part.area, 'x', whole.x + part.x, 'y', whole.y + part.y))"""


def signed_area(ring: str) -> Column:
    """Return the signed area of a closed ring, positive for anticlockwise winding."""
    return F.expr(f"{_ring_moments_sql(ring)}.twice / 2")


def area(outline: str) -> Column:
    """Return a multipolygon's area excluding holes; 0 for empty input and null for null input."""
    return F.expr(f"{_polygon_moments_sql(outline)}.area")


def centroid(outline: str) -> Column:
    """Return the area-weighted centroid as a 2D point, or null if the area is zero."""
    point = (
        "named_struct('x', m.x / m.area, 'y', m.y / m.area, 'z', CAST(NULL AS double))"
    )
    return F.expr(
        let(
            "m",
            _polygon_moments_sql(outline),
            f"IF(m.area >= {AREA_EPSILON}D, {point}, NULL)",
        )
    )


def perimeter(outline: str) -> Column:
    """Return the total length of all rings, including holes."""
    edge_length = (
        "IF(i = 0, 0D, hypot(vertex.x - ring[i - 1].x, vertex.y - ring[i - 1].y))"
    )
    edge_lengths = f"transform(flatten({outline}), ring -> transform(ring, (vertex, i) -> {edge_length}))"
    return F.expr(
        f"aggregate(flatten({edge_lengths}), 0D, (total, side) -> total + side)"
    )


def bounding_box(outline: str) -> Column:
    """Return the bounds as ``struct<min_x, min_y, max_x, max_y>``; null fields if no vertices."""
    bbox = """named_struct('min_x', array_min(v.x), 'min_y', array_min(v.y),
                          'max_x', array_max(v.x), 'max_y', array_max(v.y))"""
    return F.expr(let("v", f"flatten(flatten({outline}))", bbox))


def vertex_count(outline: str) -> Column:
    """Return the number of vertices, including the closing vertex of each ring."""
    return F.array_size(F.flatten(F.flatten(outline)))


def hole_count(outline: str) -> Column:
    """Return the number of interior rings."""
    return F.expr(f"array_size(flatten({outline})) - array_size({outline})")


def force_dims(point: str, dims: int) -> Column:
    """Coerce a point to 2D (null z) or 3D (z defaults to 0). Null input returns null."""
    if dims not in (2, 3):
        raise ValueError(f"a point has 2 or 3 dimensions, not {dims}")
    z = f"coalesce({point}.z, 0D)" if dims == 3 else "CAST(NULL AS double)"
    coerced = f"named_struct('x', {point}.x, 'y', {point}.y, 'z', {z})"
    return F.expr(f"IF({point} IS NULL, NULL, {coerced})")


def to_multipolygon(geometry: str, data_type: DataType) -> Column:
    """Promote polygons to multipolygons, unless ``data_type`` is already a multipolygon type."""
    depth = 0
    while isinstance(data_type, ArrayType):
        depth = depth + 1
        data_type = data_type.elementType
    if depth not in (2, 3):
        raise TypeError(f"{geometry} holds neither polygons nor multipolygons")
    return F.expr(
        geometry if depth == 3 else f"IF({geometry} IS NULL, NULL, array({geometry}))"
    )


def ring_edges(ring: str) -> str:
    """Build SQL for a ring's edges as ``array<struct<x1, y1, x2, y2>>``."""
    return f"""transform(
        slice({ring}, 2, size({ring})),
        (head, i) -> named_struct(
            'x1', {ring}[i].x, 'y1', {ring}[i].y, 'x2', head.x, 'y2', head.y))"""


def covers(edges: str, x: str, y: str) -> Column:
    """Test whether a point is inside a polygon or on its boundary, using the even-odd rule.

    ``edges`` must include every polygon edge whose y range contains the point's y coordinate.
    """
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    candidates = f"filter({edges}, e -> {y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2))"
    on_edge = f"{cross_product} = 0 AND {x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2)"
    crosses_ray = (
        f"(e.y1 > {y}) != (e.y2 > {y}) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    )
    predicate = f"exists(near, e -> {on_edge}) OR size(filter(near, e -> {crosses_ray})) % 2 = 1"
    return F.expr(let("near", candidates, predicate))

"""Dissolve polygons that form a coverage by removing their shared edges.

Geometries must either cover the same area or not overlap. Shared borders must coincide, although
one side may have extra vertices. Work is partitioned by edge and grid cell rather than by group,
so a few large provinces still use the whole cluster. Short borders are then chained in a single
UDF call. Long borders are chained into paths per grid cell, and each path is linked to its
successor. The paths in each connected component are ordered using only their first and last
edges, and only completed rings are collected into the final geometry value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit.functions import geometry
from registerkit.operators.components import connected_components
from registerkit.operators.relational import skew_join
from registerkit.operators.rings import chain_edges, chain_paths, stitch_paths
from registerkit.operators.spatial import (
    split_outlines_into_bands,
    join_points_to_boxes,
    join_points_to_outlines,
)
from registerkit.session import checkpoint

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
# A vertex within this distance of an edge, in metres, is treated as lying on it.
_ON_EDGE_TOLERANCE = 1e-7
_CELL_SIZE = 512.0
# Borders with more than EDGES_PER_CALL edges are chained in cells CHAINING_CELL metres wide.
EDGES_PER_CALL = 50_000
CHAINING_CELL = 2048.0


def dissolve(df: DataFrame, keys: Sequence[str], outline_col: str) -> DataFrame:
    """Return one row per group with the union of its outlines, empty if they have no area."""
    return dissolve_segments(
        build_border_segments(df, keys, outline_col), keys, outline_col
    )


def build_border_segments(
    df: DataFrame, keys: Sequence[str], outline_col: str
) -> DataFrame:
    """Split outline borders into segments so that shared segments have identical endpoints.

    Each segment starts at its lexicographically smaller endpoint ``x1, y1``. ``forward`` is true
    if the interior is on its left in that direction. A zero-area outline yields a row of nulls.
    """
    segments = _split_at_vertices(
        checkpoint(extract_directed_edges(df, keys, outline_col)), keys
    )
    swap_pairs = zip(EDGE_COLUMNS, ("x2", "y2", "x1", "y1"))
    return segments.selectExpr(
        "*", "x1 < x2 OR (x1 = x2 AND y1 < y2) AS forward"
    ).selectExpr(
        *keys,
        *[f"IF(forward, {name}, {swapped}) AS {name}" for name, swapped in swap_pairs],
        "forward",
    )


def dissolve_segments(
    segments: DataFrame, keys: Sequence[str], outline_col: str
) -> DataFrame:
    """Dissolve the output of :func:`build_border_segments`, which is reusable across groupings."""
    edge_sql = """CASE forward WHEN true THEN array(x1, y1, x2, y2)
                           WHEN false THEN array(x2, y2, x1, y1) END AS edge"""
    boundary = checkpoint(
        _drop_interior_segments(segments, keys).selectExpr(
            f"struct({', '.join(keys)}) AS area", edge_sql
        )
    )
    if (
        boundary.groupBy("area")
        .count()
        .filter(F.col("count") > EDGES_PER_CALL)
        .isEmpty()
    ):
        grouped_edges = boundary.groupBy("area").agg(
            F.collect_list("edge").alias("edges")
        )
        return checkpoint(
            grouped_edges.select("area.*", chain_edges("edges").alias(outline_col))
        )
    polygons = _collect_ordered(
        _assemble_polygons(_build_rings_by_cell(boundary)), ["area"], "-size", "polygon"
    )
    outlines = boundary.select("area").distinct().join(polygons, "area", "left")
    return checkpoint(
        outlines.selectExpr("area.*", f"coalesce(parts, array()) AS {outline_col}")
    )


def compute_dissolved_centroids(
    segments: DataFrame, keys: Sequence[str], centroid_col: str
) -> DataFrame:
    """Compute the centroid of each group's union from its boundary; null if it has no area."""
    dx, dy = (f"IF(forward, {axis}2 - {axis}1, {axis}1 - {axis}2)" for axis in "xy")
    moments = (
        _drop_interior_segments(segments, keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"sum((x1 + x2) * {dy}) / 2 AS area"),
            F.expr(f"sum((x1 * x1 + x1 * x2 + x2 * x2) * {dy}) / 6 AS x"),
            F.expr(f"sum((y1 * y1 + y1 * y2 + y2 * y2) * {dx}) / -6 AS y"),
        )
    )
    centroid_sql = "named_struct('x', x / area, 'y', y / area, 'z', double(NULL))"
    return moments.selectExpr(
        *keys,
        f"IF(area >= {geometry.AREA_EPSILON}D, {centroid_sql}, NULL) AS {centroid_col}",
    )


def find_shared_borders(segments: DataFrame, key: str) -> DataFrame:
    """Return ``(a, b, border_length)`` for each pair of groups ``a < b`` sharing border segments.

    A segment borders at most two groups unless some cover the same area, so the join stays linear.
    """
    boundary = checkpoint(
        _drop_interior_segments(segments.filter("forward IS NOT NULL"), [key])
    )
    left, right = (
        boundary.selectExpr(*EDGE_COLUMNS, f"{key} AS {side}") for side in "ab"
    )
    border_length = F.expr("sum(hypot(x2 - x1, y2 - y1)) AS border_length")
    return (
        left.join(right, list(EDGE_COLUMNS))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(border_length)
    )


def extract_directed_edges(
    df: DataFrame, keys: Sequence[str], outline_col: str
) -> DataFrame:
    """Explode rings into edges with the interior on the left; zero-area geometries yield nulls."""
    multipolygon = geometry.to_multipolygon(
        outline_col, df.schema[outline_col].dataType
    )
    rings = (
        df.select(*keys, F.explode_outer(multipolygon).alias("rings"))
        .selectExpr(*keys, "posexplode_outer(rings) AS (place, ring)")
        .withColumn("area", geometry.signed_area("ring"))
    )
    oriented_ring_sql = f"""CASE WHEN abs(area) < {geometry.AREA_EPSILON}D THEN NULL
                        WHEN (area > 0) = (place = 0) THEN ring ELSE reverse(ring) END"""
    return (
        rings.selectExpr(*keys, f"{oriented_ring_sql} AS ring")
        .selectExpr(*keys, f"inline_outer({geometry.ring_edges('ring')})")
        .filter("x1 IS NULL OR x1 != x2 OR y1 != y2")
    )


def _drop_interior_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate segments per group and drop those with the group's interior on both sides."""
    directions = segments.groupBy(*EDGE_COLUMNS, *keys).agg(
        F.expr("max(forward) AS forward"), F.expr("min(forward) AS always_forward")
    )
    return directions.filter("forward <=> always_forward").drop("always_forward")


def _build_rings_by_cell(boundary: DataFrame) -> DataFrame:
    """Return each group's rings as ``(ring_id, ring, size)``; ``size`` is negative for holes."""
    cell_keys = [F.expr(f"floor(edge[{axis}] / {CHAINING_CELL}D)") for axis in (0, 1)]
    edges = boundary.dropna(subset="edge")
    edges_by_cell = edges.groupBy("area", *cell_keys).agg(
        F.expr("collect_list(edge) AS edges")
    )
    end_edges_sql = ", ".join(
        f"element_at(path, {index}).{axis}" for index in (1, 2, -2, -1) for axis in "xy"
    )
    cell_paths = edges_by_cell.select(
        "area", F.explode(chain_paths("edges")).alias("path")
    )
    paths = checkpoint(
        cell_paths.selectExpr(
            "*",
            f"array({end_edges_sql}) AS ends",
            "monotonically_increasing_id() AS node",
        )
    )
    paths = checkpoint(
        paths.join(connected_components(_find_successor_paths(paths)), "node", "left")
    )
    is_complete_ring = F.expr(
        "component IS NULL AND ends[0] = ends[6] AND ends[1] = ends[7]"
    )
    complete_rings = paths.filter(is_complete_ring).selectExpr(
        "struct(area, node) AS ring_id", "path AS ring"
    )
    paths_to_stitch = paths.filter(~is_complete_ring).withColumn(
        "walk", F.coalesce("component", "node")
    )
    rings = complete_rings.union(_stitch_rings(paths_to_stitch))
    return checkpoint(rings.withColumn("size", geometry.signed_area("ring")))


def _find_successor_paths(paths: DataFrame) -> DataFrame:
    """Pair each path ``a`` with its successor ``b``, taking the sharpest left turn at junctions."""
    incoming = paths.selectExpr(
        "area",
        "node AS a",
        "slice(ends, 7, 2) AS vertex",
        "ends[4] - ends[6] AS back_x",
        "ends[5] - ends[7] AS back_y",
    )
    outgoing = paths.selectExpr(
        "area",
        "node AS b",
        "slice(ends, 1, 2) AS vertex",
        "ends[2] - ends[0] AS on_x",
        "ends[3] - ends[1] AS on_y",
    )
    angle_sql = "pmod(atan2(back_y * on_x - back_x * on_y, back_x * on_x + back_y * on_y), 2 * pi())"
    candidates = incoming.join(outgoing, ["area", "vertex"])
    return candidates.groupBy("a").agg(F.expr(f"min_by(b, {angle_sql}) AS b"))


def _stitch_rings(paths: DataFrame) -> DataFrame:
    """Stitch paths into ``(ring_id, ring)`` rows, one per ``walk`` unless it is self-touching."""
    walks = paths.groupBy("area", "walk").agg(
        F.expr("collect_list(struct(node, ends)) AS steps")
    )
    ring_nodes_sql = "transform(rings, ring -> transform(ring, at -> steps[at].node))"
    path_order = checkpoint(
        walks.withColumn("rings", stitch_paths("steps.ends"))
        .selectExpr("area", f"explode({ring_nodes_sql}) AS ring")
        .selectExpr(
            "struct(area, ring[0] AS node) AS ring_id",
            "posexplode(ring) AS (place, node)",
        )
    )
    trimmed_path_sql = "IF(place = 0, path, slice(path, 2, size(path)))"
    rings = _collect_ordered(
        path_order.join(paths, "node"), ["ring_id"], "place", trimmed_path_sql
    )
    return rings.selectExpr("ring_id", "flatten(parts) AS ring")


def _assemble_polygons(rings: DataFrame) -> DataFrame:
    """Return ``(area, size, polygon)``, assigning each hole to its smallest enclosing shell."""
    shells = rings.filter("size > 0").selectExpr(
        "struct(size, ring_id) AS shell", "size", "ring"
    )
    shell_outlines = shells.selectExpr("shell", "array(array(ring)) AS shape")
    bands = split_outlines_into_bands(shell_outlines, "shell", "shape")
    # Test an edge midpoint, because a hole can touch a shell at a vertex but not mid-edge.
    midpoint = [f"(ring[0].{axis} + ring[1].{axis}) / 2 AS {axis}" for axis in "xy"]
    enclosing_shells = join_points_to_outlines(
        rings.filter("size < 0").selectExpr("ring_id", *midpoint), bands
    )
    smallest_shell = F.expr("min(shell) AS shell")
    parent_shells = (
        enclosing_shells.filter("shell.ring_id.area = ring_id.area")
        .groupBy("ring_id")
        .agg(smallest_shell)
    )
    holes = rings.join(parent_shells, "ring_id").select("shell", "size", "ring")
    polygons = _collect_ordered(shells.union(holes), ["shell"], "-size", "ring")
    return polygons.selectExpr("shell.ring_id.area", "shell.size", "parts AS polygon")


def _collect_ordered(
    df: DataFrame, keys: Sequence[str], order_by: str, value_sql: str
) -> DataFrame:
    """Collect each group's values into a ``parts`` array sorted by ``order_by``."""
    entries_sql = (
        f"collect_list(named_struct('place', {order_by}, 'part', {value_sql}))"
    )
    return df.groupBy(*keys).agg(F.expr(f"sort_array({entries_sql}).part AS parts"))


def _split_at_vertices(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each edge at any vertices of other rings that lie on it."""
    vertices = edges.selectExpr("x1 AS x", "y1 AS y").distinct()
    boxes = edges.selectExpr(
        *EDGE_COLUMNS,
        *[
            f"least({axis}1, {axis}2) - {_ON_EDGE_TOLERANCE}D AS min_{axis}"
            for axis in "xy"
        ],
        *[
            f"greatest({axis}1, {axis}2) + {_ON_EDGE_TOLERANCE}D AS max_{axis}"
            for axis in "xy"
        ],
    )
    squared_length = "((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
    dot_product = "((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))"
    cross_product = "((x - x1) * (y2 - y1) - (y - y1) * (x2 - x1))"
    split_points = (
        join_points_to_boxes(vertices, boxes, _CELL_SIZE)
        .filter(f"{dot_product} > 0 AND {dot_product} < {squared_length}")
        .filter(
            f"abs({cross_product}) <= {_ON_EDGE_TOLERANCE}D * sqrt({squared_length})"
        )
        .groupBy(*EDGE_COLUMNS)
        .agg(
            F.expr(
                f"sort_array(collect_set(struct({dot_product} AS along, x, y))) AS cuts"
            )
        )
    )
    coordinate_arrays = [
        f"concat(array({axis}1), coalesce(cuts.{axis}, array()), array({axis}2)) AS {axis}s"
        for axis in "xy"
    ]
    return (
        skew_join(edges, split_points, EDGE_COLUMNS, "left")
        .selectExpr(*keys, *coordinate_arrays)
        .selectExpr("*", "explode(sequence(1, size(xs) - 1)) AS i")
        .selectExpr(
            *keys, "xs[i - 1] AS x1", "ys[i - 1] AS y1", "xs[i] AS x2", "ys[i] AS y2"
        )
    )

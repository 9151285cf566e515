"""Spatial joins implemented as equi-joins on grid cells.

Points have columns ``x`` and ``y``; boxes have inclusive bounds ``min_x``, ``min_y``, ``max_x`` and
``max_y``. The grid is hierarchical: each level's cells are eight times as wide as those below.
A box is assigned to the lowest level where it spans at most nine cells per axis, so a country-sized
box explodes into no more rows than a village-sized one. Levels below the base cell size are used
only if a base cell would otherwise contain too many boxes far smaller than itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerkit.functions import geometry
from registerkit.operators.relational import skew_join, with_column_evaluated_once
from registerkit.session import checkpoint, scratch_table

BOX = ("min_x", "min_y", "max_x", "max_y")
CELL_SIZE = 128.0
_GROWTH = 8
# The grid is refined below base level 0 until no cell has more than this many tiny boxes.
_TINY_BOXES_PER_CELL = 512
_LOWEST_LEVEL = -4
_CELL = ["_level", "_column", "_row"]
# Cells with more points than this are salted to spread them across tasks.
POINTS_PER_SHARE = 50_000
# Approximate number of outline edges per horizontal band.
_SIDES_PER_BAND = 8


def point_bounds_aggregates(x: str, y: str) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    aggregates = F.min(x), F.min(y), F.max(x), F.max(y)
    return [aggregate.alias(bound) for aggregate, bound in zip(aggregates, BOX)]


def box_bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of boxes."""
    aggregates = F.min("min_x"), F.min("min_y"), F.max("max_x"), F.max("max_y")
    return [aggregate.alias(bound) for aggregate, bound in zip(aggregates, BOX)]


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return one row per point and containing box, with the columns of both.

    To limit skew, points in dense cells are salted and the cell's boxes are replicated per salt.
    This requires counting the points first, so ``points`` should be cheap to scan twice.
    """
    boxes, levels = _assign_levels(boxes, cell_size)
    points_by_level = points.filter("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        "*", f"explode({levels}) AS _level"
    )
    point_cells = points_by_level.selectExpr(
        "*", f"{_index('x', cell_size)} AS _column", f"{_index('y', cell_size)} AS _row"
    )
    in_box = "x >= min_x AND x <= max_x AND y >= min_y AND y <= max_y"
    salt_count = _salt_count_sql(point_cells)
    join_keys = [*_CELL, "_share"]
    salted_points = point_cells.selectExpr(
        "*", f"pmod(hash(x, y), {salt_count}) AS _share"
    )
    salted_boxes = _explode_to_cells(boxes, cell_size).selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) _share"
    )
    return salted_points.join(salted_boxes, join_keys).filter(in_box).drop(*join_keys)


def bbox_join(
    left: DataFrame, right: DataFrame, cell_size: float = CELL_SIZE
) -> DataFrame:
    """Return one row per pair of intersecting boxes, with all columns except the bounds."""
    left, left_levels = _assign_levels(checkpoint(left), cell_size)
    right, right_levels = _assign_levels(checkpoint(right), cell_size)
    # Each pair is joined at the larger box's level, so the smaller box is promoted to it.
    left_promoted = _explode_to_levels(
        left, f"filter({right_levels}, level -> level >= _level)"
    )
    right_promoted = _explode_to_levels(
        right, f"filter({left_levels}, level -> level > _level)"
    )
    return _join_intersecting_boxes(left_promoted, right, cell_size).unionByName(
        _join_intersecting_boxes(right_promoted, left, cell_size)
    )


def split_outlines_into_bands(df: DataFrame, key: str, outline: str) -> DataFrame:
    """Split outlines into horizontal bands, each with a bounding box and intersecting ``edges``.

    A point-in-polygon test then checks only a few edges, however detailed the outline. All bands
    of a key have the same height. Outlines are deduplicated per key; zero-area ones are dropped.
    """
    shapes = with_column_evaluated_once(
        df.select(key, outline).distinct(), "area", geometry.area(outline)
    )
    shape_stats = shapes.filter("area > 0").withColumns(
        {"box": geometry.bounding_box(outline), "sides": geometry.vertex_count(outline)}
    )
    # Round up to a power of two so that dividing by the height is exact.
    height = f"pow(2, ceil(log2((box.max_y - box.min_y) * {_SIDES_PER_BAND} / sides)))"
    heights = shape_stats.groupBy(key).agg(F.expr(f"min({height}) AS _height"))
    band_indices = "sequence(floor(e.y1 / _height), floor(e.y2 / _height))"
    bands = (
        skew_join(shape_stats, heights, [key])
        .selectExpr(key, "_height", outline, f"xxhash64({outline}) AS _shape")
        .selectExpr(key, "_height", "_shape", f"explode(flatten({outline})) AS ring")
        .selectExpr(
            key, "_height", "_shape", f"explode({geometry.ring_edges('ring')}) AS e"
        )
        .selectExpr("*", f"explode({band_indices}) AS _band")
        .groupBy(key, "_height", "_shape", "_band")
        .agg(F.expr("collect_list(e) AS edges"))
    )
    xs = "concat(edges.x1, edges.x2)"
    bounds = (
        f"array_min({xs})",
        "_band * _height",
        f"array_max({xs})",
        "(_band + 1) * _height",
    )
    return scratch_table(
        bands.withColumns(dict(zip(BOX, map(F.expr, bounds)))).drop("_shape")
    )


def join_points_to_outlines(
    points: DataFrame, bands: DataFrame, cell_size: float = 1024.0
) -> DataFrame:
    """Join each point to the key of every outline that covers it, boundary included."""
    candidates = join_points_to_boxes(points, bands, cell_size).filter("y < max_y")
    return candidates.filter(geometry.covers("edges", "x", "y")).drop(
        "edges", "_height", "_band", *BOX
    )


def find_points_outside_own_outline(
    points: DataFrame, bands: DataFrame, key: str
) -> DataFrame:
    """Return the points not covered by any outline with the same ``key``.

    Points whose key has no outline with a positive area are excluded.
    """
    points_with_height = skew_join(
        points, bands.select(key, "_height").distinct(), [key]
    )
    band_edges = bands.selectExpr(f"{key} AS _own", "_band", "edges")
    is_covered = F.expr(
        f"{key} = _own AND floor(y / _height) = _band"
    ) & geometry.covers("edges", "x", "y")
    return points_with_height.join(band_edges, is_covered, "left_anti").drop("_height")


def _index(coordinate: str, cell_size: float) -> str:
    return f"floor({coordinate} / ({cell_size}D * pow({_GROWTH}, _level)))"


def _assign_levels(boxes: DataFrame, cell_size: float) -> tuple[DataFrame, str]:
    """Return the valid boxes with their ``_level``, and a SQL array literal of the levels in use.

    Boxes with inverted or null bounds are empty and are dropped. One row per level is collected
    to the driver; the range of a double limits this to a few hundred rows.
    """
    # Divide before subtracting to avoid overflow on the widest finite box.
    cell_spans = ", ".join(
        f"max_{axis} / {cell_size}D - min_{axis} / {cell_size}D" for axis in "xy"
    )
    fit_level = f"int(ceil(log({_GROWTH}, greatest({cell_spans}, {_GROWTH**_LOWEST_LEVEL / 2}D))))"
    valid_boxes = boxes.filter("min_x <= max_x AND min_y <= max_y")
    with_best_level = valid_boxes.selectExpr(
        "*", f"{fit_level} - int({fit_level} > 0) AS _best"
    )

    candidate_levels = with_best_level.selectExpr(
        "*", "explode(sequence(_best, greatest(_best, 0))) AS _level"
    )
    corner_cell = [F.expr(_index(bound, cell_size)) for bound in ("min_x", "min_y")]
    level_stats = (
        candidate_levels.groupBy("_level", *corner_cell)
        .agg(
            F.expr("count_if(_best < _level) AS tiny"),
            F.expr("bool_or(_best = _level) AS used"),
        )
        .groupBy("_level")
        .agg(F.max("tiny"), F.bool_or("used"))
        .collect()
    )
    dense_levels = [
        level
        for level, tiny_count, _ in level_stats
        if tiny_count > _TINY_BOXES_PER_CELL
    ]
    min_level = min(dense_levels, default=1) - 1
    levels = sorted(
        {max(level, min_level) for level, _, is_used in level_stats if is_used}
    ) or [0]
    assigned = with_best_level.selectExpr(
        *boxes.columns, f"greatest(_best, {min_level}) AS _level"
    )
    return assigned, f"array({', '.join(map(str, levels))})"


def _salt_count_sql(point_cells: DataFrame) -> str:
    """Build SQL for the salt count of a row's cell. Collects one hash per dense cell."""
    cell_hash = f"xxhash64({', '.join(_CELL)})"
    cell_counts = point_cells.groupBy(F.expr(f"{cell_hash} AS cell")).count()
    dense_cells = (
        cell_counts.filter(f"count > {POINTS_PER_SHARE}")
        .groupBy(F.expr(f"int(pow(2, ceil(log2(count / {POINTS_PER_SHARE}))))"))
        .agg(F.expr("array_join(sort_array(collect_list(cell || 'L')), ', ')"))
        .collect()
    )
    cases = " ".join(
        f"WHEN {cell_hash} IN ({hashes}) THEN {salt_count}"
        for salt_count, hashes in dense_cells
    )
    return f"CASE {cases} ELSE 1 END" if cases else "1"


def _explode_to_levels(boxes: DataFrame, levels: str) -> DataFrame:
    return boxes.withColumn("_level", F.expr(f"explode({levels})"))


def _explode_to_cells(boxes: DataFrame, cell_size: float) -> DataFrame:
    """Explode each box into one row per grid cell it intersects at its ``_level``."""
    for axis, name in (("x", "_column"), ("y", "_row")):
        first = _index(f"min_{axis}", cell_size)
        last = _index(f"max_{axis}", cell_size)
        boxes = boxes.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
    return boxes


def _join_intersecting_boxes(
    left: DataFrame, right: DataFrame, cell_size: float
) -> DataFrame:
    """Join intersecting boxes on the same grid level."""
    right_cells = _explode_to_cells(right, cell_size).withColumnsRenamed(
        {bound: f"_{bound}" for bound in BOX}
    )
    intersects = (
        "min_x <= _max_x AND _min_x <= max_x AND min_y <= _max_y AND _min_y <= max_y"
    )
    # A pair can match in several cells. Deduplicate by keeping only the cell that contains
    # the lower-left corner of the intersection.
    is_corner_cell = (
        f"_column = {_index('greatest(min_x, _min_x)', cell_size)}"
        f" AND _row = {_index('greatest(min_y, _min_y)', cell_size)}"
    )
    pairs = (
        _explode_to_cells(left, cell_size)
        .join(right_cells, _CELL)
        .filter(f"{intersects} AND {is_corner_cell}")
    )
    return pairs.drop(*_CELL, *BOX, *[f"_{bound}" for bound in BOX])

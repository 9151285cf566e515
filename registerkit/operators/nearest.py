"""Exact nearest-neighbour search with no distance limit, using a grid pyramid.

Each occupied cell stores the bounding box of its sites. The search starts at the top level and
descends, pruning cells that cannot contain a point's nearest site. Each point is compared with a
few dozen cells per level, regardless of the local site density.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from registerkit.operators.relational import distinct_on
from registerkit.operators.spatial import (
    BOX,
    box_bounds_aggregates,
    point_bounds_aggregates,
)
from registerkit.session import checkpoint, scratch_table

# Each cell has 2**_BITS_PER_LEVEL children along each axis.
_BITS_PER_LEVEL = 3
# Initial leaf cell width in metres, reduced while any leaf exceeds _SITES_PER_LEAF.
_LEAF_SIZE = 64.0
_MIN_LEAF_SIZE = 0.001
_SITES_PER_LEAF = 256
# All points join to the same few cells in the top levels, so broadcast those to avoid skew.
# They have at most 4 * 64**2 cells, regardless of the number of sites.
_BROADCAST_LEVELS = 2
# Sites within this margin of the nearest distance may tie after rounding to millimetres.
_TIE_MARGIN = 0.002

_CELL_COLUMNS = ["_column", "_row"]
# No site in a cell can be closer than the cell's bounding box.
_DISTANCE_LOWER_BOUND = (
    "hypot(greatest(min_x - x, x - max_x, 0D), greatest(min_y - y, y - max_y, 0D))"
)
# MINMAXDIST: each side of the box touches a site, so a near side's far corner is an upper bound.
_DISTANCE_UPPER_BOUND = """least(
    hypot(least(abs(x - min_x), abs(x - max_x)), greatest(abs(y - min_y), abs(y - max_y))),
    hypot(greatest(abs(x - min_x), abs(x - max_x)), least(abs(y - min_y), abs(y - max_y))))"""


def find_nearest_site(
    points: DataFrame, sites: DataFrame, tie_break: Sequence[str]
) -> DataFrame:
    """Return the nearest site and ``distance_mm`` for each distinct ``x, y`` in ``points``.

    ``sites`` must have ``x``, ``y`` and the ``tie_break`` columns. Distances are compared in whole
    millimetres, and ties go to the lowest ``tie_break``. Rows with null coordinates are ignored.
    """
    has_coordinates = "x IS NOT NULL AND y IS NOT NULL"
    sites = distinct_on(sites.filter(has_coordinates), ["x", "y"], tie_break)
    sites = checkpoint(sites.selectExpr("x AS _x", "y AS _y", *tie_break))
    sites, leaves, extent = _build_leaf_cells(sites)
    span = max(
        extent.last_column - extent.first_column, extent.last_row - extent.first_row
    )
    num_levels = max(math.ceil(span.bit_length() / _BITS_PER_LEVEL), 1)
    pyramid = _build_pyramid(leaves, num_levels)

    # Above the top level, a grid of at most 2 x 2 cells covers all sites.
    candidates = points.filter(has_coordinates).select("x", "y").distinct()
    for axis in ("column", "row"):
        first, last = (
            extent[f"{bound}_{axis}"] >> _BITS_PER_LEVEL * num_levels
            for bound in ("first", "last")
        )
        candidates = candidates.selectExpr(
            "*", f"explode(sequence({first}L, {last}L)) AS _{axis}"
        )
    candidates = candidates.selectExpr("*", "double('Infinity') AS _reach")
    for depth, level in enumerate(reversed(range(num_levels))):
        cells = pyramid.filter(f"_level = {level}")
        candidates = _descend_level(
            candidates, F.broadcast(cells) if depth < _BROADCAST_LEVELS else cells
        )

    distance_sql = "sqrt((x - _x) * (x - _x) + (y - _y) * (y - _y))"
    matches = candidates.join(sites, _CELL_COLUMNS).filter(
        "hypot(x - _x, y - _y) <= _reach"
    )
    matches = matches.selectExpr(
        "x", "y", *tie_break, f"floor({distance_sql} * 1000 + 0.5D) AS distance_mm"
    )
    return distinct_on(matches, ["x", "y"], ["distance_mm", *tie_break])


def _build_leaf_cells(sites: DataFrame) -> tuple[DataFrame, DataFrame, Row]:
    """Return the sites with their leaf cell, the leaves' bounding boxes, and the grid extent."""
    cell_size = _LEAF_SIZE
    while True:
        indexed_sites = sites.selectExpr(
            "*",
            f"floor(_x / {cell_size}D) AS _column",
            f"floor(_y / {cell_size}D) AS _row",
        )
        leaves = indexed_sites.groupBy(*_CELL_COLUMNS).agg(
            F.expr("count(*) AS sites"),
            *point_bounds_aggregates("_x", "_y"),
        )
        extent = leaves.selectExpr(
            "coalesce(max(sites), 0) AS fullest",
            "coalesce(min(_column), 0) AS first_column",
            "coalesce(max(_column), 0) AS last_column",
            "coalesce(min(_row), 0) AS first_row",
            "coalesce(max(_row), 0) AS last_row",
        ).first()
        if extent.fullest <= _SITES_PER_LEAF or cell_size <= _MIN_LEAF_SIZE:
            return indexed_sites, leaves, extent
        cell_size /= 2**_BITS_PER_LEVEL


def _build_pyramid(leaves: DataFrame, num_levels: int) -> DataFrame:
    """Return the occupied cells at every level, each with the bounding box of its sites."""
    shift_sql = f"least({_BITS_PER_LEVEL} * _level, 63)"
    ancestors = leaves.selectExpr(
        "*", f"explode(sequence(0, {num_levels - 1})) AS _level"
    ).selectExpr(
        "_level",
        *[f"shiftright({name}, {shift_sql}) AS {name}" for name in _CELL_COLUMNS],
        *BOX,
    )
    return scratch_table(
        ancestors.groupBy("_level", *_CELL_COLUMNS).agg(*box_bounds_aggregates()),
        ["_level"],
    )


def _descend_level(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Replace each point's candidate cells with the child cells within its search radius."""
    children = cells.selectExpr(
        *[f"shiftright({name}, {_BITS_PER_LEVEL}) AS {name}" for name in _CELL_COLUMNS],
        *[f"{name} AS _child{name}" for name in _CELL_COLUMNS],
        *BOX,
    )
    radius_sql = f"min({_DISTANCE_UPPER_BOUND}) OVER (PARTITION BY x, y) * (1 + 1e-12) + {_TIE_MARGIN}D"
    return (
        candidates.join(children, _CELL_COLUMNS)
        .filter(f"{_DISTANCE_LOWER_BOUND} <= _reach")
        .selectExpr(
            "x",
            "y",
            *[f"_child{name} AS {name}" for name in _CELL_COLUMNS],
            f"{_DISTANCE_LOWER_BOUND} AS _gap",
            f"{radius_sql} AS _reach",
        )
        .filter("_gap <= _reach")
        .drop("_gap")
    )

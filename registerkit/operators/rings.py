"""The final step of a dissolve: chaining border edges into paths, rings and polygons.

Vertices are represented as complex numbers so NumPy can sort, search and rotate them as scalars.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from registerkit.model import OUTLINE

Ring = np.ndarray
Polygon = list[Ring]

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chain_edges(edges: Column | str) -> Column:
    """Build an outline from an array of ``[x1, y1, x2, y2]`` edges with the interior on the left."""

    def build_polygons(starts: np.ndarray, ends: np.ndarray) -> list[Polygon]:
        return _assemble_polygons(
            [
                starts[[*ring, ring[0]]]
                for ring in _trace_rings(starts, ends, starts, ends)
            ]
        )

    def chain_batch(batch: pa.Array) -> pa.Array:
        return _to_arrow(
            [build_polygons(*_extract_vertices(row, 2)) for row in batch], depth=3
        )

    return F.arrow_udf(chain_batch, OUTLINE)(edges)


def chain_paths(edges: Column | str) -> Column:
    """Chain the edges starting in one region into paths that end on leaving it or at a junction."""

    def chain_batch(batch: pa.Array) -> pa.Array:
        return _to_arrow(
            [list(_paths(*_extract_vertices(row, 2))) for row in batch], depth=2
        )

    return F.arrow_udf(chain_batch, OUTLINE.elementType)(edges)


def stitch_paths(end_edges: Column | str) -> Column:
    """Return rings as lists of path indices, given an array of each path's first and last edge."""

    def stitch_batch(batch: pa.Array) -> pa.Array:
        rings = [list(_trace_rings(*_extract_vertices(row, 4))) for row in batch]
        return pa.array(rings, pa.list_(pa.list_(pa.int64())))

    return F.arrow_udf(stitch_batch, "array<array<bigint>>")(end_edges)


def _extract_vertices(row: pa.ListScalar, vertices_per_item: int) -> np.ndarray:
    return (
        row.values.flatten().to_numpy().view(complex).reshape(-1, vertices_per_item).T
    )


def _paths(starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    order = np.lexsort((ends, starts))
    starts, ends = starts[order], ends[order]
    next_edges = np.searchsorted(starts, ends)
    has_one_successor = np.searchsorted(starts, ends, "right") == next_edges + 1
    successors = dict(enumerate(np.where(has_one_successor, next_edges, -1).tolist()))
    first_edges = np.setdiff1d(
        np.arange(len(starts)), next_edges[has_one_successor]
    ).tolist()
    # Any edges left after traversing from first_edges form closed rings.
    for edge in [*first_edges, *successors]:
        path = []
        while edge in successors:
            path.append(edge)
            edge = successors.pop(edge)
        if path:
            yield np.append(starts[path], ends[path[-1]])


def _trace_rings(
    starts, second_vertices, penultimate_vertices, ends
) -> Iterator[np.ndarray]:
    """Traverse the paths around each polygon, yielding a ring whenever a vertex is revisited.

    Each path is given by its first two and last two vertices. Each ring is an array of path indices.
    """
    order = np.lexsort((second_vertices, starts))
    starts = starts[order]
    successors = _find_successor_paths(
        starts, second_vertices[order], penultimate_vertices[order], ends[order]
    ).tolist()
    vertex_ids = np.searchsorted(starts, starts).tolist()
    for path in range(len(successors)):
        stack, stack_positions = [], {}
        while path is not None:
            if (ring_start := stack_positions.get(vertex_ids[path])) is not None:
                yield order[stack[ring_start:]]
                while len(stack) > ring_start:
                    del stack_positions[vertex_ids[stack.pop()]]
            stack_positions[vertex_ids[path]] = len(stack)
            stack.append(path)
            successors[path], path = None, successors[path]


def _find_successor_paths(
    starts, second_vertices, penultimate_vertices, ends
) -> np.ndarray:
    """Return each path's successor, taking the sharpest left turn to keep touching polygons apart."""
    successors = np.searchsorted(starts, ends)
    range_ends = np.searchsorted(starts, ends, "right")
    is_connected = range_ends > successors
    for path in np.flatnonzero(range_ends - successors > 1):
        backward_vector = penultimate_vertices[path] - ends[path]
        outgoing_vectors = (
            second_vertices[successors[path] : range_ends[path]] - ends[path]
        )
        successors[path] += np.argmin(
            np.angle(backward_vector / outgoing_vectors) % (2 * np.pi)
        )
    is_connected &= np.bincount(successors)[successors] == 1
    if not is_connected.all():
        vertex = ends[~is_connected][0]
        raise ValueError(
            f"the border does not close at {vertex.real}, {vertex.imag}; do outlines overlap?"
        )
    return successors


def _assemble_polygons(rings: list[Ring]) -> list[Polygon]:
    """Assign each hole (clockwise ring) to its smallest enclosing shell (anticlockwise ring)."""
    areas = [np.vdot(ring[:-1] - ring[0], ring[1:] - ring[0]).imag for ring in rings]
    area_order = np.argsort(areas, kind="stable")
    polygons = [[rings[index]] for index in area_order if areas[index] > 0]
    min_x, min_y, max_x, max_y = (
        np.array([bound(axis(shell)) for (shell,) in polygons])
        for bound in (np.min, np.max)
        for axis in (np.real, np.imag)
    )
    for hole in (rings[index] for index in area_order if areas[index] < 0):
        # Test an edge midpoint, because a hole can touch a shell at a vertex but not mid-edge.
        point = (hole[0] + hole[1]) / 2
        in_box = (
            (min_x <= point.real)
            & (point.real <= max_x)
            & (min_y <= point.imag)
            & (point.imag <= max_y)
        )
        *smaller, largest = (polygons[index] for index in np.flatnonzero(in_box))
        next(
            (polygon for polygon in smaller if _contains_point(polygon[0], point)),
            largest,
        ).append(hole)
    return polygons[::-1]


def _contains_point(shell: Ring, point: complex) -> bool:
    return np.angle((shell[1:] - point) / (shell[:-1] - point)).sum() > np.pi


def _to_arrow(rows: list, depth: int) -> pa.Array:
    """Convert nested lists of vertex arrays to an Arrow array of points with ``depth`` list levels."""
    levels = [rows]
    while len(levels) < depth:
        levels.append([child for parent in levels[-1] for child in parent])
    vertices = np.concatenate([np.empty(0, complex), *levels[-1]])
    coordinates = [
        pa.array(vertices.real),
        pa.array(vertices.imag),
        pa.nulls(len(vertices), pa.float64()),
    ]
    nested = pa.StructArray.from_arrays(coordinates, names=["x", "y", "z"])
    for level in reversed(levels):
        nested = pa.ListArray.from_arrays(np.cumsum([0, *map(len, level)]), nested)
    return nested

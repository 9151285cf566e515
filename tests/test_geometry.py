import random

import pytest
from pyspark.sql import functions as F

from registerkit.functions import geometry
from registerkit.model import OUTLINE
from registerkit.operators.dissolve import (
    dissolve,
    find_shared_borders,
    build_border_segments,
)
from registerkit.operators.rings import stitch_paths
from tests.builders import box, make_df, ring, collect_tuples

SHAPES_SCHEMA = f"k int, shape {OUTLINE.simpleString()}"


@pytest.fixture(params=["short borders", "long borders"])
def any_border(request, monkeypatch):
    """Run with both edge-chaining strategies: one call per border, and strictly per grid cell."""
    if request.param == "long borders":
        monkeypatch.setattr("registerkit.operators.dissolve.EDGES_PER_CALL", 3)
        monkeypatch.setattr("registerkit.operators.dissolve.CHAINING_CELL", 700.0)
        monkeypatch.delattr("registerkit.operators.dissolve.chain_edges")


def measures(outlines_df):
    """Return the area, perimeter, polygon count and hole count for each key."""
    metrics = geometry.area, geometry.perimeter, F.size, geometry.hole_count
    columns = [metric("shape") for metric in metrics]
    return {row[0]: row[1:] for row in outlines_df.select("k", *columns).collect()}


def test_centroid_is_area_weighted_regardless_of_ring_orientation(spark):
    offset = 10**7
    shapes = [
        [[ring((0, 0), (2, 0), (2, 1), (1, 1), (1, 1), (1, 2), (0, 2))]],
        [[box(0, 0, 4, 4)[::-1], box(1, 1, 2, 2)[::-1]]],
        [[box(0, 0, 1, 1)], [box(2, 0, 5, 1)]],
        [[box(offset, offset, offset + 0.125, offset + 0.125)]],
        [[ring((0.1, 0.1), (0.2, 0.3), (0.3, 0.5))]],
        [[[]]],
        [],
        None,
    ]
    df = make_df(spark, list(enumerate(shapes)), SHAPES_SCHEMA).withColumn(
        "c", geometry.centroid("shape")
    )
    actual = collect_tuples(
        df.select(
            "k", geometry.area("shape"), "c.x", "c.y", geometry.force_dims("c", 3)["z"]
        )
    )
    assert actual[:3] == [
        pytest.approx((0, 3, 5 / 6, 5 / 6, 0)),
        pytest.approx((1, 15, 61 / 30, 61 / 30, 0)),
        pytest.approx((2, 4, 2.75, 0.5, 0)),
    ]
    assert actual[3] == (3, 1 / 64, offset + 0.0625, offset + 0.0625, 0)
    assert [row[1:] for row in actual[4:]] == [(0, None, None, None)] * 3 + [
        (None, None, None, None)
    ]


def test_dissolve_handles_topology_edge_cases(spark, any_border):
    def make_unit_squares(*corners):
        return [[[box(x, y, x + 1, y + 1)]] for x, y in corners]

    outer_cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    cases = [
        (make_unit_squares((0, 0), (1, 0)), (2, 6, 1, 0)),
        (make_unit_squares((0, 0), (1, 1)), (2, 8, 2, 0)),
        (make_unit_squares(*outer_cells), (8, 16, 1, 1)),
        # The hole touches the exterior ring at one point.
        (make_unit_squares(*outer_cells[1:]), (7, 16, 1, 1)),
        ([[[box(0, 1, 2, 2)]], *make_unit_squares((0, 0), (1, 0))], (4, 8, 1, 0)),
        # Duplicate polygons with different vertices and opposite orientation.
        (
            [[[box(0, 0, 2, 1)]], [[ring((0, 1), (2, 1), (2, 0), (0.5, 0), (0, 0))]]],
            (2, 6, 1, 0),
        ),
        # A polygon with a hole, nested inside another polygon's hole.
        (
            [
                [[box(0, 0, 7, 7), box(1, 1, 6, 6)]],
                [[box(2, 2, 5, 5), box(3, 3, 4, 4)]],
            ],
            (32, 64, 2, 2),
        ),
        (
            [[[box(0, 0, 3, 3), box(1, 1, 2, 2)]], *make_unit_squares((1, 1))],
            (9, 12, 1, 0),
        ),
        ([None, [], [[ring((0, 0), (1, 1), (2, 2))]]], (0, 0, 0, 0)),
    ]
    rows = [
        (key or None, shape)
        for key, (shapes, _) in enumerate(cases)
        for shape in shapes
    ]
    actual = measures(dissolve(make_df(spark, rows, SHAPES_SCHEMA), ["k"], "shape"))
    assert actual == {key or None: expected for key, (_, expected) in enumerate(cases)}


def test_dissolve_matches_flood_fill_on_random_sheared_grids(
    spark, scattered, any_border
):
    rng = random.Random(2)

    def make_tile(x, y):
        corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1)]
        side = rng.randrange(4)
        (ax, ay), (bx, by), fraction = (
            corners[side - 1],
            corners[side],
            rng.choice([0, 0.25, 0.5]),
        )
        corners.insert(side, (ax + fraction * (bx - ax), ay + fraction * (by - ay)))
        sheared = [
            (155_000.1 + 300 * u + 70.3 * v, 463_000.7 + 200 * v) for u, v in corners
        ]
        return [[ring(*sheared[:: rng.choice([1, -1])])]]

    def find_components(cells):
        unvisited, components = set(cells), []
        while unvisited:
            component = [unvisited.pop()]
            for x, y in component:
                neighbors = unvisited & {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)}
                unvisited -= neighbors
                component += neighbors
            components.append(set(component))
        return components

    padded_grid = {(x, y) for x in range(-1, 9) for y in range(-1, 9)}
    grids = [
        [(x, y) for x in range(8) for y in range(8) if rng.random() < 0.65]
        for _ in range(40)
    ]
    rows = [
        (key, make_tile(*cell))
        for key, cells in enumerate(grids)
        for cell in cells + cells[:5]
    ]
    actual = measures(dissolve(make_df(spark, rows, SHAPES_SCHEMA), ["k"], "shape"))
    for key, cells in enumerate(grids):
        area, _, polygon_count, hole_count = actual[key]
        assert area == pytest.approx(60_000 * len(cells))
        assert polygon_count == len(find_components(cells))
        assert hole_count == sum(
            len(find_components(padded_grid - component)) - 1
            for component in find_components(cells)
        )


def test_long_border_is_stitched_per_ring(spark, monkeypatch):
    def stitch_one_square(endpoints_col):
        error_expr = F.raise_error(F.lit("not the open paths of one square"))
        return stitch_paths(
            F.when(F.size(endpoints_col).between(2, 4), F.col(endpoints_col)).otherwise(
                error_expr
            )
        )

    monkeypatch.setattr("registerkit.operators.dissolve.EDGES_PER_CALL", 3)
    monkeypatch.setattr("registerkit.operators.dissolve.CHAINING_CELL", 100.0)
    monkeypatch.setattr(
        "registerkit.operators.dissolve.stitch_paths", stitch_one_square
    )
    x_offsets = range(10, 910, 30)
    holes = [box(x, 10, x + 20, 30) for x in x_offsets]
    exclaves = [[box(x, 290, x + 20, 310)] for x in x_offsets]
    shapes_df = make_df(
        spark, [(1, [[box(0, 0, 1000, 200), *holes], *exclaves])], SHAPES_SCHEMA
    )
    assert measures(dissolve(shapes_df, ["k"], "shape")) == {1: (200_000, 7200, 31, 30)}


def test_dissolve_accepts_single_polygons(spark):
    rows = [(1, [box(0, 0, 1, 1)]), (1, [box(1, 0, 2, 1)])]
    polygons_df = make_df(
        spark, rows, f"k int, shape {OUTLINE.elementType.simpleString()}"
    )
    assert measures(dissolve(polygons_df, ["k"], "shape")) == {1: (2, 6, 1, 0)}


def test_dissolve_raises_when_overlapping_polygons_leave_unclosed_ring(
    spark, any_border
):
    rows = [(1, [[box(0, 0, 2, 1)]]), (1, [[box(0, 0, 1, 1)]])]
    with pytest.raises(Exception, match="does not close"):
        dissolve(make_df(spark, rows, SHAPES_SCHEMA), ["k"], "shape")


def test_shared_borders_count_each_segment_once_and_ignore_point_contacts(spark):
    rows = [
        (1, [[box(0, 0, 4, 4), box(1, 1, 2, 2)]]),
        (2, [[box(1, 1, 2, 2)], [box(4, 1, 5, 3)]]),
        (2, [[box(1, 1, 2, 2)[::-1]], [box(4, 1, 5, 3)]]),
        (3, [[box(4, 4, 5, 5)]]),
        (4, None),
    ]
    assert collect_tuples(
        find_shared_borders(
            build_border_segments(make_df(spark, rows, SHAPES_SCHEMA), ["k"], "shape"),
            "k",
        )
    ) == [(1, 2, 6)]

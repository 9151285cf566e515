import math
import random

import pytest

from registerkit.model import OUTLINE
from registerkit.operators import spatial
from registerkit.operators.nearest import find_nearest_site
from tests.builders import box, make_df, ring, collect_tuples

BOUNDS_SCHEMA = "min_x double, min_y double, max_x double, max_y double"
EDGE_CASE_BOXES = [
    (0.0, 0.0, 0.0, 0.0),
    (5.0, 0.0, 1.0, 9.0),
    (None, 0.0, 9.0, 9.0),
    (-1.7e308, -1.7e308, 1.7e308, 1.7e308),
]


@pytest.fixture(params=[512, 0], ids=["base cells", "finest cells"])
def any_grid(request, monkeypatch):
    monkeypatch.setattr(spatial, "_TINY_BOXES_PER_CELL", request.param)


def random_boxes(seed):
    rng = random.Random(seed)
    corners = [
        (rng.randint(-40, 40) * 32.0, rng.randint(-40, 40) * 32.0) for _ in range(80)
    ]
    sizes = [0.0, 0.25, 2.0, 16.0, 32.0, 128.0, 1024.0, 5000.0, 1e6]
    boxes = [(x, y, x + rng.choice(sizes), y + rng.choice(sizes)) for x, y in corners]
    return [(box_id, *bounds) for box_id, bounds in enumerate(boxes + EDGE_CASE_BOXES)]


def boxes_intersect(a, b):
    return None not in a + b and all(
        max(a[i], b[i]) <= min(a[i + 2], b[i + 2]) for i in (0, 1)
    )


def test_point_in_box_join_matches_brute_force(spark, any_grid):
    boxes = random_boxes(1)
    corners = [
        corner for row in boxes + random_boxes(2) for corner in (row[1:3], row[3:])
    ]
    points = [(point_id, *corner) for point_id, corner in enumerate(corners)]
    joined_df = spatial.join_points_to_boxes(
        make_df(spark, points, "p int, x double, y double"),
        make_df(spark, boxes, f"b int, {BOUNDS_SCHEMA}"),
    )
    assert collect_tuples(joined_df, "p", "b") == [
        (p[0], b[0]) for p in points for b in boxes if boxes_intersect(p[1:] * 2, b[1:])
    ]


def test_bbox_join_returns_each_intersecting_pair_once(spark, any_grid):
    left_boxes, right_boxes = random_boxes(3), random_boxes(4)
    right_boxes += [
        (len(right_boxes) + box_id, *bounds) for box_id, *bounds in left_boxes
    ]
    joined_df = spatial.bbox_join(
        make_df(spark, left_boxes, f"a int, {BOUNDS_SCHEMA}"),
        make_df(spark, right_boxes, f"b int, {BOUNDS_SCHEMA}"),
    )
    assert collect_tuples(joined_df, "a", "b") == [
        (a[0], b[0])
        for a in left_boxes
        for b in right_boxes
        if boxes_intersect(a[1:], b[1:])
    ]


def test_outlines_include_boundaries_and_exclude_holes(spark):
    vertices = [(20 - abs(step), step) for step in range(-20, 20)]
    diamond = ring(*vertices, *((-x, -y) for x, y in vertices))
    shapes = [
        (1, [[diamond, box(-3, -3, 3, 3)]]),
        (2, [[ring((0, 0), (5, 5), (9, 9))]]),
        (3, None),
    ]
    bands_df = spatial.split_outlines_into_bands(
        make_df(spark, shapes, f"k int, shape {OUTLINE.simpleString()}"), "k", "shape"
    )
    assert bands_df.count() > 5
    grid = [(float(x), float(y)) for x in range(-22, 23) for y in range(-22, 23)]
    inside = {
        (x, y) for x, y in grid if abs(x) + abs(y) <= 20 and max(abs(x), abs(y)) >= 3
    }
    points_df = make_df(spark, grid, "x double, y double")
    assert collect_tuples(
        spatial.join_points_to_outlines(points_df, bands_df)
    ) == sorted((x, y, 1) for x, y in inside)
    outside_df = spatial.find_points_outside_own_outline(
        points_df.selectExpr("*", "1 AS k"), bands_df, "k"
    )
    assert set(collect_tuples(outside_df, "x", "y")) == set(grid) - inside


def test_nearest_site_matches_brute_force(spark):
    rng = random.Random(5)
    site_coords = [
        *((rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) for _ in range(200)),
        *((rng.uniform(0, 20), rng.uniform(0, 20)) for _ in range(600)),
        # Ties: two sites equidistant from (5000, 0) after rounding, and two with equal coordinates.
        *[(5100.0003, 0.0), (4900.0, 0.0), (7000.0, 0.0), (7000.0, 0.0)],
    ]
    sites = [(site_id, x, y) for site_id, (x, y) in enumerate(site_coords)]
    points = [
        *(
            (rng.gauss(0, scale), rng.gauss(0, scale))
            for scale in (10, 1000, 1e7)
            for _ in range(40)
        ),
        *[(5000.0, 0.0), (7000.0, 0.0)],
    ]

    def find_nearest_brute_force(x, y):
        return min(
            (math.floor(math.hypot(x - u, y - v) * 1000 + 0.5), site_id)
            for site_id, u, v in sites
        )

    points_df = make_df(spark, [*points, (None, 1.0)], "x double, y double")
    sites_df = make_df(
        spark, [*sites, (-1, None, None)], "site int, x double, y double"
    )
    nearest_df = find_nearest_site(points_df, sites_df, ["site"])
    assert collect_tuples(nearest_df, "x", "y", "distance_mm", "site") == sorted(
        (*point, *find_nearest_brute_force(*point)) for point in points
    )
    assert find_nearest_site(points_df, sites_df.filter("site < 0"), ["site"]).isEmpty()

"""Count the polygons and holes of dissolved towns using graphs, without building rings."""

from collections import defaultdict

from registerkit.queries.common_sql import (
    REGISTER_CTES,
    BOUNDARY_SEGMENT_CTES,
    statement,
)
from tests.compare import run_sql


def count_polygons_and_holes(group_keys, data_dir):
    """Return the number of polygons and interior rings per municipality or province.

    Town polygons that share a boundary segment dissolve into one polygon. Each cycle in its
    boundary beyond the first is a hole. Cycles are counted with Euler's formula.
    """
    per_polygon_ctes = BOUNDARY_SEGMENT_CTES.replace(
        "identificatie AS", "[identificatie, gid, polygon_no] AS"
    )
    select = f"""SELECT DISTINCT {", ".join(group_keys)}, town_id::VARCHAR, x1, y1, x2, y2
                 FROM stretches JOIN gemeente_woonplaats ON woonplaatscode = town_id[1]
                 JOIN gemeente_provincie USING (gemeentecode)"""
    segments_by_area = defaultdict(list)
    for row in run_sql(
        statement(REGISTER_CTES, per_polygon_ctes, select=select), data_dir
    ).to_pylist():
        *area, polygon, x1, y1, x2, y2 = row.values()
        segments_by_area[tuple(area)].append((polygon, ((x1, y1), (x2, y2))))

    counts = {}
    for area, segments in segments_by_area.items():
        dissolved = components((polygon, frozenset(edge)) for polygon, edge in segments)
        holes = 0
        for component in dissolved:
            edges = {edge for polygon, edge in segments if polygon in component}
            boundary = [edge for edge in edges if edge[::-1] not in edges]
            holes += (
                len(boundary)
                - sum(len(nodes) - 1 for nodes in components(boundary))
                - 1
            )
        counts[area] = len(dissolved), holes
    return counts


def components(edges):
    neighbours = defaultdict(list)
    connected_components = []
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    while neighbours:
        reachable = [next(iter(neighbours))]
        for node in reachable:
            reachable += neighbours.pop(node, [])
        connected_components.append(set(reachable))
    return connected_components

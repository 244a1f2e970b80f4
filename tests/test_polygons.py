"""Points in polygons against ray crossing of every edge; polygons with holes, islands in holes and edges on cell borders."""

from __future__ import annotations

import json
import random

from echoframe.operators.polygons import points_in_polygons


def in_ring(x: float, y: float, ring: list) -> bool:
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def holds(parts: list, x: float, y: float) -> bool:
    return any(in_ring(x, y, outer) and not any(in_ring(x, y, hole) for hole in holes) for outer, *holes in parts)


def test_shapes_with_holes_and_round_borders(spark):
    rng = random.Random(1)
    box = lambda a, b, c, d: [[a, b], [c, b], [c, d], [a, d], [a, b]]
    star = [[15 + (0.7 if i % 2 else 0.2) * x, 60 + (0.7 if i % 2 else 0.2) * y] for i, (x, y) in
            enumerate([(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)])]
    shapes = {"holes": [[box(14.0, 59.0, 16.0, 61.0), box(14.5, 59.5, 15.5, 60.5), box(15.625, 60.0, 15.75, 60.125)], [box(14.9, 59.9, 15.1, 60.1)]],
              "star": [[star]], "negative": [[box(-1.0, -1.0, 1.0, 1.0)]], "noise": [[[[14 + 2 * rng.random(), 59 + 2 * rng.random()] for _ in range(60)]]]}
    features = spark.createDataFrame(list(shapes.items()), "name string, parts array<array<array<array<double>>>>")
    points = [(i, 13.9 + 2.2 * rng.random(), 58.9 + 2.2 * rng.random()) for i in range(3000)] + [(5000 + i, rng.uniform(-1.2, 1.2), rng.uniform(-1.2, 1.2)) for i in range(200)]
    got = points_in_polygons(spark.createDataFrame(points, "id long, lon double, lat double"), features, "name")
    assert sorted((r.id, r.name) for r in got.collect()) == sorted((i, n) for i, x, y in points for n, s in shapes.items() if holds(s, x, y))
    assert points_in_polygons(got.select("id", "lon", "lat").limit(0), features, "name").count() == 0

"""Planar point-in-polygon tests on GeoJSON-style polygons: an exterior ring of [x, y] points, followed by any holes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    get,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    zip_with,
)

# A point within this distance of an edge, in degrees, counts as on the boundary.
EDGE_TOLERANCE = 1e-9


def ring_edges(rings: Column) -> Column:
    """Convert each ring to edges from ``(x, y)`` to ``(to_x, to_y)``, closing the ring and skipping incomplete points."""

    def make_edge(start: Column, end: Column) -> Column:
        return struct(
            start[0].alias("x"),
            start[1].alias("y"),
            end[0].alias("to_x"),
            end[1].alias("to_y"),
        )

    def drop_incomplete_points(ring: Column) -> Column:
        return F.filter(
            coalesce(ring, array()),
            lambda point: isnotnull(get(point, 0) + get(point, 1)),
        )

    def build_edges(ring: Column) -> Column:
        return zip_with(
            ring, concat(F.slice(ring, 2, size(ring)), F.slice(ring, 1, 1)), make_edge
        )

    return transform(transform(rings, drop_incomplete_points), build_edges)


def contains(edges: Column, x: Column, y: Column) -> Column:
    """Check whether a point is on a polygon's boundary, or inside its exterior ring and outside all holes.

    ``edges`` is the output of ``ring_edges``. The interior test uses ray casting.
    """

    def intersects_ray(edge: Column) -> Column:
        intersection_x = edge.x + try_divide(
            (y - edge.y) * (edge.to_x - edge.x), edge.to_y - edge.y
        )
        return ((edge.y > y) != (edge.to_y > y)) & (x < intersection_x)

    def is_inside(ring: Column) -> Column:
        return size(F.filter(ring, intersects_ray)) % 2 == 1

    def is_on_edge(edge: Column) -> Column:
        dx, dy = edge.to_x - edge.x, edge.to_y - edge.y
        projection = try_divide(
            (x - edge.x) * dx + (y - edge.y) * dy, dx * dx + dy * dy
        )
        projection = least(greatest(projection, lit(0.0)), lit(1.0))
        return (
            hypot(x - edge.x - projection * dx, y - edge.y - projection * dy)
            <= EDGE_TOLERANCE
        )

    in_interior = is_inside(get(edges, 0)) & ~exists(
        F.slice(edges, 2, size(edges)), is_inside
    )
    return in_interior | exists(edges, lambda ring: exists(ring, is_on_edge))

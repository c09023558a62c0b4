"""Match land-use zones to map zones with a point-in-polygon spatial join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    min_by,
    sequence,
    sqrt,
    when,
)

from gridcast.checkpoints import materialize
from gridcast.functions.geometry import EDGE_TOLERANCE, contains, ring_edges
from gridcast.operators.balance import lookup
from gridcast.operators.columns import alias_columns, with_columns_evaluated_once

_AXES = {"x": "lon", "y": "lat"}


def build_zone_mapping(land_use: DataFrame, map_zones: DataFrame) -> DataFrame:
    """For each land-use zone, count the map zones in its area that contain its point and return the first match.

    Each map is indexed by a grid with roughly as many cells as zones. A point is tested only against
    zones whose bounding box overlaps its cell, so the cost per point does not grow with the zone count.
    """
    polygons = with_columns_evaluated_once(
        map_zones, edges=ring_edges(col("coordinates"))
    ).filter("size(flatten(edges)) > 0")
    bbox = {}
    for axis in _AXES:
        bbox[f"{axis}_low"] = array_min(flatten("edges")[axis]) - 2 * EDGE_TOLERANCE
        bbox[f"{axis}_high"] = array_max(flatten("edges")[axis]) + 2 * EDGE_TOLERANCE
    polygons = materialize(
        polygons.select(
            "area_id",
            "zone_no",
            "edges",
            *alias_columns(map_zone_id=col("zone_id"), **bbox),
        )
    )

    grids = lookup(
        polygons.groupBy("area_id").agg(
            *(column for axis in _AXES for column in _grid_axis_columns(axis))
        )
    )
    zone_cells = polygons.join(grids, "area_id")
    points = land_use.join(grids, "area_id")
    for axis, coordinate_column in _AXES.items():
        cell_indices = sequence(
            _grid_cell_index(axis, f"{axis}_low"),
            _grid_cell_index(axis, f"{axis}_high"),
        )
        zone_cells = zone_cells.withColumn(f"{axis}_cell", explode(cell_indices))
        points = points.withColumn(
            f"{axis}_cell", _grid_cell_index(axis, coordinate_column)
        )

    in_bbox = expr("lon BETWEEN x_low AND x_high AND lat BETWEEN y_low AND y_high")
    matches = (
        points.join(zone_cells, ["area_id", "x_cell", "y_cell"])
        .filter(when(in_bbox, contains(col("edges"), col("lon"), col("lat"))))
        .groupBy("zone_id")
        .agg(
            *alias_columns(
                match_count=count("*"),
                zone_no=F.min("zone_no"),
                map_zone_id=min_by("map_zone_id", "zone_no"),
            )
        )
    )
    return land_use.join(matches, "zone_id", "left").selectExpr(
        "zone_id",
        "area_id",
        "int(coalesce(match_count, 0)) AS match_count",
        "zone_no",
        "map_zone_id",
    )


def _grid_axis_columns(axis: str) -> list[Column]:
    low = F.min(f"{axis}_low")
    high = F.max(f"{axis}_high")
    cell_size = greatest((high - low) / ceil(sqrt(count("*"))), lit(EDGE_TOLERANCE))
    return [low.alias(f"{axis}_origin"), cell_size.alias(f"{axis}_step")]


def _grid_cell_index(axis: str, coordinate_column: str) -> Column:
    return floor((col(coordinate_column) - col(f"{axis}_origin")) / col(f"{axis}_step"))

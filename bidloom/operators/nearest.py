"""A nearest-neighbour join between geohash cells.

Cells are bucketed into grid blocks the size of the search radius, so a cell's neighbours lie in the
surrounding 3 x 3 blocks. The radius starts small and expands only for unmatched cells, so a cell in a
dense city centre is never compared with the thousands of cells within a kilometre.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.functions.geo import CELLS_PER_AXIS, SERVICE_AREA, cell_indexes, is_cell
from bidloom.operators.geo import COORDINATE_COLUMNS, geohash_within_bbox
from bidloom.storage.scratch import materialize

EARTH_RADIUS_M = 6_371_000
# Distances that differ by no more than this are treated as ties.
TIE_TOLERANCE_M = 0.001

_INITIAL_RADIUS_M = 75
_RADIUS_GROWTH = 4
_CELL_HEIGHT_M = math.pi * EARTH_RADIUS_M / CELLS_PER_AXIS


def nearest_business_areas(
    events: DataFrame, areas: DataFrame, max_distance_m: float = 1000
) -> DataFrame:
    """Return (geohash, events, source_geohash, business, distance_m) per logged cell in the service area.

    The source is the nearest cell with business areas, by great-circle distance between cell centres.
    Ties go to the smallest geohash. The last three columns are null if there is no source within
    `max_distance_m`.
    """
    location_counts = geohash_within_bbox(events.groupBy(COORDINATE_COLUMNS).count())
    cell_counts = location_counts.groupBy("geohash").agg(F.sum("count").alias("events"))
    x, y = cell_indexes(F.col("geohash"))
    cells = materialize(cell_counts.withColumns({"x": x, "y": y}), "cells")
    valid_areas = areas.select("geohash", "business").filter(
        is_cell(F.col("geohash")) & (F.col("business") != "")
    )
    source_cells = valid_areas.withColumns(
        {"source_x": x, "source_y": y}
    ).withColumnRenamed("geohash", "source_geohash")
    source_cells = materialize(source_cells, "known")

    radii = [min(_INITIAL_RADIUS_M, max_distance_m)]
    while radii[-1] < max_distance_m:
        radii.append(min(_RADIUS_GROWTH * radii[-1], max_distance_m))
    unmatched, matches = cells, []
    for radius in radii:
        nearest = _find_nearest_cells(
            unmatched, source_cells, min(radius + TIE_TOLERANCE_M, max_distance_m)
        )
        matches.append(materialize(nearest.filter(F.col("least") <= radius), "nearest"))
        unmatched = unmatched.join(matches[-1], "geohash", "left_anti")
    joined = cells.join(reduce(DataFrame.union, matches), "geohash", "left")
    return joined.select(
        "geohash", "events", "source_geohash", "business", "distance_m"
    )


def _find_nearest_cells(
    cells: DataFrame, source_cells: DataFrame, radius_m: float
) -> DataFrame:
    # Cells are narrowest at the northernmost latitude that the search can reach.
    min_cell_width_m = (
        2
        * _CELL_HEIGHT_M
        * math.cos(math.radians(SERVICE_AREA.north) + radius_m / EARTH_RADIUS_M)
    )
    block_width = 1 + int(radius_m / min_cell_width_m)
    block_height = 1 + int(radius_m / _CELL_HEIGHT_M)
    blocks = source_cells.selectExpr(
        "*",
        f"source_x DIV {block_width} AS block_x",
        f"source_y DIV {block_height} AS block_y",
    )
    probes = cells.selectExpr(
        "*",
        f"explode(sequence(x DIV {block_width} - 1, x DIV {block_width} + 1)) AS block_x",
    )
    probes = probes.selectExpr(
        "*",
        f"explode(sequence(y DIV {block_height} - 1, y DIV {block_height} + 1)) AS block_y",
    )
    return (
        probes.join(blocks, ["block_x", "block_y"])
        .select(
            "geohash",
            "source_geohash",
            "business",
            _haversine_distance().alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
        .withColumn("least", F.min("distance_m").over(Window.partitionBy("geohash")))
        .filter(F.col("distance_m") <= F.col("least") + TIE_TOLERANCE_M)
        .groupBy("geohash", "least")
        .agg(
            F.min(F.struct("source_geohash", "business", "distance_m")).alias("source")
        )
        .select("geohash", "least", "source.*")
    )


def _haversine_distance() -> Column:
    """Return the haversine distance in metres between the centres of two cells."""
    lat_step = math.pi / CELLS_PER_AXIS
    sin_half_dlat = F.sin((F.col("y") - F.col("source_y")) * lat_step / 2)
    sin_half_dlon = F.sin((F.col("x") - F.col("source_x")) * lat_step)
    cos_lat_product = F.sin((F.col("y") + 0.5) * lat_step) * F.sin(
        (F.col("source_y") + 0.5) * lat_step
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(
            F.sqrt(
                sin_half_dlat * sin_half_dlat
                + cos_lat_product * sin_half_dlon * sin_half_dlon
            )
        )
    )

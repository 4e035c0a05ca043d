"""Location hotspot detection by density-based clustering (DBSCAN) of geohash cells.

Positions are first aggregated to one row per cell, however crowded. The grid is partitioned into tiles, and
each task receives some tiles plus a halo of surrounding cells. Three such passes find the core cells, link
them, and assign the border cells. Clusters that span tiles are merged using connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.geo import SERVICE_AREA, cell_indexes
from bidloom.operators.components import connected_components
from bidloom.operators.discs import ROW_ANGLE, Discs
from bidloom.operators.geo import geohash_within_bbox
from bidloom.operators.nearest import EARTH_RADIUS_M
from bidloom.operators.profiles import with_person
from bidloom.storage.scratch import materialize

MAX_DISTANCE_M = 1_000_000

_MIN_TILE_SIDE = 256
_CELLS_PER_TASK = 50_000


def location_hotspots(
    events: DataFrame, radius_m: float = 500, min_persons: int = 5
) -> DataFrame:
    """Count distinct people per cell in the service area, then cluster the cells with `cluster_cells`."""
    labelled_events, _ = with_person(geohash_within_bbox(events), events)
    cells = labelled_events.groupBy("geohash").agg(
        F.count_distinct("component").alias("persons")
    )
    return cluster_cells(cells, radius_m, min_persons)


def cluster_cells(cells: DataFrame, radius_m: float, min_persons: int) -> DataFrame:
    """Add `role` and `hotspot` to unique (geohash, persons) cells of the service area.

    A cell is "core" if the cells whose centres lie within `radius_m`, itself included, total at least
    `min_persons`. Core cells within that radius of each other form one hotspot, labelled by their smallest
    geohash. A non-core cell in range of a core is an "edge" of the lowest-labelled such hotspot; the rest are "none".
    """
    if not 0 <= radius_m <= MAX_DISTANCE_M:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE_M} metres")
    radius_rad = radius_m / EARTH_RADIUS_M
    grid = materialize(
        cells.withColumns(dict(zip("xy", cell_indexes(F.col("geohash"))))), "cells"
    )
    num_tasks = max(
        math.ceil(grid.count() / _CELLS_PER_TASK),
        cells.sparkSession.sparkContext.defaultParallelism,
    )

    def apply_in_tiles(
        df: DataFrame, func: Callable[[Discs], pa.Table], schema: str
    ) -> DataFrame:
        grouped = _with_halo_cells(df, radius_rad, num_tasks).groupBy("task")
        return grouped.applyInArrow(
            lambda table: func(Discs(table, radius_rad)), schema
        )

    schema = "geohash string, x long, y long, persons long, total long"
    totals = apply_in_tiles(grid, lambda discs: discs.sums("persons"), schema)
    densities = materialize(
        totals.withColumn("is_core", F.col("total") >= min_persons), "densities"
    )
    links = apply_in_tiles(
        densities.filter("is_core"), Discs.links, "src string, dst string"
    )
    core_labels = connected_components(links).toDF("geohash", "hotspot")
    seeded_cells = densities.join(core_labels, "geohash", "left")
    labels = apply_in_tiles(
        seeded_cells,
        lambda discs: discs.minima("hotspot"),
        "geohash string, hotspot string",
    )
    role = F.expr(
        "CASE WHEN is_core THEN 'core' WHEN hotspot IS NOT NULL THEN 'edge' ELSE 'none' END"
    )
    return densities.join(labels, "geohash", "left").select(
        "geohash", "persons", role.alias("role"), "hotspot"
    )


def _with_halo_cells(cells: DataFrame, radius_rad: float, num_tasks: int) -> DataFrame:
    """Assign each cell to its tile's `task`, flagged `own`, and replicate it to other tasks whose halo covers it."""
    max_dy = math.ceil(radius_rad / ROW_ANGLE)
    # Cells are narrowest at the northern border.
    min_cos_lat = math.cos(math.radians(SERVICE_AREA.north))
    max_dx = math.ceil(math.asin(math.sin(radius_rad / 2) / min_cos_lat) / ROW_ANGLE)
    side = max(_MIN_TILE_SIDE, 2 * max_dy, 2 * max_dx)
    # A tile is at least as large as a disc, so every tile the disc overlaps contains a corner of its bounding box.
    offsets = [
        (0, 0),
        *[(dx, dy) for dx in (-max_dx, max_dx) for dy in (-max_dy, max_dy)],
    ]
    task_ids = [
        F.expr(f"pmod(hash((x + {dx}) DIV {side}, (y + {dy}) DIV {side}), {num_tasks})")
        for dx, dy in offsets
    ]
    replicated_cells = cells.withColumn(
        "task", F.explode(F.array_distinct(F.array(*task_ids)))
    )
    return replicated_cells.withColumn("own", F.col("task") == task_ids[0])

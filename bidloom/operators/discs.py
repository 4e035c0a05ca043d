"""Task-local radius queries on grid cells: neighbourhood sums, minima and connectivity.

A disc intersects each grid row in one contiguous range of columns. With cells sorted by row and column,
a cell's neighbours therefore form a few dozen array ranges, so pairs never need to be enumerated.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from bidloom.functions.geo import CELLS_PER_AXIS
from bidloom.operators.kernels import label_components

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell height in radians of latitude. A cell spans twice this angle in longitude.
ROW_ANGLE = math.pi / CELLS_PER_AXIS


class Discs:
    """Neighbourhoods within `radius_rad` radians of each cell flagged `own` in (geohash, x, y, own) rows."""

    def __init__(self, cells: pa.Table, radius_rad: float) -> None:
        self._cells = cells.sort_by([("y", "ascending"), ("x", "ascending")])
        self._own = np.flatnonzero(self._cells["own"].to_numpy())
        self._angle = radius_rad

    def sums(self, column: str) -> pa.Table:
        """Return (geohash, x, y, column, total) per owned cell, where `total` sums `column` over its disc."""
        prefix_sums = np.r_[0, self._cells[column].to_numpy().cumsum()]
        totals = sum(
            prefix_sums[end] - prefix_sums[start] for start, end in self._ranges()
        )
        owned_cells = self._cells.select(["geohash", "x", "y", column]).take(self._own)
        return owned_cells.append_column("total", pa.array(totals, pa.int64()))

    def minima(self, column: str) -> pa.Table:
        """Return (geohash, column) with the minimum over each owned cell's disc, omitting all-null discs."""
        values = self._cells[column].unique().drop_null().sort()
        null_rank = len(values)
        ranks = np.append(
            pc.index_in(self._cells[column], values).fill_null(null_rank).to_numpy(),
            null_rank,
        )
        min_ranks = np.full(len(self._own), null_rank)
        for start, end in self._ranges():
            range_minima = np.minimum.reduceat(
                ranks, np.column_stack([start, end]).ravel()
            )[::2]
            np.minimum(min_ranks, range_minima, out=min_ranks, where=start < end)
        has_value = min_ranks < null_rank
        return pa.table(
            {
                "geohash": self._names(self._own[has_value]),
                column: values.take(min_ranks[has_value]),
            }
        )

    def links(self) -> pa.Table:
        """Return (src, dst) edges, at most one per cell, that together connect each owned cell to its neighbours."""
        sources = []
        targets = []
        coverage_deltas = np.zeros(len(self._cells), np.int64)
        for start, end in self._ranges():
            non_empty = start < end
            sources.append(self._own[non_empty])
            targets.append(start[non_empty])
            np.add.at(coverage_deltas, start[non_empty], 1)
            np.subtract.at(coverage_deltas, end[non_empty] - 1, 1)
        # All cells in a range are connected via the disc's centre, so chaining consecutive cells is equivalent.
        chain_indices = np.flatnonzero(coverage_deltas.cumsum())
        src = np.concatenate([*sources, chain_indices])
        dst = np.concatenate([*targets, chain_indices + 1])
        vertices = np.union1d(src, dst)
        roots = label_components(src, dst, len(self._cells))
        return pa.table(
            {"src": self._names(vertices), "dst": self._names(roots[vertices])}
        )

    def _names(self, indices: np.ndarray | pa.Array) -> pa.ChunkedArray:
        return self._cells["geohash"].take(indices)

    def _ranges(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the [start, end) indices of every owned cell's neighbours for each row offset."""
        x, y = (self._cells[axis].to_numpy() for axis in "xy")
        cell_keys = y * CELLS_PER_AXIS + x
        x = x[self._own]
        y = y[self._own]
        max_dy = int(self._angle / ROW_ANGLE)
        for dy in range(-max_dy, max_dy + 1):
            # The haversine formula, solved for the difference in longitude.
            lon_term = max(
                0.0, math.sin(self._angle / 2) ** 2 - math.sin(dy * ROW_ANGLE / 2) ** 2
            )
            cos_lat_product = np.sin((y + 0.5) * ROW_ANGLE) * np.sin(
                (y + dy + 0.5) * ROW_ANGLE
            )
            max_dx = (
                np.arcsin(np.sqrt(lon_term / cos_lat_product)) / ROW_ANGLE
            ).astype(np.int64)
            centre_keys = (y + dy) * CELLS_PER_AXIS + x
            yield np.searchsorted(cell_keys, centre_keys - max_dx), np.searchsorted(
                cell_keys, centre_keys + max_dx + 1
            )

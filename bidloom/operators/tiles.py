"""Compute one square tile of a co-occurrence matrix within a task.

A tile has two kinds of input records. An owner record lists the owner's items in the tile's `rows`
and `columns`. A pre-aggregated sparse block lists `cells` and their `counts`. Records are streamed,
so a task holds only the tile itself in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Key = tuple[pa.Scalar, ...]

_INT_LIST_TYPE = pa.list_(pa.int32())
_ARROW_ROW_SCHEMA = pa.schema(
    {
        "row_band": pa.int32(),
        "column_band": pa.int32(),
        "rows": _INT_LIST_TYPE,
        "columns": _INT_LIST_TYPE,
        "cells": _INT_LIST_TYPE,
        "counts": pa.list_(pa.int64()),
    }
)
ROW_SCHEMA = from_arrow_schema(_ARROW_ROW_SCHEMA)

_CELLS_PER_STEP = 2**20
# Owners with at least this many cells are cheaper to shuffle as lists. Each shard passes a few through.
_WIDE_CELLS = 2**12
_WIDE_OWNERS = 8


def make_shard_combiner(width: int) -> Callable[[Key, Batches], Batches]:
    """Return an `applyInArrow` function that reduces a shard to one sparse block and a few wide owners."""

    def combine_shard(key: Key, batches: Batches) -> Batches:
        counts = np.zeros(width * width, np.int64)
        wide_owners = []
        for batch in batches:
            cells_per_owner = (
                batch["rows"].value_lengths().to_numpy()
                * batch["columns"].value_lengths().to_numpy()
            )
            is_wide = cells_per_owner >= _WIDE_CELLS
            is_wide &= np.cumsum(is_wide) <= _WIDE_OWNERS - len(wide_owners)
            wide_owners += batch.filter(is_wide).to_pylist()
            _accumulate_pair_counts(counts, batch.filter(~is_wide), width)
        nonzero_cells = np.flatnonzero(counts).astype(np.int32)
        tile_key = {"row_band": key[0].as_py(), "column_band": key[1].as_py()}
        yield pa.RecordBatch.from_pylist(
            [
                *wide_owners,
                {**tile_key, "cells": nonzero_cells, "counts": counts[nonzero_cells]},
            ],
            _ARROW_ROW_SCHEMA,
        )

    return combine_shard


def make_tile_reducer(
    width: int, min_count: int, top_k: int | None
) -> Callable[[Key, Batches], Batches]:
    """Return an `applyInArrow` function that sums a tile and emits cells with at least `min_count` owners.

    If `top_k` is set, a cell must also rank in the top k of its row or its column.
    """

    def reduce_tile(key: Key, batches: Batches) -> Batches:
        counts = np.zeros(width * width, np.int64)
        for batch in batches:
            _accumulate_pair_counts(counts, batch, width)
            if "cells" in batch.column_names:
                np.add.at(
                    counts,
                    batch["cells"].flatten().to_numpy(),
                    batch["counts"].flatten().to_numpy(),
                )
        on_diagonal = key[0] == key[1]
        if on_diagonal:
            counts[:: width + 1] = 0
        cells = np.flatnonzero(counts >= min_count).astype(np.int32)
        (row_indices, col_indices), pair_counts = np.divmod(cells, width), counts[cells]
        keep_mask = (row_indices < col_indices) | (not on_diagonal)
        if top_k is not None:
            keep_mask &= (_rank_by_count(row_indices, pair_counts) < top_k) | (
                _rank_by_count(col_indices, pair_counts) < top_k
            )
        bands = {
            "row_band": pa.repeat(key[0], len(cells)),
            "column_band": pa.repeat(key[1], len(cells)),
        }
        yield pa.record_batch(
            {**bands, "row": row_indices, "column": col_indices, "shared": pair_counts}
        ).filter(keep_mask)

    return reduce_tile


def _accumulate_pair_counts(
    counts: np.ndarray, batch: pa.RecordBatch, width: int
) -> None:
    row_indices = batch["rows"].flatten().to_numpy()
    owner_indices = batch["rows"].value_parent_indices().to_numpy()
    step = _CELLS_PER_STEP // width
    for start in range(0, len(row_indices), step):
        column_lists = batch["columns"].take(owner_indices[start : start + step])
        row_offsets = np.repeat(
            row_indices[start : start + step] * width,
            column_lists.value_lengths().to_numpy(),
        )
        np.add.at(counts, row_offsets + column_lists.flatten().to_numpy(), 1)


def _rank_by_count(group_ids: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
    """Return each cell's 0-based rank in its row or column by descending count. Ties preserve item order."""
    order = np.lexsort((-pair_counts, group_ids))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return ranks

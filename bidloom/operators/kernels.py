"""Task-local connected component labelling over bounded-size blocks of edges."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

_BYTES_PER_BATCH = 2**20

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_block_labeller(
    edges_per_block: float = math.inf, bytes_per_block: float = math.inf
) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that maps (src, dst) edges to (vertex, root) rows, block by block.

    A block ends with the batch that reaches either limit. It stores each batch's distinct vertices,
    and its edges as indices into them. Only the vertices count towards the byte limit.
    """

    def label_batches(batches: Batches) -> Batches:
        batches = iter(batches)
        while block := _read_block(batches, edges_per_block, bytes_per_block):
            yield from _label_block(*block)
            del block
            pa.default_memory_pool().release_unused()

    return label_batches


def label_components(src: np.ndarray, dst: np.ndarray, num_vertices: int) -> np.ndarray:
    """Label each vertex, numbered from 0, with the smallest vertex in its connected component."""
    parent = np.arange(num_vertices, dtype=src.dtype)
    while len(src):
        # Attach each root to its smallest adjacent root, then compress paths by pointer jumping.
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _read_block(
    batches: Batches, max_edges: float, max_bytes: float
) -> tuple[pa.Array, np.ndarray] | None:
    """Read the next block as vertex names and a 2 x N array of endpoint indices, or None if no edges remain."""
    names = []
    endpoints = []
    offset = 0
    num_edges = 0
    num_bytes = 0
    for batch in batches:
        encoded = pa.concat_arrays([batch["src"], batch["dst"]]).dictionary_encode()
        names.append(encoded.dictionary)
        endpoints.append(encoded.indices.to_numpy().reshape(2, -1) + offset)
        offset = offset + len(names[-1])
        num_edges = num_edges + batch.num_rows
        num_bytes = num_bytes + names[-1].nbytes
        if num_edges and (num_edges >= max_edges or num_bytes >= max_bytes):
            break
    return (pa.concat_arrays(names), np.hstack(endpoints)) if num_edges else None


def _label_block(names: pa.Array, endpoints: np.ndarray) -> Batches:
    ranks = pc.rank(names, tiebreaker="dense").to_numpy().astype(np.int32) - 1
    vertices = np.empty(ranks.max() + 1, np.int32)
    vertices[ranks] = np.arange(len(names), dtype=np.int32)
    roots = vertices[label_components(*ranks[endpoints], len(vertices))]
    # One long name may be the root of every vertex, so split batches by the byte size of the output rows.
    lengths = _lengths(names)
    batch_ids = (
        np.cumsum(lengths[vertices] + lengths[roots], dtype=np.int64)
        // _BYTES_PER_BATCH
    )
    split_points = np.flatnonzero(np.diff(batch_ids)) + 1
    for batch_vertices, batch_roots in zip(
        np.split(vertices, split_points), np.split(roots, split_points)
    ):
        yield pa.record_batch(
            {"vertex": names.take(batch_vertices), "root": names.take(batch_roots)}
        )


def _lengths(names: pa.Array) -> np.ndarray:
    if names.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(names).to_numpy()
    return np.broadcast_to(names.type.byte_width, len(names))

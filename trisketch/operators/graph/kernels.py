"""NumPy kernels that each run on one bounded block of rows within a Spark task.

They only speed up a distributed job, by propagating updates as far as possible within the block.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def contract_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition of edges into blocks and yield the ``local_leaders`` of each."""
    block, num_rows = [], 0
    for batch in batches:
        block.append(batch)
        num_rows += batch.num_rows
        if num_rows >= block_rows:
            yield local_leaders(pa.Table.from_batches(block), seed)
            block, num_rows = [], 0
    if num_rows:
        yield local_leaders(pa.Table.from_batches(block), seed)


def local_leaders(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Return ``vertex, leader, priority``, mapping each vertex to the leader of its component within this block.

    The leader is the vertex with the lowest random priority.
    """
    ids = pa.concat_arrays([*edges["src"].chunks, *edges["dst"].chunks]).to_numpy()
    vertices, endpoints = _factorize_by_priority(ids, seed)
    leaders = vertices[_min_component_labels(endpoints.reshape(2, -1), len(vertices))]
    return pa.record_batch(
        {
            "vertex": vertices,
            "leader": leaders,
            "priority": _hash_priority(leaders, seed),
        }
    )


def _hash_priority(vertices: np.ndarray, seed: int) -> np.ndarray:
    """Hash each id to a unique pseudorandom priority."""
    priority = (vertices ^ seed).view(np.uint64)
    priority *= _HASH_MULTIPLIER
    priority ^= priority >> np.uint64(32)
    priority *= _HASH_MULTIPLIER
    return priority.view(np.int64)


def _factorize_by_priority(ids: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids sorted by priority, and the index of each input id among them.

    Uses sorting because it needs less memory than a hash table.
    """
    order = np.argsort(_hash_priority(ids, seed)).astype(np.int32)
    ids = ids[order]
    is_first = np.append(True, ids[1:] != ids[:-1])
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return ids[is_first], codes


def local_groups(ties: pa.Table) -> pa.Table:
    """Find the connected components among each vertex's neighbors within one ``block``.

    Each row of ``ties`` is an edge ``src, dst`` between two neighbors of ``vertex``. A self-loop only adds the neighbor
    to the output. Returns ``vertex, neighbor, group, support, is_implied``, with group ids unique across blocks.
    """
    vertex, src, dst = (ties[name].to_numpy() for name in ("vertex", "src", "dst"))
    (vertices, vertex_codes), (neighbors, endpoints) = _factorize(vertex), _factorize(
        np.stack([src, dst])
    )
    arcs, endpoints = _factorize(
        vertex_codes.astype(np.int64) * len(neighbors) + endpoints
    )
    is_implied = np.zeros(len(arcs), bool)
    is_implied[endpoints[0][dst < np.minimum(vertex, src)]] = True
    is_implied[endpoints[1][src < np.minimum(vertex, dst)]] = True
    columns = {
        "vertex": vertices[arcs // len(neighbors)],
        "neighbor": neighbors[arcs % len(neighbors)],
        "group": np.int64(ties["block"][0].as_py() << 32)
        + _min_component_labels(endpoints, len(arcs)),
        "support": np.bincount(endpoints[:, src != dst].ravel(), minlength=len(arcs)),
        "is_implied": is_implied,
    }
    # Rows sorted by group compress much better when written to a table.
    return pa.table(columns).sort_by("group")


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, and the index of each input value among them."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        values.shape
    )


def _min_component_labels(endpoints: np.ndarray, num_vertices: int) -> np.ndarray:
    """Label each vertex index with the smallest index in its component. Each column of ``endpoints`` is an edge."""
    parent = np.arange(num_vertices, dtype=endpoints.dtype)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def converge_truss_levels(edge_triangles: pa.Table) -> pa.Table:
    """Lower the levels of a block's edges until every edge at level k has at least k triangles of level k or higher.

    Each row represents ``copies`` triangles of ``edge`` whose other edges are ``left`` and ``right`` and whose current
    level is ``triangle_level``. Levels of edges outside the block are treated as fixed. Returns ``edge``, its new level
    ``settled``, and ``spills``: whether it lowered a triangle of an edge that could not be updated within the block.
    """
    order = np.argsort(edge_triangles["edge"].to_numpy())
    edge, left, right, level, triangle_level, copies = (
        edge_triangles[name].to_numpy()[order]
        for name in ("edge", "left", "right", "level", "triangle_level", "copies")
    )
    edges, starts, sizes = np.unique(edge, return_index=True, return_counts=True)
    num_edges = len(edges)
    other_edges = [
        pc.index_in(side, pa.array(edges)).fill_null(num_edges).to_numpy()
        for side in (left, right)
    ]
    levels = np.append(level[starts], np.iinfo(np.int64).max)
    frontier = np.arange(num_edges)
    initial_triangle_level = triangle_level.copy()
    while frontier.size:
        rows, offsets = _gather_run_indices(frontier, starts, sizes)
        for other in other_edges:
            triangle_level[rows] = np.minimum(triangle_level[rows], levels[other[rows]])
        supports = copies[rows] * (
            triangle_level[rows] >= np.repeat(levels[frontier], sizes[frontier])
        )
        unsupported = frontier[np.add.reduceat(supports, offsets) < levels[frontier]]
        if not unsupported.size:
            break
        rows, offsets = _gather_run_indices(unsupported, starts, sizes)
        levels[unsupported] = _h_index(
            triangle_level[rows], copies[rows], offsets, sizes[unsupported]
        )
        lowered_rows = rows[
            triangle_level[rows] > np.repeat(levels[unsupported], sizes[unsupported])
        ]
        affected = np.bincount(
            np.concatenate([other[lowered_rows] for other in other_edges]),
            minlength=num_edges,
        )
        frontier = np.flatnonzero(affected[:num_edges])
    # An edge with only aggregated triangle counts has no ids for the other edges, so treat it as outside the block.
    is_external = np.append(left[starts] < 0, True)
    spills = (np.repeat(levels[:num_edges], sizes) < initial_triangle_level) & (
        is_external[other_edges[0]] | is_external[other_edges[1]]
    )
    return pa.table(
        {
            "edge": edges,
            "settled": levels[:num_edges],
            "spills": np.logical_or.reduceat(spills, starts),
        }
    )


def _gather_run_indices(
    runs: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated row indices of the selected runs, and the offset of each run in the result."""
    counts = sizes[runs]
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts[runs] - offsets, counts) + np.arange(counts.sum()), offsets


def _h_index(
    values: np.ndarray, weights: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the weighted h-index of each run of rows: the largest h such that h of its values are at least h."""
    order = np.argsort(np.repeat(offsets, counts) * (values.max() + 1) - values)
    cumulative_weights = np.cumsum(weights[order])
    cumulative_weights -= np.repeat(
        (cumulative_weights - weights[order])[offsets], counts
    )
    return np.maximum.reduceat(np.minimum(values[order], cumulative_weights), offsets)

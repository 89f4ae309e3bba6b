"""Triangle enumeration for graphs whose adjacency lists are too large to broadcast.

Vertices are hash-partitioned into blocks. Each block receives the adjacency lists of its own vertices, plus the suffix
("tail") of every list that contains one of them, starting at that vertex (Arifuzzaman, Khan and Marathe, 2013). A list
is therefore shuffled once per block it references instead of once per neighbor. Rows are shuffled as serialized
Parquet buffers ("parcels"), which store ids far more compactly. A task holds one block's adjacency lists in memory and
streams that block's suffixes one buffer at a time.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.session import get_block_row_limit

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ID_TYPES = {"int", "bigint"}
_KEY_TYPES = {
    *_ID_TYPES,
    "tinyint",
    "smallint",
    "string",
    "date",
    "timestamp",
    "timestamp_ntz",
}
# Approximate number of candidates looked up at a time, chosen to keep the working arrays in the CPU cache.
_CANDIDATE_BATCH_SIZE = 50_000


def has_numpy_compatible_types(lists: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the id and key columns have types that compare the same way in NumPy and Spark."""
    types = dict(lists.dtypes)
    return types["vertex"] in _ID_TYPES and all(
        types[key] in _KEY_TYPES for key in keys
    )


def adjacency_suffixes_by_block(
    lists: DataFrame, keys: Sequence[str], blocks: int
) -> DataFrame:
    """Return one suffix per adjacency list and ``_block``, from the ``position`` of its first neighbor in that block.

    Suffixes with only one neighbor are omitted.
    """
    neighbor_blocks = F.transform(
        F.expr("slice(ahead, 1, size(ahead) - 1)"),
        lambda neighbor: _block(neighbor, keys, blocks),
    )
    return (
        lists.where("size(ahead) > 1")
        .withColumn("_homes", neighbor_blocks)
        .withColumn("_block", F.explode(F.array_distinct("_homes")))
        .withColumn("position", F.expr("int(array_position(_homes, _block)) - 1"))
        .withColumn("ahead", F.expr("slice(ahead, position + 1, size(ahead))"))
        .drop("_homes")
    )


def fans_by_block(
    tails: DataFrame, lists: DataFrame, keys: Sequence[str], blocks: int
) -> DataFrame:
    """Return triangles grouped by edge, as ``keys, src, dst, apexes``.

    ``apexes`` holds the vertices that follow ``dst`` in a suffix of ``src`` and are also in the list of ``dst``.
    """
    schema = lists.selectExpr(
        *keys, "vertex AS src", "vertex AS dst", "ahead AS apexes"
    ).schema
    sorted_lists = lists.select("vertex", *keys, F.sort_array("ahead").alias("ahead"))
    shuffled = _shuffle_to_blocks(
        tails.select("vertex", *keys, "ahead", "_block"), sorted_lists, keys, blocks
    )
    return shuffled.mapInArrow(
        partial(_find_block_triangles, hold=partial(_Lists, keys=list(keys))), schema
    )


def triangle_edges_by_block(
    tails: DataFrame, lists: DataFrame, keys: Sequence[str], blocks: int
) -> DataFrame:
    """Return the same triangles as ``fans_by_block``, as edge ids ``a, b, c``.

    The edges of each adjacency list have consecutive ids starting at ``first``.
    """
    entries_expr = "sort_array(transform(ahead, (id, place) -> named_struct('id', id, 'place', place))) AS _entries"
    sorted_lists = lists.selectExpr("*", entries_expr)
    sorted_lists = sorted_lists.selectExpr(
        "vertex", *keys, "first", "_entries.id AS ahead", "_entries.place AS places"
    )
    shuffled = _shuffle_to_blocks(
        tails.selectExpr("first + position AS first", *keys, "ahead", "_block"),
        sorted_lists,
        keys,
        blocks,
    )
    find_triangles = partial(
        _find_block_triangles, hold=partial(_EdgeIndexedLists, keys=list(keys))
    )
    return shuffled.mapInArrow(find_triangles, "a BIGINT, b BIGINT, c BIGINT")


def _block(vertex: Column | str, keys: Sequence[str], blocks: int) -> Column:
    return F.pmod(F.xxhash64(vertex, *keys), F.lit(blocks)).cast("int")


def _shuffle_to_blocks(
    tails: DataFrame, lists: DataFrame, keys: Sequence[str], blocks: int
) -> DataFrame:
    """Return ``block, parcel, is_tail`` with one partition per block, and adjacency lists sorted before suffixes."""
    pack = partial(_pack_batches, capacity=get_block_row_limit(lists.sparkSession))
    packed_lists, packed_tails = (
        df.mapInArrow(pack, "block INT, parcel BINARY").withColumn(
            "is_tail", F.lit(df is tails)
        )
        for df in (lists.withColumn("_block", _block("vertex", keys, blocks)), tails)
    )
    return (
        packed_lists.union(packed_tails)
        .repartitionById(blocks, "block")
        .sortWithinPartitions("block", "is_tail")
    )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition to ``block, parcel`` rows, flushing one per block about every ``capacity`` neighbors."""
    pending, num_neighbors = [], 0
    for batch in batches:
        pending.append(batch)
        num_neighbors += len(batch["ahead"].flatten())
        if num_neighbors >= capacity:
            yield from _serialize_by_block(pa.Table.from_batches(pending))
            pending, num_neighbors = [], 0
    if num_neighbors:
        yield from _serialize_by_block(pa.Table.from_batches(pending))


def _serialize_by_block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    # Sort and delta-encode the first column. Byte stream split lets the near-constant bytes of the ids compress away.
    rows = rows.take(np.lexsort([rows[0].to_numpy(), rows["_block"].to_numpy()]))
    encodings = {
        rows.column_names[0]: "DELTA_BINARY_PACKED",
        "ahead.list.element": "BYTE_STREAM_SPLIT",
    }
    for block, start, count in zip(
        *np.unique(rows["_block"].to_numpy(), return_index=True, return_counts=True)
    ):
        block_table = rows.slice(start, count).drop_columns("_block")
        sink = pa.BufferOutputStream()
        pq.write_table(
            block_table,
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding=encodings,
        )
        yield pa.record_batch(
            {
                "block": pa.array([block], pa.int32()),
                "parcel": [sink.getvalue().to_pybytes()],
            }
        )


def _find_block_triangles(
    batches: Iterable[pa.RecordBatch], hold: Callable[[pa.Table], "_Lists"]
) -> Iterator[pa.RecordBatch]:
    """Yield the triangles in a partition of Parquet buffers. Blocks without adjacency lists yield none."""
    batch_columns = (
        (batch["block"].to_pylist(), batch["is_tail"].to_pylist(), batch["parcel"])
        for batch in batches
    )
    loaded_block = lists = None
    for (block, is_tail), group in groupby(
        (row for columns in batch_columns for row in zip(*columns)), itemgetter(0, 1)
    ):
        tables = (
            pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
            for *_, payload in group
        )
        if not is_tail:
            loaded_block = block
            lists = hold(pa.concat_tables(tables))
        elif block == loaded_block:
            for tails in tables:
                yield from lists.search(tails)


class _Lists:
    """The adjacency lists of one block, each sorted by neighbor id."""

    def __init__(self, lists: pa.Table, keys: list[str]):
        self.keys = keys
        self.owners = pd.MultiIndex.from_arrays(
            [lists[name].to_numpy() for name in ("vertex", *keys)]
        )
        self.neighbors, self.bounds = _flatten_lists(lists["ahead"])

    def search(self, tails: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield ``keys, src, dst, apexes`` for neighbors in ``tails`` that are in this block and close a triangle."""
        neighbors, offsets = _flatten_lists(tails["ahead"])
        for rows, dst_positions, apex_positions, _ in self._triangles(
            tails, neighbors, offsets
        ):
            unique_dst_positions, starts = np.unique(dst_positions, return_index=True)
            src_columns = (
                tails.select([*self.keys, "vertex"]).take(rows[starts]).columns
            )
            apexes = pa.ListArray.from_arrays(
                np.append(starts, len(apex_positions)), neighbors[apex_positions]
            )
            yield from pa.table(
                [*src_columns, neighbors[unique_dst_positions], apexes],
                [*self.keys, "src", "dst", "apexes"],
            ).to_batches()

    def _triangles(
        self, tails: pa.Table, neighbors: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of triangles as four index arrays.

        These are the row in ``tails``, the positions of ``dst`` and of the apex in ``neighbors``, and the position of
        the apex in ``self.neighbors``.
        """
        positions = np.flatnonzero(self.owners.levels[0].get_indexer(neighbors) >= 0)
        rows = np.searchsorted(offsets, positions, side="right") - 1
        lookup_keys = pd.MultiIndex.from_arrays(
            [neighbors[positions], *(tails[key].to_numpy()[rows] for key in self.keys)]
        )
        list_indices = self.owners.get_indexer(lookup_keys)
        num_candidates = offsets[rows + 1] - positions - 1
        probes = np.stack([positions, rows, list_indices, num_candidates])[
            :, (list_indices >= 0) & (num_candidates > 0)
        ]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(probes[-1]) // _CANDIDATE_BATCH_SIZE)) + 1
        )
        for positions, rows, list_indices, num_candidates in np.split(
            probes, split_points, axis=1
        ):
            probe = np.repeat(np.arange(len(positions)), num_candidates)
            candidates = (positions + 1 + num_candidates - np.cumsum(num_candidates))[
                probe
            ] + np.arange(len(probe))
            nearest = self._nearest(list_indices[probe], neighbors[candidates])
            matches = np.flatnonzero(self.neighbors[nearest] == neighbors[candidates])
            if matches.size:
                yield [
                    rows[probe[matches]],
                    positions[probe[matches]],
                    candidates[matches],
                    nearest[matches],
                ]

    def _nearest(self, lists: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Run a vectorized binary search for each id in its corresponding list, returning its position if present."""
        low = self.bounds[lists]
        width = self.bounds[lists + 1] - low
        while (half := width >> 1).any():
            low += half * (self.neighbors[low + half] <= ids)
            width -= half
        return low


class _EdgeIndexedLists(_Lists):
    """Adjacency lists that also store the id of each edge."""

    def __init__(self, lists: pa.Table, keys: list[str]):
        super().__init__(lists, keys)
        self.numbers = np.repeat(lists["first"].to_numpy(), np.diff(self.bounds))
        self.numbers += _flatten_lists(lists["places"])[0]

    def search(self, tails: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the edge ids ``a, b, c`` of the triangles formed by ``tails`` and this block's adjacency lists."""
        neighbors, offsets = _flatten_lists(tails["ahead"])
        edge_id_base = tails["first"].to_numpy() - offsets[:-1]
        for rows, dst_positions, apex_positions, local_positions in self._triangles(
            tails, neighbors, offsets
        ):
            yield pa.record_batch(
                {
                    "a": edge_id_base[rows] + dst_positions,
                    "b": edge_id_base[rows] + apex_positions,
                    "c": self.numbers[local_positions],
                }
            )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array."""
    lists = lists.combine_chunks()
    return lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)

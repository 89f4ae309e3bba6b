"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finalizer."""
    bits = values ^ (values >> 30)
    bits *= _FIRST
    bits ^= bits >> 27
    bits *= _SECOND
    bits ^= bits >> 31
    return bits


def random_keys(seed: int, start: int, stop: int) -> np.ndarray:
    """Return elements ``start`` to ``stop - 1`` of the pseudo-random sequence determined by ``seed``."""
    return mix64(
        mix64(np.array([seed % 2**64], np.uint64))
        + GOLDEN * np.arange(start, stop, dtype=np.uint64)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two parallel arrays: the range index and the value of each element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, (starts - sizes_to_offsets(sizes)[:-1])[
        range_indices
    ] + np.arange(len(range_indices))


def slice_by_capacity(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds ``capacity`` by at most the size of their last element."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // capacity, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    indices = np.searchsorted(keys, targets)
    return (
        np.where(keys.take(indices, mode="clip") == targets, indices, len(keys))
        if len(keys)
        else indices
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive segments of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

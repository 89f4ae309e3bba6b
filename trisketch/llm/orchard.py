"""Exact nearest-centroid search with triangle inequality pruning (Orchard, 1991).

Each centroid has a neighbor list sorted by distance. For each point, the search scans the list of the best centroid
so far and switches to the list of any closer centroid it finds. Visited centroids are skipped. The scan stops at the
first neighbor strictly beyond twice the point's current distance, since no remaining neighbor can be closer or tie.
"""

import numpy as np

from trisketch.llm.arrays import slice_by_capacity

# Approximate number of coordinates and visited flags held in memory per search batch.
_CELLS_AT_ONCE = 1 << 20


class OrchardIndex:
    """Nearest-centroid index over k integer ``centroids``. The sorted neighbor lists use 12 * k^2 bytes."""

    def __init__(self, centroids: np.ndarray):
        _validate_point_range(centroids)
        self.centroids = centroids
        pairwise_distances = np.stack(
            [squared_distances(centroids, centroid) for centroid in centroids]
        )
        self._neighbors = np.argsort(pairwise_distances, axis=1, kind="stable").astype(
            np.int32
        )
        # Check a neighbor only if the point's squared distance is at least ceil(squared centroid distance / 4).
        thresholds = -(np.take_along_axis(pairwise_distances, self._neighbors, 1) // -4)
        self._needed_from = np.pad(
            thresholds, [(0, 0), (0, 1)], constant_values=np.iinfo(np.int64).max
        )
        self._axis = centroids.var(axis=0).argmax()
        self._along_axis = np.argsort(centroids[:, self._axis])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        _validate_point_range(points, self.centroids)
        cluster = np.zeros(len(points), np.int32)
        distance = np.zeros(len(points), np.int64)
        for batch in slice_by_capacity(
            np.full(len(points), sum(self.centroids.shape)), _CELLS_AT_ONCE
        ):
            cluster[batch], distance[batch] = self._search(points[batch])
        return cluster, distance

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.arange(len(points))
        cursor = np.zeros(len(points), np.int64)
        current = self._first_guess(points)
        best_dist = squared_distances(points, self.centroids[current])
        visited = current[:, None] == np.arange(len(self.centroids))
        while len(
            active := active[
                best_dist[active] >= self._needed_from[current[active], cursor[active]]
            ]
        ):
            neighbor = self._neighbors[current[active], cursor[active]]
            cursor[active] += 1
            is_new = ~visited[active, neighbor]
            point, neighbor = active[is_new], neighbor[is_new]
            visited[point, neighbor] = True
            distance = squared_distances(points[point], self.centroids[neighbor])
            is_closer = (distance < best_dist[point]) | (
                distance == best_dist[point]
            ) & (neighbor < current[point])
            improved = point[is_closer]
            current[improved], best_dist[improved], cursor[improved] = (
                neighbor[is_closer],
                distance[is_closer],
                0,
            )
        return current, best_dist

    def _first_guess(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid along the axis with the highest centroid variance."""
        coords = self.centroids[self._along_axis, self._axis]
        return self._along_axis[
            np.searchsorted(coords[:-1] + coords[1:], 2 * points[:, self._axis])
        ]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the row-wise squared Euclidean distances to ``others``, which may also be a single point."""
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def _validate_point_range(*groups: np.ndarray) -> None:
    """Raise if squared distances between points, or from the origin, could overflow int64."""
    bounds = np.array(
        [agg(group, axis=0, initial=0) for group in groups for agg in (np.min, np.max)],
        np.float64,
    )
    if np.square(np.ptp(bounds, axis=0)).sum() >= 0.999 * 2.0**63:
        raise OverflowError(
            "squared distances do not fit in 64 bits; quantize the vectors with a smaller scale"
        )

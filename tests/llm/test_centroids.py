import hashlib
import math

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import assert_columns_preserved, add_conflicting_columns
from trisketch.llm import orchard
from trisketch.llm.centroids import (
    MAX_CLUSTERS,
    assign_clusters,
    describe_clusters,
    fit_centroids,
    quantize,
)
from trisketch.llm.orchard import OrchardIndex

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def reference_kmeans(rows, dimensions, clusters, rounds, seed):
    """Run brute-force k-means and return ``(vec_id, cluster, distance)`` for each valid row, plus the centroids."""
    valid_rows = [
        (vec_id, v)
        for vec_id, v in rows
        if v and len(v) == dimensions and None not in v and np.isfinite(v).all()
    ]
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    hash_ordered_points = sorted(
        (
            hashlib.sha256(
                f"{seed}:{'' if vec_id is None else vec_id}".encode()
            ).hexdigest(),
            p,
        )
        for vec_id, p in points
    )
    centroids = [point for _, point in hash_ordered_points[:clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, c)), n)
            for n, c in enumerate(centroids)
        )[::-1]

    for _ in range(rounds):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [sum(axis) // len(members) for axis in zip(*members)]
    return [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ], centroids


@pytest.mark.parametrize(
    ("dimensions", "spread", "clusters"),
    [(1, 6, 9), (2, 4, 30), (3, 50, 1), (64, 500, 40)],
)
def test_orchard_index_matches_exhaustive_search_including_ties(
    dimensions, spread, clusters
):
    rng = np.random.default_rng(dimensions)
    points, centroids = (
        rng.integers(-spread, spread, (n_rows, dimensions))
        for n_rows in (12_000, clusters)
    )
    distances = np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    )
    np.testing.assert_array_equal(
        OrchardIndex(centroids).nearest(points),
        [distances.argmin(axis=0), distances.min(axis=0)],
    )


def test_orchard_index_prunes_most_centroids_and_never_recomputes_distances(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    original_squared_distances = orchard.squared_distances
    recorded_pairs = []
    index = OrchardIndex(rng.integers(0, 10**6, (400, 3)))
    points = rng.integers(0, 10**6, (500, 3))
    monkeypatch.setattr(
        orchard,
        "squared_distances",
        lambda *args: recorded_pairs.append(np.hstack(args))
        or original_squared_distances(*args),
    )
    index.nearest(points)
    pairs = np.vstack(recorded_pairs)
    assert len(np.unique(pairs, axis=0)) == len(pairs) < 0.1 * 400 * 500


def test_kmeans_matches_reference_with_edge_case_rows_and_conflicting_columns(
    spark, both_paths
):
    valid_rows = list(
        enumerate(np.random.default_rng(1).normal(size=(300, 3)).tolist())
    )
    duplicate_vector_rows = [(n, [-0.0001, 0.5, 0.5]) for n in range(300, 450)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 2,
        [1.0] * 4,
        *([1.0, 2.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        *valid_rows,
        *valid_rows[:9],
        *duplicate_vector_rows,
        (None, [9.0, 9.0, -9.0]),
        *enumerate(invalid_vectors),
    ]
    points_df = quantize(
        add_conflicting_columns(
            create_df(spark, rows, VECTORS_SCHEMA), "point", "found", "cluster", "size"
        ).repartition(5),
        3,
    )
    centroids = fit_centroids(points_df, clusters=12, rounds=4, seed=7)
    expected_assignments, expected_centroids = reference_kmeans(
        rows, 3, clusters=12, rounds=4, seed=7
    )
    assigned_df = assign_clusters(points_df, centroids)
    assert_rows_equal(
        assigned_df.select("vec_id", "cluster", "distance"), expected_assignments
    )
    assert_columns_preserved(assigned_df, "found", "size")
    distances = [
        [distance for _, label, distance in expected_assignments if label == n]
        for n in range(12)
    ]
    expected_stats = [
        (n, centroid, len(distances[n]), sum(distances[n]))
        for n, centroid in enumerate(expected_centroids)
    ]
    assert_rows_equal(describe_clusters(assigned_df, centroids), expected_stats)


def test_keeps_empty_clusters_and_caps_centroids_at_point_count(spark):
    points_df = quantize(create_df(spark, [(1, [0.5]), (2, [0.5])], VECTORS_SCHEMA), 1)
    centroids = fit_centroids(points_df, clusters=8)
    assert_rows_equal(
        describe_clusters(assign_clusters(points_df, centroids), centroids),
        [(0, [512], 2, 0), (1, [512], 0, 0)],
    )
    empty_centroids = fit_centroids(points_df.limit(0), clusters=8)
    assert (
        describe_clusters(
            assign_clusters(points_df.limit(0), empty_centroids), empty_centroids
        ).collect()
        == []
    )


def test_raises_on_overflow_or_too_many_clusters(spark):
    with pytest.raises(OverflowError):
        OrchardIndex(np.array([[0]])).nearest(np.array([[2**32]]))
    with pytest.raises(ValueError, match="at most"):
        fit_centroids(create_df(spark, [], VECTORS_SCHEMA), MAX_CLUSTERS + 1)

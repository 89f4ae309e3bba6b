"""Tests for the triangle sampler on graphs large enough that most vertices are not sampled."""

import math

import pytest

from tests.helpers import create_edges_df
from trisketch.operators.graph.sampling import (
    TriangleSampler,
    approximate_triangle_count,
)


def cliques(spark, count, size, first=0):
    """Return the edges of `count` disjoint cliques of `size` vertices, with consecutive IDs starting at `first`."""
    vertex_pairs_df = spark.range(count * size).selectExpr(
        "id", f"explode(sequence(0, {size - 1})) AS place"
    )
    unique_pairs_df = vertex_pairs_df.filter(f"place < id % {size}")
    return unique_pairs_df.selectExpr(
        f"{first} + id AS src", f"{first} + id - id % {size} + place AS dst"
    )


@pytest.fixture
def gathered(monkeypatch):
    """Capture the adjacency-list DataFrame of every sample drawn."""
    samples = []
    original_neighbor_lists = TriangleSampler.neighbor_lists
    monkeypatch.setattr(
        TriangleSampler,
        "neighbor_lists",
        lambda *args: samples.append(original_neighbor_lists(*args)) or samples[-1],
    )
    return samples


def test_sampled_edge_count_does_not_grow_with_graph_size(spark, gathered):
    sampled_edge_counts = []
    for count in (8000, 80_000):
        gathered.clear()
        result = approximate_triangle_count(
            cliques(spark, count, 20), accuracy=0.1, seed=1
        ).first()
        assert result.estimate == pytest.approx(count * math.comb(20, 3), rel=0.1)
        sampled_edge_counts.append(
            sum(
                adjacency_df.selectExpr("sum(size(ahead))").first()[0]
                for adjacency_df in gathered
            )
        )
    assert sampled_edge_counts[1] < min(
        1.3 * sampled_edge_counts[0], result.num_edges / 20
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_estimate_is_accurate_for_sparse_graph_with_dense_subgraphs(spark, seed):
    path_df = spark.range(300_000).selectExpr("-1 - id AS src", "-2 - id AS dst")
    edges_df = path_df.union(cliques(spark, 1, 200)).union(
        cliques(spark, 300, 30, first=1000)
    )
    exact_count = math.comb(200, 3) + 300 * math.comb(30, 3)
    assert approximate_triangle_count(
        edges_df, seed=seed
    ).first().estimate == pytest.approx(exact_count, rel=0.05)


def test_resamples_once_when_pilot_sample_has_too_few_triangles(spark, gathered):
    bipartite_df = spark.range(300 * 300).selectExpr(
        "-1 - id % 300 AS src", "-1000 - id DIV 300 AS dst"
    )
    result = approximate_triangle_count(
        bipartite_df.union(cliques(spark, 500, 10)), accuracy=0.1, seed=1
    ).first()
    assert result.estimate == pytest.approx(500 * math.comb(10, 3), rel=0.1)
    assert len(gathered) == 2


@pytest.mark.parametrize(
    ("edges", "triangles"),
    [([], 0), ([(None, 1), (2, 2)], 0), ([(1, 2), (2, 3), (3, 1), (2, 1)] * 500, 1)],
)
def test_handles_empty_input_and_invalid_or_duplicate_edges(spark, edges, triangles):
    assert approximate_triangle_count(create_edges_df(spark, edges)).collect() == [
        (len(edges), triangles)
    ]

"""Tests for exact triangle counting and the sampling-based estimators."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import book_graph, clique, mixed_graph, wheel
from tests.helpers import LONG_MAX, assert_rows_equal, create_edges_df, create_df
from trisketch.functions.hashing import AffineHashes
from trisketch.operators.graph import estimators, incremental
from trisketch.operators.graph.clustering import edge_support
from trisketch.operators.graph.coloring import (
    COLOR_TRIPLE_COLUMNS,
    color_triple_edges,
    triangles_by_color_triple,
)
from trisketch.operators.graph.incremental import triangles_with_marked_edges
from trisketch.operators.graph.neighbors import common_neighbors, pair_closure
from trisketch.operators.graph.triangles import list_triangles, orient_edges
from trisketch.plans.standard import COLOR_HASHES
from trisketch.plans.triangle_counts import copurchase_triangles
from trisketch.workspace import store

SMALL_GRAPHS = {
    "triangle": (clique([1, 2, 3]), 1),
    "square": ([(1, 2), (2, 3), (3, 4), (4, 1)], 0),
    "bowtie": (clique([1, 2, 3]) + clique([3, 4, 5]), 2),
    "four": (clique([1, 2, 3, 4]), 4),
    "dirty": ([(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 3), (None, 1)], 1),
    "extreme": (clique([-1, 0, LONG_MAX]), 1),
    "loop": ([(5, 5)], 0),
    "wheel": (wheel(0, range(1, 200)), 199),
}


def test_lists_each_triangle_once(spark, both_paths):
    edges = mixed_graph(1) + [(0, 1000)] * 150
    assert_rows_equal(
        list_triangles(create_edges_df(spark, edges)), brute_force.triangles(edges)
    )


def test_lists_triangles_per_graph_when_vertex_ids_overlap(spark, both_paths):
    rng = random.Random(1)
    graphs = [
        [rng.choices(range(-6, 6), k=2) for _ in range(rng.randrange(60))]
        for _ in range(300)
    ]
    rows = [
        (graph_id, *edge) for graph_id, edges in enumerate(graphs) for edge in edges
    ]
    expected = [
        (graph_id, *triangle)
        for graph_id, edges in enumerate(graphs)
        for triangle in brute_force.triangles(edges)
    ]
    assert_rows_equal(
        list_triangles(
            create_df(spark, rows, "graph INT, src BIGINT, dst BIGINT"), ["graph"]
        ),
        expected,
    )


def test_edge_orientation_bounds_adjacency_list_size_for_hubs(spark):
    graph = orient_edges(create_edges_df(spark, book_graph((-1, 0), range(1, 3000))))
    assert graph.adjacency.agg(F.max(F.size("ahead"))).first()[0] == 2


def test_median_includes_runs_with_no_triangles(spark):
    same_color_hash = (1, 0)
    mixed_color_hash = (1, 8189)
    runs_df = estimators.repeat_color_estimates(
        create_edges_df(spark, clique([0, 4, 8])),
        4,
        AffineHashes([same_color_hash, mixed_color_hash]),
    )
    assert_rows_equal(runs_df, [(0, 16, 8.0), (1, 0, 8.0)])


def test_partition_estimate_ignores_duplicates_direction_and_input_partitioning(spark):
    edges = sorted(brute_force.canonicalize_edges(mixed_graph(3)))
    noisy_df = create_edges_df(
        spark, [(dst, src) for src, dst in edges] * 2
    ).repartition(5)
    expected = estimators.estimate_triangles_by_partition(
        create_edges_df(spark, edges), 3, seed=1
    ).collect()
    assert_rows_equal(
        estimators.estimate_triangles_by_partition(noisy_df, 3, seed=1), expected
    )


def test_color_triples_can_be_processed_independently(spark):
    edges_df = create_edges_df(spark, mixed_graph(4))
    hashes = AffineHashes.draw(1, seed=5)
    vertex_colors = F.array_sort(
        F.array(*(hashes.bucket(vertex_col, 3) for vertex_col in ("v1", "v2", "v3")))
    )
    triangles_df = list_triangles(
        color_triple_edges(edges_df, 3, hashes), COLOR_TRIPLE_COLUMNS
    ).filter(vertex_colors == F.array(*COLOR_TRIPLE_COLUMNS))
    counts_by_triple = (
        triangles_by_color_triple(edges_df, 3, hashes)
        .filter("triangles > 0")
        .drop("num_edges")
        .collect()
    )
    assert_rows_equal(
        triangles_df.groupBy(*COLOR_TRIPLE_COLUMNS).count(), counts_by_triple
    )
    assert sum(row.triangles for row in counts_by_triple) == len(
        brute_force.triangles(mixed_graph(4))
    )


def test_sweep_over_arbitrary_color_counts_matches_separate_runs(spark):
    edges = mixed_graph(5)

    def reference_estimates(num_colors):
        colorings = [
            [
                {(a * v + b) % 8191 % num_colors for v in t}
                for t in brute_force.triangles(edges)
            ]
            for a, b in hash_pairs
        ]
        return sorted(
            num_colors**2
            * sum(len(triangle_colors) == 1 for triangle_colors in coloring)
            for coloring in colorings
        )

    hash_pairs = COLOR_HASHES.pairs[:3]
    sweep_df = estimators.color_sweep(
        create_edges_df(spark, edges), [2, 3, 6], AffineHashes(hash_pairs)
    )
    assert_rows_equal(
        sweep_df.drop("mean_kept_edges"),
        [(num_colors, *reference_estimates(num_colors)) for num_colors in (2, 3, 6)],
    )


def test_adaptive_estimate_stops_once_runs_converge(spark):
    monochromatic_df = create_edges_df(spark, clique([1, 8192, 16383]))
    trials_df = estimators.adaptive_color_estimate(
        monochromatic_df, COLOR_HASHES, start_colors=64
    )
    assert trials_df.collect() == [(64, 3.0, 4096, 4096.0, 4096, True)]


def test_edge_support_matches_brute_force_with_hubs(spark, large_data_paths):
    edges = mixed_graph(6)
    expected = [
        (*edge, support)
        for edge, support in brute_force.compute_edge_support(edges).items()
    ]
    assert_rows_equal(
        edge_support(create_edges_df(spark, edges)).drop("overlap"), expected
    )


def test_common_neighbors_with_candidate_pairs_skewed_to_hub(spark, large_data_paths):
    edges = mixed_graph(7)
    adjacency = brute_force.neighbors(edges)
    candidate_pairs = [(1000, vertex) for vertex in range(-8, 80)] + [(0, 1000)] * 40
    closure_df = pair_closure(
        create_edges_df(spark, edges), create_edges_df(spark, candidate_pairs)
    )
    expected = [
        (a, b, b in adjacency[a], len(adjacency[a] & adjacency[b]))
        for a, b in candidate_pairs
    ]
    assert_rows_equal(
        closure_df.select("src", "dst", "already_linked", "triangles_closed"), expected
    )


def test_triangle_with_multiple_marked_edges_is_listed_once(spark, both_paths):
    edges = sorted(brute_force.canonicalize_edges(mixed_graph(8)))
    day_by_edge = {
        edge: n for n, edge in enumerate(edges) if n % 5 == 0 or edge == (0, 1000)
    }
    marked_edges = store(
        create_df(
            spark,
            [(*edge, day) for edge, day in day_by_edge.items()],
            "src BIGINT, dst BIGINT, day INT",
        )
    )
    latest_day_by_triangle = {
        t: max(day_by_edge.get(edge, -1) for edge in clique(t))
        for t in brute_force.triangles(edges)
    }
    triangles_df = triangles_with_marked_edges(
        create_edges_df(spark, edges), marked_edges
    )
    assert_rows_equal(
        triangles_df,
        [
            (*triangle, day)
            for triangle, day in latest_day_by_triangle.items()
            if day >= 0
        ],
    )


def test_copurchase_graph_matches_known_counts(spark, data_root):
    assert copurchase_triangles(spark, str(data_root / "sf0.001")).collect() == [
        (8899, 125968, 122528.0, 127040)
    ]


def test_small_batch_at_hub_enumerates_only_new_triangles(
    spark, both_paths, monkeypatch
):
    captured_dfs = []

    def spy_common_neighbors(*args, **kwargs):
        captured_dfs.append(common_neighbors(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(incremental, "common_neighbors", spy_common_neighbors)
    edges_df = create_edges_df(
        spark, brute_force.canonicalize_edges(wheel(0, range(1, 500)))
    )
    triangles_df = triangles_with_marked_edges(
        edges_df, store(create_edges_df(spark, [(0, 900), (7, 900), (8, 900)]))
    )
    assert_rows_equal(triangles_df, [(0, 7, 900), (0, 8, 900), (7, 8, 900)])
    assert [df.count() for df in captured_dfs] == [6]


def test_adaptive_estimate_skips_denser_subgraphs_after_convergence(spark, monkeypatch):
    swept_color_counts = []
    original_sweep = estimators.color_sweep
    monkeypatch.setattr(
        estimators,
        "color_sweep",
        lambda *args: swept_color_counts.append(args[1]) or original_sweep(*args),
    )
    estimators.adaptive_color_estimate(
        create_edges_df(spark, clique([1, 8192, 16383])), COLOR_HASHES
    )
    assert swept_color_counts == [[64]]

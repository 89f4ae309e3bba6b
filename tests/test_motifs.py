"""Tests for connected components, four-cliques and butterflies against brute-force references."""

import random
from collections import Counter
from itertools import combinations

from tests import brute_force
from tests.brute_force import clique, mixed_graph, path
from tests.helpers import assert_rows_equal, append_to_table, create_edges_df
from tests.watching import capture_materialized_dfs
from trisketch.operators.graph.communities import graph_components
from trisketch.operators.graph.motifs import vertex_four_cliques
from trisketch.plans.graph_structure import membership_butterflies


def test_components_include_vertex_edge_and_triangle_counts(spark, both_paths):
    components = [mixed_graph(1), clique(range(200, 205)), path(range(300, 400))]
    expected = [
        (
            vertex,
            min(vertices),
            len(vertices),
            len(brute_force.canonicalize_edges(edges)),
            len(brute_force.triangles(edges)),
        )
        for edges, vertices in zip(components, map(brute_force.neighbors, components))
        for vertex in vertices
    ]
    assert_rows_equal(
        graph_components(
            create_edges_df(
                spark, [edge for component in components for edge in component]
            )
        ),
        expected,
    )


def test_four_clique_counts_with_hub_vertices(spark, large_data_paths):
    edges = mixed_graph(2) + clique(range(200, 205))
    adjacency = brute_force.neighbors(edges)
    triangles = brute_force.triangles(edges)
    cliques = {
        frozenset((a, b, c, d))
        for a, b, c in triangles
        for d in adjacency[a] & adjacency[b] & adjacency[c]
    }
    expected = [
        (v, *(sum(v in motif for motif in motifs) for motifs in (triangles, cliques)))
        for v in adjacency
    ]
    assert_rows_equal(vertex_four_cliques(create_edges_df(spark, edges)), expected)


def test_four_cliques_materialize_at_most_one_row_per_vertex(spark, monkeypatch):
    materialized_dfs = capture_materialized_dfs(spark, monkeypatch)
    assert_rows_equal(
        vertex_four_cliques(create_edges_df(spark, clique(range(12)))),
        [(n, 55, 165) for n in range(12)],
    )
    assert max(df.count() for df in materialized_dfs) <= 12


def test_butterfly_counts_with_hubs_on_both_sides(spark, large_data_paths, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 1, rng.randrange(30)]),
            rng.choice([0, None, rng.randrange(60)]),
        )
        for _ in range(900)
    ]
    members = {
        c: {p for circle, p in rows if circle == c and p is not None} for c, _ in rows
    }
    butterfly_counts = Counter()
    for circles in combinations(members, 2):
        for people in combinations(members[circles[0]] & members[circles[1]], 2):
            butterfly_counts.update(
                [*(("circle", c) for c in circles), *(("person", p) for p in people)]
            )
    degrees = Counter(
        node
        for c, people in members.items()
        for p in people
        for node in (("circle", c), ("person", p))
    )
    append_to_table(tmp_path, "circle_members", rows)
    assert_rows_equal(
        membership_butterflies(spark, str(tmp_path)),
        [(*n, degree, butterfly_counts[n]) for n, degree in degrees.items()],
    )

"""Tests for graph operators that iterate to convergence, checked against brute-force implementations."""

import logging
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import clique, mixed_graph, path
from tests.helpers import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    create_edges_df,
    run_sql,
)
from tests.watching import capture_materialized_dfs
from trisketch.operators.graph.communities import triangle_communities
from trisketch.operators.graph.components import connected_components
from trisketch.operators.graph.cores import two_core
from trisketch.operators.graph.kernels import local_leaders, converge_truss_levels
from trisketch.operators.graph.web import link_farms
from trisketch.plans import graph_structure

VERTICES = st.sampled_from([LONG_MIN, *range(-5, 6), LONG_MAX])
GRAPHS = st.lists(st.tuples(VERTICES, VERTICES), min_size=1, max_size=70)


def flat(values_by_edge):
    return [(*edge, value) for edge, value in values_by_edge.items()]


def partition(vertex_labels):
    vertices_by_label = defaultdict(set)
    for vertex, label in vertex_labels:
        vertices_by_label[label].add(vertex)
    return sorted(map(sorted, vertices_by_label.values()))


def test_two_core_matches_brute_force_on_dirty_input(spark):
    edges = mixed_graph(3) + [(500, 501)] + [(600, leaf) for leaf in range(601, 620)]
    assert_rows_equal(
        two_core(create_edges_df(spark, edges)), brute_force.two_core(edges)
    )


def test_two_core_prunes_dangling_paths_but_keeps_cycles_and_bridges(spark, both_paths):
    core_edges = (
        path([*range(50), 0]) + path([0, *range(100, 160)]) + clique([159, 160, 161])
    )
    dangling_edges = (
        path([7, *range(1000, 1500)])
        + path([1100, *range(2000, 2300)])
        + path(range(3000, 3200))
    )
    assert_rows_equal(
        two_core(create_edges_df(spark, core_edges + dangling_edges)),
        brute_force.canonicalize_edges(core_edges),
    )


def test_connected_components_of_shuffled_paths_and_star(spark, both_paths):
    edges = (
        path(range(700))
        + path(range(-300, -100))
        + [(LONG_MAX, leaf) for leaf in range(1000, 1300)]
    )
    random.Random(4).shuffle(edges)
    vertex_labels = connected_components(create_edges_df(spark, edges)).collect()
    assert partition(vertex_labels) == [
        list(range(-300, -100)),
        list(range(700)),
        [*range(1000, 1300), LONG_MAX],
    ]
    assert len(vertex_labels) == 200 + 700 + 301


def test_triangle_communities_match_brute_force(spark, both_paths):
    bowtie = clique([300, 301, 302]) + clique([302, 303, 304])
    triangle_strip = [
        edge for n in range(400, 700) for edge in ((n, n + 1), (n, n + 2))
    ]
    edges = mixed_graph(5) + bowtie + triangle_strip
    assert_rows_equal(
        triangle_communities(create_edges_df(spark, edges)),
        brute_force.triangle_communities(edges),
    )


def test_triangle_communities_do_not_materialize_triangles(spark, monkeypatch):
    edges = clique(range(40)) + clique(range(39, 45))
    materialized_dfs = capture_materialized_dfs(spark, monkeypatch)
    assert_rows_equal(
        triangle_communities(create_edges_df(spark, edges)),
        [(0, 1, 40, 780, 9880), (39, 40, 6, 15, 20)],
    )
    assert max(df.count() for df in materialized_dfs) <= 2 * len(edges)


def test_link_farms_require_mutual_links_and_merge_on_shared_host(spark):
    mutual_links = (
        clique([1, 2, 3, 4])
        + clique([4, 5, 6, 7])
        + clique([-9, 20, 21, 22])
        + clique([30, 31, 32])
        + [(7, 20)]
    )
    links = (
        mutual_links
        + [(dst, src) for src, dst in mutual_links]
        + clique([40, 41, 42, 43])
        + [(1, 1), (2, None)]
    )
    expected = [(host, 1, 7) for host in range(1, 8)] + [
        (host, -9, 4) for host in (-9, 20, 21, 22)
    ]
    assert_rows_equal(link_farms(create_edges_df(spark, links)), expected)


@pytest.mark.parametrize(
    ("query", "table", "definition"),
    [
        (graph_structure.prune_to_two_core, "social_edges", brute_force.two_core),
        (
            graph_structure.k_truss,
            "social_edges",
            lambda edges: flat(brute_force.compute_k_truss(edges, 4)),
        ),
        (
            graph_structure.truss_numbers,
            "social_edges",
            lambda edges: flat(brute_force.truss_numbers(edges)),
        ),
        (
            graph_structure.triangle_communities,
            "social_edges",
            brute_force.triangle_communities,
        ),
        (graph_structure.link_farms, "web_links", brute_force.link_farms),
    ],
)
def test_queries_match_brute_force_on_sample_tables(
    spark, data_root, query, table, definition
):
    data_dir = data_root / "sf0.001"
    _, edges = run_sql(data_dir, f"SELECT src, dst FROM {table}")
    assert_rows_equal(query(spark, str(data_dir)), definition(edges))


@settings(deadline=None, database=None)
@given(GRAPHS, st.integers(0, 50))
def test_local_leaders_finds_all_components_in_single_block(edges, seed):
    src, dst = zip(*edges)
    result = local_leaders(pa.table({"src": src, "dst": dst}), seed).to_pydict()
    assert partition(zip(result["vertex"], result["leader"])) == sorted(
        map(sorted, brute_force.merge_overlapping_sets(edges))
    )


@settings(deadline=None, database=None)
@given(GRAPHS)
def test_truss_levels_converge_in_single_block(edges):
    edges = edges + clique([0, 1, 2])
    support = brute_force.compute_edge_support(edges)
    indexed_edges = list(support)
    rows = [
        {
            **{
                column: indexed_edges.index(triangle_edges[(rotation + n) % 3])
                for n, column in enumerate(("edge", "left", "right"))
            },
            "level": support[triangle_edges[rotation]],
            "triangle_level": min(support[edge] for edge in triangle_edges),
            "copies": 1,
        }
        for triangle_edges in map(clique, brute_force.triangles(edges))
        for rotation in range(3)
    ]
    levels = converge_truss_levels(pa.Table.from_pylist(rows)).to_pylist()
    truss_numbers = {indexed_edges[row["edge"]]: row["settled"] + 2 for row in levels}
    assert truss_numbers == {
        edge: k for edge, k in brute_force.truss_numbers(edges).items() if k > 2
    }

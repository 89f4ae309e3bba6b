"""Tests for community roles and friend groups against brute-force references."""

import random

from tests import brute_force
from tests.brute_force import clique, mixed_graph, path, wheel
from tests.helpers import assert_rows_equal, create_edges_df
from tests.watching import capture_materialized_dfs
from trisketch.operators.graph.roles import community_roles, friend_groups


def test_assigns_all_roles_with_hubs_and_chained_communities(spark, large_data_paths):
    rng = random.Random(3)
    community_edges = [
        edge
        for start in range(2000, 2120, 8)
        for edge in rng.sample(clique(range(start, start + 9)), 16)
    ]
    star_edges = [(3000, leaf) for leaf in range(3001, 3008)]
    edges = (
        mixed_graph(2)
        + community_edges
        + star_edges
        + [(5000, vertex) for vertex in range(2000, 2120, 3)]
    )
    expected = list(brute_force.compute_community_roles(edges))
    assert {role for _, role, _, _ in expected} == {
        "core",
        "border",
        "bridge",
        "outlier",
    }
    assert (3000, "core", 3000, 8) in expected
    assert_rows_equal(community_roles(create_edges_df(spark, edges)), expected)


def test_weak_edges_are_not_materialized(spark, monkeypatch):
    edges = clique(range(5)) + [
        (left, right) for left in range(100, 130) for right in range(200, 230)
    ]
    materialized_dfs = capture_materialized_dfs(spark, monkeypatch)
    assert_rows_equal(
        community_roles(create_edges_df(spark, edges)),
        list(brute_force.compute_community_roles(edges)),
    )
    assert max(df.count() for df in materialized_dfs) <= len(
        brute_force.neighbors(edges)
    )


def test_hub_neighbors_connected_by_long_path_form_one_friend_group(
    spark, large_data_paths
):
    edges = (
        wheel(-100, range(2000, 2400))
        + path([-100, 2500, 2501, -100, 2502])
        + mixed_graph(5)
    )
    assert_rows_equal(
        friend_groups(create_edges_df(spark, edges)),
        brute_force.compute_friend_groups(edges),
    )

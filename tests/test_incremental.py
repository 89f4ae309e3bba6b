"""Tests for the intermediate results materialized by incremental triangle enumeration."""

from tests.brute_force import clique
from tests.helpers import create_edges_df
from tests.watching import capture_materialized_dfs
from trisketch.operators.graph.incremental import triangles_with_marked_edges
from trisketch.workspace import store


def test_edge_between_endpoints_of_new_edges_is_materialized_once(spark, monkeypatch):
    edges = clique(range(20))
    new_edges_df = store(create_edges_df(spark, [(n, n + 1) for n in range(0, 20, 2)]))
    materialized_dfs = capture_materialized_dfs(spark, monkeypatch)
    assert (
        triangles_with_marked_edges(create_edges_df(spark, edges), new_edges_df).count()
        == 10 * 18
    )
    assert max(df.count() for df in materialized_dfs) == len(edges)

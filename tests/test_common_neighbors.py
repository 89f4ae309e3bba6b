"""Tests for shuffle volume when finding the common neighbors of vertex pairs."""

from tests.helpers import assert_rows_equal, create_edges_df
from trisketch.operators.graph import neighbors
from trisketch.operators.graph.edges import to_bidirectional_arcs


def test_most_non_common_neighbors_are_filtered_before_join(spark, monkeypatch):
    probe_dfs = []
    original_join = neighbors.salted_join

    def spy_join(left_df, *args, **kwargs):
        probe_dfs.append(left_df)
        return original_join(left_df, *args, **kwargs)

    monkeypatch.setattr(neighbors, "salted_join", spy_join)
    edges = [(-1, n) for n in range(21)] + [(-2, n) for n in range(20, 41)]
    common_neighbors_df = neighbors.common_neighbors(
        create_edges_df(spark, [(-2, -1)]),
        to_bidirectional_arcs(create_edges_df(spark, edges)),
    )
    assert_rows_equal(common_neighbors_df, [(-2, -1, 20)])
    assert probe_dfs[-1].count() <= 10

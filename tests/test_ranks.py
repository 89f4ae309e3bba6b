"""Tests for edge orientation when the number of ranked vertices exceeds the broadcast limit."""

import random

from tests import brute_force
from tests.brute_force import clique
from tests.helpers import create_edges_df, settings
from tests.watching import get_query_plans, capture_materialized_dfs
from trisketch.operators.graph.triangles import count_triangles
from trisketch.session import BROADCAST_ROWS_KEY

DENSE_GRAPH = random.Random(1).sample(clique(range(90)), 2000)
LOW_BROADCAST_LIMIT_CONF = {
    BROADCAST_ROWS_KEY: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_rank_lookup_does_not_shuffle_edges(spark, monkeypatch, capsys):
    materialized_dfs = capture_materialized_dfs(spark, monkeypatch)
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        assert count_triangles(create_edges_df(spark, DENSE_GRAPH)).collect() == [
            (len(brute_force.triangles(DENSE_GRAPH)),)
        ]
        assert "hashpartitioning(src#" not in get_query_plans(materialized_dfs, capsys)

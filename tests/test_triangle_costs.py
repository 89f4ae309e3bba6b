"""Tests for triangle benchmarks on a graph whose rank table exceeds the broadcast limit."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force
from tests.helpers import create_edges_df, settings
from tests.test_ranks import DENSE_GRAPH, LOW_BROADCAST_LIMIT_CONF
from tests.watching import get_query_plans, capture_materialized_dfs
from trisketch.jobs.triangle_costs import compare_triangle_costs


def test_benchmark_runs_do_not_shuffle_edges_for_rank_join(spark, monkeypatch, capsys):
    captured_dfs = capture_materialized_dfs(spark, monkeypatch)
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        costs_df = compare_triangle_costs(
            create_edges_df(spark, DENSE_GRAPH), colors=2, runs=1
        )
        assert "hashpartitioning(src#" not in get_query_plans(captured_dfs, capsys)
    assert costs_df.filter("method = 'exact'").first()["triangles"] == len(
        brute_force.triangles(DENSE_GRAPH)
    )

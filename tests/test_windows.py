"""Tests that window operators scale their partition count with the size of the hourly histograms."""

import re

from tests.helpers import assert_rows_equal, settings
from tests.watching import get_query_plans, capture_materialized_dfs
from trisketch.operators.frequency import windows
from trisketch.session import TASK_ROWS_KEY


def histograms(spark):
    """Return two hourly histograms: 2,199 items that each occur once, then one item that occurs 50 times."""
    return spark.range(2200).selectExpr(
        "if(id = 0, 1L, 0L) AS hour", "id AS item", "if(id = 0, 50L, 1L) AS freq"
    )


def test_sliding_window_partition_count_scales_with_histogram_size(
    spark, monkeypatch, capsys
):
    captured_dfs = capture_materialized_dfs(spark, monkeypatch)
    with settings(spark, {TASK_ROWS_KEY: "100"}):
        captured_dfs.append(
            windows.sliding_top_items(histograms(spark), window_hours=3, k=1)
        )
    assert re.search(
        r"hashpartitioning\(item#\d+L, 66\), REPARTITION_BY_NUM",
        get_query_plans(captured_dfs, capsys),
    )
    assert_rows_equal(captured_dfs[-1].groupBy("freq").count(), [(50, 3), (1, 2199)])


def test_baseline_partition_count_scales_with_histogram_size(
    spark, monkeypatch, capsys
):
    captured_dfs = capture_materialized_dfs(spark, monkeypatch)
    with settings(spark, {TASK_ROWS_KEY: "100"}):
        captured_dfs.append(windows.skew_alerts(histograms(spark), windows.SkewRule()))
    assert re.search(
        r"hashpartitioning\(item#\d+L, 66\), REPARTITION_BY_NUM",
        get_query_plans(captured_dfs, capsys),
    )
    assert_rows_equal(captured_dfs[-1].drop("hour_start"), [(50, 1.0, 1 / 2199, 0)])

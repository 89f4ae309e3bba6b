"""Tests for the properties that let jobs scale to large, skewed data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import QUERIES, assert_rows_equal, settings
from trisketch.operators.graph import triangles
from trisketch.operators.ranking import running_totals
from trisketch.operators.skew import SkewAwareLookup, hot_keys, salted_join
from trisketch.session import SHARD_ROWS_KEY
from trisketch.workspace import get_shared_root, store, materialize_as_table

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(4000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")


def largest_partition_fraction(rows):
    partition_sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_data_paths, skewed, how):
    right_df = spark.range(30).selectExpr("id DIV 3 AS key", "id AS other")
    salted_df = salted_join(
        skewed, right_df, ["key"], how, hot_left=hot_keys(skewed, ["key"])
    )
    assert_rows_equal(salted_df, skewed.join(right_df, "key", how).collect())


def test_salted_join_supports_hot_keys_on_both_sides(spark, large_data_paths, skewed):
    left_df = skewed.filter("id < 100")
    right_df = left_df.withColumnRenamed("id", "other")
    skewed_keys = hot_keys(left_df, ["key"])
    assert_rows_equal(
        salted_join(
            left_df, right_df, ["key"], hot_left=skewed_keys, hot_right=skewed_keys
        ),
        left_df.join(right_df, "key").collect(),
    )
    with pytest.raises(ValueError, match="right side"):
        salted_join(left_df, right_df, ["key"], "left", hot_right=skewed_keys)


def test_lookup_too_large_to_broadcast_spreads_hot_key_across_partitions(
    spark, large_data_paths, skewed
):
    with settings(spark, NO_COALESCING_CONF):
        lookup = SkewAwareLookup(skewed.groupBy("key").count(), ["key"], "count")
        assert largest_partition_fraction(skewed.join(lookup.rows, "key")) > 0.5
        assert (
            largest_partition_fraction(
                lookup.attach(skewed, ["key"], "inner", rows="count")
            )
            < 0.2
        )


def test_duplicate_edges_are_combined_before_shuffle(spark, monkeypatch, capsys):
    materialized_dfs = []
    monkeypatch.setattr(
        triangles,
        "store",
        lambda rows, **metrics: materialized_dfs.append(rows) or store(rows, **metrics),
    )
    with settings(spark, {SHARD_ROWS_KEY: "100"}):
        graph = triangles.orient_edges(
            spark.range(3000).selectExpr("1L AS src", "if(id < 1000, 2, id) AS dst")
        )
    assert graph.num_edges == 2001
    assert "REPARTITION" not in get_query_plan(materialized_dfs[0], capsys)


def test_small_lookup_is_broadcast(skewed, capsys):
    plan = get_query_plan(
        SkewAwareLookup(skewed.groupBy("key").count(), ["key"], "count").attach(
            skewed, ["key"], n="count"
        ),
        capsys,
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_running_totals_accumulate_across_partitions(spark):
    with settings(spark, NO_COALESCING_CONF):
        totals_df = running_totals(
            spark.range(1000).selectExpr("-id AS place", "2L AS amount"),
            ["place"],
            ["amount"],
        )
        assert_rows_equal(totals_df, [(n - 999, 2 * n + 2) for n in range(1000)])
        assert largest_partition_fraction(totals_df.filter("amount > 0")) < 0.6


def test_intermediate_table_is_written_to_checkpoint_dir_and_can_be_deleted(spark):
    table = materialize_as_table(spark.range(10), top="max(id)")
    assert (table.size, table.figures["top"]) == (10, 9)
    assert table.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    table.discard()
    assert not table.folder.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root, capsys):
    plan = get_query_plan(
        QUERIES["second_moment"](spark, str(data_root / "sf0.001")), capsys
    )
    assert "GreaterThanOrEqual(item,1), LessThanOrEqual(item,1000000000)" in plan
    assert "ReadSchema: struct<item:bigint>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "count_triangles",
        "repeat_color_estimates",
        "range_frequency_stats",
        "feed_join_size",
        "sketch_size_sweep",
        "friend_recommendation_job",
    ],
)
def test_query_plans_have_no_cartesian_products_nested_loop_joins_or_python_udfs(
    spark, data_root, capsys, monkeypatch, name
):
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda rows: captured_dfs.append(rows) or original_checkpoint(rows),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda rows: captured_dfs.append(rows) or original_write(rows)),
    )
    captured_dfs.append(QUERIES[name](spark, str(data_root / "sf0.001")))
    plans = "".join(get_query_plan(df, capsys) for df in captured_dfs)
    assert not [
        node for node in ("CartesianProduct", "NestedLoop", "Python") if node in plans
    ]

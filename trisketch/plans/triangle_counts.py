"""Queries for exact and approximate triangle counts over whole graphs."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.jobs.triangle_costs import compare_triangle_costs
from trisketch.operators.combine import full_outer_join_all
from trisketch.operators.graph import coloring, estimators, sampling, triangles, web
from trisketch.operators.graph.edges import edge_count
from trisketch.operators.graph.estimators import triangle_summary
from trisketch.operators.graph.groups import shared_group_edges
from trisketch.operators.graph.subgraphs import ByColor, ByPartition, Exact
from trisketch.plans.standard import COLOR_HASHES, COLOR_PAIRS, COLORS, SEED
from trisketch.sources.table_store import save_table
from trisketch.sources.tables import read_table
from trisketch.workspace import materialize, resolve_output_folder

_ESTIMATORS = {
    "color_estimate": ByColor(COLORS, COLOR_HASHES),
    "partition_estimate": ByPartition(COLORS, SEED),
}


def count_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of triangles in the social graph."""
    return triangles.count_triangles(read_table(spark, data_dir, "social_edges"))


def list_triangles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all triangles in the social graph and save them to the ``triangles`` table for later analysis."""
    triangles_df = triangles.list_triangles(read_table(spark, data_dir, "social_edges"))
    return save_table(
        triangles_df, resolve_output_folder(spark, output_dir), "triangles"
    )


def triangles_by_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, simple edge count and exact triangle count for each crawl of the web graph."""
    links = read_table(spark, data_dir, "web_links")
    group_keys = ["crawl_date"]
    return full_outer_join_all(
        [
            edge_count(links, group_keys),
            triangles.triangles_by_group(links, group_keys),
        ],
        group_keys,
    ).fillna(0)


def crawl_triangle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles gained and lost between consecutive crawls of the web graph."""
    return web.crawl_triangle_changes(read_table(spark, data_dir, "web_links"))


def triangles_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact triangle count and the number of edges processed for each color triple."""
    return coloring.triangles_by_color_triple(
        read_table(spark, data_dir, "social_edges"), COLORS, COLOR_HASHES
    )


def triangles_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from a single run with four colors, with a breakdown by color."""
    return estimators.estimate_triangles_by_color(
        read_table(spark, data_dir, "social_edges"), COLORS, COLOR_HASHES
    )


def triangles_by_edge_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from four edge groups, with a breakdown by group."""
    return estimators.estimate_triangles_by_partition(
        read_table(spark, data_dir, "social_edges"), COLORS, SEED
    )


def repeat_color_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five coloring estimates with different hashes and their median, which is more stable than one run."""
    return estimators.repeat_color_estimates(
        read_table(spark, data_dir, "social_edges"), COLORS, COLOR_HASHES
    )


def median_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median of five coloring estimates for the social graph, computed in a single triangle search."""
    return estimators.median_triangle_estimate(
        read_table(spark, data_dir, "social_edges"), COLORS, COLOR_HASHES
    )


def triangle_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the runtime and error of the exact count and both eight-color estimators, each run separately."""
    edges = read_table(spark, data_dir, "social_edges")
    return compare_triangle_costs(
        edges, colors=8, runs=3, hash_pairs=COLOR_PAIRS, seed=SEED
    )


def compare_triangle_estimators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge count, median coloring estimate and partition estimate for the social edge list."""
    return triangle_summary(read_table(spark, data_dir, "social_edges"), _ESTIMATORS)


def triangle_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coloring estimates with the exact count for 1 to 16 colors, showing the sample size/error trade-off."""
    return estimators.accuracy_sweep(
        read_table(spark, data_dir, "social_edges"), [1, 2, 4, 8, 16], COLOR_HASHES
    )


def adaptive_color_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count adaptively, halving the number of colors from 64 until the runs converge."""
    edges = read_table(spark, data_dir, "social_edges")
    return estimators.adaptive_color_estimate(
        edges, COLOR_HASHES, start_colors=64
    ).drop("mean_kept_edges")


def approx_triangle_count(
    spark: SparkSession, data_dir: str, accuracy: float = 0.05, seed: int = SEED
) -> DataFrame:
    """Estimate the triangle count to the given accuracy, from a sample whose size does not grow with the graph."""
    return sampling.approximate_triangle_count(
        read_table(spark, data_dir, "social_edges"), accuracy, seed
    )


def copurchase_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the graph that links parts bought in the same order, exactly and with both estimators."""
    purchases = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS group_id", "l_partkey AS vertex"
    )
    return triangle_summary(
        materialize(shared_group_edges(purchases)),
        {"triangles": Exact(), **_ESTIMATORS},
    )

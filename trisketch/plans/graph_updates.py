"""Incremental updates to the social graph and its triangle counts from ``edge_arrivals``."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.clock import day_number
from trisketch.jobs.upserts import EdgeTable, VertexTriangleTable, split_loads
from trisketch.operators.graph.subgraphs import ByColor
from trisketch.plans.standard import COLOR_HASHES
from trisketch.sources.tables import read_table, stream_table
from trisketch.streaming.bursts import follow_triangle_bursts
from trisketch.streaming.growing_graph import (
    follow_triangle_count,
    follow_triangle_estimate,
)
from trisketch.workspace import resolve_output_folder


def edge_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the arrivals into the persisted simple graph in two loads split on a day boundary and return it."""
    table = EdgeTable(spark, resolve_output_folder(spark, output_dir))
    table.load_base(read_table(spark, data_dir, "social_edges"))
    for arrivals in split_loads(
        read_table(spark, data_dir, "edge_arrivals"), day_number("received_at")
    ).values():
        table.load_arrivals(arrivals)
    return table.read()


def vertex_triangle_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the persisted triangle counts incrementally and return the vertices whose count increased."""
    table = VertexTriangleTable(spark, resolve_output_folder(spark, output_dir))
    table.add_edges(read_table(spark, data_dir, "social_edges"))
    return table.add_edges(read_table(spark, data_dir, "edge_arrivals"))


def stream_triangle_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily counts of new edges and new triangles, with the exact cumulative triangle count."""
    base = read_table(spark, data_dir, "social_edges")
    arrivals = stream_table(spark, data_dir, "edge_arrivals")
    return follow_triangle_count(
        base, arrivals, resolve_output_folder(spark, output_dir)
    )


def stream_triangle_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the cumulative triangle count per day from five runs, each retaining about 1/8 of the edges."""
    base = read_table(spark, data_dir, "social_edges")
    arrivals = stream_table(spark, data_dir, "edge_arrivals")
    return follow_triangle_estimate(
        base,
        arrivals,
        ByColor(8, COLOR_HASHES),
        resolve_output_folder(spark, output_dir),
    )


def stream_triangle_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return triangles of three new edges with their first and last edge times, flagging those formed within a day."""
    base = read_table(spark, data_dir, "social_edges")
    arrivals = stream_table(spark, data_dir, "edge_arrivals")
    return follow_triangle_bursts(
        base, arrivals, resolve_output_folder(spark, output_dir)
    )

"""Exact per-vertex and per-edge triangle counts, and the clustering metrics derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import pair_count, ratio, divide_or_zero, sums, total
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import (
    EDGE_COLUMNS,
    degrees,
    ends,
    canonicalize_edges,
)
from trisketch.operators.graph.triangles import CORNERS, OrientedGraph, orient_edges
from trisketch.operators.skew import SkewAwareLookup


def explode_triangle_vertices(
    triangles: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode each triangle into three ``keys, vertex`` rows."""
    return triangles.select(*keys, F.explode(F.array(*CORNERS)).alias("vertex"))


def triangles_per_vertex(triangles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``keys, vertex, triangles`` for each vertex that belongs to at least one triangle."""
    return (
        explode_triangle_vertices(triangles, keys)
        .groupBy(*keys, "vertex")
        .agg(F.count("*").alias("triangles"))
    )


def vertex_clustering(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, triangles, clustering``, where ``clustering`` is the local clustering coefficient."""
    graph = orient_edges(edges)
    increments = [
        ends(graph.edges()).withColumn("degree", F.lit(1)),
        explode_triangle_vertices(graph.triangles()).withColumn("triangles", F.lit(1)),
    ]
    return (
        union_by_name(increments)
        .groupBy("vertex")
        .agg(*sums("degree", "triangles"))
        .withColumn(
            "clustering", divide_or_zero("triangles", pair_count(F.col("degree")))
        )
    )


def graph_transitivity(edges: DataFrame) -> DataFrame:
    """Return a single row of ``vertices, num_edges, triangles, wedges, transitivity, mean_clustering``."""
    closed_wedges = total("triangles")
    wedges = total(pair_count(F.col("degree")))
    return vertex_clustering(edges).agg(
        F.count("*").alias("vertices"),
        F.call_function("div", total("degree"), F.lit(2)).alias("num_edges"),
        F.call_function("div", closed_wedges, F.lit(3)).alias("triangles"),
        wedges.alias("wedges"),
        ratio(closed_wedges, wedges).alias("transitivity"),
        F.avg("clustering").alias("mean_clustering"),
    )


def edge_support(edges: DataFrame) -> DataFrame:
    """Return each edge's triangle count and neighborhood overlap (Jaccard) as ``src, dst, support, overlap``."""
    neighbor_union_size = F.expr("src_degree + dst_degree - 2 - support")
    return edges_with_support(orient_edges(edges)).select(
        *EDGE_COLUMNS,
        "support",
        divide_or_zero("support", neighbor_union_size).alias("overlap")
    )


def edges_with_support(graph: OrientedGraph) -> DataFrame:
    """Return the simple edges with ``support`` (triangle count), ``src_degree`` and ``dst_degree``."""
    triangle_edges = (
        graph.fans()
        .select(*EDGE_COLUMNS, F.explode("apexes").alias("apex"))
        .selectExpr(
            "stack(3, src, dst, src, apex, dst, apex) AS (src, dst)", "1 AS support"
        )
    )
    support_counts = (
        union_by_name([graph.edges(), canonicalize_edges(triangle_edges)])
        .groupBy(*EDGE_COLUMNS)
        .agg(*sums("support"))
    )
    return SkewAwareLookup(degrees(graph.edges()), ["vertex"], "degree").attach_to_ends(
        support_counts, "degree"
    )

"""Triangle-based community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph.clustering import vertex_clustering
from trisketch.operators.graph.components import connected_components
from trisketch.operators.graph.edges import canonicalize_edges
from trisketch.operators.graph.neighborhoods import grouped_neighbors
from trisketch.operators.graph.triangles import orient_edges
from trisketch.operators.graph.truss import k_truss
from trisketch.operators.skew import SkewAwareLookup
from trisketch.workspace import materialize


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Return one row per set of triangles connected by shared edges, identified by its smallest edge.

    The columns are ``first_src, first_dst, vertices, num_edges, triangles``. Communities are the connected
    components of an auxiliary graph. Its nodes are the connected groups within each vertex's neighborhood, and
    each original edge links its groups at the two endpoints. The two edges at a triangle's smallest vertex imply
    the link for the third, so that link is omitted.
    """
    arcs = grouped_neighbors(orient_edges(edges), with_lone=False)
    arcs_by_edge = arcs.filter("NOT is_implied").groupBy(
        F.least("vertex", "neighbor"), F.greatest("vertex", "neighbor")
    )
    group_edges = arcs_by_edge.agg(
        F.min("group").alias("src"), F.max("group").alias("dst")
    )
    aggregates = F.min("neighbor").alias("neighbor"), F.sum("support").alias("support")
    return (
        arcs.groupBy("group", "vertex")
        .agg(*aggregates, F.count("*").alias("degree"))
        .join(
            connected_components(group_edges).withColumnRenamed("vertex", "group"),
            "group",
        )
        .groupBy("component", "vertex")
        .agg(*aggregates, F.sum("degree").alias("degree"))
        .groupBy("component")
        .agg(
            F.min("vertex").alias("first_src"),
            F.min_by("neighbor", "vertex").alias("first_dst"),
            F.count("*").alias("vertices"),
            F.expr("sum(degree) DIV 2 AS num_edges"),
            F.expr("sum(support) DIV 6 AS triangles"),
        )
        .drop("component")
    )


def truss_communities(edges: DataFrame, k: int) -> DataFrame:
    """Return ``vertex, community, size`` for the k-truss components, each labeled with its smallest vertex ID."""
    members = materialize(connected_components(k_truss(edges, k)))
    summary = members.groupBy("component").agg(
        F.min("vertex").alias("smallest"), F.count("*").alias("size")
    )
    labeled = SkewAwareLookup(summary, ["component"], "size").attach(
        members, ["component"], community="smallest", size="size"
    )
    return labeled.select("vertex", "community", "size")


def graph_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its component's ID (the smallest vertex) and vertex, edge and triangle counts."""
    members = materialize(
        connected_components(canonicalize_edges(edges)).join(
            vertex_clustering(edges), "vertex"
        )
    )
    aggregates = {
        "component_id": "min(vertex)",
        "component_vertices": "count(*)",
        "component_edges": "sum(degree) DIV 2",
        "component_triangles": "sum(triangles) DIV 3",
    }
    summary = members.groupBy("component").agg(
        *(F.expr(agg_expr).alias(name) for name, agg_expr in aggregates.items())
    )
    component_lookup = SkewAwareLookup(summary, ["component"], "component_vertices")
    return component_lookup.attach(
        members, ["component"], **{name: name for name in aggregates}
    ).select("vertex", *aggregates)

"""Triangle-based structural roles of vertices and connected components of their ego networks."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import EXACT, sums
from trisketch.operators.combine import full_outer_join_all, union_by_name
from trisketch.operators.graph.clustering import edges_with_support
from trisketch.operators.graph.components import connected_components
from trisketch.operators.graph.edges import EDGE_COLUMNS, to_bidirectional_arcs, ends
from trisketch.operators.graph.neighborhoods import grouped_neighbors
from trisketch.operators.graph.triangles import orient_edges
from trisketch.operators.sieve import bloom_filter_matches
from trisketch.operators.skew import SkewAwareLookup, salted_join
from trisketch.validation import require_positive
from trisketch.workspace import materialize, store


def community_roles(
    edges: DataFrame, similarity: Fraction = Fraction(1, 2), min_strong: int = 3
) -> DataFrame:
    """Return ``vertex, role, community_id, community_size`` using SCAN (Xu, Yuruk, Feng and Schweiger, 2007).

    An edge is strong if the closed neighborhoods of its endpoints have at least the given cosine ``similarity``. A
    ``core`` vertex has at least ``min_strong`` strong edges. Cores connected by strong edges form a community,
    identified by its smallest core. A ``border`` vertex has a strong edge to a core and is assigned the smallest
    such community ID. The remaining vertices have no community: a ``bridge`` has neighbors in multiple
    communities, and any other vertex is an ``outlier``.
    """
    require_positive(min_strong=min_strong)
    overlap, src_size, dst_size = (
        F.expr(expr).cast(EXACT)
        for expr in ("support + 2", "src_degree + 1", "dst_degree + 1")
    )
    is_strong = (
        overlap * overlap * similarity.denominator**2
        >= src_size * dst_size * similarity.numerator**2
    )
    # A neighborhood is at least as large as the overlap, so many weak edges can be filtered out without dst_degree.
    may_be_strong = (
        overlap * similarity.denominator**2 >= src_size * similarity.numerator**2
    )
    graph = orient_edges(edges)
    strong_edges = materialize(
        edges_with_support(graph)
        .filter(may_be_strong & is_strong)
        .select(*EDGE_COLUMNS)
    )
    endpoints = union_by_name(
        [
            ends(graph.edges()).withColumn("degree", F.lit(1)),
            ends(strong_edges).withColumn("strong", F.lit(1)),
        ]
    )
    is_core = (F.count("strong") >= min_strong).alias("is_core")
    vertices = SkewAwareLookup(
        endpoints.groupBy("vertex").agg(*sums("degree"), is_core), ["vertex"], "degree"
    )

    def propagate_community_ids(arcs: DataFrame, members: DataFrame) -> DataFrame:
        hot_vertices = vertices.hot_keys("vertex")
        num_vertices = vertices.stored.size
        joined = salted_join(
            arcs, members, ["vertex"], hot_left=hot_vertices, right_size=num_vertices
        )
        return joined.selectExpr("neighbor AS vertex", "community_id")

    cores = materialize(_core_communities(strong_edges, vertices))
    members = materialize(
        union_by_name(
            [
                cores.withColumn("role", F.lit("core")),
                propagate_community_ids(to_bidirectional_arcs(strong_edges), cores),
            ]
        )
        .groupBy("vertex")
        .agg(
            F.expr("count(role) > 0 AS is_core"),
            F.min("community_id").alias("community_id"),
        )
    )
    community_sizes = SkewAwareLookup(
        members.groupBy("community_id").count(), ["community_id"], "count"
    )
    non_members = store(
        vertices.rows.select("vertex")
        .join(members, "vertex", "left_anti")
        .toDF("neighbor")
    )
    arcs = bloom_filter_matches(
        to_bidirectional_arcs(graph.edges()), non_members, ["neighbor"]
    )
    bridge_flags = (
        propagate_community_ids(arcs, members)
        .groupBy("vertex")
        .agg(F.expr("min(community_id) < max(community_id) AS spans"))
    )
    vertex_dfs = [
        vertices.rows.select("vertex"),
        community_sizes.attach(members, ["community_id"], community_size="count"),
        bridge_flags,
    ]
    role_expr = "CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' WHEN spans THEN 'bridge' ELSE 'outlier' END"
    return full_outer_join_all(vertex_dfs, ["vertex"]).selectExpr(
        "vertex", f"{role_expr} AS role", "community_id", "community_size"
    )


def friend_groups(edges: DataFrame) -> DataFrame:
    """Return ``vertex, group_id, members, triangles`` for each connected component among a vertex's neighbors.

    A group is identified by its smallest member. ``triangles`` counts those formed by the vertex and two members.
    """
    agg_exprs = (
        "min(neighbor) AS group_id",
        "count(*) AS members",
        "sum(support) DIV 2 AS triangles",
    )
    arcs = grouped_neighbors(orient_edges(edges), with_lone=True)
    return arcs.groupBy("group", "vertex").agg(*map(F.expr, agg_exprs)).drop("group")


def _core_communities(strong_edges: DataFrame, vertices: SkewAwareLookup) -> DataFrame:
    """Return ``vertex, community_id`` for core vertices. Self-loops retain cores with no strong edge to another core."""
    core_edges = vertices.attach_to_ends(strong_edges, "is_core").filter(
        "src_is_core AND dst_is_core"
    )
    self_loops = vertices.rows.filter("is_core").selectExpr(
        "vertex AS src", "vertex AS dst"
    )
    cores = materialize(connected_components(union_by_name([core_edges, self_loops])))
    component_stats = cores.groupBy("component").agg(
        F.min("vertex").alias("smallest"), F.count("*").alias("count")
    )
    labeled_cores = SkewAwareLookup(component_stats, ["component"], "count").attach(
        cores, ["component"], community_id="smallest"
    )
    return labeled_cores.drop("component")

"""Four-vertex motif counts: 4-cliques, and butterflies (the bipartite analogue of triangles)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import pair_count, sums
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import to_bidirectional_arcs, degrees, ends
from trisketch.operators.graph.triangles import orient_edges
from trisketch.operators.skew import SkewAwareLookup, salted_join
from trisketch.session import estimate_num_tasks
from trisketch.workspace import materialize, store


def vertex_four_cliques(edges: DataFrame) -> DataFrame:
    """Return ``vertex, triangles, four_cliques`` for every vertex.

    Each clique is found once, at its lowest-ranked vertex: the other three form a triangle among that vertex's
    out-neighbors, and the edges between those are given by its ``fans`` rows. These rows are therefore shuffled once,
    and no adjacency list is shuffled a second time.
    """
    graph = orient_edges(edges)
    # The first three elements are the vertices of a triangle; each remaining element extends it to a 4-clique.
    members_expr = (
        "posexplode(concat(array(src, dst, apex), lasts)) AS (position, vertex)"
    )
    contributions = (
        graph.fans()
        .filter("size(apexes) > 0")
        .repartition(estimate_num_tasks(edges.sparkSession, graph.num_edges), "src")
        .groupBy("src")
        .agg(F.expr("map_from_entries(collect_list(struct(dst, apexes))) AS fans"))
        .selectExpr("*", "explode(fans) AS (dst, apexes)")
        .selectExpr("*", "explode(apexes) AS apex")
        .selectExpr(
            "*",
            "coalesce(array_intersect(apexes, try_element_at(fans, apex)), array()) AS lasts",
        )
        .selectExpr("size(lasts) AS cliques", members_expr)
        .selectExpr(
            "vertex",
            "int(position < 3) AS triangles",
            "if(position < 3, cliques, 1) AS four_cliques",
        )
    )
    return (
        union_by_name([ends(graph.edges()), contributions])
        .groupBy("vertex")
        .agg(*sums("triangles", "four_cliques"))
    )


def vertex_butterflies(edges: DataFrame) -> DataFrame:
    """Return ``side, id, degree, butterflies`` for every vertex of a bipartite graph.

    ``edges`` has one column per side, and the column name becomes ``side``. A butterfly is a complete 2x2 bipartite
    subgraph. It is counted from its highest-degree vertex, using only wedges through lower-ranked vertices, which
    avoids enumerating all pairs of a hub's neighbors (Wang et al., 2019).
    """
    vertices = (
        F.struct(F.lit(side).alias("side"), F.col(side).alias("id"))
        for side in edges.columns
    )
    edges = materialize(edges.dropna().distinct()).select(*vertices).toDF("src", "dst")
    vertex_degrees = SkewAwareLookup(degrees(edges), ["vertex"], "degree")
    ranked_edges = vertex_degrees.attach_to_ends(edges, "degree").selectExpr(
        *(
            f"struct({end}_degree AS degree, {end}.side, {end}.id) AS {end}"
            for end in ("src", "dst")
        )
    )
    arcs = store(
        to_bidirectional_arcs(ranked_edges).selectExpr(
            "struct(vertex.side, vertex.id) AS middle", "vertex", "neighbor"
        )
    )
    hubs = vertex_degrees.hot_keys("middle")
    arcs_to_top = arcs.rows.filter("vertex < neighbor").selectExpr(
        "middle", "vertex", "neighbor AS top"
    )
    arcs_to_other = arcs.rows.selectExpr("middle", "neighbor AS other")
    wedges = salted_join(
        arcs_to_top,
        arcs_to_other,
        ["middle"],
        hot_left=hubs,
        hot_right=hubs,
        right_size=arcs.size,
    )
    wedges = wedges.filter("other < top")
    wedge_counts = SkewAwareLookup(
        wedges.groupBy("top", "other").count().filter("count > 1"),
        ["top", "other"],
        "count",
    )
    contributions = [
        arcs.rows.select("vertex"),
        wedge_counts.rows.select(
            F.expr("explode(array(top, other)) AS vertex"),
            pair_count(F.col("count")).alias("found"),
        ),
        wedge_counts.attach(
            wedges, ["top", "other"], "inner", paths="count"
        ).selectExpr("vertex", "paths - 1 AS found"),
    ]
    totals = (
        union_by_name(contributions)
        .groupBy("vertex.side", "vertex.id", "vertex.degree")
        .agg(*sums("found"))
    )
    return totals.withColumnRenamed("found", "butterflies")

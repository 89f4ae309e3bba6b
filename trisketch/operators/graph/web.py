"""Triangle analysis of directed web graphs: link spam indicators and changes between crawls."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.numeric import ratio, sums, total
from trisketch.operators.combine import full_outer_join_all, union_by_name
from trisketch.operators.graph.clustering import vertex_clustering
from trisketch.operators.graph.communities import truss_communities
from trisketch.operators.graph.edges import (
    EDGE_COLUMNS,
    to_bidirectional_arcs,
    simple_edges,
)
from trisketch.operators.graph.mesh import SIDES
from trisketch.operators.graph.triangles import (
    CORNERS,
    list_triangles,
    triangles_by_group,
)
from trisketch.operators.skew import SkewAwareLookup, hot_keys, salted_join
from trisketch.workspace import materialize, store

LINK_PATTERNS = (
    "cycle",
    "transitive",
    "fan_out",
    "fan_in",
    "relay",
    "two_mutual",
    "all_mutual",
)


def link_directions(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collapse directed links into simple edges, flagged ``upward`` (``src`` to ``dst``) and ``downward`` (reverse)."""
    upward = F.col("upward")
    directed_links = links.withColumn("upward", F.col("src") < F.col("dst"))
    return simple_edges(
        directed_links, keys, upward=F.bool_or(upward), downward=F.bool_or(~upward)
    )


def directed_triangle_census(links: DataFrame) -> DataFrame:
    """Return ``crawl_date, pattern, triangles, triangle_share`` for each of the seven directed triangle patterns."""
    edges = store(
        link_directions(links, ["crawl_date"]).selectExpr(
            "crawl_date", *EDGE_COLUMNS, "int(upward) - int(downward)"
        )
    )
    triangles = directed_triangles = materialize(
        list_triangles(edges.rows, ["crawl_date"])
    )
    for side, endpoints in zip(SIDES, combinations(CORNERS, 2)):
        join_keys = ["crawl_date", *endpoints]
        directions = edges.rows.toDF(*join_keys, side)
        directed_triangles = salted_join(
            directed_triangles,
            directions,
            join_keys,
            hot_left=hot_keys(triangles, join_keys),
            right_size=edges.size,
        )
    # A side is 1 if it points to its larger endpoint, -1 if to its smaller one, and 0 if mutual.
    # These expressions give each vertex's out-degree minus its in-degree within the triangle.
    net_out_degrees = "a + b, c - a, -b - c"
    pattern_expr = f"""CASE abs(a) + abs(b) + abs(c)
        WHEN 3 THEN if(greatest({net_out_degrees}) = 0, 'cycle', 'transitive')
        WHEN 2 THEN CASE WHEN 2 IN ({net_out_degrees}) THEN 'fan_out' WHEN -2 IN ({net_out_degrees}) THEN 'fan_in' ELSE 'relay' END
        WHEN 1 THEN 'two_mutual' ELSE 'all_mutual' END AS pattern"""
    all_patterns = (
        links.select("crawl_date")
        .distinct()
        .withColumn("pattern", F.explode(F.lit([*LINK_PATTERNS])))
    )
    pattern_rows = union_by_name(
        [
            all_patterns,
            directed_triangles.selectExpr("crawl_date", pattern_expr, "1 AS triangles"),
        ]
    )
    share = ratio(
        "triangles", F.sum("triangles").over(Window.partitionBy("crawl_date"))
    )
    return (
        pattern_rows.groupBy("crawl_date", "pattern")
        .agg(*sums("triangles"))
        .withColumn("triangle_share", share)
    )


def host_features(links: DataFrame) -> DataFrame:
    """Compute link and triangle features per ``host_id`` for spam detection (Becchetti et al., 2008)."""
    edges = materialize(link_directions(links))
    hosts = SkewAwareLookup(vertex_clustering(edges), ["vertex"], "degree")
    neighbor_stats = (
        hosts.attach(
            to_bidirectional_arcs(edges), ["neighbor"], clustering="clustering"
        )
        .groupBy("vertex")
        .agg(
            F.expr("count_if(if(vertex < neighbor, downward, upward)) AS in_degree"),
            F.expr("count_if(if(vertex < neighbor, upward, downward)) AS out_degree"),
            F.expr("count_if(upward AND downward) AS mutual_links"),
            F.avg("clustering").alias("neighbor_clustering"),
        )
    )
    return neighbor_stats.join(hosts.rows, "vertex").select(
        F.col("vertex").alias("host_id"),
        "in_degree",
        "out_degree",
        "mutual_links",
        "degree",
        "triangles",
        "clustering",
        "neighbor_clustering",
    )


def link_farms(links: DataFrame, k: int = 4) -> DataFrame:
    """Return ``host_id, farm_id, farm_size`` for hosts in each connected component of the k-truss of mutual links."""
    mutual_links = materialize(
        link_directions(links).filter("upward AND downward").select(*EDGE_COLUMNS)
    )
    return truss_communities(mutual_links, k).toDF("host_id", "farm_id", "farm_size")


def crawl_triangle_changes(links: DataFrame) -> DataFrame:
    """Return ``crawl_date, previous_date, triangles, gained, lost`` for each crawl.

    The triangles retained from the previous crawl are exactly those formed by the retained edges. ``gained``
    and ``lost`` can therefore be derived from counts, without comparing lists of triangles.
    """
    previous_date = F.lag("crawl_date")
    dates = links.select("crawl_date").distinct()
    calendar = store(
        dates.withColumn(
            "previous_date", previous_date.over(Window.orderBy("crawl_date"))
        )
    )
    edges = materialize(
        simple_edges(links, ["crawl_date"])
        .withColumn(
            "last_seen",
            previous_date.over(Window.partitionBy(*EDGE_COLUMNS).orderBy("crawl_date")),
        )
        .join(calendar.for_join(), "crawl_date")
        .selectExpr("crawl_date", *EDGE_COLUMNS, "last_seen = previous_date AS kept")
    )
    subgraphs = union_by_name(
        [edges.withColumn("kept", F.lit(False)), edges.filter("kept")]
    )
    counts = (
        triangles_by_group(subgraphs, ["crawl_date", "kept"])
        .groupBy("crawl_date")
        .agg(
            total(F.expr("if(kept, 0, triangles)")).alias("triangles"),
            total(F.expr("if(kept, triangles, 0)")).alias("retained"),
        )
    )
    previous_count = F.lag("triangles", default=0).over(Window.orderBy("crawl_date"))
    return (
        full_outer_join_all([calendar.rows, counts], ["crawl_date"])
        .fillna(0)
        .withColumns(
            {
                "gained": F.col("triangles") - F.col("retained"),
                "lost": previous_count - F.col("retained"),
            }
        )
        .drop("retained")
    )

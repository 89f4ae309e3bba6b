"""Connected components among each vertex's neighbors (its ego network).

Each triangle gives each of its vertices one edge between two neighbors. A single shuffle colocates a vertex's ego
edges in one block, where its components are computed. A hub's ego edges are spread across all blocks, and the partial
components are merged afterwards.
"""

from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph.components import connected_components
from trisketch.operators.graph.edges import to_bidirectional_arcs
from trisketch.operators.graph.kernels import local_groups
from trisketch.operators.graph.triangles import OrientedGraph
from trisketch.operators.skew import SkewAwareLookup
from trisketch.session import get_block_row_limit, estimate_num_tasks
from trisketch.workspace import materialize_as_table


def grouped_neighbors(graph: OrientedGraph, with_lone: bool) -> DataFrame:
    """Return ``vertex, neighbor, group, support, is_implied`` for both directions of each edge in a triangle.

    ``group`` ids are unique across vertices. ``support`` is the edge's triangle count, and ``is_implied`` is true if
    the third vertex of any of those triangles is smaller than both endpoints. ``with_lone`` also includes the edges
    that are in no triangle, as singleton groups.
    """
    spark = graph.adjacency.sparkSession
    ego_edges = graph.triangles().selectExpr(
        "stack(3, v1, v2, v3, v2, v1, v3, v3, v1, v2) AS (vertex, src, dst)"
    )
    max_ego_edges = 3 * graph.num_candidates
    if with_lone:
        ego_edges = ego_edges.union(
            to_bidirectional_arcs(graph.edges()).select(
                "vertex", "neighbor", "neighbor"
            )
        )
        max_ego_edges += 2 * graph.num_edges
    num_tasks = estimate_num_tasks(spark, max_ego_edges)
    num_blocks = max(num_tasks, ceil(max_ego_edges / get_block_row_limit(spark)))
    # Up to this degree, a vertex's ego edges fit in one block even if its neighbors form a clique.
    hubs = SkewAwareLookup(
        graph.ranks.rows.filter(
            F.col("degree") > isqrt(2 * get_block_row_limit(spark))
        ),
        ["vertex"],
        "degree",
    )
    block_expr = f"pmod(if(hub IS NULL, xxhash64(vertex), xxhash64(vertex, src, dst)), {num_blocks}) AS block"
    partitioned = (
        hubs.attach(ego_edges, ["vertex"], hub="degree")
        .selectExpr(*ego_edges.columns, block_expr)
        .repartition(num_tasks, "block")
    )
    id_type = dict(ego_edges.dtypes)["vertex"]
    schema = f"vertex {id_type}, neighbor {id_type}, group BIGINT, support BIGINT, is_implied BOOLEAN"
    block_groups = materialize_as_table(
        partitioned.groupBy("block").applyInArrow(local_groups, schema)
    ).rows
    if not hubs.stored.size:
        return block_groups
    flagged = hubs.attach(block_groups, ["vertex"], hub="degree")
    return (
        flagged.filter("hub IS NULL")
        .drop("hub")
        .unionByName(_merge_block_groups(flagged.filter("hub IS NOT NULL")))
    )


def _merge_block_groups(block_groups: DataFrame) -> DataFrame:
    """Merge groups from different blocks that share a neighbor. No input group is larger than one block."""
    aggregates = (
        "collect_list(group) AS groups",
        "sum(support) AS support",
        "bool_or(is_implied) AS is_implied",
    )
    arcs = materialize_as_table(
        block_groups.groupBy("vertex", "neighbor").agg(*map(F.expr, aggregates))
    ).rows
    group_mapping = connected_components(
        arcs.selectExpr("groups[0] AS src", "explode(groups) AS dst")
    ).toDF("piece", "group")
    return (
        arcs.withColumn("piece", F.col("groups")[0])
        .join(group_mapping, "piece")
        .drop("piece", "groups")
    )

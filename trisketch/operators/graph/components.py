"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020)."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.graph.edges import EDGE_COLUMNS, simple_edges
from trisketch.operators.graph.kernels import contract_blocks
from trisketch.operators.skew import hot_keys, salted_join
from trisketch.session import get_block_row_limit
from trisketch.workspace import store, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, component`` for each endpoint. The component ID is an arbitrary vertex of the component.

    Each iteration contracts every vertex into a leader: the vertex with the lowest random priority that is
    reachable within any single block of edges. The contracted graph shrinks by at least a constant factor, so
    even a long path needs only a logarithmic number of progressively cheaper iterations.
    """
    return _contract_components(edges.select(*EDGE_COLUMNS).dropna(), seed=0)[0]


def _contract_components(edges: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Contract the graph recursively and return the component labels with an upper bound on their row count."""
    find_leaders = partial(
        contract_blocks, block_rows=get_block_row_limit(edges.sparkSession), seed=seed
    )
    # Each vertex has one row per block it appears in, so even high-degree vertices are not hot keys here.
    block_leaders = store(
        edges.mapInArrow(find_leaders, "vertex BIGINT, leader BIGINT, priority BIGINT")
    )
    assignments = block_leaders.rows.groupBy("vertex").agg(
        F.min_by("leader", "priority").alias("chosen")
    )
    # Contract vertices with the same leader into one, linked to the contracted vertices of their other block leaders.
    leader_pairs = (
        block_leaders.rows.join(assignments, "vertex")
        .selectExpr("chosen AS src", "leader AS vertex")
        .distinct()
    )
    leader_edges = leader_pairs.join(
        assignments.withColumnRenamed("chosen", "dst"), "vertex"
    )
    contracted_edges = materialize_as_table(simple_edges(leader_edges))
    if not contracted_edges.size:
        return assignments.withColumnRenamed("chosen", "component"), block_leaders.size
    leader_components, max_component_rows = _contract_components(
        contracted_edges.rows, seed + 1
    )
    joined = salted_join(
        assignments,
        leader_components.withColumnRenamed("vertex", "chosen"),
        ["chosen"],
        "left",
        hot_left=hot_keys(assignments, ["chosen"]),
        right_size=max_component_rows,
    )
    return (
        joined.selectExpr("vertex", "coalesce(component, chosen) AS component"),
        block_leaders.size,
    )

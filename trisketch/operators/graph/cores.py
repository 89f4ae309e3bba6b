"""2-core computation: prunes trees and dangling chains, which cannot be part of any triangle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums
from trisketch.operators.graph.components import connected_components
from trisketch.operators.graph.edges import (
    EDGE_COLUMNS,
    to_bidirectional_arcs,
    degrees,
    simple_edges,
    canonicalize_edges,
)
from trisketch.operators.skew import SkewAwareLookup
from trisketch.workspace import (
    MaterializedResult,
    materialize,
    store,
    materialize_as_table,
)

LAYERS_PER_JOB = 4
# Leaves remaining after this many pruning jobs are assumed to end long chains, which are then removed in one step.
JOBS_BEFORE_CHAIN_PRUNING = 4


def two_core(edges: DataFrame) -> DataFrame:
    """Return the simple edges of the largest subgraph in which every vertex has at least two neighbors.

    Shallow trees are removed by pruning leaves layer by layer. Removing all dangling chains at least halves the
    number of leaves, so the cost grows with the logarithm of a tree's size rather than with its depth.
    """
    edges = materialize(simple_edges(edges))
    while True:
        vertices = _prune_leaves(edges)
        pruned_edges = store(
            canonicalize_edges(
                vertices.rows.selectExpr("vertex AS src", "parent AS dst")
            )
        )
        edges = edges.join(pruned_edges.for_join(), list(EDGE_COLUMNS), "left_anti")
        if not vertices.figures["leaves"]:
            return edges
        edges = materialize_as_table(_prune_dangling_chains(materialize(edges))).rows


def _prune_leaves(edges: DataFrame) -> MaterializedResult:
    """Prune leaves iteratively and return all vertices, with ``parent`` set to each pruned vertex's last neighbor.

    Each vertex stores only the XOR of its neighbor IDs, which for a leaf equals its one remaining neighbor.
    Pruning a layer therefore takes a single aggregation over the vertices and does not scan the edges.
    """
    vertices = (
        to_bidirectional_arcs(edges)
        .groupBy("vertex")
        .agg(F.count("*").alias("degree"), F.bit_xor("neighbor").alias("neighbors"))
        .withColumn("parent", F.lit(None).cast("bigint"))
    )
    for _ in range(JOBS_BEFORE_CHAIN_PRUNING):
        for _ in range(LAYERS_PER_JOB):
            vertices = _prune_leaf_layer(vertices)
        materialized = store(vertices, leaves="count_if(degree = 1)")
        vertices = materialized.rows
        if not materialized.figures["leaves"]:
            break
    return materialized


def _prune_leaf_layer(vertices: DataFrame) -> DataFrame:
    unchanged = "struct(vertex, degree, neighbors, parent)"
    pruned_leaf = "struct(vertex, 0L AS degree, 0L AS neighbors, neighbors AS parent)"
    parent_delta = (
        "struct(neighbors AS vertex, -1L AS degree, vertex AS neighbors, parent)"
    )
    return (
        vertices.selectExpr(
            f"inline(if(degree = 1, array({pruned_leaf}, {parent_delta}), array({unchanged})))"
        )
        .groupBy("vertex")
        .agg(
            *sums("degree"),
            F.bit_xor("neighbors").alias("neighbors"),
            F.max("parent").alias("parent"),
        )
    )


def _prune_dangling_chains(edges: DataFrame) -> DataFrame:
    """Remove paths of degree-2 vertices that end in a leaf."""
    with_degrees = SkewAwareLookup(degrees(edges), ["vertex"], "degree").attach_to_ends(
        edges, "degree"
    )
    low_degree_edges = materialize(
        with_degrees.filter("greatest(src_degree, dst_degree) <= 2")
    )
    chain_edges = materialize(
        low_degree_edges.join(
            connected_components(low_degree_edges).withColumnRenamed("vertex", "src"),
            "src",
        )
    )
    chains = chain_edges.groupBy("component").agg(
        F.count("*").alias("links"),
        F.expr("bool_or(least(src_degree, dst_degree) = 1) AS dangles"),
    )
    dangling_edges = (
        SkewAwareLookup(chains, ["component"], "links")
        .attach(chain_edges, ["component"], dangles="dangles")
        .filter("dangles")
    )
    return edges.join(dangling_edges, list(EDGE_COLUMNS), "left_anti")

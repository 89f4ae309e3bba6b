"""Normalization of raw edge lists into simple undirected graphs, without duplicates, self-loops or nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import total
from trisketch.operators.combine import full_outer_join_all
from trisketch.workspace import materialize

EDGE_COLUMNS = ("src", "dst")


def edge_count(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the raw row count as ``num_edges``, including duplicates, self-loops and null endpoints."""
    return edges.groupBy(*keys).agg(F.count("*").alias("num_edges"))


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint, and orient the rest so ``src < dst``. Duplicates are kept."""
    return edges.filter("src != dst").withColumns(
        {"src": F.least(*EDGE_COLUMNS), "dst": F.greatest(*EDGE_COLUMNS)}
    )


def simple_edges(
    edges: DataFrame, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Canonicalize (``src < dst``) and deduplicate edges per ``keys``, computing ``aggregates`` over duplicates."""
    edges = canonicalize_edges(edges)
    if not aggregates:
        return edges.select(*keys, *EDGE_COLUMNS).distinct()
    return edges.groupBy(*keys, *EDGE_COLUMNS).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Explode each edge into two ``vertex, neighbor`` arcs, one per direction, preserving its other columns."""
    other_columns = [column for column in edges.columns if column not in EDGE_COLUMNS]
    arcs_expr = "inline(array(struct(src AS vertex, dst AS neighbor), struct(dst AS vertex, src AS neighbor)))"
    return edges.select(F.expr(arcs_expr), *other_columns)


def ends(edges: DataFrame) -> DataFrame:
    """Explode each edge into two ``vertex`` rows, one per endpoint."""
    return edges.select(F.explode(F.array(*EDGE_COLUMNS)).alias("vertex"))


def degrees(edges: DataFrame) -> DataFrame:
    """Count each vertex's incident edges as ``vertex, degree``. For simple edges, this is its neighbor count."""
    return ends(edges).groupBy("vertex").agg(F.count("*").alias("degree"))


def edge_list_profile(edges: DataFrame) -> DataFrame:
    """Return a single-row profile of an edge list's data quality, graph size and degree skew."""
    has_both_endpoints = F.isnotnull("src") & F.isnotnull("dst")
    low, high = (
        F.when(has_both_endpoints, func(*EDGE_COLUMNS))
        for func in (F.least, F.greatest)
    )
    pair_counts = materialize(
        edges.groupBy(low.alias("src"), high.alias("dst")).count()
    )
    row_count = F.col("count")
    is_valid_edge = F.col("src") < F.col("dst")
    row_stats = pair_counts.agg(
        total(row_count).alias("num_rows"),
        total(F.when(~has_both_endpoints, row_count)).alias("null_rows"),
        total(F.when(F.col("src") == F.col("dst"), row_count)).alias("loop_rows"),
        total(F.when(is_valid_edge, row_count - 1)).alias("repeat_rows"),
        F.count_if(is_valid_edge).alias("simple_edges"),
    )
    # The exact median keeps one counter per distinct degree, and m edges yield at most 2 * sqrt(m) distinct degrees.
    vertex_stats = degrees(pair_counts.filter(is_valid_edge)).agg(
        F.count("*").alias("vertices"),
        F.max("degree").alias("max_degree"),
        F.median("degree").alias("median_degree"),
    )
    return full_outer_join_all([row_stats, vertex_stats])

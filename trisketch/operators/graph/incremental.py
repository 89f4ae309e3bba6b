"""Incremental triangle search: find the triangles affected by a batch of edges without searching the whole graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import (
    EDGE_COLUMNS,
    to_bidirectional_arcs,
    ends,
    simple_edges,
)
from trisketch.operators.graph.neighbors import common_neighbors
from trisketch.operators.graph.triangles import sort_triangle_vertices
from trisketch.operators.sieve import bloom_filter_matches
from trisketch.workspace import MaterializedResult, materialize, store


def triangles_with_marked_edges(
    edges: DataFrame,
    marked_edges: MaterializedResult,
    keys: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct triangles that contain at least one of ``marked_edges``, as ``keys, v1, v2, v3``.

    Both inputs hold edges with ``src < dst``, and ``marked_edges`` is unioned with ``edges``. Each extra column of
    ``marked_edges`` is reduced to its minimum per edge, then returned as the maximum over the triangle's edges, or
    the minimum if it is listed in ``least``. The search expands the lower-degree endpoint of each marked edge, so no
    other triangles are enumerated, and a marked edge at a hub costs only the degree of its other endpoint.
    """
    value_cols = [
        column
        for column in marked_edges.rows.columns
        if column not in (*keys, *EDGE_COLUMNS)
    ]
    arcs = to_bidirectional_arcs(
        union_by_name([edges, marked_edges.rows.withColumn("marked", F.lit(True))])
    )
    endpoints = store(
        ends(marked_edges.rows)
        .select(F.col("vertex").cast(arcs.schema["vertex"].dataType))
        .distinct()
    )
    # Both arcs of an edge are combined before the shuffle and stored as one row.
    incident_edges = bloom_filter_matches(
        arcs, endpoints, ["vertex"]
    ).withColumnsRenamed({"vertex": "src", "neighbor": "dst"})
    aggregates = {
        "marked": F.expr("count(marked) > 0"),
        **{column: F.min(column) for column in value_cols},
    }
    incident_arcs = bloom_filter_matches(
        to_bidirectional_arcs(
            materialize(simple_edges(incident_edges, keys, **aggregates))
        ),
        endpoints,
        ["vertex"],
    )
    # Deduplicate: of a triangle's marked edges, only the one opposite the largest vertex emits it.
    is_canonical = (
        "(neighbor > dst OR NOT src_marked) AND (neighbor > src OR NOT dst_marked)"
    )
    triangle_values = (
        (F.least if c in least else F.greatest)(c, f"src_{c}", f"dst_{c}").alias(c)
        for c in value_cols
    )
    triangles = common_neighbors(marked_edges.rows, incident_arcs, keys=keys).filter(
        is_canonical
    )
    return triangles.select(
        *keys, *sort_triangle_vertices(*EDGE_COLUMNS, "neighbor"), *triangle_values
    )

"""Common neighbors of given vertex pairs, i.e. the triangles that an edge between them would close."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.functions.numeric import divide_or_zero, sums
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import (
    EDGE_COLUMNS,
    to_bidirectional_arcs,
    ends,
    simple_edges,
)
from trisketch.operators.skew import SkewAwareLookup, salted_join
from trisketch.workspace import materialize, store

# Word index and bit position of a neighbor in a vertex's signature.
_WORD = "pmod(hash(neighbor) >> 6, 2)"
_BIT = "pmod(hash(neighbor), 64)"


def degree_lookup(arcs: DataFrame, pairs: DataFrame) -> SkewAwareLookup:
    """Build a ``degree`` lookup for every vertex in ``arcs`` or ``pairs``, weighted by its row count across both.

    ``signature`` is a 128-bit Bloom filter with one bit set per neighbor, which rules out most non-neighbors.
    """
    occurrences = union_by_name(
        [arcs.select("vertex", "neighbor", F.lit(1).alias("degree")), ends(pairs)]
    )
    words = (
        F.expr(f"bit_or(if(degree = 1 AND {_WORD} = {n}, shiftleft(1L, {_BIT}), 0L))")
        for n in range(2)
    )
    aggregates = (
        *sums("degree"),
        F.count("*").alias("rows"),
        F.array(*words).alias("signature"),
    )
    return SkewAwareLookup(
        occurrences.groupBy("vertex").agg(*aggregates), ["vertex"], "rows"
    )


def common_neighbors(
    pairs: DataFrame,
    arcs: DataFrame,
    degrees: SkewAwareLookup | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per common ``neighbor`` for each of the distinct ``keys, src, dst`` pairs.

    ``arcs`` holds distinct ``keys, vertex, neighbor`` rows; its other columns are added as ``src_<column>`` and
    ``dst_<column>``. Only the lower-degree endpoint is expanded, and its neighbors are looked up at the other
    endpoint, so pairing a vertex with a hub costs no more than the vertex's own degree. Neighbors ruled out by the
    other endpoint's signature are dropped before the shuffle for that lookup.
    """
    degrees = degrees or degree_lookup(arcs, pairs)
    estimated_rows = degrees.stored.figures["total"]
    extra_cols = [
        column for column in arcs.columns if column not in (*keys, "vertex", "neighbor")
    ]
    enriched_pairs = pairs
    for end in EDGE_COLUMNS:
        enriched_pairs = degrees.attach(
            enriched_pairs,
            [end],
            **{f"{end}_{name}": name for name in ("degree", "signature")},
        )
    oriented_pairs = enriched_pairs.filter(
        "least(src_degree, dst_degree) > 0"
    ).selectExpr(
        *pairs.columns,
        "if(src_degree <= dst_degree, src, dst) AS light",
        "if(src_degree <= dst_degree, dst, src) AS heavy",
        "if(src_degree <= dst_degree, dst_signature, src_signature) AS signature",
    )
    light_arcs, heavy_arcs = (
        arcs.withColumnsRenamed(
            {"vertex": end, **{column: f"{end}_{column}" for column in extra_cols}}
        )
        for end in ("light", "heavy")
    )
    light_join_keys = ["light", *keys]
    heavy_join_keys = ["heavy", "neighbor", *keys]
    hot_pair_keys, hot_arc_keys = (
        degrees.hot_keys_among(df, light_join_keys)
        for df in (oriented_pairs, light_arcs)
    )
    wedges = salted_join(
        oriented_pairs,
        light_arcs,
        light_join_keys,
        hot_left=hot_pair_keys,
        hot_right=hot_arc_keys,
        right_size=estimated_rows,
    )
    wedges = wedges.filter(f"getbit(signature[{_WORD}], {_BIT}) = 1").drop("signature")
    triangles = salted_join(
        wedges,
        heavy_arcs,
        heavy_join_keys,
        hot_left=degrees.hot_keys_among(wedges, heavy_join_keys),
        right_size=estimated_rows,
    )
    endpoint_exprs = (
        f"if({end} = light, light_{c}, heavy_{c}) AS {end}_{c}"
        for c in extra_cols
        for end in EDGE_COLUMNS
    )
    return triangles.selectExpr(*pairs.columns, "neighbor", *endpoint_exprs)


def pair_closure(edges: DataFrame, proposals: DataFrame) -> DataFrame:
    """Add link prediction metrics for the ``src, dst`` pair in each row of ``proposals``.

    Adds ``already_linked``, ``triangles_closed`` (the number of common neighbors), ``jaccard`` (their share of all the
    pair's neighbors), ``resource_allocation`` (the sum of 1 / degree over common neighbors, which discounts hubs),
    ``min_degree`` and ``max_degree``. All are null if the endpoints are equal or either is null.
    """
    pairs = store(simple_edges(proposals, proposals=F.count("*")))
    graph = materialize(simple_edges(edges))
    pair_keys = pairs.rows.select(*EDGE_COLUMNS)
    arcs = to_bidirectional_arcs(graph)
    degrees = degree_lookup(arcs, pair_keys)
    shared_neighbors = degrees.attach(
        common_neighbors(pair_keys, arcs, degrees), ["neighbor"], degree="degree"
    )
    contributions = [
        degrees.attach_to_ends(pairs.rows, "degree"),
        shared_neighbors.selectExpr(
            *EDGE_COLUMNS, "1 AS shared", "1 / degree AS resource_allocation"
        ),
        graph.join(pairs.for_join(), list(EDGE_COLUMNS), "left_semi").withColumn(
            "links", F.lit(1)
        ),
    ]
    metrics = {
        "already_linked": F.col("links") > 0,
        "triangles_closed": F.col("shared"),
        "jaccard": divide_or_zero("shared", F.expr("src_degree + dst_degree - shared")),
        "resource_allocation": F.col("resource_allocation"),
        "min_degree": F.least("src_degree", "dst_degree"),
        "max_degree": F.greatest("src_degree", "dst_degree"),
    }
    pair_metrics = (
        union_by_name(contributions)
        .groupBy(*EDGE_COLUMNS)
        .agg(
            *sums(
                "proposals",
                "src_degree",
                "dst_degree",
                "shared",
                "resource_allocation",
                "links",
            )
        )
        .withColumns(metrics)
    )
    normalized = proposals.withColumns(
        {"_low": F.least(*EDGE_COLUMNS), "_high": F.greatest(*EDGE_COLUMNS)}
    )
    is_valid_pair = F.coalesce(F.col("src") != F.col("dst"), F.lit(False))
    scored = SkewAwareLookup(pair_metrics, EDGE_COLUMNS, "proposals").attach(
        normalized.filter(is_valid_pair),
        ["_low", "_high"],
        **{name: name for name in metrics},
    )
    return union_by_name([scored, proposals.filter(~is_valid_pair)]).select(
        *proposals.columns, *metrics
    )

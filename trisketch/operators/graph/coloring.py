"""Graph partitioning by hashed vertex colors or hashed edge groups.

Operators that need a single coloring use the first hash function in the given family.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import HashFamily, edge_group
from trisketch.functions.numeric import explode_range, sums
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import EDGE_COLUMNS, ends, simple_edges
from trisketch.operators.graph.triangles import CORNERS, orient_edges
from trisketch.validation import require_positive

COLOR_TRIPLE_COLUMNS = ("c1", "c2", "c3")


def same_color(
    vertex_columns: Sequence[str],
    num_colors: int | str,
    hashes: HashFamily,
    hash_index: int | str = 0,
) -> Column:
    """Return a predicate that is true when all the vertex columns hash to the same color."""
    first_color, *other_colors = (
        hashes.bucket(column, num_colors, hash_index) for column in vertex_columns
    )
    return reduce(and_, (color == first_color for color in other_colors))


def color_vertices(edges: DataFrame, num_colors: int, hashes: HashFamily) -> DataFrame:
    """Return ``vertex, color`` for each distinct endpoint, ignoring edges with a null endpoint."""
    require_positive(colors=num_colors)
    return (
        ends(edges.dropna(subset=EDGE_COLUMNS))
        .distinct()
        .withColumn("color", hashes.bucket("vertex", num_colors))
    )


def monochrome_edges(
    edges: DataFrame, num_colors: int, hashes: HashFamily
) -> DataFrame:
    """Keep the edges whose endpoints share a color (about 1 in ``num_colors``) and add a ``color`` column."""
    require_positive(colors=num_colors)
    return edges.filter(same_color(EDGE_COLUMNS, num_colors, hashes)).select(
        hashes.bucket("src", num_colors).alias("color"), "*"
    )


def color_triple_edges(
    edges: DataFrame, num_colors: int, hashes: HashFamily
) -> DataFrame:
    """Replicate each edge per color, keyed by the sorted triple ``c1, c2, c3`` of that color and its endpoint colors.

    All three edges of a triangle appear under the triple of its vertex colors, so each triple can be processed
    independently.
    """
    require_positive(colors=num_colors)
    colored = edges.dropna(subset=EDGE_COLUMNS).withColumns(
        {
            f"_{endpoint}": hashes.bucket(endpoint, num_colors)
            for endpoint in EDGE_COLUMNS
        }
    )
    replicated = colored.withColumn("_third", explode_range(num_colors))
    return replicated.select(*_sorted_triple("_src", "_dst", "_third"), *edges.columns)


def triangles_by_color_triple(
    edges: DataFrame, num_colors: int, hashes: HashFamily
) -> DataFrame:
    """Count the simple edges and triangles assigned to each color triple, as ``c1, c2, c3, num_edges, triangles``.

    Edges are pre-aggregated by color pair, so only the counts are replicated, not the edges themselves.
    """
    require_positive(colors=num_colors)
    graph = orient_edges(edges)

    def count_by_colors(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(
            *(hashes.bucket(v, num_colors).alias(v) for v in df.columns)
        ).agg(F.count("*").alias(count_column))

    replicated_counts = count_by_colors(graph.edges(), "num_edges").withColumn(
        "third", explode_range(num_colors)
    )
    edge_counts = replicated_counts.select(
        *_sorted_triple(*EDGE_COLUMNS, "third"), "num_edges"
    )
    triangle_counts = count_by_colors(graph.triangles(), "triangles").select(
        *_sorted_triple(*CORNERS), "triangles"
    )
    return (
        union_by_name([edge_counts, triangle_counts])
        .groupBy(*COLOR_TRIPLE_COLUMNS)
        .agg(*sums("num_edges", "triangles"))
    )


def split_edges(edges: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Assign each simple edge an ``edge_group``. Groups are near-equal in size and independent of input layout."""
    require_positive(groups=num_groups)
    return simple_edges(edges).withColumn(
        "edge_group", edge_group(*EDGE_COLUMNS, num_groups, seed)
    )


def _sorted_triple(*color_columns: str) -> list[Column]:
    low = F.least(*color_columns)
    high = F.greatest(*color_columns)
    return [
        low.alias("c1"),
        (F.expr(" + ".join(color_columns)) - low - high).alias("c2"),
        high.alias("c3"),
    ]

"""Exact triangle enumeration, the basis of all other graph operators.

Vertices are ranked by degree, and each edge is stored only at its lower-ranked endpoint. In a graph of m edges,
an adjacency list then has at most about sqrt(2m) entries, regardless of hub size (Suri and Vassilvitskii, 2011).
Each triangle is found once, as a common higher-ranked neighbor of its two lower-ranked vertices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trisketch.functions.numeric import sums, total
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.edges import EDGE_COLUMNS, degrees, canonicalize_edges
from trisketch.operators.graph.parcels import (
    has_numpy_compatible_types,
    fans_by_block,
    adjacency_suffixes_by_block,
)
from trisketch.operators.skew import MAX_HOT_KEYS, SkewAwareLookup, salted_join
from trisketch.session import (
    get_block_row_limit,
    get_broadcast_row_limit,
    default_settings,
    get_shard_row_limit,
)
from trisketch.workspace import store

CORNERS = ("v1", "v2", "v3")
# Vertices up to this degree rank lowest and are ordered by ID only, which keeps the rank table small.
UNRANKED_DEGREE = 32
# Edges are compact on disk, so a default-sized input split holds more of them than a task can sort in memory.
EDGE_SPLITS = {"spark.sql.files.maxPartitionBytes": "32m"}
GATHER_SETTINGS = {
    **EDGE_SPLITS,
    # Aggregate sorted arcs in one step, instead of in two steps that each sort them again.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # The JVM never JIT-compiles longer methods, so the generated code for a filter with many hashes must be split.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_ENTRIES_PER_ROW = 4
# Candidates are streamed through a task, so it can look up many more of them than would fit in memory.
_CANDIDATES_PER_ROW = 32


@dataclass(frozen=True)
class OrientedGraph:
    """One graph per key, stored as ``keys, vertex, ahead``. ``ahead`` lists higher-ranked neighbors in rank order."""

    adjacency: DataFrame
    keys: tuple[str, ...]
    ranks: SkewAwareLookup
    num_lists: int
    num_edges: int
    num_candidates: int

    @property
    def size_in_rows(self) -> int:
        """The memory footprint of the adjacency lists, as an equivalent number of narrow rows."""
        return self.num_lists + self.num_edges // _ENTRIES_PER_ROW

    def edges(self) -> DataFrame:
        """Return the simple edges as ``keys, src, dst`` with ``src < dst``."""
        arcs = self.adjacency.select(
            *self.keys, F.col("vertex").alias("src"), F.explode("ahead").alias("dst")
        )
        return canonicalize_edges(arcs)

    def fans(self) -> DataFrame:
        """Return each triangle once, grouped as ``keys, src, dst, apexes``. Each apex forms a triangle with the edge."""
        columns = (
            *self.keys,
            *EDGE_COLUMNS,
            "array_intersect(ahead, candidates) AS apexes",
        )
        return self.search(
            self.probes(), lambda matched: matched.selectExpr(*columns), fans_by_block
        )

    def search(
        self,
        probes: DataFrame,
        intersect: Callable[[DataFrame], DataFrame],
        search_by_block: Callable[
            [DataFrame, DataFrame, Sequence[str], int], DataFrame
        ],
    ) -> DataFrame:
        """Join each of the ``probes`` to the adjacency list of its ``dst`` and apply ``intersect`` to the result.

        Without a broadcast, that join would shuffle every candidate, so ``search_by_block`` finds the same triangles
        instead (see the ``parcels`` module). Only probes of hubs, which would overload their block, are still joined.
        """
        spark = self.adjacency.sparkSession
        if self.size_in_rows <= get_broadcast_row_limit(
            spark
        ) or not has_numpy_compatible_types(self.adjacency, self.keys):
            return intersect(self.with_ahead_of(probes, "dst"))
        workload_rows = max(
            self.size_in_rows, self.num_candidates / _CANDIDATES_PER_ROW
        )
        num_blocks = max(
            spark.sparkContext.defaultParallelism,
            ceil(workload_rows / get_block_row_limit(spark)),
        )
        adjacency_lists = self.adjacency.filter("size(ahead) > 0").dropna(
            subset=["vertex", *self.keys]
        )
        suffixes = adjacency_suffixes_by_block(adjacency_lists, self.keys, num_blocks)
        if not self.ranks.is_skewed:
            return search_by_block(suffixes, adjacency_lists, self.keys, num_blocks)
        hub_threshold = max(
            get_shard_row_limit(spark),
            self.ranks.stored.figures["total"] // MAX_HOT_KEYS,
        )
        hubs = F.broadcast(
            self.ranks.rows.filter(F.col("degree") > hub_threshold).selectExpr(
                "vertex AS _hub"
            )
        )
        # Hubs rank highest, so a suffix that starts with a hub contains only hubs.
        suffixes = suffixes.join(hubs, F.expr("ahead[0] = _hub"), "left_anti")
        hub_lists, non_hub_lists = (
            adjacency_lists.join(hubs, F.expr("vertex = _hub"), how)
            for how in ("left_semi", "left_anti")
        )
        probes = probes.join(hubs, F.expr("dst = _hub"), "left_semi")
        join_keys = ["dst", *self.keys]
        hot_probe_keys = self.ranks.hot_keys_among(probes, join_keys)
        hub_lists = hub_lists.withColumnRenamed("vertex", "dst")
        matched = salted_join(
            probes,
            hub_lists,
            join_keys,
            hot_left=hot_probe_keys,
            right_size=self.size_in_rows,
        )
        return search_by_block(suffixes, non_hub_lists, self.keys, num_blocks).union(
            intersect(matched)
        )

    def probes(self, *extra_exprs: str) -> DataFrame:
        """Return ``keys, src, dst, candidates``: edges with the neighbors after ``dst`` in the adjacency list of ``src``.

        ``extra_exprs`` are additional expressions over that list's columns and the ``position`` of ``dst`` in it.
        """
        adjacency_lists = self.adjacency.filter("size(ahead) > 1")
        spark = self.adjacency.sparkSession
        if self.size_in_rows <= get_broadcast_row_limit(
            spark
        ) and self.num_candidates > get_shard_row_limit(spark):
            # No later shuffle will distribute the search, and Spark packs such compact lists into very few partitions.
            adjacency_lists = adjacency_lists.repartition(
                spark.sparkContext.defaultParallelism, "vertex"
            )
        candidates_expr = "slice(ahead, position + 2, size(ahead)) AS candidates"
        return (
            adjacency_lists.selectExpr("*", "posexplode(ahead) AS (position, dst)")
            .filter("position + 1 < size(ahead)")
            .selectExpr(
                *self.keys, "vertex AS src", "dst", candidates_expr, *extra_exprs
            )
        )

    def with_ahead_of(self, rows: DataFrame, vertex: str) -> DataFrame:
        """Join rows to the adjacency list ``ahead`` of their ``vertex`` column, dropping rows whose list is empty."""
        adjacency_lists = self.adjacency.withColumnRenamed("vertex", vertex)
        join_keys = [vertex, *self.keys]
        return salted_join(
            rows,
            adjacency_lists,
            join_keys,
            hot_left=self.ranks.hot_keys_among(rows, join_keys),
            right_size=self.size_in_rows,
        )

    def triangles(self) -> DataFrame:
        """Return each triangle once, as ``keys, v1, v2, v3`` with ``v1 < v2 < v3``."""
        exploded = self.fans().selectExpr("*", "explode(apexes) AS apex")
        return exploded.select(
            *self.keys, *sort_triangle_vertices(*EDGE_COLUMNS, "apex")
        )

    def counts(self) -> DataFrame:
        """Return ``keys, simple_edges, triangles`` for each graph."""
        edge_counts = self.adjacency.selectExpr(
            *self.keys, "size(ahead) AS simple_edges"
        )
        triangle_counts = self.fans().selectExpr(
            *self.keys, "size(apexes) AS triangles"
        )
        return (
            union_by_name([edge_counts, triangle_counts])
            .groupBy(*self.keys)
            .agg(*sums("simple_edges", "triangles"))
        )


def sort_triangle_vertices(a: str, b: str, c: str) -> list[Column]:
    """Return three vertex columns in ascending order, as ``v1, v2, v3``."""
    middle = F.expr(f"greatest(least({a}, {b}), least(greatest({a}, {b}), {c})) AS v2")
    return [
        F.expr(f"least({a}, {b}, {c}) AS v1"),
        middle,
        F.expr(f"greatest({a}, {b}, {c}) AS v3"),
    ]


def orient_edges(edges: DataFrame, keys: Sequence[str] = ()) -> OrientedGraph:
    """Orient a raw edge list by degree for triangle enumeration, with one graph per value of the non-null ``keys``."""
    with default_settings(edges.sparkSession, GATHER_SETTINGS):
        adjacency_lists, ranks = build_adjacency_lists(edges, keys)
        adjacency = store(
            adjacency_lists,
            edges="coalesce(sum(size(ahead)), 0)",
            candidates="coalesce(sum(size(ahead) * (size(ahead) - 1L) DIV 2), 0)",
        )
    counts = (adjacency.figures[name] for name in ("size", "edges", "candidates"))
    return OrientedGraph(adjacency.rows, tuple(keys), ranks, *counts)


def build_adjacency_lists(
    edges: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, SkewAwareLookup]:
    """Return the adjacency lists ``vertex, keys, ahead`` of a raw edge list, and the ranks used to order them.

    Any ranking yields the same triangles, so degrees are computed over the raw rows across all keys, and
    deduplication is deferred to the single shuffle that collects the neighbors.
    """
    edges = canonicalize_edges(edges.select(*keys, *EDGE_COLUMNS))
    ranks = _ranks(edges)
    if not ranks.stored.fits_broadcast:
        # Deduplicate first, because salting cannot spread identical rows.
        edges = edges.distinct()
    src_is_lower = "coalesce(src_degree, 0) <= coalesce(dst_degree, 0)"
    arcs = ranks.attach_to_ends(edges, "degree").selectExpr(
        *keys,
        f"if({src_is_lower}, src, dst) AS vertex",
        f"if({src_is_lower}, dst, src) AS neighbor",
        "greatest(src_degree, dst_degree, 0) AS rank",
    )
    if not (ranks.is_skewed and ranks.stored.fits_broadcast):
        # No edge can be heavily duplicated here, so partial aggregation before the shuffle would not help.
        arcs = arcs.repartition("vertex", *keys).sortWithinPartitions("vertex", *keys)
    sorted_neighbors = F.sort_array(F.collect_set(F.struct("rank", "neighbor")))[
        "neighbor"
    ]
    # Spark sorts fastest when the first column has high cardinality, so the vertex goes before the keys.
    return arcs.groupBy("vertex", *keys).agg(sorted_neighbors.alias("ahead")), ranks


def _ranks(edges: DataFrame) -> SkewAwareLookup:
    """Build the ``degree`` lookup for ranked vertices, truncated to the broadcast limit when that is safe."""
    spark = edges.sparkSession
    ranks = SkewAwareLookup(
        degrees(edges).filter(F.col("degree") > UNRANKED_DEGREE), ["vertex"], "degree"
    )
    # An unranked vertex may keep all its neighbors and is not detected as a hot key.
    max_safe_degree = min(
        isqrt(ranks.stored.figures["total"]), get_shard_row_limit(spark)
    )
    if ranks.stored.fits_broadcast or max_safe_degree <= UNRANKED_DEGREE:
        return ranks
    # m edges allow at most 2 * sqrt(m) distinct degrees, which bounds the window size.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("degree")))
    degree_histogram = (
        ranks.rows.groupBy("degree").count().withColumn("vertices", cumulative_count)
    )
    [degree_cutoff] = (
        degree_histogram.filter(F.col("vertices") > get_broadcast_row_limit(spark))
        .agg(F.max("degree"))
        .first()
    )
    if degree_cutoff > max_safe_degree:
        return ranks
    return SkewAwareLookup(
        ranks.rows.filter(F.col("degree") > degree_cutoff), ["vertex"], "degree"
    )


def list_triangles(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return every triangle of each keyed graph once, as ``keys, v1, v2, v3`` with ``v1 < v2 < v3``."""
    return orient_edges(edges, keys).triangles()


def triangles_by_group(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, simple_edges, triangles`` for each keyed graph with at least one edge."""
    return orient_edges(edges, keys).counts()


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return one row with the exact number of ``triangles``."""
    return orient_edges(edges).fans().agg(total(F.size("apexes")).alias("triangles"))

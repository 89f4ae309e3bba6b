"""Approximate triangle statistics to a requested accuracy using wedge sampling (Seshadhri, Pinar and Kolda, 2013).

Sampling is hash-based, so it depends on the seed and not on partitioning or on how vertices are numbered.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import deterministic_randint
from trisketch.functions.numeric import (
    pair_count,
    floor_power_of_two,
    divide_or_zero,
    sums,
    total,
)
from trisketch.operators.combine import union_by_name
from trisketch.operators.graph.clustering import explode_triangle_vertices
from trisketch.operators.graph.edges import (
    EDGE_COLUMNS,
    to_bidirectional_arcs,
    degrees,
    edge_count,
    simple_edges,
    canonicalize_edges,
)
from trisketch.operators.graph.triangles import CORNERS, UNRANKED_DEGREE
from trisketch.operators.skew import SkewAwareLookup, hot_keys, salted_join
from trisketch.validation import require_fraction
from trisketch.workspace import materialize, store, materialize_as_table

# Sample sizes are chosen so that an estimate exceeds its error bound with about this probability.
FAILURE_PROBABILITY = 1e-6
# Assumed number of candidates per independently sampled triangle, used to size the pilot sample.
_EXPECTED_CANDIDATES_PER_TRIANGLE = 24
_MAX_SAMPLE_GROWTH = 256
# Degrees are estimated from a sample of one in this many edges.
_DEGREE_STRIDE = 8
# Number of candidates drawn for a randomly sampled vertex if all its neighbors rank above it.
_DRAWS_PER_LIST = 12


class TriangleSampler:
    """Samples triangles uniformly from a raw edge list without shuffling the whole graph.

    A candidate is a pair of a vertex's higher-ranked neighbors. Building adjacency lists is the expensive step, so
    sampling has two stages: a vertex is selected with probability ``spacing / stride``, then one in ``spacing`` of
    its candidates is drawn. Ranks and spacings use estimated degrees, whose errors add variance but no bias.
    """

    def __init__(self, edges: DataFrame, seed: int):
        self._edges = canonicalize_edges(edges.select(*EDGE_COLUMNS))
        self._seed = seed
        self._num_rows = edges.count()
        sampled_degrees = degrees(
            self._edges.filter(
                deterministic_randint(
                    _DEGREE_STRIDE, seed, F.lit("degree"), *EDGE_COLUMNS
                )
                == 0
            )
        )
        is_ranked = f"degree > {UNRANKED_DEGREE}"
        estimated_degrees = store(
            sampled_degrees.withColumn("degree", F.col("degree") * _DEGREE_STRIDE),
            ends=f"coalesce(sum(if({is_ranked}, 0, degree)), 0)",
            paths=f"coalesce(sum(if({is_ranked}, 0, degree * (degree - {_DEGREE_STRIDE}))), 0)",
        )
        self._typical_unranked_degree = 1 + estimated_degrees.figures["paths"] // max(
            estimated_degrees.figures["ends"], 1
        )
        log_sum_expr = "coalesce(sum(bigint(degree * ln(degree))), 0)"
        self._ranks = SkewAwareLookup(
            estimated_degrees.rows.filter(is_ranked),
            ["vertex"],
            "degree",
            logs=log_sum_expr,
        )

    def estimate_total(self, accuracy: float) -> int:
        """Estimate the total number of triangles to within a relative error of ``accuracy``.

        The pilot sample is accepted if its variance is low enough. Otherwise it determines the next sample's size.
        """
        required_size = _required_sample_size(accuracy)
        stride = max(
            1,
            self._guess_candidates()
            // (required_size * _EXPECTED_CANDIDATES_PER_TRIANGLE),
        )
        while True:
            sample_count, variance = self._tally(stride)
            effective_size = sample_count**2 // max(variance, 1)
            if effective_size >= required_size or stride == 1:
                return sample_count * stride
            stride = max(
                1,
                stride * effective_size // (2 * required_size),
                stride // _MAX_SAMPLE_GROWTH,
            )

    def neighbor_lists(self, stride: int, independent: bool = False) -> DataFrame:
        """Return ``vertex, spacing, ahead`` for the sampled vertices, or for all vertices if ``independent``."""
        # Deduplicate before a shuffle join, because salting cannot spread identical rows.
        edges = (
            self._edges if self._ranks.stored.fits_broadcast else self._edges.distinct()
        )
        src_is_lower = "coalesce(src_degree, 0) <= coalesce(dst_degree, 0)"
        # Underestimating a degree makes the samples cluster, so use a high estimate for unranked vertices.
        unranked_degree = min(
            2 * self._typical_unranked_degree + _DEGREE_STRIDE, UNRANKED_DEGREE
        )
        arcs = self._ranks.attach_to_ends(edges, "degree").selectExpr(
            f"if({src_is_lower}, src, dst) AS vertex",
            f"if({src_is_lower}, dst, src) AS neighbor",
            f"coalesce(if({src_is_lower}, src_degree, dst_degree), {unranked_degree}) AS degree",
        )
        spacing = (
            stride
            if independent
            else f"least({stride}, double(degree) * degree / {2 * _DRAWS_PER_LIST})"
        )
        return (
            arcs.withColumn("spacing", F.expr(f"bigint({spacing})"))
            .filter(
                deterministic_randint(stride, self._seed, "vertex") < F.col("spacing")
            )
            .groupBy("vertex", "spacing")
            .agg(F.sort_array(F.collect_set("neighbor")).alias("ahead"))
        )

    def triangles(self, stride: int) -> DataFrame:
        """Independently sample about one in ``stride`` triangles, as unordered vertices ``v1, v2, v3``."""
        return (
            self._closed(self.neighbor_lists(stride, independent=True))
            .select("vertex", *EDGE_COLUMNS)
            .toDF(*CORNERS)
        )

    def _guess_candidates(self) -> int:
        """Estimate the candidate count as d^2 / 6 per vertex of degree d. The geometric mean of d downweights hubs."""
        metrics = self._ranks.stored.figures
        num_endpoints = max(2 * self._num_rows, metrics["total"], 1)
        log_degree_sum = metrics["logs"] + (
            num_endpoints - metrics["total"]
        ) * math.log(self._typical_unranked_degree)
        return int(num_endpoints * math.exp(log_degree_sum / num_endpoints) / 6)

    def _tally(self, stride: int) -> tuple[int, int]:
        """Return one sample's triangle count and its variance. A randomly sampled vertex's triangles are correlated."""
        vertex_counts = (
            self._closed(self.neighbor_lists(stride))
            .groupBy("vertex", "spacing")
            .count()
        )
        variance = F.expr(f"if(spacing < {stride}, count * count, count)")
        return tuple(vertex_counts.agg(total("count"), total(variance)).first())

    def _closed(self, adjacency_lists: DataFrame) -> DataFrame:
        """Index each list's candidates, sample one per interval of ``spacing``, and keep those that are edges."""
        sampled_pairs = materialize_as_table(
            adjacency_lists.withColumn("pairs", pair_count(F.size("ahead")))
            .selectExpr("*", "explode(sequence(0L, pairs, spacing)) AS start")
            .withColumn(
                "pair",
                F.col("start")
                + deterministic_randint(
                    F.col("spacing"), self._seed, "vertex", "start"
                ),
            )
            .filter("pair < pairs")
            .selectExpr("*", "floor((1 + sqrt(1 + 8 * pair)) / 2) AS later")
            .selectExpr(
                "vertex",
                "spacing",
                "ahead[pair - later * (later - 1) DIV 2] AS src",
                "ahead[later] AS dst",
            )
        )

        def semi_join_on_edge(left: DataFrame, right: DataFrame) -> DataFrame:
            pairs = right.select(*EDGE_COLUMNS).distinct()
            return salted_join(
                left,
                pairs,
                EDGE_COLUMNS,
                "left_semi",
                hot_left=hot_keys(left, EDGE_COLUMNS),
                right_size=sampled_pairs.size,
            )

        return semi_join_on_edge(
            sampled_pairs.rows, semi_join_on_edge(self._edges, sampled_pairs.rows)
        )


def approximate_triangle_count(
    edges: DataFrame, accuracy: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return one row with the raw ``num_edges`` and a triangle ``estimate`` within a relative error of ``accuracy``.

    The sample grows until it contains enough triangles, regardless of graph size. If the graph has few triangles,
    the sample ends up containing all of them.
    """
    require_fraction(accuracy=accuracy)
    return edge_count(edges).withColumn(
        "estimate", F.lit(float(TriangleSampler(edges, seed).estimate_total(accuracy)))
    )


def approximate_vertex_triangles(
    edges: DataFrame, accuracy: float = 0.2, total_accuracy: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return ``vertex, degree, est_triangles``. The estimate is exactly 0 for a vertex that is in no triangle.

    The expected sum of absolute errors is less than ``accuracy`` times the sum of the true counts, and
    the sum of the estimates is within ``total_accuracy`` of the true sum.
    """
    require_fraction(accuracy=accuracy, total_accuracy=total_accuracy)
    edges = materialize_as_table(simple_edges(edges)).rows
    sampler = TriangleSampler(edges, seed)
    vertices = store(degrees(edges))
    estimated_total = sampler.estimate_total(total_accuracy)
    # With n vertices whose counts add up to S, the expected sum of errors is at most sqrt((stride - 1) * n * S).
    max_stride = 1 + int(accuracy**2 * 3 * estimated_total / max(vertices.size, 1))
    stride = max(
        1, min(max_stride, estimated_total // _required_sample_size(total_accuracy))
    )
    weighted_samples = explode_triangle_vertices(sampler.triangles(stride)).withColumn(
        "est_triangles", F.lit(float(stride))
    )
    return (
        union_by_name([vertices.rows, weighted_samples])
        .groupBy("vertex")
        .agg(*sums("degree", "est_triangles"))
    )


def approximate_clustering_by_degree(
    edges: DataFrame, accuracy: float = 0.02, seed: int = 0
) -> DataFrame:
    """Estimate the mean clustering coefficient per power-of-two degree band, to within +-``accuracy``.

    Returns ``degree_band, vertices, est_clustering``. Every band uses the same fixed number of samples, each a
    random pair of neighbors of one of its vertices.
    """
    require_fraction(accuracy=accuracy)
    samples_per_band = math.ceil(math.log(2 / FAILURE_PROBABILITY) / (2 * accuracy**2))
    edges = materialize(simple_edges(edges))
    vertices = materialize(
        degrees(edges)
        .filter("degree >= 2")
        .withColumn("degree_band", floor_power_of_two("degree"))
    )
    band_sizes = vertices.groupBy("degree_band").agg(F.count("*").alias("vertices"))
    centers = (
        vertices.join(F.broadcast(band_sizes), "degree_band")
        .filter(
            deterministic_randint(F.col("vertices"), seed, "vertex") < samples_per_band
        )
        .withColumn("draws", F.ceil(samples_per_band / F.col("vertices")))
    )
    sampled_pairs = store(
        simple_edges(
            _sample_neighbor_pairs(edges, centers, seed),
            ["degree_band"],
            drawn=F.count("*"),
        )
    )
    closed_wedges = edges.join(
        sampled_pairs.for_join(), list(EDGE_COLUMNS)
    ).withColumnRenamed("drawn", "closed")
    return (
        union_by_name([band_sizes, sampled_pairs.rows, closed_wedges])
        .groupBy("degree_band")
        .agg(
            *sums("vertices"),
            divide_or_zero(total("closed"), total("drawn")).alias("est_clustering"),
        )
    )


def _sample_neighbor_pairs(
    edges: DataFrame, centers: DataFrame, seed: int
) -> DataFrame:
    """Sample ``draws`` random pairs of distinct neighbors of each center, as ``degree_band, src, dst``.

    A hub's neighbors are first downsampled to a pool a few times larger than ``draws`` to bound the array size.
    """
    arcs = SkewAwareLookup(centers, ["vertex"], "degree").attach(
        to_bidirectional_arcs(edges),
        ["vertex"],
        "inner",
        degree="degree",
        degree_band="degree_band",
        draws="draws",
    )
    pools = (
        arcs.filter(
            deterministic_randint(F.col("degree"), seed, "vertex", "neighbor")
            < 8 * F.col("draws") + 32
        )
        .groupBy("vertex", "degree_band", "draws")
        .agg(F.sort_array(F.collect_list("neighbor")).alias("pool"))
        .filter("size(pool) >= 2")
    )
    pool, pool_size = F.col("pool"), F.size("pool")

    def sample_pair(draw_index: Column) -> Column:
        src_index = deterministic_randint(pool_size, seed + 1, "vertex", draw_index)
        dst_index = (
            src_index
            + 1
            + deterministic_randint(pool_size - 1, seed + 2, "vertex", draw_index)
        ) % pool_size
        return F.struct(pool[src_index].alias("src"), pool[dst_index].alias("dst"))

    return pools.select(
        "degree_band", F.inline(F.transform(F.sequence(F.lit(1), "draws"), sample_pair))
    )


def _required_sample_size(accuracy: float) -> int:
    """Return the effective sample size needed to reach ``accuracy``, from Bernstein's inequality."""
    return math.ceil(
        2
        * (1 + _DRAWS_PER_LIST * accuracy / 3)
        * math.log(2 / FAILURE_PROBABILITY)
        / accuracy**2
    )

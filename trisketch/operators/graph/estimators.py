"""Triangle count estimators based on subgraphs that retain each triangle with probability 1 / C^2.

Color sampling keeps the edges whose endpoints share one of C colors (Pagh and Tsourakakis, 2012). Partitioning splits
the edges into C groups. The subgraphs of all runs and methods are searched together; see the ``subgraphs`` module.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.functions.hashing import HashFamily
from trisketch.functions.numeric import explode_range, ratio, sums
from trisketch.operators.combine import (
    full_outer_join_all,
    union_by_name,
    fill_missing_indices,
    with_global_aggregates,
)
from trisketch.operators.graph.coloring import monochrome_edges
from trisketch.operators.graph.edges import EDGE_COLUMNS, edge_count
from trisketch.operators.graph.subgraphs import (
    ByColor,
    ByPartition,
    Method,
    search_subgraphs,
)
from trisketch.operators.graph.triangles import CORNERS, orient_edges
from trisketch.validation import require_positive
from trisketch.workspace import store


def count_triangles_by_method(
    edges: DataFrame, methods: Mapping[str, Method], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one triangle count column per named method. Keys for which no method finds a triangle may be missing."""
    search = search_subgraphs(edges, list(methods.values()), keys)
    estimates = (
        method.figure(counts).alias(name)
        for (name, method), counts in zip(methods.items(), search.triangles)
    )
    return search.counts.select(*keys, *estimates)


def triangle_summary(
    edges: DataFrame, methods: Mapping[str, Method], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the raw input ``num_edges`` and one triangle count column per named method, for every key."""
    return full_outer_join_all(
        [edge_count(edges, keys), count_triangles_by_method(edges, methods, keys)], keys
    ).fillna(0, [*methods])


def estimate_triangles_by_color(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Return ``color, num_edges, triangles`` per color of one coloring, with the overall ``estimate`` on each row."""
    counts = orient_edges(monochrome_edges(edges, colors, hashes), ["color"]).counts()
    by_color = fill_missing_indices(
        counts.withColumnRenamed("simple_edges", "num_edges"), "color", colors
    )
    return with_global_aggregates(by_color, estimate=F.sum("triangles") * colors**2)


def estimate_triangles_by_partition(
    edges: DataFrame, groups: int, seed: int
) -> DataFrame:
    """Return ``edge_group, num_edges, triangles`` per group of one split, with the overall ``estimate`` on each row."""
    method = ByPartition(groups, seed)
    search = search_subgraphs(edges, [method])
    [triangles] = search.triangles
    by_group = F.posexplode(F.array(*triangles)).alias("edge_group", "triangles")
    num_edges = (
        F.lit(search.graph.part_edges)
        .cast("ARRAY<BIGINT>")[F.col("edge_group")]
        .alias("num_edges")
    )
    group_counts = search.counts.select(
        by_group, method.figure(triangles).alias("estimate")
    )
    return group_counts.select("edge_group", num_edges, "triangles", "estimate")


def repeat_color_estimates(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Return ``run, estimate`` for every hash function, with the ``median_estimate`` on each row."""
    method = ByColor(colors, hashes)
    search = search_subgraphs(edges, [method])
    [triangles] = search.triangles
    by_run = F.posexplode(F.array(*(count * colors**2 for count in triangles))).alias(
        "run", "estimate"
    )
    return search.counts.select(
        by_run, method.figure(triangles).alias("median_estimate")
    )


def median_triangle_estimate(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Return one row with the median ``estimate`` across hash functions. Runs that find no triangles count as 0."""
    return count_triangles_by_method(edges, {"estimate": ByColor(colors, hashes)})


def color_sweep(
    edges: DataFrame, color_counts: Sequence[int], hashes: HashFamily
) -> DataFrame:
    """Return ``colors, mean_kept_edges, min_estimate, median_estimate, max_estimate`` across runs, per color count.

    Vertices that share one of C colors also share a color for each divisor of C. Triangles are therefore enumerated
    once, using the greatest common divisor, and then filtered for each color count.
    """
    require_positive(colors=min(color_counts))
    graph = orient_edges(edges.filter(ByColor(math.gcd(*color_counts), hashes).keeps()))
    run_index = explode_range(len(hashes))
    run_edges, run_triangles = (
        df.withColumn("subgraph", run_index)
        for df in (graph.edges(), graph.triangles())
    )
    num_colors = F.explode(F.lit(sorted(set(color_counts))))

    def count_monochromatic(
        df: DataFrame, vertex_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        # Vertices share one of C colors if C divides the differences between their hash buckets (modulo the LCM of
        # the color counts), so it is enough to aggregate by those differences.
        first, *others = (
            hashes.bucket(vertex, math.lcm(*color_counts), "subgraph")
            for vertex in vertex_cols
        )
        gaps = {f"gap{n}": other - first for n, other in enumerate(others)}
        counts = (
            df.withColumns(gaps)
            .groupBy("subgraph", *gaps)
            .agg(F.count("*").alias(count_col))
        )
        same_color = counts.withColumn("colors", num_colors).filter(
            " AND ".join(f"{gap} % colors = 0" for gap in gaps)
        )
        return same_color.select("colors", "subgraph", count_col)

    one_row = edges.sparkSession.range(1, numPartitions=1)
    trials = one_row.select(run_index.alias("subgraph"), num_colors.alias("colors"))
    estimate = F.col("triangles") * F.col("colors") * F.col("colors")
    return (
        union_by_name(
            [
                trials,
                count_monochromatic(run_edges, EDGE_COLUMNS, "kept_edges"),
                count_monochromatic(run_triangles, CORNERS, "triangles"),
            ]
        )
        .groupBy("colors", "subgraph")
        .agg(*sums("kept_edges", "triangles"))
        .groupBy("colors")
        .agg(
            F.avg("kept_edges").alias("mean_kept_edges"),
            *estimate_spread_aggregates(estimate),
        )
    )


def estimate_spread_aggregates(estimate: Column) -> list[Column]:
    """Return the ``min_estimate``, ``median_estimate`` and ``max_estimate`` aggregates across runs."""
    return [
        F.min(estimate).alias("min_estimate"),
        F.median(estimate).alias("median_estimate"),
        F.max(estimate).alias("max_estimate"),
    ]


def accuracy_sweep(
    edges: DataFrame, color_counts: Sequence[int], hashes: HashFamily
) -> DataFrame:
    """Run ``color_sweep`` and add the exact ``triangles`` count and the ``rel_error`` of each median estimate."""
    exact_count = F.max(F.when(F.col("colors") == 1, F.col("max_estimate")))
    return (
        with_global_aggregates(
            color_sweep(edges, [1, *color_counts], hashes), triangles=exact_count
        )
        .filter(F.col("colors").isin(*color_counts))
        .withColumn(
            "rel_error",
            ratio(F.abs(F.col("median_estimate") - F.col("triangles")), "triangles"),
        )
    )


def adaptive_color_estimate(
    edges: DataFrame, hashes: HashFamily, start_colors: int = 64, agreement: int = 10
) -> DataFrame:
    """Halve the number of colors until the estimates converge.

    Returns the ``color_sweep`` row of every trial, up to and including the one marked ``settled``. A trial has
    converged when the median of its runs is positive and at least ``agreement`` times their range. A single color
    gives the exact count, so it always converges.
    """
    require_positive(start_colors=start_colors, agreement=agreement)
    median = F.col("median_estimate")
    spread = F.col("max_estimate") - F.col("min_estimate")
    has_converged = (F.col("colors") == 1) | (
        (median > 0) & (agreement * spread <= median)
    )
    trial_results = []
    for halvings in range(start_colors.bit_length()):
        sweep = color_sweep(edges, [start_colors >> halvings], hashes)
        trial = store(
            sweep.withColumn("settled", has_converged), settled="bool_or(settled)"
        )
        trial_results.append(trial.rows)
        if trial.figures["settled"]:
            break
    return union_by_name(trial_results)

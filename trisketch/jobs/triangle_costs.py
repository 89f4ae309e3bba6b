"""Benchmark the runtime and accuracy of both triangle estimators against the exact count."""

import statistics
import time
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from trisketch.functions.hashing import DEFAULT_PRIME, AffineHashes
from trisketch.jobs.triangle_files import HashPairs, build_coloring_estimator
from trisketch.operators.graph.estimators import count_triangles_by_method
from trisketch.operators.graph.subgraphs import ByColor, ByPartition, Exact, Method
from trisketch.operators.graph.triangles import EDGE_SPLITS
from trisketch.session import default_settings
from trisketch.workspace import store

_COSTS_SCHEMA = "method STRING, num_edges BIGINT, colors INT, runs INT, triangles DOUBLE, rel_error DOUBLE, mean_ms DOUBLE"


def compare_triangle_costs(
    edges: DataFrame,
    colors: int,
    runs: int,
    *,
    hash_pairs: HashPairs | None = None,
    seed: int = 0,
    prime: int = DEFAULT_PRIME,
) -> DataFrame:
    """Benchmark the ``exact``, ``coloring`` and ``partition`` methods.

    Returns ``method, num_edges, colors, runs, triangles, rel_error, mean_ms``. The edges are materialized once, outside
    the timed section, and runs share no other intermediate results. The exact and coloring methods each run ``runs``
    times and report the median, with one hash function per coloring run. Their runs are interleaved so that cluster
    warm-up favors neither. The partition estimator runs once. The error is relative to the exact count, and null if
    that is 0.
    """
    pairs = build_coloring_estimator(colors, runs, hash_pairs, seed, prime).hashes.pairs
    with default_settings(edges.sparkSession, EDGE_SPLITS):
        stored_edges = store(edges.select("src", "dst"))
    results = {"exact": [], "coloring": []}
    for pair in pairs:
        results["exact"].append(_time_method(stored_edges.rows, Exact()))
        results["coloring"].append(
            _time_method(
                stored_edges.rows, ByColor(colors, AffineHashes([pair], prime))
            )
        )
    results["partition"] = [_time_method(stored_edges.rows, ByPartition(colors, seed))]
    exact_count = results["exact"][0][0]
    common_fields = {"num_edges": stored_edges.size, "colors": colors}
    rows = [
        {
            "method": method,
            **common_fields,
            **_summarize_runs(method_results, exact_count),
        }
        for method, method_results in results.items()
    ]
    return edges.sparkSession.createDataFrame(pa.Table.from_pylist(rows), _COSTS_SCHEMA)


def _time_method(edges: DataFrame, method: Method) -> tuple[float, float]:
    """Run a method and return its triangle count and the elapsed time in milliseconds."""
    start = time.perf_counter()
    [[triangles]] = count_triangles_by_method(edges, {"triangles": method}).collect()
    return float(triangles), 1000 * (time.perf_counter() - start)


def _summarize_runs(
    results: Sequence[tuple[float, float]], exact_count: float
) -> dict[str, float | None]:
    counts, durations_ms = zip(*results)
    triangles = statistics.median(counts)
    rel_error = abs(triangles - exact_count) / exact_count if exact_count else None
    return {
        "runs": len(results),
        "triangles": triangles,
        "rel_error": rel_error,
        "mean_ms": statistics.mean(durations_ms),
    }

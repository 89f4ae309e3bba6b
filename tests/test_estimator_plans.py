"""Tests that the triangle estimators do less work than the exact count and share computation with it where possible."""

import hashlib
import random
import statistics

import pytest

from tests import brute_force
from tests.brute_force import clique, mixed_graph
from tests.helpers import assert_rows_equal, create_edges_df
from trisketch.cli import main
from trisketch.functions.hashing import MAX_PRIME, AffineHashes
from trisketch.operators.graph import estimators

DENSE_GRAPH = clique(random.Random(1).sample(range(10**9), 90))


def is_monochromatic(vertices, num_colors, hash_pair, prime=8191):
    return (
        len(
            {
                (hash_pair[0] * vertex + hash_pair[1]) % prime % num_colors
                for vertex in vertices
            }
        )
        == 1
    )


def reference_color_estimates(edges, num_colors, hash_pairs, prime=8191):
    triangles = brute_force.triangles(edges)
    return [
        num_colors**2
        * sum(
            is_monochromatic(triangle, num_colors, hash_pair, prime)
            for triangle in triangles
        )
        for hash_pair in hash_pairs
    ]


def partition_estimate(edges, num_groups, seed):
    def assign_group(src, dst):
        return (
            int(hashlib.md5(f"{seed},{src},{dst}".encode()).hexdigest()[:8], 16)
            % num_groups
        )

    return num_groups**2 * sum(
        len({assign_group(*edge) for edge in clique(t)}) == 1
        for t in brute_force.triangles(edges)
    )


@pytest.mark.parametrize(
    ("runs", "prime"), [(70, 8191), (4, 67_108_859), (4, MAX_PRIME)]
)
def test_median_includes_zero_estimates_with_many_runs_or_large_primes(
    spark, runs, prime
):
    edges = mixed_graph(4)
    hashes = AffineHashes.draw(runs, seed=2, prime=prime)
    estimates = reference_color_estimates(edges, 9, hashes.pairs, prime)
    assert runs < 70 or 0 in estimates
    median_df = estimators.median_triangle_estimate(
        create_edges_df(spark, edges), 9, hashes
    )
    assert median_df.collect() == [(statistics.median(estimates),)]


def test_cli_benchmarks_triangle_free_graph(spark, tmp_path):
    (tmp_path / "path.txt").write_text("1,2\n2,3\n")
    main(["costs", str(tmp_path / "path.txt"), "--runs=1", f"--output={tmp_path}/out"])
    costs_df = spark.read.parquet(str(tmp_path / "out/costs")).drop("mean_ms")
    assert_rows_equal(
        costs_df,
        [(method, 2, 4, 1, 0.0, None) for method in ("exact", "coloring", "partition")],
    )

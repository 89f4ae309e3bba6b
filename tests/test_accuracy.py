"""Accuracy tests for sampling, sketch and ML queries against exact results and held-out labels."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from tests import brute_force
from tests.brute_force import book_graph, clique, mixed_graph
from tests.helpers import (
    LONG_MAX,
    LONG_MIN,
    create_edges_df,
    create_df,
    create_items_df,
    collect_sorted,
    run_sql,
    settings,
)
from trisketch.jobs.models import classify_spam_hosts, evaluate_model
from trisketch.operators.frequency.ranges import estimate_range_counts, quantile_summary
from trisketch.operators.graph import sampling
from trisketch.plans import (
    frequencies_sql,
    graph_structure,
    graph_structure_sql,
    item_streams,
    sketches,
)
from trisketch.sources.table_store import TableStore
from trisketch.sources.tables import SCHEMAS

# Each graph has consecutive vertex IDs and far more candidates than the required sample size.
SAMPLED_GRAPHS = {
    "cliques and hubs": [
        edge for n in range(0, 900, 60) for edge in clique(range(n, n + 60))
    ]
    + book_graph((-1, -2), range(2000))
    + mixed_graph(1),
    "nearly two-sided": [(a, b) for a in range(110) for b in range(110, 220)]
    + [(0, 1)],
    "two-sided": [(a, b) for a in range(110) for b in range(110, 220)],
}


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return data_root / "sf0.01"


def query_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def roc_auc(scores_and_labels):
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target_label]
        for target_label in (True, False)
    )
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


@pytest.mark.parametrize("name", SAMPLED_GRAPHS)
def test_triangle_count_is_within_five_percent(spark, name):
    edges = SAMPLED_GRAPHS[name]
    exact_count = len(brute_force.triangles(edges))
    result = sampling.approximate_triangle_count(
        create_edges_df(spark, edges), accuracy=0.05, seed=1
    ).first()
    assert result.num_edges == len(edges)
    assert abs(result.estimate - exact_count) <= 0.05 * exact_count


def test_sample_depends_on_seed_but_not_partitioning_or_row_order(spark):
    edges = SAMPLED_GRAPHS["cliques and hubs"]
    result, other_seed_result = (
        sampling.approximate_triangle_count(
            create_edges_df(spark, edges), seed=s
        ).first()
        for s in (1, 2)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_result = sampling.approximate_triangle_count(
            create_edges_df(spark, edges[::-1]), seed=1
        ).first()
    assert result == repartitioned_result != other_seed_result


def test_vertex_triangle_estimates_are_accurate_and_zero_without_triangles(spark):
    edges = SAMPLED_GRAPHS["cliques and hubs"] + [(5, 7000), (7000, 7001)]
    exact_counts = Counter(
        vertex for triangle in brute_force.triangles(edges) for vertex in triangle
    )
    rows = sampling.approximate_vertex_triangles(
        create_edges_df(spark, edges), seed=1
    ).collect()
    assert {row.vertex: row.degree for row in rows} == {
        v: len(n) for v, n in brute_force.neighbors(edges).items()
    }
    assert (
        0
        < sum(abs(row.est_triangles - exact_counts[row.vertex]) for row in rows)
        <= 0.2 * exact_counts.total()
    )
    assert sum(row.est_triangles for row in rows) == pytest.approx(
        exact_counts.total(), rel=0.1
    )
    assert [row.est_triangles for row in rows if not exact_counts[row.vertex]] == [0, 0]


def test_clustering_by_degree_is_within_two_percentage_points(spark, sample_dir):
    degree_buckets = defaultdict(list)
    for _, degree, _, clustering in query_rows(
        sample_dir, graph_structure_sql.VERTEX_CLUSTERING
    ):
        degree_buckets[1 << (degree.bit_length() - 1)].append(clustering)
    del degree_buckets[1]
    expected = {
        bucket: (len(values), pytest.approx(fmean(values), abs=0.02))
        for bucket, values in degree_buckets.items()
    }
    rows = graph_structure.approx_clustering_by_degree(spark, str(sample_dir)).collect()
    assert {bucket: tuple(metrics) for bucket, *metrics in rows} == expected


def test_clustering_when_both_vertices_and_neighbors_are_downsampled(spark):
    edges = [
        edge for n in range(0, 3000, 3) for edge in clique(range(n, n + 3))
    ] + brute_force.path(range(5000, 8002))
    edges += [(a, b) for a, b in clique(range(10000, 10300)) if (a + b) % 3]
    adjacency = brute_force.neighbors(edges)
    dense_coefficients = [
        sum(len(n & adjacency[w]) for w in n) / math.perm(len(n), 2)
        for n in adjacency.values()
        if len(n) > 2
    ]
    result, reordered_result = (
        collect_sorted(
            sampling.approximate_clustering_by_degree(
                create_edges_df(spark, rows), accuracy=0.06, seed=3
            )
        )
        for rows in (edges, edges[::-1])
    )
    assert result == reordered_result
    assert sorted(result) == [
        (2, 6000, pytest.approx(0.5, abs=0.06)),
        (128, 300, pytest.approx(fmean(dense_coefficients), abs=0.06)),
    ]


def test_wide_id_frequencies_are_within_error_bound(spark, sample_dir):
    freqs = Counter(dict(query_rows(sample_dir, frequencies_sql.ITEM_FREQUENCIES)))
    error_bound = 0.02 * math.sqrt(sum(freq**2 for freq in freqs.values()))
    expected = {
        probe_id: (
            item,
            None if item is None else pytest.approx(freqs[item], abs=error_bound),
        )
        for probe_id, item in query_rows(sample_dir, "FROM item_probes")
    }
    rows = sketches.approx_wide_id_frequencies(spark, str(sample_dir)).collect()
    assert {probe_id: (item, estimate) for probe_id, item, estimate in rows} == expected


def test_range_counts_are_within_error_bound(spark, sample_dir):
    [(total_count,)] = query_rows(sample_dir, "SELECT count(item) FROM stream_items")
    expected = {
        range_id: (
            is_valid,
            pytest.approx(count, abs=0.002 * total_count) if is_valid else None,
        )
        for range_id, is_valid, count, *_ in query_rows(
            sample_dir, frequencies_sql.RANGE_FREQUENCY_STATS
        )
    }
    rows = sketches.approx_range_counts(spark, str(sample_dir)).collect()
    assert {range_id: tuple(metrics) for range_id, *metrics in rows} == expected


def test_range_counts_distinguish_adjacent_values_beyond_double_precision(spark):
    items = (
        [2**60] * 20000
        + [2**60 + 1] * 9000
        + [LONG_MIN, LONG_MAX] * 500
        + list(range(20000))
    )
    bounds = [LONG_MIN, -1, 500, 2**60 - 1, 2**60, 2**60 + 1, LONG_MAX]
    ranges = [
        (n, *pair)
        for n, pair in enumerate((lo, hi) for lo in bounds for hi in bounds if lo <= hi)
    ]
    summary = quantile_summary(create_items_df(spark, items))
    estimates_df = estimate_range_counts(
        summary, create_df(spark, ranges, SCHEMAS["item_ranges"])
    )
    expected = [
        pytest.approx(sum(lo <= item <= hi for item in items), abs=0.002 * len(items))
        for _, lo, hi in ranges
    ]
    assert [row.est_items for row in sorted(estimates_df.collect())] == expected


def test_finds_all_heavy_hitters(spark, sample_dir):
    freqs = dict(query_rows(sample_dir, frequencies_sql.ITEM_FREQUENCIES))
    stream_length = sum(freqs.values())
    rows = item_streams.approx_heavy_hitters(spark, str(sample_dir)).collect()
    assert {item for item, freq in freqs.items() if freq >= 0.005 * stream_length} <= {
        row.item for row in rows
    }
    for item, estimate, occurrences in rows:
        assert occurrences == stream_length
        assert (
            0.0045 * stream_length
            <= estimate
            <= freqs[item]
            <= estimate + 0.0005 * stream_length
        )


def test_approx_stream_report_is_within_tolerance(spark, sample_dir):
    exact_sql = """
        SELECT feed, sum(n), count(*), sum(n * n)
        FROM (SELECT feed, count(*) AS n FROM stream_items WHERE item IS NOT NULL GROUP BY feed, item) GROUP BY feed"""
    expected = [
        (
            feed,
            n,
            pytest.approx(distinct_count, rel=0.05),
            pytest.approx(f2, rel=0.1),
            pytest.approx(f2 / n**2, rel=0.1),
        )
        for feed, n, distinct_count, f2 in sorted(query_rows(sample_dir, exact_sql))
    ]
    assert (
        sorted(item_streams.approx_stream_report(spark, str(sample_dir)).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("query", "baseline"),
    [
        (
            graph_structure.spam_host_classifier,
            f"""SELECT host_id, triangles, is_spam
                FROM ({graph_structure_sql.HOST_SPAM_FEATURES}) LEFT JOIN host_labels USING (host_id)""",
        ),
        (
            graph_structure.suggestion_acceptance_model,
            f"""SELECT suggestion_id, triangles_closed, accepted
                FROM ({graph_structure_sql.TRIANGLES_CLOSED_BY_SUGGESTION})
                JOIN friend_suggestions USING (suggestion_id) WHERE src <> dst""",
        ),
    ],
    ids=["spam", "suggestions"],
)
def test_models_generalize_to_test_split(spark, sample_dir, tmp_path, query, baseline):
    baseline_by_key = {
        key: (count, label) for key, count, label in query_rows(sample_dir, baseline)
    }
    rows = query(spark, str(sample_dir), str(tmp_path)).collect()
    expected_splits = {
        key: "test" if key % 5 == 0 else "train" for key in baseline_by_key
    }
    expected_splits |= {
        key: "unlabeled" for key, (_, label) in baseline_by_key.items() if label is None
    }
    assert sorted(row[:2] for row in rows) == sorted(expected_splits.items())
    assert all(0 <= score <= 1 for _, _, score in rows)

    test_predictions = [
        (score, baseline_by_key[key][1])
        for key, split, score in rows
        if split == "test"
    ]
    train_positive_rate = fmean(
        baseline_by_key[key][1] for key, split, _ in rows if split == "train"
    )
    mse = fmean((score - label) ** 2 for score, label in test_predictions)
    assert (
        roc_auc(test_predictions)
        >= roc_auc([baseline_by_key[key] for key, split, _ in rows if split == "test"])
        - 0.03
    )
    assert mse < fmean(
        (train_positive_rate - label) ** 2 for _, label in test_predictions
    )

    metrics = TableStore(spark, tmp_path).read("quality").first()
    assert (metrics.roc_auc, metrics.mean_squared_error) == pytest.approx(
        (roc_auc(test_predictions), mse), abs=1e-3
    )
    assert PipelineModel.load(metrics.model).stages


def test_model_is_fit_on_training_labels_only(spark, tmp_path):
    links_df = create_edges_df(spark, mixed_graph(2))

    def fit_and_score(name, labels):
        store = classify_spam_hosts(
            links_df, create_df(spark, labels, SCHEMAS["host_labels"]), tmp_path / name
        )
        return sorted(store.read("scores").collect())

    original_scores = fit_and_score(
        "honest", [(host, host < 8) for host in range(-8, 60)]
    )
    flipped_label_scores = fit_and_score(
        "flipped", [(host, (host < 8) != (host % 5 == 0)) for host in range(-8, 60)]
    )
    assert [row.spam_probability for row in flipped_label_scores] == pytest.approx(
        [row.spam_probability for row in original_scores]
    )
    assert {
        row.spam_probability
        for row in fit_and_score("one class", [(1, True), (2, True)])
    } == {0.75}


def test_neighbor_lists_are_built_only_for_sampled_centers(spark, both_paths):
    edges = [
        edge for n in range(0, 4000, 4) for edge in clique(range(n, n + 4))
    ] + mixed_graph(1)
    sampler = sampling.TriangleSampler(create_edges_df(spark, edges), seed=1)
    assert sampler.neighbor_lists(stride=100).count() < 400
    assert sorted(map(sorted, sampler.triangles(stride=1).collect())) == sorted(
        map(list, brute_force.triangles(edges))
    )


def test_roc_auc_is_exact_for_close_and_tied_scores(spark):
    scores_and_labels = [
        (0.5 + n // 3 * 1e-9, float(n % 4 == 0 or n > 40)) for n in range(60)
    ]
    metrics = evaluate_model(
        create_df(spark, scores_and_labels, "score DOUBLE, label DOUBLE")
    ).first()
    assert metrics.roc_auc == pytest.approx(roc_auc(scores_and_labels), abs=1e-12)

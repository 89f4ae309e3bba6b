"""Tests for the corpus queries against the sample tables."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, assert_rows_equal, append_parquet_file
from tests.llm import (
    test_centroids,
    test_line_dedup,
    test_near_duplicates,
    test_quality_rules,
)
from trisketch.llm import queries, queries_sql


def read_column_by_doc_id(data_dir, table_name, column):
    table = pq.read_table(data_dir / f"{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("name", ["url_verdicts", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        data_dir,
        getattr(queries_sql, name.upper()),
    )


def test_near_duplicates_match_brute_force(spark, data_root):
    texts = list(
        read_column_by_doc_id(data_root / "sf0.001", "documents", "text").values()
    )
    result_df = queries.near_duplicates(spark, str(data_root / "sf0.001"))
    assert_rows_equal(
        result_df,
        [
            (doc_id, class_id, doc_id != class_id)
            for doc_id, class_id in test_near_duplicates.reference_duplicate_classes(
                texts
            )
        ],
    )


def test_deduplicated_lines_match_brute_force(spark, data_root):
    texts = read_column_by_doc_id(data_root / "sf0.001", "documents", "text").values()
    assert_rows_equal(
        queries.deduplicated_lines(spark, str(data_root / "sf0.001")),
        test_line_dedup.reference_line_dedup(texts, 1),
    )


def test_source_mixture_meets_targets(spark, data_root):
    rows = queries.source_mixture(spark, str(data_root / "sf0.01")).collect()
    sampled_words = Counter()
    texts = read_column_by_doc_id(data_root / "sf0.01", "documents", "text")
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for (source, target), word_count in sampled_words.items():
        assert (
            abs(word_count - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    labels = read_column_by_doc_id(data_root / "sf0.1", "labels", "toxic")
    held_out_rows = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    positive_rates = [
        np.mean(
            [row.predicted for row in held_out_rows if labels.get(row.doc_id) == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_language_id_is_accurate_on_held_out_documents(spark, data_root):
    labels = read_column_by_doc_id(data_root / "sf0.01", "documents", "lang")
    held_out_rows = (
        queries.document_languages(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_detects_document_licenses(spark, data_root):
    licenses_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0-only",
    }
    licenses_by_phrase |= {
        "MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        doc_id: ",".join(
            license_id
            for phrase, license_id in licenses_by_phrase.items()
            if phrase in text
        )
        for doc_id, text in read_column_by_doc_id(
            data_root / "sf0.01", "documents", "text"
        ).items()
    }
    assert_rows_equal(
        queries.document_licenses(spark, str(data_root / "sf0.01")).drop(
            "license_sentences"
        ),
        expected.items(),
    )


def test_embedding_clusters_match_brute_force(spark, data_root, tmp_path):
    vectors = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").to_pydict()
    assignments, centroids = test_centroids.reference_kmeans(
        zip(vectors["vec_id"], vectors["embedding"]), 64, 8, 10, seed=3
    )
    inertias = [
        sum(
            distance
            for _, assigned_cluster, distance in assignments
            if assigned_cluster == cluster
        )
        for cluster in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert_rows_equal(
        queries.embedding_clusters(spark, str(data_root / "sf0.01")), expected
    )
    append_parquet_file(
        tmp_path / "embeddings.parquet", [(1, None)], test_centroids.VECTORS_SCHEMA
    )
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_document_quality_matches_brute_force_and_keeps_good_documents(
    spark, data_root
):
    expected = []
    labels = read_column_by_doc_id(data_root / "sf0.01", "labels", "quality")
    texts = read_column_by_doc_id(data_root / "sf0.01", "documents", "text")
    rejection_flags = []
    limits = test_quality_rules.reference_narrow_limits(texts.values())
    for doc_id, text in texts.items():
        counts = test_quality_rules.reference_statistics(text)
        ratio, *_, reason = test_quality_rules.reference_compression_metrics(
            text, limits
        )
        base_failed = counts[0] < 50 or 2 * counts[-1] > counts[0]
        expected.append(
            (doc_id, *counts, base_failed, not (base_failed or reason), ratio, reason)
        )
        assert not (reason and labels.get(doc_id))
        if labels.get(doc_id) == 0 and not base_failed:
            rejection_flags.append(reason is not None)
    assert np.mean(rejection_flags) > 0.5
    assert_rows_equal(
        queries.document_quality(spark, str(data_root / "sf0.01")), expected
    )

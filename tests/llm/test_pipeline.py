import random

import pytest

import corpus_pipeline
from tests.helpers import append_parquet_file, create_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.watching import get_new_shuffle_bytes, get_shuffle_file_sizes
from trisketch.llm import queries
from trisketch.operators import sieve
from trisketch.workspace import materialize_as_table

BENCHMARK_TEXT = random_text(random.Random(0), 20)


@pytest.fixture
def folder(tmp_path):
    append_parquet_file(
        tmp_path / "benchmark.parquet",
        [(1, BENCHMARK_TEXT)],
        "item_id BIGINT, text STRING",
    )
    return tmp_path


def test_each_stage_drops_expected_documents_with_edge_case_rows(spark, folder):
    rng = random.Random(1)
    original_text = random_text(rng, 200)
    duplicate_row_text = random_text(rng, 30)
    footer = "the same footer on every page"
    texts = {
        1: f"{original_text}\n{footer}",
        2: f"{original_text}\n{footer}",
        3: f"{original_text} and more\n{footer}!",
        4: f"{random_text(rng, 50)} {BENCHMARK_TEXT}",
        5: f"{random_text(rng, 50_000)}\n{footer}",
        6: None,
        7: "",
        8: "12 34",
        9: duplicate_row_text,
    }
    rows = [(doc_id, text, "xa", "web", None) for doc_id, text in texts.items()]
    rows += [rows[-1], (None, random_text(rng, 30), None, None, None)]
    append_parquet_file(folder / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    docs_df = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "n_lines",
        "n_removed",
        "document",
        "class_id",
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, str(folder))).rows
        doc_ids_by_stage[name] = sorted(
            row.doc_id or 0 for row in docs_df.select("doc_id").collect()
        )
    assert doc_ids_by_stage.pop("mixing").count(0) == 2
    assert doc_ids_by_stage == {
        "language_id": [0, 1, 2, 3, 4, 5, 9, 9],
        "line_dedup": [0, 1, 3, 4, 5, 9, 9],
        "near_dedup": [0, 1, 4, 5, 9],
        "decontamination": [0, 1, 5, 9],
    }
    assert all(
        row.n_chars == len(row.text) and (footer in row.text) == (row.doc_id == 1)
        for row in docs_df.collect()
    )
    assert_columns_preserved(
        docs_df, "score", "n_lines", "n_removed", "document", "class_id"
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    append_parquet_file(folder / "documents.parquet", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, str(folder)).collect() == []


def test_drops_near_duplicates_after_line_dedup_removes_shared_lines(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:3]:
        stage_input_df, docs_df = (
            docs_df,
            materialize_as_table(stage(spark, docs_df, data_dir)).rows,
        )
    duplicate_ids = {
        row.doc_id
        for row in queries.near_duplicates(spark, data_dir)
        .filter("is_duplicate")
        .collect()
    }
    ids_before, ids_after = (
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in (stage_input_df, docs_df)
    )
    assert ids_before & duplicate_ids and ids_after == ids_before - duplicate_ids


def test_line_dedup_bounds_broadcast_size_and_cleans_up_shuffle_files(
    spark, folder, broadcasts, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 8)
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", r"concat(md5(string(id)), '\nthe same footer') AS text"
    )
    shuffle_sizes_before = get_shuffle_file_sizes(spark)
    deduped_df = corpus_pipeline.deduplicate_lines(spark, docs_df, str(folder))
    assert get_new_shuffle_bytes(spark, shuffle_sizes_before) < 100_000
    assert sorted(deduped_df.groupBy("n_chars").count().collect()) == [
        (32, 2999),
        (48, 1),
    ]
    assert max(df.count() for df in broadcasts) <= 8

"""Tests for the built-in queries against their SQL equivalents in DuckDB and pure-Python reference implementations."""

import pyarrow.parquet as pq
import pytest

from tests.definitions import REFERENCE_IMPLEMENTATIONS
from tests.helpers import (
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    append_to_table,
)
from tests.odd_tables import START_TIME, write_edge_case_tables
from trisketch.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_to_table(data_dir, table_name, [])
    return data_dir


@pytest.mark.parametrize("name", SQL_STATEMENTS | REFERENCE_IMPLEMENTATIONS)
def test_query_on_edge_case_tables(spark, odd_dir, name):
    def read_rows(table_name, *columns):
        arrow_table = pq.read_table(
            odd_dir / f"{table_name}.parquet", columns=list(columns) or None
        )
        return [tuple(row.values()) for row in arrow_table.to_pylist()]

    result_df = QUERIES[name](spark, str(odd_dir))
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, odd_dir, SQL_STATEMENTS[name])
    if name in REFERENCE_IMPLEMENTATIONS:
        assert_rows_equal(result_df, REFERENCE_IMPLEMENTATIONS[name](read_rows))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("probe_frequencies", [(1, 5, 0.0), (2, None, None)]),
        ("approx_wide_id_frequencies", [(1, 5, 0.0), (2, None, None)]),
        ("approx_range_counts", [(1, True, 0.0), (2, False, None)]),
        (
            "range_frequency_stats",
            [(1, True, 0, 0, 0, None), (2, False, None, None, None, None)],
        ),
    ],
)
def test_point_and_range_queries_return_rows_when_all_items_are_null(
    spark, tmp_path, name, expected
):
    append_to_table(
        tmp_path, "stream_items", [(1, "feed", None, None, None, START_TIME)]
    )
    append_to_table(tmp_path, "item_probes", [(1, 5), (2, None)])
    append_to_table(tmp_path, "item_ranges", [(1, 0, 9), (2, 9, 0)])
    assert_rows_equal(QUERIES[name](spark, str(tmp_path)), expected)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_on_sample_tables(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), data_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, str(empty_dir))
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, empty_dir, SQL_STATEMENTS[name])
    else:
        costs = [
            (method, 0, 8, runs, 0.0, None)
            for method, runs in (("exact", 3), ("coloring", 3), ("partition", 1))
        ]
        expected = {"approx_triangle_count": [(0, 0.0)], "triangle_cost_job": costs}
        assert_rows_equal(result_df.drop("mean_ms"), expected.get(name, []))

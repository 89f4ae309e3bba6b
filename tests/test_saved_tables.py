"""Tests for atomic table commits and the jobs that update tables incrementally."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import mixed_graph
from tests.helpers import (
    LONG_MAX,
    LONG_MIN,
    assert_rows_equal,
    append_to_table,
    create_edges_df,
    create_df,
    create_items_df,
    settings,
    unreadable,
)
from trisketch import workspace
from trisketch.jobs.upserts import (
    EdgeTable,
    HistogramTable,
    VertexTriangleTable,
    split_loads,
)
from trisketch.operators.frequency.histogram import merge_frequencies
from trisketch.plans.line_streams import histogram_upsert
from trisketch.session import MAX_SEGMENTS_KEY
from trisketch.sources import table_store
from trisketch.sources.running_tables import MergeOnReadTable, overwrite_periods
from trisketch.sources.table_store import TableLayout, SettingsMismatchError, TableStore
from trisketch.sources.tables import SCHEMAS

MONDAY, TUESDAY, FRIDAY = (datetime(2025, 3, day) for day in (3, 4, 7))


def test_aborted_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.commit() as txn:
        txn.append("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.commit("second") as txn:
        txn.append("numbers", spark.range(5))
        assert (txn.read("numbers").count(), store.read("numbers").count()) == (7, 2)
        raise InterruptedError
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert snapshot.read("numbers").count() == 2
    assert not snapshot.has_load("second")
    assert len(snapshot.unused_folders()) == 1


def test_reader_keeps_its_snapshot_when_table_is_overwritten(spark, tmp_path):
    original_df = table_store.save_table(spark.range(2), tmp_path, "numbers")
    table_store.save_table(spark.range(9), tmp_path, "numbers")
    assert (
        original_df.count(),
        TableStore(spark, tmp_path).read("numbers").count(),
    ) == (2, 9)


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), TableStore(
        spark, tmp_path
    ).commit(), TableStore(spark, tmp_path).commit():
        pass


def test_snapshot_resolves_latest_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path, {"width": 4})
    for load_number in range(21):
        with store.commit("load", load_number):
            pass
    assert TableStore(spark, tmp_path).snapshot().last_load("load") == 20
    with pytest.raises(SettingsMismatchError):
        TableStore(spark, tmp_path, {"width": 8})


def test_merge_on_read_table_merges_segments_and_compacts_periodically(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    table = MergeOnReadTable("freqs", merge_frequencies)
    expected = Counter()
    for load in ({1: 1, 2: 1}, {2: 2, 3: 2}, {3: 3}, {1: 4}):
        with settings(spark, {MAX_SEGMENTS_KEY: "3"}), store.commit() as txn:
            assert_rows_equal(
                table.add(
                    txn, create_df(spark, load.items(), "item BIGINT, freq BIGINT")
                ),
                load.items(),
            )
        expected.update(load)
        assert_rows_equal(table.read(store.snapshot()), expected.items())
    assert_rows_equal(store.read("freqs"), [(1, 1), (2, 3), (3, 5), (1, 4)])
    assert len(store.snapshot().unused_folders()) == 3


def test_partitioned_table_handles_empty_appends_and_null_or_negative_partition_values(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    layout = TableLayout({"tens": "item DIV 10"})
    with store.commit() as txn:
        assert txn.append("items", create_items_df(spark, []), layout).collect() == []
        txn.append("items", create_items_df(spark, [None, -15, 3, LONG_MAX]), layout)
    assert set(store.snapshot().pieces("items")) == {
        (None,),
        (-1,),
        (0,),
        (LONG_MAX // 10,),
    }
    assert_rows_equal(
        store.snapshot().read("items", only={(None,), (-1,)}), [(None,), (-15,)]
    )
    assert_rows_equal(
        store.snapshot().read("items", F.expr("tens >= 0")), [(3,), (LONG_MAX,)]
    )


def test_edge_loads_are_order_independent_atomic_and_idempotent(spark, tmp_path):
    schema = SCHEMAS["edge_arrivals"]
    first_df = create_df(
        spark,
        [(2, 1, TUESDAY, TUESDAY), (5, 6, None, MONDAY), (7, 7, None, MONDAY)],
        schema,
    )
    second_df = create_df(
        spark, [(1, 2, MONDAY, FRIDAY), (None, 6, None, MONDAY)], schema
    )
    table = EdgeTable(spark, tmp_path)
    table.load_arrivals(second_df)
    with pytest.raises(PySparkException):
        table.load_arrivals(
            first_df.withColumn(
                "src", F.expr("if(src = 5, raise_error('lost connection'), src)")
            )
        )
    assert table.read().count() == 1
    table.load_base(create_edges_df(spark, [(1, 2), (3, 2), (2, 3)]))
    table.load_arrivals(first_df)
    table.load_arrivals(first_df)
    assert_rows_equal(
        table.read(),
        [
            (1, 2, True, MONDAY, FRIDAY),
            (2, 3, True, None, None),
            (5, 6, False, None, MONDAY),
        ],
    )


def test_histogram_load_is_idempotent(spark, tmp_path):
    for load_id, items in [
        ("start", [1, 1, 2, None]),
        ("monday", [2, 3]),
        ("tuesday", [3]),
        ("monday", [2, 3]),
    ]:
        HistogramTable(spark, tmp_path).add(create_items_df(spark, items), load_id)
    assert_rows_equal(HistogramTable(spark, tmp_path).read(), [(1, 2), (2, 2), (3, 2)])


def test_incremental_triangle_counts_match_full_recompute(spark, both_paths, tmp_path):
    edges = mixed_graph(1)
    table = VertexTriangleTable(spark, tmp_path)
    table.add_edges(create_edges_df(spark, edges[:200]))
    table.add_edges(create_edges_df(spark, edges[150:]))
    assert table.add_edges(create_edges_df(spark, edges[150:])).isEmpty()
    assert_rows_equal(
        table.read(),
        Counter(
            v for triangle in brute_force.triangles(edges) for v in triangle
        ).items(),
    )


def test_split_loads_assigns_each_row_to_exactly_one_load(spark):
    loads = split_loads(
        create_items_df(spark, [LONG_MIN, -1, 0, 0, LONG_MAX]), F.col("item"), loads=2
    )
    assert [
        sorted(row.item for row in load_df.collect()) for load_df in loads.values()
    ] == [[LONG_MIN, -1], [0, 0, LONG_MAX]]


def test_histogram_upsert_matches_full_recompute_after_failure_resplit_or_new_data(
    spark, tmp_path, monkeypatch
):
    append_to_table(
        tmp_path,
        "stream_items",
        [(0, "feed", 0, item, None, MONDAY) for item in (1, 1, 2, None)],
    )
    append_to_table(
        tmp_path,
        "stream_lines",
        [(n, n % 2, n // 2, text) for n, text in enumerate("2333x323")],
    )
    expected = [(1, 2, 0, 2, "unchanged"), (2, 1, 2, 3, "updated")]
    original_add_batches = HistogramTable.add_batches

    def run_upsert(loads):
        return histogram_upsert(spark, str(tmp_path), str(tmp_path / "state"), loads)

    def add_batches_then_fail(*args):
        original_add_batches(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HistogramTable, "add_batches", add_batches_then_fail)
        run_upsert(loads=2)
    for loads in (3, 2):
        assert_rows_equal(run_upsert(loads), [*expected, (3, 0, 5, 5, "inserted")])
    append_to_table(tmp_path, "stream_lines", [(8, 0, 4, "3")])
    assert_rows_equal(run_upsert(loads=2), [*expected, (3, 0, 6, 6, "inserted")])


def count_input_dirs(rows):
    return len({file_path.rpartition("/")[0] for file_path in rows.inputFiles()})


def test_compaction_bounds_directory_count_after_many_appends(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for number in range(200):
        with settings(spark, {MAX_SEGMENTS_KEY: "8"}), store.commit() as txn:
            MergeOnReadTable("numbers").add(
                txn, spark.range(number, number + 1, numPartitions=1)
            )
    assert count_input_dirs(store.read("numbers")) <= 10
    assert_rows_equal(store.read("numbers"), [(number,) for number in range(200)])


def test_updates_and_deletes_rewrite_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    layout = TableLayout({"part": "least(item DIV 5, 2)"})
    with store.commit() as txn:
        txn.replace(
            "values",
            spark.range(100_000).selectExpr("id AS item", "-1L AS value"),
            layout,
        )
    large_partition_files = store.snapshot().read("values", only={(2,)}).inputFiles()
    for periods, rows in (
        ([0, 1], [(1, 7)]),
        ([1, 2], [(1, 8), (2, None)]),
        (range(3, 10), []),
    ):
        with store.commit() as txn:
            updates_df = create_df(spark, rows, "item BIGINT, value BIGINT")
            overwrite_periods(
                txn,
                "values",
                layout,
                workspace.store(create_items_df(spark, periods)),
                updates_df,
            )
    values_df = store.read("values")
    assert (
        set(large_partition_files) < set(values_df.inputFiles())
        and count_input_dirs(values_df) == 2
    )
    assert_rows_equal(values_df.filter("item <= 10"), [(1, 8), (2, None), (10, -1)])


def test_histogram_load_does_not_read_existing_data_files(spark, tmp_path):
    table = HistogramTable(spark, tmp_path)
    table.add(create_items_df(spark, range(100)), "monday")
    with unreadable(tmp_path.glob("histogram/*/*.parquet")):
        table.add(create_items_df(spark, [7, 7]), "tuesday")
    assert_rows_equal(table.read().filter("freq > 1"), [(7, 3)])

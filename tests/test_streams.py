"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts or replays."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests import brute_force
from tests.helpers import (
    QUERIES,
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    append_parquet_file,
    append_to_table,
    create_edges_df,
    run_sql,
    unreadable,
)
from tests.odd_tables import write_edge_case_tables
from trisketch.operators.frequency.sketch import SketchSpec
from trisketch.operators.frequency.windows import SkewRule
from trisketch.plans.standard import COLOR_PAIRS, SKETCH
from trisketch.sources.sketches import load_sketch
from trisketch.sources.streams import read_parquet_stream
from trisketch.sources.table_store import TableStore
from trisketch.streaming import hourly, summaries
from trisketch.streaming.bursts import follow_triangle_bursts
from trisketch.streaming.growing_graph import follow_triangle_count
from trisketch.streaming.running import load_frequencies

NOON = datetime(2025, 3, 3, 12)
TIMED_ITEMS_SCHEMA = "item BIGINT, emitted_at TIMESTAMP_NTZ"
SOURCE_TABLE_BY_QUERY = {
    "running_counts": "stream_items",
    "running_frequencies": "stream_items",
    "running_sketch": "stream_items",
    "stream_deduplicated_frequencies": "stream_items",
    "stream_hourly_moments": "stream_items",
    "stream_sliding_top_items": "stream_items",
    "stream_skew_alerts": "stream_items",
    "stream_triangle_count": "edge_arrivals",
    "stream_triangle_estimate": "edge_arrivals",
    "stream_triangle_bursts": "edge_arrivals",
    "batch_sizes": "stream_lines",
    "stream_line_ingest": "stream_lines",
    "stream_state_tables": "stream_lines",
    "stream_recent_report": "stream_lines",
}


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Return a function that runs a query on half its input, simulates a crash, and resumes on the rest."""
    full_data_dir = tmp_path_factory.mktemp("whole")
    write_edge_case_tables(full_data_dir)
    cache = {}

    def run_query(name):
        if name not in cache:
            data_dir = tmp_path_factory.mktemp("data")
            state_dir = tmp_path_factory.mktemp("state")
            table = SOURCE_TABLE_BY_QUERY[name]
            append_to_table(
                data_dir, "social_edges", run_sql(full_data_dir, "FROM social_edges")[1]
            )
            _, rows = run_sql(full_data_dir, f"FROM {table}")
            # Keep the last batch small so that it affects only some hours, items or vertices.
            for index, batch in enumerate((rows[8::2], rows[9::2], rows[:8])):
                append_to_table(data_dir, table, batch)
                if index == 1:
                    delete_last_commit(state_dir)
                result_df = QUERIES[name](spark, str(data_dir), str(state_dir))
            cache[name] = result_df, data_dir, state_dir
        return cache[name]

    return run_query


def delete_last_commit(state_dir):
    """Delete the last checkpoint commit so Spark replays the batch, as after a crash just after publishing it."""
    [commits_dir] = state_dir.glob("**/_progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_resumed_stream_matches_batch_result(resumed, name):
    result_df, data_dir, _ = resumed(name)
    assert_matches_sql(result_df, data_dir, SQL_STATEMENTS[name])


def test_late_rows_are_written_to_side_table(spark, resumed):
    _, data_dir, state_dir = resumed("stream_hourly_moments")
    deadline = "date_trunc('hour', emitted_at) + INTERVAL 70 MINUTE"
    late_rows_sql = (
        f"FROM stream_items WHERE item IS NOT NULL AND received_at > {deadline}"
    )
    assert_matches_sql(
        TableStore(spark, state_dir).read("late_rows"), data_dir, late_rows_sql
    )


def test_each_line_is_either_ingested_or_quarantined_unchanged(spark, resumed):
    _, data_dir, state_dir = resumed("stream_line_ingest")
    rejected_sql = f"FROM stream_lines ANTI JOIN ({SQL_STATEMENTS['stream_line_ingest']}) USING (line_id)"
    assert_matches_sql(
        TableStore(spark, state_dir).read("quarantine").dropna().drop("reason"),
        data_dir,
        rejected_sql,
    )


def test_running_sketch_can_be_loaded_by_other_jobs(spark, resumed):
    result_df, _, state_dir = resumed("running_sketch")
    sketch = load_sketch(spark, state_dir)
    assert (sketch.spec, sketch.keys) == (SKETCH, ("feed",))
    assert_rows_equal(sketch.cells.drop("occurrences"), result_df.collect())


def test_running_sketch_is_stored_as_single_segment(spark, resumed):
    assert TableStore(spark, resumed("running_sketch")[2]).snapshot().pieces(
        "cells"
    ) == {(): 1}


def test_running_histogram_is_append_only_and_loadable_by_other_jobs(spark, resumed):
    result_df, _, state_dir = resumed("running_frequencies")
    assert_rows_equal(load_frequencies(spark, state_dir), result_df.collect())
    parquet_scan = f"read_parquet('{state_dir}/histogram/*/*.parquet')"
    assert_matches_sql(
        result_df,
        state_dir,
        f"SELECT feed, item, max(freq) AS freq FROM {parquet_scan} GROUP BY ALL",
    )
    assert min(
        run_sql(state_dir, f"SELECT count(*) FROM {parquet_scan} GROUP BY write_id")[1]
    ) <= (8,)


def test_hourly_report_does_not_read_or_rewrite_other_day_partitions(spark, tmp_path):
    def append_and_get_report(item, emitted_at):
        append_parquet_file(tmp_path / "in", [(item, emitted_at)], TIMED_ITEMS_SCHEMA)
        stream_df = read_parquet_stream(spark, str(tmp_path / "in"), TIMED_ITEMS_SCHEMA)
        return hourly.follow_sliding_top_items(
            stream_df, 1, 5, tmp_path / "state"
        ).read("report")

    append_and_get_report(7, NOON)
    with unreadable(tmp_path.glob("state/*/*/day=*/*.parquet")):
        report_df = append_and_get_report(8, NOON + timedelta(days=1))
    assert_rows_equal(report_df, [(NOON, 7, 1, 1), (NOON + timedelta(days=1), 8, 1, 1)])


def test_triangle_estimate_stores_only_monochromatic_edges(spark, resumed):
    _, _, state_dir = resumed("stream_triangle_estimate")
    stored_edges = TableStore(spark, state_dir).read("edges").collect()
    assert stored_edges
    for edge in stored_edges:
        a, b = COLOR_PAIRS[edge.subgraph]
        assert (a * edge.src + b) % 8191 % 8 == (a * edge.dst + b) % 8191 % 8


def test_late_rows_trigger_update_and_retract_alert(spark, tmp_path):
    def append_and_get_alerts(items, emitted_at):
        append_parquet_file(
            tmp_path / "in", [(item, emitted_at) for item in items], TIMED_ITEMS_SCHEMA
        )
        stream_df = read_parquet_stream(spark, str(tmp_path / "in"), TIMED_ITEMS_SCHEMA)
        report_df = hourly.follow_skew_alerts(
            stream_df, SkewRule(), tmp_path / "state"
        ).read("report")
        return report_df.select("hour_start", "occurrences", "top_item").collect()

    assert append_and_get_alerts([7] * 20, NOON) == []
    assert append_and_get_alerts(range(40), NOON - timedelta(hours=24)) == [
        (NOON, 20, 7)
    ]
    assert append_and_get_alerts([5] * 20, NOON) == [(NOON, 40, 5)]
    assert append_and_get_alerts([1] * 40, NOON - timedelta(minutes=1)) == [
        (NOON - timedelta(hours=1), 40, 1)
    ]


def test_no_alert_at_exactly_eight_times_baseline(spark, tmp_path):
    rows = [(item, NOON - timedelta(hours=1)) for item in range(24)] + [
        (item, NOON) for item in [1, 2, 3] * 7
    ]
    append_parquet_file(tmp_path / "in", rows, TIMED_ITEMS_SCHEMA)
    stream_df = read_parquet_stream(spark, str(tmp_path / "in"), TIMED_ITEMS_SCHEMA)
    assert (
        hourly.follow_skew_alerts(stream_df, SkewRule(), tmp_path / "state")
        .read("report")
        .isEmpty()
    )


def test_heavy_hitters_meet_error_bounds_across_restarts_with_bounded_state(
    spark, tmp_path
):
    rng = random.Random(1)
    noise = [[rng.getrandbits(60) for _ in range(1000)] for _ in range(4)]
    batches = [
        [1] * 450 + noise[0],
        [2] * 150 + noise[1],
        [2] * 150 + noise[2],
        [2] * 150 + [3] * 100 + noise[3],
    ]
    for run_batches in (batches[:2], batches[2:]):
        for batch in run_batches:
            append_parquet_file(
                tmp_path / "in", [(item,) for item in [*batch, None]], "item BIGINT"
            )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "in"), "item BIGINT", files_per_batch=1
        )
        heavy_hitters = sorted(
            summaries.stream_heavy_hitters(
                stream_df, share=0.09, error=0.02, path=tmp_path / "state"
            ).collect()
        )
        assert TableStore(spark, tmp_path / "state").read("counters").count() <= 50
    assert [(item, occurrences) for item, _, occurrences in heavy_hitters] == [
        (1, 5000),
        (2, 5000),
    ]
    assert all(450 - 0.02 * 5000 <= row.est_freq <= 450 for row in heavy_hitters)


def test_sketched_moments_merge_across_restarts_with_bounded_state(spark, tmp_path):
    spec = SketchSpec.for_wide_ids(5, 1024, seed=1)
    exact_counts = Counter()
    for batch in (
        [8191 * n for n in range(8000)],
        [8191 * n for n in range(4000, 12000)] + [5] * 100,
    ):
        exact_counts.update(batch)
        append_parquet_file(tmp_path / "in", [(item,) for item in batch], "item BIGINT")
        stream_df = read_parquet_stream(spark, str(tmp_path / "in"), "item BIGINT")
        moments = summaries.stream_sketched_moments(
            stream_df, spec, tmp_path / "state"
        ).first()
    assert moments.occurrences == exact_counts.total()
    assert moments.distinct_est == pytest.approx(len(exact_counts), rel=0.05)
    assert moments.f2_est == pytest.approx(
        sum(freq**2 for freq in exact_counts.values()), rel=0.1
    )
    assert TableStore(spark, tmp_path / "state").read("cells").count() <= 5 * 1024


def test_triangle_counts_match_brute_force_for_out_of_order_batches(
    spark, both_paths, tmp_path
):
    rng = random.Random(2)
    edges = brute_force.mixed_graph(2)
    base_edges = edges[:150]
    arrivals = [
        (*edge, NOON + timedelta(days=rng.randrange(3))) for edge in edges[100:] * 2
    ]
    latest_first = sorted(arrivals, key=lambda row: row[2], reverse=True)
    schema = "src BIGINT, dst BIGINT, received_at TIMESTAMP_NTZ"
    for start in range(0, len(arrivals), 200):
        append_parquet_file(tmp_path / "in", latest_first[start : start + 200], schema)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "in"), schema, files_per_batch=1
    )
    daily_counts_df = follow_triangle_count(
        create_edges_df(spark, base_edges), stream_df, tmp_path / "state"
    )
    graphs_by_day = {
        day.date(): base_edges + [row[:2] for row in arrivals if row[2] <= day]
        for day in {row[2] for row in arrivals}
    }
    expected = [
        (day, len(brute_force.triangles(graph))) for day, graph in graphs_by_day.items()
    ]
    assert_rows_equal(
        daily_counts_df.select("arrival_date", "total_triangles"), expected
    )


def test_late_rows_set_and_clear_burst_flag_at_microsecond_boundary(spark, tmp_path):
    schema = "src BIGINT, dst BIGINT, created_at TIMESTAMP_NTZ"
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)

    def append_and_get_triangles(*rows):
        append_parquet_file(tmp_path / "in", rows, schema)
        stream_df = read_parquet_stream(spark, str(tmp_path / "in"), schema)
        return follow_triangle_bursts(
            create_edges_df(spark, [(4, 1), (2, 4)]), stream_df, tmp_path / "state"
        ).collect()

    non_burst_edges = [
        *((*edge, NOON + 2 * day) for edge in brute_force.clique([1, 2, 3, 4])),
        (1, 2, NOON),
        (1, 3, NOON),
    ]
    assert append_and_get_triangles(*non_burst_edges) == [
        (1, 2, 3, NOON, NOON + 2 * day, False)
    ]
    assert append_and_get_triangles((3, 2, NOON + day), (2, 3, None)) == [
        (1, 2, 3, NOON, NOON + day, True)
    ]
    assert append_and_get_triangles((2, 1, NOON - microsecond)) == [
        (1, 2, 3, NOON - microsecond, NOON + day, False)
    ]


def test_deduplication_writes_counts_without_copying_messages(resumed):
    _, _, state_dir = resumed("stream_deduplicated_frequencies")
    assert {path.name for path in state_dir.iterdir()} == {
        "_commits",
        "_progress",
        "histogram",
    }
